"""Distinguish deterministic errors from infrastructure failures, and isolate the failing check."""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark import errors
from pyspark.errors.exceptions.captured import CapturedException, convert_exception

from tablegate.sources.workspace import SharedDirNotConfiguredError

# SQLSTATE classes caused by a query or its data: unsupported feature, cardinality violation, data
# exception, integrity violation, external routine and its invocation, syntax or name resolution,
# program limit exceeded, and explicitly raised errors.
_QUERY_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "38", "39", "42", "54", "P0")

# The SQLSTATE class Spark uses for unreadable input files, regardless of the cause.
_SOURCE_SQLSTATE_CLASS = "KD"

# Errors without a SQLSTATE, thrown by Java for an invalid pattern, number or date, or by Spark for
# an invalid plan.
_UNCLASSIFIED_ERROR_TYPES = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
)

_WORKER_INFRA_ERROR_PATTERN = re.compile(
    r"(?m)^[\w.]*(Memory|OS|Connection\w*|BrokenPipe|Timeout|EOF|Import|ModuleNotFound)Error\b"
)

_Suspect = TypeVar("_Suspect")
_log = logging.getLogger(__name__)


def is_deterministic_error(error: Exception) -> bool:
    """Return whether a rule or the data caused the error, so that it would recur on any cluster.

    Lost executors, out-of-memory errors, unreadable storage, cancelled jobs and anything else that
    Spark does not classify are treated as infrastructure failures, unrelated to the data.
    """
    if isinstance(error, errors.PythonException):
        return not _WORKER_INFRA_ERROR_PATTERN.search(str(error))
    if isinstance(error, CapturedException) and isinstance(
        error.__context__, Py4JJavaError
    ):
        error = error.__context__
    if not isinstance(error, Py4JJavaError):
        is_infra_error = isinstance(
            error, OSError | MemoryError | Py4JError | SharedDirNotConfiguredError
        )
        return isinstance(error, FileNotFoundError) or not is_infra_error

    causes = list(_iter_causes(error.java_exception))
    sqlstates = [cause.getSqlState() for cause in causes if "getSqlState" in dir(cause)]
    if sqlstate_classes := [sqlstate[:2] for sqlstate in sqlstates if sqlstate]:
        return (
            sqlstate_classes[-1] in _QUERY_SQLSTATE_CLASSES
            and _SOURCE_SQLSTATE_CLASS not in sqlstate_classes
        )
    return isinstance(convert_exception(causes[-1]), _UNCLASSIFIED_ERROR_TYPES)


def reason(error: Exception) -> str:
    """Return the error's class and first message line, using the root cause for Java errors."""
    message = f"{type(error).__name__}: {str(error).strip()}"
    if isinstance(error, Py4JJavaError):
        message = list(_iter_causes(error.java_exception))[-1].toString()
    return message.partition("\n")[0]


def capture_deterministic_error(
    action: Callable[..., object], *args: object
) -> Exception | None:
    """Run the action and return its error if deterministic, or None on success.

    Errors rejected by ``is_deterministic_error`` are re-raised.
    """
    try:
        action(*args)
    except Exception as error:
        if not is_deterministic_error(error):
            raise
        return error
    return None


def bisect_first_failure(
    candidates: Sequence[_Suspect], run_batch: Callable[[Sequence[_Suspect]], object]
) -> tuple[int, Exception] | None:
    """Return the index and error of the first candidate that fails, or None if all pass.

    Uses binary search: each run halves the range, and candidates that passed are not run again.
    """
    low, high, first_error = 0, len(candidates), None
    while low < high:
        middle = (low + high) // 2
        _log.info("trying %s on their own", candidates[low : middle + 1])
        if batch_error := capture_deterministic_error(
            run_batch, candidates[low : middle + 1]
        ):
            high, first_error = middle, batch_error
        else:
            low = middle + 1
    return first_error and (high, first_error)


def _iter_causes(throwable) -> Iterator:
    """Yield a Java exception and its chain of causes, ending with the root cause."""
    while throwable is not None:
        yield throwable
        throwable = throwable.getCause()
