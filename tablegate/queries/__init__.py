"""Built-in facility register jobs, each a function from ``(spark, data_dir)`` to a DataFrame.

``data_dir`` contains one ``<table>.parquet`` for each table described in the README. Jobs that
write data use their own directory under ``spark.tablegate.output.dir``, where a rerun overwrites
the outputs and resumes from the previous run's state. If that setting is unset, every run starts
from scratch in a new directory under the Spark warehouse.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
