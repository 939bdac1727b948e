"""Two-column rules: conditionally required values, matching list lengths and key-value mappings."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, when

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import Grade, RowRule
from tablegate.functions.columns import as_column
from tablegate.functions.text import list_length, matches_at_start
from tablegate.rulebook import CrossFieldRule


def compile_rule(data: Dataset, declared: CrossFieldRule) -> RowRule:
    """Compile a cross-field rule into a row rule for the shared scan. Both columns must exist."""
    default_message, rule_kwargs = _RULE_BUILDERS[declared.kind](data, declared)
    return RowRule(
        name=declared.name,
        grades=[Grade.of(declared.severity)],
        message=declared.message or default_message,
        column=declared.columns[1],
        needs=declared.columns,
        **rule_kwargs,
    )


def _build_required_if_rule(
    data: Dataset, declared: CrossFieldRule
) -> tuple[str, dict]:
    trigger_col, required_col = declared.columns
    is_violation = _is_present(data, trigger_col) & ~_is_present(data, required_col)
    return f"{{n}} rows have {trigger_col} but lack {required_col}", {
        "broken": is_violation,
        "samples": 50,
    }


def _build_list_lengths_rule(
    data: Dataset, declared: CrossFieldRule
) -> tuple[str, dict]:
    left_len, right_len = (
        list_length(_text_or_null(data, name), declared.separator)
        for name in declared.columns
    )
    message = "{n} rows have lists of different lengths in " + " and ".join(
        declared.columns
    )
    return message, {
        "broken": F.abs(left_len - right_len) > declared.tolerance,
        "samples": 30,
    }


def _build_mapping_rule(data: Dataset, declared: CrossFieldRule) -> tuple[str, dict]:
    key_col, value_col = declared.columns
    key = _text_or_null(data, key_col)
    value = _text_or_null(data, value_col)
    flag_col = f"_mismatch_{declared.name}"
    lookup_key = key
    if declared.key_pattern is not None:
        lookup_key = when(
            matches_at_start(key, rf"(?:{declared.key_pattern})(?![\s\S])"), key
        )
    mapping = declared.mapping_table(data.rows.sparkSession)
    options = {"name": flag_col, "unknown_keys_pass": declared.unknown_keys_pass}
    return f"{{n}} values of {value_col} do not belong to their {key_col}", {
        "prepare": partial(
            mapping.with_mismatch, key=lookup_key, value=value, **options
        ),
        "broken": as_column(flag_col),
        "value": concat_ws(" -> ", key, value),
        "samples": 50,
    }


def _is_present(data: Dataset, name: str) -> Column:
    return ~data.is_missing(name).eqNullSafe(True)


def _text_or_null(data: Dataset, name: str) -> Column:
    return when(_is_present(data, name), data.text(name))


_RULE_BUILDERS = {
    "required_if": _build_required_if_rule,
    "list_lengths": _build_list_lengths_rule,
    "mapping": _build_mapping_rule,
}
