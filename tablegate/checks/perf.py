"""Check that the table is small enough for downstream consumers to load."""

from collections.abc import Iterator

from pyspark.sql.functions import aggregate, array, array_max, count, lit, struct

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import ALWAYS_INFO_GRADE, Grade, Rule, TableRule
from tablegate.functions.columns import typed_literal
from tablegate.operators.profile import column_bytes
from tablegate.rulebook import Rulebook

_MIB = 2**20


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    settings = rulebook.settings
    column_sizes = array(*map(column_bytes, data.fields.values())).cast("array<bigint>")
    yield TableRule(
        name="total_bytes",
        grades=[
            Grade("error", "BLOCKER", above=int(settings.error_mib * _MIB)),
            Grade("warning", "MINOR", above=int(settings.warn_mib * _MIB)),
            ALWAYS_INFO_GRADE,
        ],
        message="the cells take {n} bytes",
        aggregate=aggregate(
            column_sizes, lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
    )
    yield TableRule(
        name="column_bytes",
        grades=[ALWAYS_INFO_GRADE],
        message="the largest column takes {n} bytes",
        aggregate=array_max(column_sizes),
        details=struct(
            typed_literal(list(data.fields), "array<string>").alias("column_names"),
            column_sizes.alias("per_column"),
        ),
    )
    yield TableRule(
        name="shape",
        grades=[ALWAYS_INFO_GRADE],
        message="the table has {n} cells",
        aggregate=count("*") * (len(data.fields) - data.n_lacking),
    )
    yield TableRule(
        name="many_rows",
        grades=[Grade("warning", "MINOR", above=settings.many_rows)],
        message=f"{{n}} rows are more than the limit of {settings.many_rows}",
        aggregate=count("*"),
    )
