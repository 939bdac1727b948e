"""Schema check: validate that the expected columns exist with the correct names and types."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tablegate.checks.dataset import Dataset
from tablegate.checks.rules import INFO_GRADE, Grade, HeaderRule, Rule
from tablegate.functions.columns import map_lookup
from tablegate.functions.headers import header_problems
from tablegate.rulebook import ColumnSpec, Rulebook

SCHEMA_PROBLEMS = {
    "required_absent": (Grade("error", "BLOCKER"), "a required column is absent"),
    "optional_absent": (INFO_GRADE, "an optional column is absent"),
    "found_by_alias": (INFO_GRADE, "a column is present only under an alias"),
    "type_differs": (
        Grade("warning", "MINOR"),
        "a column has another type than expected",
    ),
    "unexpected_columns": (INFO_GRADE, "some columns are not expected"),
}


def rules(data: Dataset, rulebook: Rulebook) -> Iterator[Rule]:
    specs = rulebook.column_specs
    for name, (grade, message) in SCHEMA_PROBLEMS.items():
        yield HeaderRule(name=name, grades=[grade], message=message, specs=specs)


def find_schema_violations(data: Dataset, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return only the schema errors and warnings for a table, without reading its rows."""
    return validate_headers(data.headers(), specs, data.by).filter("channel != 'info'")


def validate_headers(
    headers_df: DataFrame, specs: Sequence[ColumnSpec], keep: Sequence[str]
) -> DataFrame:
    """Run the schema check on each row's ``header_fields``, for files whose data is unavailable."""
    grades = {name: asdict(grade) for name, (grade, _) in SCHEMA_PROBLEMS.items()}
    grade = map_lookup(grades, "rule_name", "struct<channel: string, severity: string>")
    return (
        headers_df.select(*keep, inline(header_problems("header_fields", specs)))
        .withColumn("grade", grade)
        .select(*keep, "rule_name", "column_name", "grade.*", "detail")
    )
