"""Report the status of every format rule in a rulebook, including those that cannot be applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

from tablegate.checks import Check
from tablegate.checks.dataset import Dataset
from tablegate.checks.formats import format_rule
from tablegate.functions.columns import typed_literal
from tablegate.plans.suite import FAILED_CHECK, Suite
from tablegate.rulebook import FieldRule, Rulebook
from tablegate.session import single_row_df
from tablegate.sources.store import OverwriteTable


def apply_field_rules(
    dataset: Dataset, rulebook: Rulebook, output_path: str
) -> DataFrame:
    """Write and return each rule's ``status``: skipped (no such column), broken, fired or clean.

    Each rule runs as a separate check, so a broken rule does not affect the others. Its
    ``message`` explains why it could not run.
    """
    rules_by_column = {rule.column_name: rule for rule in rulebook.field_rules}
    checks = {
        name: _rule_to_check(rule)
        for name, rule in rules_by_column.items()
        if name in dataset.text_columns
    }
    findings_df = Suite(rulebook, checks).findings(dataset, now=True)

    status = (
        when(~col("check_name").isin(list(checks)), "skipped")
        .when(col("rule_name") == FAILED_CHECK, "broken")
        .when(isnotnull("rule_name"), "fired")
        .otherwise("clean")
    )
    spark = dataset.rows.sparkSession
    results_df = (
        single_row_df(spark)
        .select(
            explode(typed_literal(list(rules_by_column), "array<string>")).alias(
                "check_name"
            )
        )
        .join(findings_df, "check_name", "left")
        .select(
            col("check_name").alias("column_name"),
            status.alias("status"),
            "channel",
            "severity",
            when(status == "fired", col("n")).otherwise(0).alias("n"),
            coalesce("sample_ids", array()).alias("sample_ids"),
            "message",
        )
    )
    return OverwriteTable(spark, output_path).replace(results_df)


def _rule_to_check(rule: FieldRule) -> Check:
    return lambda dataset, rulebook: [format_rule(dataset, rule)]
