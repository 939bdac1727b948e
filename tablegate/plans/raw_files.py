"""Ingest and validate raw uploaded files: CSV text and spreadsheet workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tablegate import register
from tablegate.checks.dataset import Dataset
from tablegate.checks.evaluation import detail
from tablegate.functions.columns import typed_literal, names_where
from tablegate.functions.headers import field_indexes, first_present
from tablegate.functions.numbers import is_number_text
from tablegate.functions.text import without_white_space
from tablegate.plans.suite import Suite
from tablegate.rulebook import ColumnSpec
from tablegate.sources.csv_text import parse_csv_records, has_csv_suffix
from tablegate.sources.store import OverwriteTable
from tablegate.sources.workbooks import parse_sheet_records
from tablegate.sources.workspace import stage


def ingest_csv(
    csv_files: DataFrame, specs: Sequence[ColumnSpec], output: str
) -> DataFrame:
    """Parse all CSV files into one table with the register's columns, and return it.

    A single write to ``records`` stores that table (outcome=loaded) and the records with more
    fields than their header (outcome=quarantined). ``refused`` lists files with another extension.
    """
    spark = csv_files.sparkSession
    rejected_files = csv_files.filter(~has_csv_suffix()).select("file_id", "file_name")
    OverwriteTable(spark, f"{output}/refused").replace(rejected_files)

    outcome = when(isnull("overlong_record"), "loaded").otherwise("quarantined")
    records = (
        parse_csv_records(csv_files, register.COLUMNS, specs)
        .filter("record_no > 0")
        .drop("header")
    )
    table = OverwriteTable(spark, f"{output}/records", partition_by=["outcome"])
    stored_records = table.replace(records.withColumn("outcome", outcome))
    return stored_records.filter("outcome = 'loaded'").drop(
        "outcome", "overlong_record"
    )


def gate_csv(
    csv_files: DataFrame, specs: Sequence[ColumnSpec], output: str
) -> DataFrame:
    """Classify each CSV file as unreadable, failed or passed, and write one JSON record for it."""
    required_aliases = typed_literal(
        [s.spellings for s in specs if s.is_required], "array<array<string>>"
    )
    missing_columns = F.filter(
        required_aliases, lambda aliases: first_present(col("header"), aliases).isNull()
    )
    is_well_formed = expr("record_no > 0 AND overlong_record IS NULL")
    is_non_numeric = ~is_number_text("lat") | ~is_number_text("lon")
    counts_by_code = (
        parse_csv_records(csv_files, ["unit_code", "lat", "lon"], specs)
        .withColumn("n_absent", when(isnotnull("header"), size(missing_columns)))
        .groupBy("file_id", without_white_space("unit_code").alias("code"))
        .agg(
            count_if(is_well_formed).alias("n_rows"),
            count("overlong_record").alias("n_overlong"),
            F.sum("n_absent").alias("n_required_absent"),
            count_if(is_well_formed & is_non_numeric).alias("n_non_numeric"),
        )
        .withColumn(
            "n_repeated", expr("if(code IS NOT NULL AND n_rows > 1, n_rows, 0)")
        )
    )
    error_columns = ["n_overlong", "n_required_absent", "n_non_numeric", "n_repeated"]
    is_readable = count("n_required_absent") > 0
    is_valid = is_readable & (greatest(*map(F.sum, error_columns)) == 0)
    results = counts_by_code.groupBy("file_id").agg(
        when(is_valid, "passed")
        .when(is_readable, "failed")
        .otherwise("unreadable")
        .alias("status"),
        when(is_valid, 0).when(is_readable, 2).otherwise(1).alias("exit_code"),
        *(
            when(is_readable, F.sum(name)).alias(name)
            for name in ("n_rows", *error_columns)
        ),
    )
    return OverwriteTable(csv_files.sparkSession, f"{output}/results", "json").replace(
        results
    )


def ingest_workbooks(
    workbooks: DataFrame, specs: Sequence[ColumnSpec], output: str
) -> DataFrame:
    """Load the selected sheet of each workbook into ``records`` with the register's columns.

    Each input row is (file_id, file_name, sheet_name, content). An unreadable workbook does not
    affect the others; it is listed in ``unreadable`` with the reason.
    """
    spark = workbooks.sparkSession
    records = _read_workbook_records(workbooks, specs)
    read_errors = records.filter("error IS NOT NULL").selectExpr(
        "file_id", "error AS reason"
    )
    OverwriteTable(spark, f"{output}/unreadable").replace(read_errors)
    rows = records.filter("record_no > 0").select(
        "file_id", "record_no", *register.COLUMNS
    )
    return OverwriteTable(spark, f"{output}/records").replace(rows)


def validate_workbooks(workbooks: DataFrame, suite: Suite, output: str) -> DataFrame:
    """Run the suite on each workbook's entire selected sheet (input as for ``ingest_workbooks``).

    Expected and pinned columns are compared with each raw header. The other rules see the columns
    present in the file, under their canonical names. One JSON record is written per file, with its
    verdict, exit code, fingerprint and findings, or the reason it is unreadable.

    Returns the stored findings, with the rule ``none`` for a check without findings and the single
    rule ``unreadable`` for an unreadable file.
    """
    records = _read_workbook_records(workbooks, suite.rulebook.column_specs)
    key = "file_id"
    header_rows = records.filter("record_no = 0")
    dataset = Dataset(
        records.filter("record_no > 0").select(
            key, "record_no", "lacking", *register.COLUMNS
        ),
        "record_no",
        by=[key],
        headers=header_rows.filter("error IS NULL").select(
            key, "header_fields", "lacking"
        ),
        lacking="lacking",
    )
    finding_columns = ["check_name", "rule_name", "channel", "severity", "n"]
    findings = (
        suite.findings(dataset, samples=False)
        .groupBy(key)
        .agg(
            F.max(when(col("rule_name") == "fingerprint", detail("digest"))).alias(
                "fingerprint"
            ),
            sort_array(
                collect_list(struct(*finding_columns, "message", "details"))
            ).alias("findings"),
        )
    )
    exit_code = expr(
        "nvl2(reason, 1, if(array_contains(findings.channel, 'error'), 2, 0))"
    )
    verdict = get(lit(["passed", "unreadable", "failed"]), exit_code)
    file_results = header_rows.selectExpr(key, "error AS reason").join(
        findings, key, "left"
    )
    stored_results = OverwriteTable(workbooks.sparkSession, output, "json").replace(
        file_results.withColumns({"verdict": verdict, "exit_code": exit_code})
    )

    is_unreadable = isnotnull("reason")
    checks = when(is_unreadable, lit(["load"])).otherwise(
        typed_literal(suite.check_names, "array<string>")
    )
    findings_by_check = stored_results.withColumn("check", explode(checks)).selectExpr(
        "*", "inline_outer(filter(findings, finding -> finding.check_name = check))"
    )
    filled_columns = {
        "check_name": col("check"),
        "rule_name": ifnull(
            "rule_name", when(is_unreadable, "unreadable").otherwise("none")
        ),
        "n": zeroifnull("n"),
    }
    return findings_by_check.withColumns(filled_columns).select(
        key, *finding_columns, "exit_code"
    )


def _read_workbook_records(
    workbooks: DataFrame, specs: Sequence[ColumnSpec]
) -> DataFrame:
    is_xlsx = col("file_name").rlike(r"(?i)\.xlsx\z").eqNullSafe(True)
    rejected_files = workbooks.filter(~is_xlsx).selectExpr(
        "file_id", "0L AS record_no", "'the name does not end in .xlsx' AS error"
    )
    records = parse_sheet_records(
        workbooks.filter(is_xlsx),
        "file_id",
        col("sheet_name"),
        pick=lambda header: field_indexes(header, register.COLUMNS, specs),
    )
    cell_exprs = (
        f"values[{index}] AS {name}" for index, name in enumerate(register.COLUMNS)
    )
    missing_flags = {
        name: get("picked", index).isNull()
        for index, name in enumerate(register.COLUMNS)
    }
    named_records = records.selectExpr("*", *cell_exprs).withColumn(
        "lacking", names_where(missing_flags)
    )
    named_records = named_records.drop("picked", "values")
    return stage(named_records.unionByName(rejected_files, allowMissingColumns=True))
