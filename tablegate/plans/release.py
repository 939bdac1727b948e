"""Validate a single release, from reading its file to writing the reports."""

import json
import time
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablegate.checks.dataset import Dataset
from tablegate.checks.reproducibility import compute_pin
from tablegate.plans.suite import Suite
from tablegate.reports.document import RunReport, build_check_result
from tablegate.reports.pages import render_junit_xml, render_markdown_pages
from tablegate.reports.stored import FINDING_FIELDS, parse_reports
from tablegate.rulebook import Pin, Rulebook
from tablegate.session import single_row_df
from tablegate.sources import files
from tablegate.sources.tables import ReadOptions, read_table, resolve_column_aliases

REPORT_FORMATS = ("json", "markdown", "junit")
TOP_VALUES = 20

_SUMMARY_SCHEMA = (
    "metadata struct<row_count: bigint>, summary struct<total_checks: bigint, passed: bigint,"
    " by_channel: map<string, bigint>, errors_by_severity: map<string, bigint>>"
)


def open_release(
    spark: SparkSession,
    path: str,
    rulebook: Rulebook,
    options: ReadOptions = ReadOptions(),
) -> Dataset:
    """Read a release as a dataset, parsing the columns expected to be numeric as numbers.

    The schema check sees the raw header; the other checks see the canonical column names.
    """
    specs = rulebook.column_specs
    numeric_columns = [
        name
        for spec in specs
        if spec.expected_type == "float"
        for name in spec.spellings
    ]
    rows = read_table(spark, path, options, numeric_columns)
    raw_header = Dataset(rows, options.id_column).headers()
    return Dataset(
        resolve_column_aliases(rows, specs), options.id_column, headers=raw_header
    )


def write_pin(dataset: Dataset, rulebook: Rulebook, path: str) -> Pin:
    """Write the release's fingerprint, row count and columns as the baseline for later releases."""
    pin = compute_pin(dataset, rulebook.settings.stable_columns)
    files.write_text(
        dataset.rows.sparkSession, path, json.dumps(asdict(pin), ensure_ascii=False)
    )
    return pin


def read_pin(spark: SparkSession, path: str) -> Pin:
    return Pin(**json.loads(files.read_text(spark, path)))


def validate(
    dataset: Dataset, suite: Suite, name: str, top_values: int = TOP_VALUES
) -> RunReport:
    """Run the suite on one table and report each rule's most frequent invalid values.

    Set ``top_values`` to 0 to skip the extra pass that collects those values.
    """
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    findings = suite.run(dataset, top_values=top_values) if suite.check_names else []
    return RunReport(
        data_file=name,
        started_at=started_at,
        seconds=time.monotonic() - timer_start,
        n_rows=findings[0].n_rows if findings else dataset.rows.count(),
        n_columns=len(dataset.fields),
        results=[
            build_check_result(
                check, [row for row in findings if row.check_name == check]
            )
            for check in suite.check_names
        ],
    )


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``report_path`` and summary counts of every run written under a folder."""
    options = {
        "multiLine": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "report.json",
    }
    return spark.read.json(folder, _SUMMARY_SCHEMA, **options).selectExpr(
        "_metadata.file_path AS report_path",
        "metadata.row_count AS n_rows",
        "summary.total_checks AS n_checks",
        "summary.passed AS n_passed",
        "summary.by_channel.error AS n_errors",
        "summary.by_channel.warning AS n_warnings",
        "summary.by_channel.info AS n_info",
        "summary.errors_by_severity.BLOCKER AS n_blocker",
        "summary.errors_by_severity.MAJOR AS n_major",
        "summary.errors_by_severity.MINOR AS n_minor",
    )


def write_reports(
    spark: SparkSession,
    report: RunReport,
    output: str,
    formats: Sequence[str] = ("json", "markdown"),
) -> str:
    """Write a run's reports to a new folder under ``output``, and return its path."""
    if unknown_formats := [name for name in formats if name not in REPORT_FORMATS]:
        raise ValueError(f"unknown report format {unknown_formats[0]}")
    report_json = report.to_json()
    documents = {"report.json": report_json} if "json" in formats else {}

    def parse_report() -> DataFrame:
        report_df = single_row_df(spark).select(lit(report_json).alias("report_json"))
        return parse_reports(report_df, list(FINDING_FIELDS))

    if "markdown" in formats:
        documents |= dict(
            render_markdown_pages(parse_report())
            .select("file_name", "markdown")
            .collect()
        )
    if "junit" in formats:
        documents["junit.xml"] = render_junit_xml(parse_report()).first()["junit_xml"]

    folder = f"{output}/{files.generate_unique_name('run')}"
    for file_name, text in documents.items():
        files.write_text(spark, f"{folder}/{file_name}", text)
    return folder
