"""Jobs that analyse and render the stored JSON reports of past runs."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.plans import archive
from tablegate.queries.tables import Tables
from tablegate.reports import analysis, pages
from tablegate.reports.stored import FINDING_FIELDS, parse_reports
from tablegate.sources.workspace import get_output_dir

_LENIENT_POLICY = analysis.SeverityPolicy(
    failing=["BLOCKER", "MAJOR"],
    overrides={
        "geospatial": {"MAJOR": "MINOR"},
        "vocab": {"MAJOR": "MINOR"},
        "uniqueness": {"MINOR": "MAJOR"},
    },
    disabled_checks=["reproducibility"],
)


def merge_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all reports into totals and a pass/fail result, per dataset and overall."""
    reports_df = Tables(spark, data_dir).reports
    return archive.merge_reports(reports_df, get_output_dir(spark, "merge_run_reports"))


def load_run_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the findings of all parseable reports into one table."""
    reports_df = Tables(spark, data_dir).reports
    return archive.load_findings(reports_df, get_output_dir(spark, "load_run_findings"))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run with its checks passed, pass rate and finding counts by severity."""
    return analysis.summarize_reports(_parsed(spark, data_dir), ["report_id"])


def severity_override_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each run by severity, with and without the override policy."""
    return analysis.evaluate_severity_policy(
        _parsed(spark, data_dir), ["report_id"], _LENIENT_POLICY
    )


def leading_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three error messages of each failed check and a count of the rest."""
    return analysis.get_first_errors(_parsed(spark, data_dir, "message"), ["report_id"])


def failing_check_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive runs in which a check failed, and when it recovered."""
    return analysis.find_failure_streaks(_parsed(spark, data_dir))


def render_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each parseable report as Markdown, with a summary and one page per check."""
    return pages.render_markdown_pages(
        _parsed(spark, data_dir, *FINDING_FIELDS), ["report_id"]
    )


def render_junit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each parseable report as JUnit XML so a CI server can display its checks as tests."""
    return pages.render_junit_xml(
        _parsed(spark, data_dir, "severity", "message"), ["report_id"]
    )


def _parsed(spark: SparkSession, data_dir: str, *finding_fields: str) -> DataFrame:
    return parse_reports(
        Tables(spark, data_dir).reports, finding_fields or ["severity"]
    )
