"""Jobs that ingest and validate uploaded files: headers, rows and raw CSV text."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.plans import deliveries, raw_files
from tablegate.plans.suite import Suite
from tablegate.queries.tables import Tables
from tablegate.rulebook import Pin
from tablegate.sources.workspace import get_output_dir


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run content checks on all uploads together, returning findings and pass/fail per upload."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "validate_uploads")
    return deliveries.validate_each(tables.lines, tables.rulebook, output).select(
        "upload_id",
        "check_name",
        "rule_name",
        "channel",
        "severity",
        "n",
        "upload_passed",
    )


def validate_strict_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded rows and apply the strict rules; any violation fails validation."""
    output = get_output_dir(spark, "validate_strict_profile")
    return deliveries.validate_strictly(Tables(spark, data_dir).lines, output).summary


def normalize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize uploaded rows: trim text, convert it to NFC and parse coordinates as numbers."""
    output = get_output_dir(spark, "normalize_uploads")
    return deliveries.normalize(Tables(spark, data_dir).lines, output)


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files with differing headers and separators as one table with the proper column names."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "ingest_csv_files")
    return raw_files.ingest_csv(tables.csv_files, tables.rulebook.column_specs, output)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV file as unreadable, failed or passed, with its exit code and errors."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "validate_csv_files")
    return raw_files.gate_csv(tables.csv_files, tables.rulebook.column_specs, output)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the selected sheet of every workbook into one table with canonical column names."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "ingest_workbooks")
    return raw_files.ingest_workbooks(
        tables.workbooks, tables.rulebook.column_specs, output
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine checks on each workbook's selected sheet, returning findings and pass/fail."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "validate_workbooks")
    pin = Pin(columns=[spec.column_name for spec in tables.rulebook.column_specs])
    suite = Suite(tables.rulebook.with_settings(pin=pin))
    return raw_files.validate_workbooks(tables.workbooks, suite, output)


def missing_rates_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the missing-value rate per sender and column with the configured thresholds."""
    tables = Tables(spark, data_dir, light=True)
    thresholds = {**tables.rulebook.settings.max_missing, "phone": 0.6}
    return deliveries.missing_rates(tables.lines, tables.uploads, thresholds)


def resolve_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve column aliases in each upload's header and identify its coordinate columns."""
    tables = Tables(spark, data_dir)
    return deliveries.resolve_headers(tables.uploads, tables.rulebook.column_specs)


def upload_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload against its declared row count and the expected set of columns."""
    tables = Tables(spark, data_dir, light=True)
    specs = tables.rulebook.column_specs
    return deliveries.check_upload_expectations(tables.lines, tables.uploads, specs)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose column names, order or types differ from the sender's previous upload."""
    return deliveries.detect_header_changes(Tables(spark, data_dir, light=True).uploads)
