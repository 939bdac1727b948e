"""Production data quality jobs: quarantine, repair, import, upsert and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators.ordering import with_range_bucket
from tablegate.plans import cleaning, imports, monitoring
from tablegate.queries.tables import Tables
from tablegate.register import LINE_KEY
from tablegate.sources.splits import repartition_if_needed
from tablegate.sources.workspace import get_output_dir, stage

_MERGE_BATCHES = 3


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the release into accepted and quarantined rows, with the reasons for each row."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "quarantine_bad_rows")
    outcomes_df = cleaning.quarantine(tables.release, tables.rulebook, output)
    return outcomes_df.selectExpr(
        "row_id", "outcome = 'accepted' AS accepted", "reasons"
    )


def deduplicate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register, keeping the most complete row for each valid code."""
    output = get_output_dir(spark, "deduplicate_by_code")
    deduped_df = cleaning.deduplicate(Tables(spark, data_dir).release, output).filter(
        "outcome = 'kept'"
    )
    return deduped_df.selectExpr(
        "row_id", "code_key", "unit_name", "n_missing", "n_holders AS n_merged"
    )


def clean_and_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the recommended repairs to the release and report the effect of each."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "repaired_release")
    return cleaning.repair_and_recheck(
        tables.release, tables.rulebook.settings.box, output
    )


def gated_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploads that pass validation as a whole and return the decision per upload."""
    tables = Tables(spark, data_dir)
    output = get_output_dir(spark, "gated_import")
    return imports.import_passing_uploads(
        tables.uploads, tables.lines, tables.rulebook, output
    )


def upsert_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploaded rows into the register, in batches ordered by arrival time."""
    tables = Tables(spark, data_dir, light=True)
    register = imports.MergedRegister(spark, get_output_dir(spark, "upsert_register"))
    register.start_from(tables.release)
    lines_df = repartition_if_needed(tables.lines, *LINE_KEY)
    lines_df = stage(
        with_range_bucket(lines_df, ["received_at"], _MERGE_BATCHES, "batch"), ["batch"]
    )
    for batch_id in range(_MERGE_BATCHES):
        register.merge(lines_df.filter(lines_df["batch"] == batch_id))
    value_columns = ["unit_name", "state_code", "phone", "lat", "lon"]
    return register.publish().select(
        "code_key", "outcome", "upload_id", "line_no", *value_columns
    )


def resume_daily_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily validation history of uploads incrementally, resuming across runs.

    The first run stops halfway, the second completes the history, and the third must be a no-op.
    """
    tables = Tables(spark, data_dir, light=True)
    output = get_output_dir(spark, "daily_history")
    first_run = monitoring.DailyHistory(spark, output, tables.rulebook)
    first_run.catch_up(
        tables.lines, max_days=len(first_run.pending_days(tables.lines)) // 2
    )
    resumed_run = monitoring.DailyHistory(spark, output, tables.rulebook)
    resumed_run.catch_up(tables.lines)
    if processed_days := resumed_run.catch_up(tables.lines):
        raise RuntimeError(
            f"a finished history still took in {len(processed_days)} days"
        )
    return resumed_run.read()


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the release by state, by region and overall."""
    tables = Tables(spark, data_dir)
    return monitoring.scorecard(tables.release, tables.rulebook)


def violation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify violations as new, fixed or still open relative to the prior release."""
    tables = Tables(spark, data_dir)
    return monitoring.violation_trends(
        tables.prior_release, tables.release, tables.rulebook
    )
