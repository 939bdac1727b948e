"""Change detection jobs based on fingerprints and diffs."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import diff
from tablegate.operators.fingerprints import compare_group_fingerprints
from tablegate.plans import resends
from tablegate.queries.tables import Tables
from tablegate.register import STABLE_COLUMNS
from tablegate.sources.workspace import get_output_dir


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both releases by row position, reporting added rows and columns and changed cells."""
    tables = Tables(spark, data_dir, light=True)
    return diff.compare_by_position(tables.prior_release, tables.release, "row_id")


def release_diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows added, removed or changed since the prior release, with the changed columns."""
    tables = Tables(spark, data_dir, light=True)
    return diff.diff_rows(tables.prior_release, tables.release, "row_id")


def release_diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells filled, cleared or modified since the prior release, per column."""
    tables = Tables(spark, data_dir, light=True)
    return diff.count_cell_changes(tables.prior_release, tables.release, "row_id")


def stable_field_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stable-column fingerprints across releases to find states that need revalidation."""
    tables = Tables(spark, data_dir)
    return compare_group_fingerprints(
        tables.prior_release, tables.release, STABLE_COLUMNS, ["state_code"]
    )


def upload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fingerprint for each upload and identify the first upload with the same content."""
    output = get_output_dir(spark, "upload_fingerprints")
    fingerprints_df = resends.fingerprint_uploads(Tables(spark, data_dir).lines, output)
    return fingerprints_df.select("upload_id", "n_rows", "first_equal_id", "digest")


def verify_resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each resent upload matches its original, and count the differing rows."""
    tables = Tables(spark, data_dir)
    return resends.verify_resends(tables.lines, tables.uploads)


def column_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short digest per upload and column, and compare it with the original upload's."""
    tables = Tables(spark, data_dir)
    return resends.compare_columns(tables.lines, tables.uploads)
