"""Detect uploads with identical content, and diff resent uploads against their originals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, map_from_entries, struct, unhex

from tablegate.operators import fingerprints
from tablegate.operators.diff import multiset_differences
from tablegate.operators.skew import look_up
from tablegate.register import COLUMNS, deduplicate_lines
from tablegate.sources.store import OverwriteTable
from tablegate.sources.workspace import materialize


def fingerprint_uploads(lines: DataFrame, output: str) -> DataFrame:
    """Write each upload's n_rows and digest, and return them with the first identical upload."""
    upload_fingerprints = fingerprints.fingerprints_from_digests(
        _line_digests(lines), COLUMNS, ["upload_id"]
    )
    stored_fingerprints = OverwriteTable(lines.sparkSession, output).replace(
        upload_fingerprints
    )
    return fingerprints.with_first_equal_id(stored_fingerprints, "upload_id")


def verify_resends(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each upload marked as a resend, count the rows found only in it or only in its original."""
    upload_ids = _resend_claims(uploads).selectExpr(
        "explode(array(upload_id, resend_of)) AS upload_id"
    )
    digests = _line_digests(lines.join(upload_ids.distinct(), "upload_id", "left_semi"))
    multiset_items = digests.select("upload_id", unhex("row_digest")).toDF("id", "item")
    return multiset_differences(
        multiset_items, _resend_claims(uploads).toDF("id", "other_id")
    ).selectExpr(
        "id AS upload_id",
        "other_id AS resend_of",
        "n_only_own AS n_only_resent",
        "n_only_other AS n_only_original",
        "n_only_own + n_only_other = 0 AS identical",
        "if(n_only_own + n_only_other = 0, NULL, 'BLOCKER') AS severity",
    )


def compare_columns(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return a short digest per upload and column, with a ``same_as_original`` flag."""
    deduplicated_lines = deduplicate_lines(lines, *COLUMNS)
    digest_map = map_from_entries(collect_list(struct("column_name", "digest")))
    upload_digests = materialize(
        fingerprints.column_digests(
            deduplicated_lines, COLUMNS, ["upload_id"], "line_no"
        )
        .groupBy("upload_id")
        .agg(digest_map.alias("digests"))
    )
    original_digests = look_up(
        _resend_claims(uploads),
        upload_digests.toDF("resend_of", "original"),
        ["resend_of"],
    )
    # Compare the full digests, since 8-character prefixes would collide across millions of files.
    return (
        upload_digests.join(original_digests, "upload_id", "left")
        .selectExpr(
            "upload_id", "original", "explode(digests) AS (column_name, full_digest)"
        )
        .selectExpr(
            "upload_id",
            "column_name",
            "left(full_digest, 8) AS digest",
            "full_digest = original[column_name] AS same_as_original",
        )
    )


def _resend_claims(uploads: DataFrame) -> DataFrame:
    return uploads.filter("resend_of IS NOT NULL").select("upload_id", "resend_of")


def _line_digests(lines: DataFrame) -> DataFrame:
    digest = fingerprints.row_digest(lines.schema[name] for name in COLUMNS)
    return deduplicate_lines(lines, digest.alias("row_digest"))
