"""Load delivered lines into production. Both jobs can be safely interrupted and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nullifzero,
    when,
)

from tablegate import register
from tablegate.functions.numbers import nan_as_null
from tablegate.operators.keys import require_unique
from tablegate.operators.ranking import first_rows
from tablegate.operators.skew import adaptive_join
from tablegate.rulebook import Rulebook
from tablegate.sources.store import AppendOnlyTable, UpsertTable, OverwriteTable
from tablegate.sources.workspace import materialize


def import_passing_uploads(
    uploads: DataFrame, lines: DataFrame, rulebook: Rulebook, output: str
) -> DataFrame:
    """Append files that fully pass validation to ``production``, skipping those already imported.

    Writes and returns the ``decisions`` table, which has each file's status (imported, or the
    rejection reason) and its current row count in production.
    """
    spark = lines.sparkSession
    production = AppendOnlyTable(spark, f"{output}/production")
    parsed_lines = register.with_parsed_coordinates(lines)
    decisions = materialize(_build_import_decisions(uploads, parsed_lines, rulebook))

    pending = _with_imported_count(decisions, production).filter(
        "decision = 'imported' AND n_imported = 0"
    )
    pending_lines = adaptive_join(
        parsed_lines, pending.select("upload_id", "n_rows"), ["upload_id"], "n_rows"
    )
    production.append(pending_lines.drop("n_rows").distinct())
    final_decisions = _with_imported_count(decisions, production)
    return OverwriteTable(spark, f"{output}/decisions").replace(final_decisions)


def _build_import_decisions(
    uploads: DataFrame, parsed_lines: DataFrame, rulebook: Rulebook
) -> DataFrame:
    counts = (
        register.deduplicate_lines(parsed_lines, *register.failure_flags(rulebook))
        .groupBy("upload_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(register.has_any_failure()).alias("n_bad"),
        )
    )
    decision = (
        when(isnull("is_listed"), "unlisted")
        .when(col("n_rows") == 0, "empty")
        .when(col("n_rows") != nullifzero("expected_rows"), "row_count")
        .when(col("n_bad") > 0, "bad_rows")
        .otherwise("imported")
    )
    return (
        uploads.select("upload_id", "expected_rows", lit(True).alias("is_listed"))
        .join(counts, "upload_id", "full")
        .fillna(0, ["n_rows", "n_bad"])
        .select("upload_id", "n_rows", "n_bad", decision.alias("decision"))
    )


def _with_imported_count(
    decisions: DataFrame, production: AppendOnlyTable
) -> DataFrame:
    if not production.exists():
        return decisions.withColumn("n_imported", lit(0))
    imported_counts = (
        production.read().groupBy("upload_id").agg(count("*").alias("n_imported"))
    )
    return decisions.join(imported_counts, "upload_id", "left").fillna(
        0, ["n_imported"]
    )


class MergedRegister:
    """A register table that keeps the latest edit of each facility, keyed by valid code.

    Precedence depends only on the line data, so batches may contain duplicates and stale edits and
    may be split arbitrarily. Rows without a valid code are deduplicated and quarantined in
    ``set_aside``.
    """

    _PRECEDENCE = {
        "edited_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "upload_id": "bigint",
        "line_no": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, f"{path}/register", ["code_key"], list(self._PRECEDENCE)
        )
        self.set_aside = AppendOnlyTable(spark, f"{path}/set_aside")

    def start_from(self, release: DataFrame) -> None:
        """Load a release's first row per code as batch 0. Any delivered line takes precedence."""
        null_precedence = {
            name: lit(None).cast(dtype) for name, dtype in self._PRECEDENCE.items()
        }
        coordinates = {name: nan_as_null(name) for name in register.COORDINATES}
        valid_rows = self._set_uncoded_aside(
            release.withColumns(null_precedence | coordinates), 0
        )
        self._table.upsert(
            first_rows(valid_rows, ["row_id"], 1, by=["code_key"]).drop("place"), 0
        )

    def merge(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of lines. Batch IDs increase from 1, and replaying one is a no-op."""
        batch_id = self._table.next_batch_id() if batch_id is None else batch_id
        rows = register.with_parsed_coordinates(lines).selectExpr(
            "*", "bigint(NULL) AS row_id"
        )
        self._table.upsert(self._set_uncoded_aside(rows, batch_id), batch_id)

    def publish(self) -> DataFrame:
        """Compact the table, check key uniqueness, and return it with an ``outcome`` column."""
        self._table.compact()
        rows = self._table.read()
        require_unique(rows, "code_key")
        initial_keys = self._table.read_batch(0).select(
            "code_key", lit("updated").alias("outcome")
        )
        outcome = expr("if(upload_id IS NULL, 'kept', coalesce(outcome, 'inserted'))")
        return rows.join(initial_keys, "code_key", "left").withColumn(
            "outcome", outcome
        )

    def _set_uncoded_aside(self, rows: DataFrame, batch_id: int) -> DataFrame:
        keyed_rows = rows.select(
            register.valid_code().alias("code_key"),
            "row_id",
            *self._PRECEDENCE,
            *register.COLUMNS,
        )
        invalid_rows = keyed_rows.filter("code_key IS NULL").drop("code_key")
        if self.set_aside.exists():
            new_rows = invalid_rows.join(
                self.set_aside.read(), list(register.LINE_KEY), "left_anti"
            )
            invalid_rows = new_rows.select(invalid_rows.columns).distinct()
        self.set_aside.append(invalid_rows, batch_id)
        return keyed_rows.filter("code_key IS NOT NULL")
