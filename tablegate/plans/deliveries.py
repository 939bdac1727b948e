"""Validate delivered files in a single batch, after their lines have been loaded.

``lines_df`` has one row per (upload_id, line_no), possibly with duplicates, and holds the
register's columns as strings. ``uploads_df`` has one row per announced file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    nullifzero,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tablegate import register
from tablegate.checks import CONTENT_CHECKS
from tablegate.checks.dataset import Dataset
from tablegate.checks.evaluation import passed
from tablegate.checks.strict import StrictProfile
from tablegate.functions.columns import typed_literal, map_lookup, once, prevent_codegen
from tablegate.functions.headers import (
    LAT_NAMES,
    LON_NAMES,
    field_names,
    first_present,
    named_fields,
    resolved_names,
)
from tablegate.functions.numbers import is_number_text
from tablegate.functions.text import is_blank
from tablegate.operators.cells import unpivot_columns
from tablegate.operators.ordering import (
    max_aggregate,
    with_window_aggregates,
    with_range_bucket,
)
from tablegate.plans.suite import Suite
from tablegate.rulebook import ColumnSpec, Rulebook
from tablegate.sources.store import OverwriteTable

# A declared row count that is off by more than this is a MAJOR finding rather than a MINOR one.
_ROW_COUNT_TOLERANCE = 10


@dataclass(frozen=True)
class GateResult:
    """Violation counts per rule, and whether the table passed the quality gate."""

    summary: DataFrame
    passed: bool

    @property
    def exit_code(self) -> int:
        return 0 if self.passed else 2


def validate_each(
    lines_df: DataFrame, rulebook: Rulebook, output_path: str
) -> DataFrame:
    """Run the content checks on each upload independently and return the findings.

    Writes ``findings`` as JSON partitioned by check, and ``verdicts`` with one row per upload.
    """
    spark = lines_df.sparkSession
    deduplicated_df = register.deduplicate_lines(lines_df, *register.COLUMNS)
    dataset = Dataset(deduplicated_df, "line_no", by=["upload_id"], staged=True)
    findings_df = Suite(rulebook).only(*CONTENT_CHECKS).findings(dataset, samples=False)
    written_df = OverwriteTable(
        spark, f"{output_path}/findings", "json", ["check_name"]
    ).replace(
        findings_df.drop("sample_ids", "expected").withColumn(
            "upload_passed", passed("upload_id")
        )
    )
    verdicts_df = written_df.groupBy("upload_id", "upload_passed", "n_rows").agg(
        count_if(col("channel") == "error").alias("n_errors"),
        count_if(col("channel") == "warning").alias("n_warnings"),
    )
    OverwriteTable(spark, f"{output_path}/verdicts", "json").replace(verdicts_df)
    return written_df


def validate_strictly(
    lines_df: DataFrame, output_path: str, profile: StrictProfile = StrictProfile()
) -> GateResult:
    """Parse all lines as one table, validate against the profile and write a JSON ``summary``."""
    dataset = Dataset(
        register.with_hashed_row_id(
            register.deduplicate_lines(lines_df, *profile.parsed_columns())
        )
    )
    findings_df = Suite(Rulebook.of(), {"strict": profile.rules}).findings(
        dataset, samples=False
    )
    gate_passed = passed("check_name").alias("gate_passed")
    summary_df = findings_df.select("rule_name", "severity", "n", gate_passed)
    written_df = OverwriteTable(
        lines_df.sparkSession, f"{output_path}/summary", "json"
    ).replace(summary_df)
    return GateResult(written_df, written_df.first()["gate_passed"])


def normalize(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Write the lines to ``normalized`` with trimmed, NFC-normalized text and numeric coordinates.

    Non-numeric coordinates are set to null, counted in ``n_unparsed`` and preserved in the
    ``unparsed`` side output.
    """
    spark = lines_df.sparkSession

    def is_unparsed(name: str) -> Column:
        return ~is_blank(name) & ~is_number_text(name)

    raw_coordinates_df = unpivot_columns(
        lines_df, register.COORDINATES, register.LINE_KEY
    )
    OverwriteTable(spark, f"{output_path}/unparsed").replace(
        raw_coordinates_df.filter(is_unparsed("value")).distinct()
    )

    n_unparsed = sum(is_unparsed(name).cast("int") for name in register.COORDINATES)
    normalized_df = (
        register.deduplicate_lines(lines_df, *register.COLUMNS)
        .withColumn("n_unparsed", prevent_codegen(n_unparsed))
        .transform(register.with_parsed_coordinates)
        .transform(register.with_tidy_text)
    )
    return OverwriteTable(spark, f"{output_path}/normalized").replace(normalized_df)


def missing_rates(
    lines_df: DataFrame, uploads_df: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compare each sender's null-or-blank rate per column with its threshold (default 1)."""
    blank_flags = (is_blank(name).alias(name) for name in register.COLUMNS)
    per_upload_df = (
        register.deduplicate_lines(lines_df, *blank_flags)
        .groupBy("upload_id")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in register.COLUMNS),
        )
    )
    per_sender_df = (
        per_upload_df.join(
            uploads_df.select("upload_id", "sender"), "upload_id", "left"
        )
        .groupBy(coalesce("sender", lit("unknown")).alias("sender"))
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", *register.COLUMNS)))
    )
    rate = col("n_missing") / col("n_rows")
    max_rate = coalesce(map_lookup(thresholds, "column_name", "double"), lit(1.0))
    column_names = typed_literal(register.COLUMNS, "array<string>")
    missing_counts = map_from_arrays(column_names, array(*register.COLUMNS))
    return (
        per_sender_df.select(
            "sender",
            "n_rows",
            explode(missing_counts).alias("column_name", "n_missing"),
        )
        .select("sender", "column_name", "n_rows", "n_missing")
        .withColumns(
            {"missing_rate": rate, "max_rate": max_rate, "exceeded": rate > max_rate}
        )
    )


def resolve_headers(uploads_df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Resolve aliases in each upload's field names and identify its coordinate fields."""
    header_names = col("names")
    return (
        uploads_df.withColumn("names", field_names("header_fields"))
        .withColumn("resolved_names", resolved_names(header_names, specs))
        .select(
            "upload_id",
            "resolved_names",
            expr(
                "size(filter(resolved_names, (name, i) -> name != names[i])) AS n_renamed"
            ),
            first_present(header_names, LAT_NAMES).alias("lat_field"),
            first_present(header_names, LON_NAMES).alias("lon_field"),
        )
    )


def check_upload_expectations(
    lines_df: DataFrame, uploads_df: DataFrame, specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Check each announced file against its declared row count and the expected columns."""
    row_counts_df = register.deduplicate_lines(lines_df).groupBy("upload_id").count()
    expected_names = typed_literal(
        [spec.column_name for spec in specs], "array<string>"
    )
    actual_names = field_names("header_fields")
    abs_diff = F.abs("row_difference")
    return (
        uploads_df.join(row_counts_df, "upload_id", "left")
        .withColumn("n_rows", zeroifnull("count"))
        .withColumn("row_difference", col("n_rows") - nullifzero("expected_rows"))
        .select(
            "upload_id",
            "n_rows",
            "row_difference",
            when(abs_diff > _ROW_COUNT_TOLERANCE, "MAJOR")
            .when(abs_diff > 0, "MINOR")
            .alias("row_severity"),
            _sorted_difference(expected_names, actual_names).alias("missing_columns"),
            _sorted_difference(actual_names, expected_names).alias("extra_columns"),
        )
        .withColumn(
            "passed", expr("row_severity IS NULL AND size(missing_columns) = 0")
        )
    )


def detect_header_changes(uploads_df: DataFrame) -> DataFrame:
    """Return uploads whose columns, order or types differ from the sender's previous upload."""
    order_by = ["received_at", "upload_id"]
    bucketed_df = with_range_bucket(uploads_df, order_by).dropna(
        subset=["sender", "header_fields"]
    )
    headers_df = bucketed_df.withColumn("fields", once(named_fields("header_fields")))
    previous_upload = max_aggregate(struct(*order_by, "fields"))
    with_previous_df = with_window_aggregates(
        headers_df, ["sender"], order_by, before={"previous": previous_upload}
    )

    current_names = col("fields.field_name")
    previous_names = col("previous.fields.field_name")
    new_or_retyped = array_except("fields", "previous.fields")["field_name"]
    return with_previous_df.filter("fields != previous.fields").select(
        "upload_id",
        col("previous.upload_id").alias("previous_id"),
        (current_names == previous_names).alias("columns_match"),
        _sorted_difference(current_names, previous_names).alias("columns_added"),
        _sorted_difference(previous_names, current_names).alias("columns_removed"),
        sort_array(array_intersect(new_or_retyped, previous_names)).alias(
            "types_changed"
        ),
    )


def _sorted_difference(left: Column, right: Column) -> Column:
    return sort_array(array_except(left, right))
