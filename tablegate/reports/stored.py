"""Parse stored reports from a DataFrame that holds each report's JSON text in ``report_json``.

A report is ``{"metadata": {...}, "results": [...]}``. Each result represents one check, identified
by its category, and lists its findings in the errors, warnings and info arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from tablegate.functions.columns import once

# Maps each channel to the result array that holds its findings.
CHANNEL_LISTS = {"error": "errors", "warning": "warnings", "info": "info"}

# Read scalars as strings, which accept any JSON value, so a type mismatch cannot break the parse.
FINDING_FIELDS = {
    "severity": "string",
    "rule": "string",
    "count": "string",
    "message": "string",
    "column": "string",
    "row_indices": "array<string>",
    "expected": "string",
    "actual": "string",
    "details": "string",
}
_METADATA_FIELDS = (
    "timestamp",
    "data_file",
    "row_count",
    "column_count",
    "duration_seconds",
)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the .json files at a path into ``report_path`` and ``report_json``."""
    raw_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return raw_df.selectExpr(
        "_metadata.file_path AS report_path", "value AS report_json"
    )


def parse_reports(
    reports_df: DataFrame, finding_fields: Sequence[str] = ("severity",)
) -> DataFrame:
    """Add ``readable``, ``metadata`` and ``results``, parsing only the given finding fields.

    A report is readable if it is exactly one complete JSON object with a results array; otherwise
    ``results`` is null. Missing finding arrays default to empty and null elements are dropped.
    """
    finding_type = (
        "struct<"
        + ", ".join(f"`{name}`: {FINDING_FIELDS[name]}" for name in finding_fields)
        + ">"
    )
    channel_fields = ", ".join(
        f"{name}: array<{finding_type}>" for name in CHANNEL_LISTS.values()
    )
    result_type = (
        f"struct<category: string, duration_seconds: string, {channel_fields}>"
    )
    metadata_type = (
        "struct<" + ", ".join(f"{name}: string" for name in _METADATA_FIELDS) + ">"
    )
    report_type = f"struct<metadata: {metadata_type}, results: array<{result_type}>, _seal: bigint>"
    schema = f"items array<{report_type}>, fault string"

    # from_json partially parses truncated input and ignores anything after the first value. To
    # detect both, wrap the text in an array and append a checksum that the text cannot forge. The
    # checksum is the second element only if the text is exactly one JSON value.
    checksum = xxhash64("report_json")
    suffix = format_string(',{"_seal":%d}]}', checksum)
    envelope = concat(lit('{"items":['), "report_json", suffix)
    options = dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false")
    options["columnNameOfCorruptRecord"] = "fault"
    normalized_channels = ", ".join(
        f"coalesce(array_compact(r.{name}), array()) AS {name}"
        for name in CHANNEL_LISTS.values()
    )
    normalized_results = expr(
        "transform(array_compact(_json.items[0].results),"
        f" r -> struct(r.category, r.duration_seconds, {normalized_channels}))"
    )
    report = get("_json.items", 0)
    checksum_matches = get("_json.items", 1)["_seal"].eqNullSafe(checksum)
    is_readable = (
        checksum_matches & isnull("_json.fault") & report["results"].isNotNull()
    )
    return (
        reports_df.withColumn("_json", once(from_json(envelope, schema, options)))
        .withColumns(
            {
                "readable": is_readable,
                "metadata": report["metadata"],
                "results": when(is_readable, normalized_results),
            }
        )
        .drop("_json")
    )


def get_unreadable_reports(parsed_df: DataFrame) -> DataFrame:
    """Return the reports that failed to parse, with only their original columns."""
    return parsed_df.filter("NOT readable").drop("readable", "metadata", "results")


def explode_check_results(
    parsed_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per check result.

    The output has the passthrough columns, a 1-based result_no, check_name, errors, warnings and
    info.
    """
    return parsed_df.select(*passthrough_columns, posexplode("results")).selectExpr(
        *passthrough_columns,
        "pos + 1 AS result_no",
        "col.category AS check_name",
        *(f"col.{name}" for name in CHANNEL_LISTS.values()),
    )


def flatten_findings(
    parsed_df: DataFrame, passthrough_columns: Sequence[str], keep_clean: bool = False
) -> DataFrame:
    """Return one row per finding.

    The output has the passthrough columns, result_no, check_name, channel, finding_no and the
    finding's fields. With ``keep_clean``, a check without findings also gets one row, in which
    channel and all later columns are null.
    """
    indexed_findings = ", ".join(
        f"transform({name}, (f, i) -> struct('{channel}' AS channel, i + 1 AS finding_no, f))"
        for channel, name in CHANNEL_LISTS.items()
    )
    unnest = inline_outer if keep_clean else inline
    result_columns = [*passthrough_columns, "result_no", "check_name"]
    findings_df = explode_check_results(parsed_df, passthrough_columns).select(
        *result_columns, unnest(expr(f"concat({indexed_findings})"))
    )
    return findings_df.select(*result_columns, "channel", "finding_no", "f.*")


def concat_findings(result: Column) -> Column:
    """Concatenate a result's findings from all three channels into one array."""
    return concat(*(result[name] for name in CHANNEL_LISTS.values()))


def aggregate_check_outcomes(
    parsed_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return n_errors and n_warnings per report and named check, summed over its results."""
    check_results = F.filter(
        "results", lambda result: result["category"] == col("check_name")
    )
    check_names = array_distinct(array_compact("results.category"))
    return parsed_df.withColumn("check_name", explode(check_names)).select(
        *passthrough_columns,
        "check_name",
        *(
            size(flatten(check_results[name])).cast("bigint").alias(f"n_{name}")
            for name in ("errors", "warnings")
        ),
    )
