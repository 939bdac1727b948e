"""JVM-side parsing of CSV deliveries stored as text, with per-file headers and separators.

Spark's CSV reader applies one header and one separator to all files. Here each file is a row of
(file_id, file_name, field_sep, csv_text), and quoting follows RFC 4180.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from tablegate.functions.columns import once, quoted
from tablegate.functions.headers import field_indexes
from tablegate.rulebook import ColumnSpec
from tablegate.sources.splits import repartition_if_needed

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers let fields of any length match without recursion in the regex engine.
_RECORD_PATTERN = rf'(?!\A{BYTE_ORDER_MARK})(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^\Q%1$s\E]*+)\Q%1$s\E'


def read_csv_files(spark: SparkSession, path: str, field_sep: str = ",") -> DataFrame:
    """Recursively read UTF-8 files into one row each, with a hash of the path as ``file_id``."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        lit(field_sep).alias("field_sep"),
        col("value").alias("csv_text"),
    )


def has_csv_suffix() -> Column:
    return col("file_name").rlike(r"(?i)\.csv\z")


def parse_csv_records(
    files_df: DataFrame, columns: Sequence[str], specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Return one row per record: file_id, record_no, header, ``columns`` and overlong_record.

    Every file has a record 0 with its column names in ``header``, which is null if the file is
    empty or lacks a .csv extension. Data records start at 1 and hold the requested columns, matched
    by name or else by an alias in ``specs``. Values remain strings; empty and missing fields are
    null. A record with more fields than its header cannot be aligned, so its raw text is returned
    in ``overlong_record``.
    """
    records = when(
        has_csv_suffix(), regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0)
    )
    separator = when(length("field_sep") == 1, col("field_sep")).otherwise(",")
    header = transform(split_fields(get("records", 0), separator), unquoted)
    layout_columns = {
        "indexes": field_indexes(col("header"), columns, specs),
        "width": size("header"),
    }
    records_df = (
        files_df.withColumn("records", once(records))
        .withColumn("header", once(header))
        .withColumns(layout_columns)
        .selectExpr(
            "file_id",
            "field_sep",
            *layout_columns,
            "posexplode_outer(records) AS (pos, record)",
        )
    )
    values = transform("indexes", lambda index: unquoted(get("fields", index)))
    return (
        repartition_if_needed(records_df, "file_id", "pos")
        .withColumn("fields", once(split_fields(col("record"), separator)))
        .withColumn("values", once(values))
        .withColumn("header", when(col("pos") == 0, transform("fields", unquoted)))
        .selectExpr(
            "file_id",
            "coalesce(pos, 0L) AS record_no",
            "header",
            *(f"values[{i}] AS {quoted(name)}" for i, name in enumerate(columns)),
            "if(size(fields) > width, record, NULL) AS overlong_record",
        )
    )


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    return regexp_extract_all(
        concat(record, separator), format_string(_FIELD_PATTERN, separator), 1
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes.

    Empty fields become null. A field with text after its closing quote is left unchanged.
    """
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
