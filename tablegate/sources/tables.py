"""Read a release from a Parquet, CSV or Excel file."""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tablegate.functions.columns import as_column, typed_literal
from tablegate.functions.headers import resolved_names
from tablegate.functions.numbers import is_number_text, parse_number
from tablegate.operators.skew import adaptive_join
from tablegate.rulebook import ColumnSpec
from tablegate.session import single_row_df
from tablegate.sources import files
from tablegate.sources.csv_file import read_csv
from tablegate.sources.workbooks import read_sheet


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a release."""

    id_column: str = "row_id"
    delimiter: str = ","
    encoding: str = "UTF-8"
    sheet: int | str = 0


def read_table(
    spark: SparkSession,
    path: str,
    options: ReadOptions = ReadOptions(),
    numeric_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a file or a directory of files, inferring the format from the extension.

    CSV and workbook cells are read as strings to preserve leading zeros in codes. A column in
    ``numeric_columns`` is cast to double only if all its values are numeric. If the ID column is
    missing, it is added as a zero-based row index that runs across the files in path order.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no such file: {path}")
    match PurePosixPath(path).suffix.lower():
        case ".parquet":
            df = spark.read.parquet(path)
            ensure_id = (
                _cast_id_column if options.id_column in df.columns else _with_row_index
            )
            return ensure_id(df, options.id_column)
        case ".csv":
            df = read_csv(
                spark, path, options.delimiter, options.encoding, options.id_column
            )
            return _cast_numeric_columns(
                _cast_id_column(df, options.id_column), numeric_columns
            )
        case ".xlsx":
            sheet_df = read_sheet(spark, path, options.sheet, options.id_column)
            return _cast_numeric_columns(
                _cast_id_column(sheet_df, options.id_column), numeric_columns
            )
        case suffix:
            raise ValueError(
                f"cannot read {path}: {suffix!r} is not .parquet, .csv or .xlsx"
            )


def resolve_column_aliases(rows: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Rename columns that are present only under an alias to their canonical names."""
    if not any(alias in rows.columns for spec in specs for alias in spec.aliases):
        return rows
    resolved = resolved_names(typed_literal(rows.columns, "array<string>"), specs)
    return rows.toDF(*single_row_df(rows.sparkSession).select(resolved).first()[0])


def _cast_id_column(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(name, as_column(name).cast("bigint"))


def _with_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a global row index to a Parquet scan: the file's offset plus the index within the file.

    Counting rows per file reads no data columns, and the IDs do not depend on how files are split.
    """
    metadata = rows.metadataColumn("_metadata")
    indexed_df = rows.withColumns(
        {"_file": metadata["file_path"], name: metadata["row_index"]}
    )
    path_window = Window.orderBy(expr("url_decode(replace(_file, '+', '%2B'))"))
    counts_df = indexed_df.groupBy("_file").agg(count("*").alias("_n"))
    offsets_df = counts_df.withColumn(
        "_start", F.sum("_n").over(path_window) - col("_n")
    )
    joined_df = adaptive_join(
        indexed_df, offsets_df, ["_file"], "_n", keep_unmatched=True
    )
    return joined_df.withColumn(name, col("_start") + as_column(name)).drop(
        "_file", "_n", "_start"
    )


def _cast_numeric_columns(rows: DataFrame, candidates: Sequence[str]) -> DataFrame:
    names = [name for name in rows.columns if name in candidates]
    if not names:
        return rows
    non_numeric_flags = (
        ~is_number_text(name) | as_column(name).contains(",") for name in names
    )
    counts = rows.agg(*map(count_if, non_numeric_flags)).first()
    return rows.withColumns(
        {name: parse_number(name) for name, n in zip(names, counts) if not n}
    )
