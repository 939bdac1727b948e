"""Parallel reader for CSV releases of any size, with support for multiline quoted fields.

Spark's reader assigns a multiline file to a single task, because a split cannot tell whether it
starts inside quotes. This reader uses two scans. The first produces one summary row per split,
covering both cases. The summaries determine each split's initial quote state and record offset, so
the second scan can parse, number and stage records within their partitions. Only the few records
that cross a split or batch boundary are shuffled for reassembly.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    decode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tablegate.kernels import csv_lines
from tablegate.session import get_core_count
from tablegate.sources import files
from tablegate.sources.workspace import stage

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def read_csv(
    spark: SparkSession, path: str, delimiter: str, encoding: str, id_column: str
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, as string columns.

    The parsed data is staged in the shared directory. Records end with LF or CRLF, and empty lines
    are skipped. A quote is special only at the start of a field and is literal elsewhere. If the
    header lacks ``id_column``, it is added as a 0-based record number. An unclosed quote or a
    record with more fields than the header raises ``ValueError``, since either would lose data.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    with _fixed_split_size(spark):
        lines_df = _lines(spark, path, encoding)
        summarize = partial(csv_lines.summaries, delimiter)
        # Safe to collect: one row per split is less than the driver already holds to plan the scan.
        summaries = lines_df.mapInArrow(summarize, csv_lines.SUMMARY_TYPE).collect()
        split_states = spark.sparkContext.broadcast(_entries(summaries))

        def build_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return csv_lines.pieces(delimiter, split_states.value, batches)

        header_text = _resolve_header(
            summaries,
            lines_df.mapInArrow(build_fragments, csv_lines.FRAGMENT_TYPE),
            path,
        )
        [header] = csv_lines.parse_fields(
            pa.array([header_text]), delimiter
        ).to_pylist()
        parse_and_stage = partial(_stage_records, path, delimiter, header)
        parsed_df, n_fragments = parse_and_stage(lines_df.drop("file"), build_fragments)

    if n_fragments:
        parsed_df = parsed_df.union(
            parse_and_stage(
                _merge_fragments(parsed_df.filter("place IS NOT NULL")), iter
            )[0]
        )
    columns = dict(
        zip(_deduplicate_column_names(header), map(col, _cell_column_names(header)))
    )
    columns.setdefault(id_column, col("ordinal") - col("file_no"))
    records_df = parsed_df.filter("place IS NULL AND NOT is_header")
    return records_df.select([column.alias(name) for name, column in columns.items()])


@contextmanager
def _fixed_split_size(spark: SparkSession) -> Iterator[None]:
    """Pin the split size, which depends on a core count that may change between scans."""
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_KEY, get_core_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_KEY)


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each line's ``text`` in order, with the ID, file and start offset of its ``split``."""
    raw_bytes = col("value").cast("binary")
    if encoding.upper() == "UTF-16":
        bom_rows = (
            spark.read.text(path).select(F.hex(substring(raw_bytes, 1, 2))).take(1)
        )
        encoding = "UTF-16LE" if bom_rows and bom_rows[0][0] == "FFFE" else "UTF-16BE"
    split_columns = [
        f"_metadata.file_{name}" for name in ("path", "block_start", "block_length")
    ]
    lines_df = spark.read.options(encoding=encoding, lineSep="\n").text(path)
    decoded_df = lines_df.select(
        xxhash64(*split_columns), *split_columns[:2], decode(raw_bytes, encoding)
    )
    return decoded_df.toDF("split", "file", "start", "text")


def _entries(summaries: Sequence[Row]) -> dict[int, csv_lines.SplitEntry]:
    """Compute each split's initial parser state by tracking the quote state through each file."""
    sorted_splits = sorted(
        summaries, key=lambda split: (files.uri_to_path(split.file), split.start)
    )
    split_states, record_offset, file_no = {}, 0, 1
    for file_uri, splits in groupby(sorted_splits, key=lambda split: split.file):
        in_quotes, header_ordinal = False, record_offset
        for split in splits:
            split_states[split["split"]] = (
                in_quotes,
                record_offset,
                file_no,
                header_ordinal,
            )
            record_offset += split.n_records[in_quotes]
            in_quotes = split.ends_open[in_quotes]
        if in_quotes:
            raise ValueError(f"cannot read {file_uri}: a quote is never closed")
        file_no += record_offset > header_ordinal
    return split_states


def _resolve_header(
    summaries: Sequence[Row], fragments_df: DataFrame, path: str
) -> str:
    """Return one file's header text, rescanning only if no file's first line is a full header."""
    if header_text := next((split.header for split in summaries if split.header), None):
        return header_text
    if header_row := _merge_fragments(fragments_df.filter("is_header")).first():
        return header_row["text"]
    raise ValueError(f"cannot read {path}: it has no header")


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct("place", "text")))
    text = array_join(sorted_fragments["text"], "\n").alias("text")
    return fragments_df.groupBy("ordinal", "file_no", "is_header").agg(
        expr("bigint(NULL) place"), text
    )


def _stage_records(
    path: str,
    delimiter: str,
    header: list[str | None],
    rows: DataFrame,
    as_pieces: Callable,
) -> tuple[DataFrame, int]:
    """Stage complete records as parsed cells and fragments as text, validating in the same pass.

    Return the staged DataFrame and the number of fragments.
    """
    cell_columns = _cell_column_names(header)
    observation = Observation()
    parse_batch = partial(csv_lines.with_cells, delimiter, cell_columns)
    schema = ", ".join(
        [
            csv_lines.FRAGMENT_TYPE,
            "width int",
            *(f"{name} string" for name in cell_columns),
        ]
    )
    cells_match = array(cell_columns) == lit(header).cast("array<string>")
    matches_header = (col("width") == len(header)) & cells_match
    parsed_df = rows.mapInArrow(
        lambda batches: map(parse_batch, as_pieces(batches)), schema
    ).observe(
        observation,
        count("place").alias("n_cut"),
        bool_or(col("is_header") & isnull("place") & ~matches_header).alias(
            "headers_differ"
        ),
        expr(f"count_if(width > {len(header)}) AS n_overlong"),
        expr(
            f"min(if(width > {len(header)}, ordinal - file_no, NULL)) AS first_overlong"
        ),
    )
    staged_df = stage(parsed_df)
    metrics = observation.get
    if metrics["headers_differ"]:
        raise ValueError(f"cannot read {path}: it has differing headers")
    if metrics["n_overlong"]:
        raise ValueError(
            f"cannot read {path}: {metrics['n_overlong']} records have more fields than the header,"
            f" first record {metrics['first_overlong']}"
        )
    return staged_df, metrics["n_cut"]


def _cell_column_names(header: Sequence[str | None]) -> list[str]:
    return [f"cell_{index}" for index in range(len(header))]


def _deduplicate_column_names(header: list[str | None]) -> list[str]:
    """Append the column index to duplicate names (ignoring case); name blanks ``_c<index>``."""
    names = []
    for index, name in enumerate(header):
        is_new = name and name.lower() not in map(str.lower, names)
        names.append(name if is_new else f"{name or '_c'}{index}")
    return names
