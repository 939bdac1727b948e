"""Read Excel workbooks (ECMA-376) into DataFrames.

A workbook is a zip archive of XML parts. Python only extracts the two required parts; rows, cells
and shared strings are parsed with Spark expressions. Zip archives are not splittable, so each
workbook is processed by a single task. A sheet has at most 2**20 rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    btrim,
    coalesce,
    concat_ws,
    decode,
    expr,
    from_xml,
    get,
    ifnull,
    inline_outer,
    isnotnull,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tablegate.functions.columns import once
from tablegate.kernels import xlsx
from tablegate.sources.workspace import stage

_MAX_ROWS, _MAX_COLUMNS = 2**20, 2**14
_RICH_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_ROW_SCHEMA = f"_r string, c array<struct<_r: string, _t: string, v: string, `is`: {_RICH_TEXT_SCHEMA}>>"
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}

# Matches a character escaped as one UTF-16 code unit or a surrogate pair, each unit as _xHHHH_.
_ESCAPE_PATTERN = (
    r"_x(?![Dd][89A-Fa-f])\p{XDigit}{4}_"
    r"|_x[Dd][89ABab]\p{XDigit}{2}__x[Dd][C-Fc-f]\p{XDigit}{2}_"
)

# Errors for sheets that are well-formed XML but cannot be read without losing data.
_DATA_LOSS_SQL = f"""CASE
    WHEN exists(rows, r -> r.no NOT BETWEEN 1 AND {_MAX_ROWS})
        OR exists(rows, r -> exists(r.item, c -> c.no NOT BETWEEN 1 AND {_MAX_COLUMNS}))
        THEN 'a value lies beyond the {_MAX_ROWS} rows and {_MAX_COLUMNS} columns of a sheet'
    WHEN exists(rows, r -> exists(r.item, c -> c.text IS NULL))
        THEN 'a cell refers to a shared string that does not exist'
END"""


def read_workbook_files(
    spark: SparkSession, path: str, sheet_name: str | None = None
) -> DataFrame:
    """Read files recursively as (file_id, file_name, sheet_name, content); IDs are path hashes."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        lit(sheet_name).cast("string").alias("sheet_name"),
        "content",
    )


def parse_sheet_records(
    workbooks_df: DataFrame,
    key: str,
    sheet: Column | int | str = 0,
    pick: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse one sheet of each workbook, given as ``key`` and binary ``content``, into records.

    The sheet is selected by zero-based index or by name; a null or empty name selects the first.
    Record 0 holds the ``header_fields`` from row 1, or the ``error`` if the workbook is unreadable.
    A field's type is float64 if its column contains no text, and object otherwise. Rows from 2 to
    the last non-empty row become records numbered from 1, with string ``values``: one per field,
    or one per zero-based column index that ``pick`` selects from the header names. Every record
    carries those indices in ``picked``.
    """
    extract_parts = arrow_udf(xlsx.sheet_parts, xlsx.PARTS_TYPE)
    parts_df = workbooks_df.select(
        key, once(extract_parts("content", lit(sheet))).alias("parts")
    )
    shared_strings = transform(
        _parse_xml_elements("parts.strings", "si", _RICH_TEXT_SCHEMA),
        _flatten_rich_text,
    )
    rows = _assign_positions(
        _parse_xml_elements("parts.sheet", "row", _ROW_SCHEMA), _parse_row_number
    )
    non_empty_rows = F.filter(
        transform(
            rows, lambda row: row.withField("item", _parse_cells(row["item"]["c"]))
        ),
        lambda row: size(row["item"]) > 0,
    )
    header_cells = expr("if(get(rows, 0).no = 1, rows[0].item, NULL)")
    text_column_numbers = expr(
        "filter(flatten(filter(rows, r -> r.no > 1).item), c -> c.is_text).no"
    )

    def build_field(name: Column, index: Column) -> Column:
        field_type = when(array_contains("with_text", index + 1), "object").otherwise(
            "float64"
        )
        return struct(name.alias("field_name"), field_type.alias("field_type"))

    # Each span covers a row and the empty rows before it, so the gaps can be filled in below.
    row_spans = expr(
        "transform(rows, (r, i) -> struct(ifnull(get(rows, i - 1).no, 0) AS after, r))"
    )
    return (
        parts_df.withColumn("strings", once(shared_strings))
        .select(key, "parts.error", once(non_empty_rows).alias("rows"))
        .withColumn("error", once(ifnull("error", expr(_DATA_LOSS_SQL))))
        .withColumn("rows", once(expr("nvl2(error, NULL, rows)")))
        .withColumn(
            "header",
            once(
                _get_cell_texts(
                    header_cells, _column_indices(array_max(header_cells["no"]))
                )
            ),
        )
        .withColumn(
            "picked",
            once(pick(F.col("header")) if pick else _column_indices(size("header"))),
        )
        .withColumn("with_text", once(array_distinct(text_column_numbers)))
        .select("*", inline_outer(when(isnotnull("header"), row_spans)))
        .drop("rows")
        .withColumn("no", expr("explode_outer(sequence(least(after + 1, r.no), r.no))"))
        .select(
            key,
            expr("ifnull(no - 1L, 0) AS record_no"),
            expr(
                "nvl2(header, NULL, ifnull(error, 'row 1 of the sheet is empty')) AS error"
            ),
            when(F.col("no") == 1, transform("header", build_field)).alias(
                "header_fields"
            ),
            "picked",
            when(expr("no = r.no"), _get_cell_texts("r.item", F.col("picked"))).alias(
                "values"
            ),
        )
    )


def read_sheet(
    spark: SparkSession, path: str, sheet: int | str, id_column: str
) -> DataFrame:
    """Read one workbook sheet as string columns, adding a zero-based ``id_column`` if missing."""
    workbook_df = spark.read.format("binaryFile").load(path)
    if len(workbook_df.inputFiles()) != 1:
        raise ValueError(f"{path} is not one workbook")
    records_df = stage(parse_sheet_records(workbook_df, "path", sheet))
    header = records_df.filter("record_no = 0").first()
    if header["error"]:
        raise ValueError(f"cannot read {path}: {header['error']}")

    names = [field["field_name"] for field in header["header_fields"]]
    columns = {name: get("values", names.index(name)) for name in names if name}
    columns.setdefault(id_column, F.col("record_no") - 1)
    return records_df.filter("record_no > 0").select(
        [col.alias(name) for name, col in columns.items()]
    )


def _parse_xml_elements(xml: str, tag: str, schema: str) -> Column:
    """Parse each ``tag`` element separately, as Spark's XML parser is slow to build long arrays."""
    tag_pattern = rf"(?:\w+:)?{tag}"
    elements = regexp_extract_all(
        xml, lit(rf"(?s)<{tag_pattern}\b[^>]*?(?:/>|>.*?</{tag_pattern}>)"), 0
    )
    return transform(elements, lambda element: from_xml(element, schema, _XML_OPTIONS))


def _given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), lambda x: func(x))[0]


def _assign_positions(
    items: Column, parse_reference: Callable[[Column], Column]
) -> Column:
    """Number rows or cells as (no, item). An item without a reference follows the previous one."""

    def with_offset(item: Column, index: Column) -> Column:
        offset = (parse_reference(item["_r"]) - index).alias("ahead")
        return struct(index.alias("place"), offset, item.alias("item"))

    def fill_positions(entries: Column, explicit_entries: Column) -> Column:
        def with_position(entry: Column) -> Column:
            preceding = F.filter(
                explicit_entries, lambda other: other["place"] < entry["place"]
            )
            offset = coalesce(entry["ahead"], array_max(preceding["ahead"]), lit(1))
            return struct(
                (entry["place"] + offset).alias("no"), entry["item"].alias("item")
            )

        return transform(entries, with_position)

    def resolve_positions(entries: Column) -> Column:
        explicit_entries = F.filter(entries, lambda entry: entry["ahead"].isNotNull())
        return _given(explicit_entries, lambda x: fill_positions(entries, x))

    return _given(transform(items, with_offset), resolve_positions)


def _parse_row_number(reference: Column) -> Column:
    return when(
        reference.isNotNull(), least(reference.try_cast("int"), lit(_MAX_ROWS + 1))
    )


def _parse_column_number(reference: Column) -> Column:
    letters = lpad(btrim(reference, lit("0123456789")), 4, "@")
    return sum((F.ascii(substring(letters, 4 - n, 1)) - 64) * 26**n for n in range(4))


def _parse_cells(cells: Column) -> Column:
    """Return (no, text, is_text) for each non-empty cell, treating error cells as empty.

    The text is null only if the cell references a missing shared string.
    """

    def parse_cell(entry: Column) -> Column:
        cell = entry["item"]
        cell_type = ifnull(entry["item"]["_t"], lit("n"))
        text = (
            when(cell_type == "inlineStr", _flatten_rich_text(cell["is"]))
            .when((cell_type == "e") | (ifnull(cell["v"], lit("")) == ""), "")
            .when(cell_type == "s", get("strings", cell["v"].try_cast("int")))
            .otherwise(_unescape_text(cell["v"]))
        )
        return struct(
            entry["no"].alias("no"),
            text.alias("text"),
            (cell_type != "n").alias("is_text"),
        )

    parsed_cells = transform(_assign_positions(cells, _parse_column_number), parse_cell)
    return F.filter(parsed_cells, lambda cell: ~cell["text"].eqNullSafe(""))


def _column_indices(width: Column) -> Column:
    return sequence(lit(0), width - 1)


def _get_cell_texts(cells: Column | str, indices: Column) -> Column:
    def get_text(index: Column) -> Column:
        return get(F.filter(cells, lambda cell: cell["no"] == index + 1), 0)["text"]

    return transform(indices, get_text)


def _flatten_rich_text(rich: Column) -> Column:
    return _unescape_text(concat_ws("", rich["t"], rich["r"]["t"]))


def _unescape_text(text: Column) -> Column:
    """Decode _xHHHH_ escapes, including escaped underscores in text that resembles an escape."""

    def decode_token(token: Column) -> Column:
        code_units = unhex(translate(token, "_x", ""))
        return when(token.startswith("_x"), decode(code_units, "UTF-16BE")).otherwise(
            token
        )

    tokens = regexp_extract_all(text, lit(f"{_ESCAPE_PATTERN}|_|[^_]++"), 0)
    unescaped = array_join(transform(tokens, decode_token), "")
    return when(text.contains("_x"), unescaped).otherwise(text)
