"""Test that each workbook is validated as a separate table, using only the columns it contains."""

import json
from pathlib import Path

import pyarrow as pa

from tablegate import register
from tablegate.checks import STANDARD_CHECKS
from tablegate.queries import deliveries, sql
from tablegate.sources.workspace import OUTPUT_DIR_KEY
from tests import plain
from tests.support import assert_same_rows, connect_duckdb, records
from tests.workbooks import read_cells

# Rules that an all-null column would violate, in addition to those named after their column.
REQUIRED_COLUMN_BY_RULE = {"phone_empty": "phone", "key_empty": "unit_code"}


def reference_read_sheet(
    workbook: dict, specs: list[dict]
) -> tuple[dict, set, list[dict]] | None:
    """Return the types by header name, register columns present and records; None if unreadable."""
    cells, string_cells = (
        read_cells(workbook["content"], workbook["sheet_name"], include_numbers)
        for include_numbers in (True, False)
    )
    col_by_header = {
        text: col
        for (row, col), text in sorted(cells.items(), reverse=True)
        if row == 1
    }
    if not col_by_header or not workbook["file_name"].lower().endswith(".xlsx"):
        return None
    string_cols = {col for row, col in string_cells if row > 1}
    dtypes = {
        name: "object" if col in string_cols else "float64"
        for name, col in col_by_header.items()
    }
    aliases = {spec["column_name"]: spec["aliases"] or [] for spec in specs}
    resolved_cols = {
        name: next(
            (
                col_by_header[alias]
                for alias in [name, *aliases.get(name, [])]
                if alias in col_by_header
            ),
            None,
        )
        for name in register.COLUMNS
    }
    row_numbers = range(2, max(cells)[0] + 1)
    rows = [
        {name: cells.get((row, col)) for name, col in resolved_cols.items()}
        for row in row_numbers
    ]
    return dtypes, {name for name, col in resolved_cols.items() if col}, rows


def compute_sql_findings(data_dir: str, sheets: dict) -> list[tuple]:
    """Run the schema and content checks in DuckDB, as if every sheet had all columns."""
    upload_rows = [
        {"upload_id": file_id, "line_no": line_no} | record
        for file_id, (_, _, sheet_rows) in sheets.items()
        for line_no, record in enumerate(sheet_rows)
    ]
    headers = [
        {
            "upload_id": key,
            "header_fields": [dict(field_name=n, field_type=t) for n, t in dtypes],
        }
        for key, dtypes in ((key, sheet[0].items()) for key, sheet in sheets.items())
    ]
    connection = connect_duckdb(data_dir)
    for table_name, rows in (("upload_rows", upload_rows), ("uploads", headers)):
        connection.register("sheets", pa.Table.from_pylist(rows))
        connection.execute(
            f"TRUNCATE {table_name}; INSERT INTO {table_name} BY NAME FROM sheets"
        )
    schema_results = connection.sql(sql.build_statement("check_schema")).fetchall()
    schema_findings = [
        (r[0], "schema", f"{r[1]}:{r[2]}", r[3], r[4], 1) for r in schema_results
    ]
    content_results = connection.sql(sql.build_statement("validate_uploads")).fetchall()
    return schema_findings + [row[:-1] for row in content_results]


def measures(
    dtypes: dict, present_cols: set, rows: list[dict], pinned: set
) -> list[tuple]:
    def is_missing(name: str, text: str | None) -> bool:
        return text is None or (
            name in register.COORDINATES and str(plain.number(text)) == "nan"
        )

    column_bytes = [
        sum(len((row[name] or "").encode()) for row in rows) for name in present_cols
    ]
    metrics = [
        ("reproducibility", "fingerprint", len(rows)),
        (
            "reproducibility",
            "profile",
            sum(is_missing(n, r[n]) for r in rows for n in present_cols),
        ),
        ("perf", "total_bytes", sum(column_bytes)),
        ("perf", "column_bytes", max(column_bytes, default=0)),
        ("perf", "shape", len(rows) * len(present_cols)),
    ]
    metrics += [("uniqueness", "key_empty", 0)] * (
        "unit_code" in present_cols and not rows
    )
    violations = [
        (
            "reproducibility",
            "columns_missing",
            "error",
            "MAJOR",
            len(pinned - dtypes.keys()),
        ),
        (
            "reproducibility",
            "columns_extra",
            "warning",
            "MINOR",
            len(dtypes.keys() - pinned),
        ),
        (
            "geospatial",
            "no_coordinates",
            "info",
            "INFO",
            int(not {"lat", "lon"} <= present_cols),
        ),
    ]
    return [(*names, "info", "INFO", n) for *names, n in metrics] + [
        v for v in violations if v[-1]
    ]


def applies(check: str, rule: str, present_cols: set) -> bool:
    if check == "geospatial":
        return {"lat", "lon"} <= present_cols
    column = (
        rule.partition("_")[2]
        if rule.startswith(("missing_", "vocab_"))
        else REQUIRED_COLUMN_BY_RULE.get(rule)
    )
    return column is None or column in present_cols


def test_findings_and_stored_verdicts_match_reference_implementation(
    spark, data_dir, tmp_path
):
    specs = records(data_dir, "column_specs")
    workbooks = records(data_dir, "workbooks")
    sheets = {
        workbook["file_id"]: reference_read_sheet(workbook, specs)
        for workbook in workbooks
    }
    readable = {file_id: sheet for file_id, sheet in sheets.items() if sheet}
    findings_by_file = plain.group_by(
        compute_sql_findings(data_dir, readable), lambda row: row[0]
    )
    expected = [
        (key, "load", "unreadable", None, None, 0, 1)
        for key in sheets - readable.keys()
    ]
    for file_id, sheet in readable.items():
        findings = [
            row[1:] for row in findings_by_file[file_id] if applies(*row[1:3], sheet[1])
        ]
        findings += measures(*sheet, pinned={spec["column_name"] for spec in specs})
        checks_without_findings = STANDARD_CHECKS.keys() - {row[0] for row in findings}
        findings += [
            (check, "none", None, None, 0) for check in checks_without_findings
        ]
        exit_code = 2 * any(row[2] == "error" for row in findings)
        expected += [(file_id, *row, exit_code) for row in findings]

    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path))
    try:
        assert_same_rows(deliveries.validate_workbooks(spark, data_dir), expected)
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
    parts = map(Path.read_bytes, tmp_path.rglob("part-*.json"))
    stored_verdicts = [json.loads(line) for part in parts for line in part.splitlines()]
    assert sorted(row["file_id"] for row in stored_verdicts) == sorted(sheets)
    for row in stored_verdicts:
        readable_flags = (
            bool(row["fingerprint"]),
            not row["reason"],
            row["verdict"] != "unreadable",
        )
        assert set(readable_flags) == {row["file_id"] in readable}
