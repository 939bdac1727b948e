"""Query tests on small synthetic inputs with hand-computed expected results."""

import json
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablegate.queries import deliveries, profiles, reports, validation, values
from tablegate.register import COLUMNS
from tests.support import assert_same_rows


@pytest.fixture
def folder_with(empty_dir, tmp_path):
    """Return a factory for a data directory with the edge-case rule tables and the given rows.

    All other tables are empty.
    """

    def write_tables(**tables: list[dict]) -> str:
        shutil.copytree(empty_dir, tmp_path, dirs_exist_ok=True)
        for name, rows in tables.items():
            path = tmp_path / f"{name}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
        return str(tmp_path)

    return write_tables


def day(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month)


def test_local_phone_numbers_inherit_preceding_area_code(spark, folder_with):
    phones = ["3456-7890 / (10) 2345-6789 e 92345 6789/ramal/0800 123 4567", None]
    data_dir = folder_with(
        facilities=[{"row_id": n, "phone": phone} for n, phone in enumerate(phones)]
    )
    expected = [
        (0, 1, "34567890", None),
        (0, 2, "1023456789", "(10) 2345-6789"),
        (0, 3, "923456789", "(10) 92345-6789"),
        (0, 4, "08001234567", None),
    ]
    assert_same_rows(values.standardize_phones(spark, data_dir), expected)


def test_header_drift_compares_with_previous_header_from_same_sender(
    spark, folder_with
):
    def make_upload(upload_id: int, sender: str, **field_types: str) -> dict:
        fields = [
            {"field_name": name, "field_type": dtype}
            for name, dtype in field_types.items()
        ]
        return {
            "upload_id": upload_id,
            "sender": sender,
            "received_at": day(upload_id),
            "header_fields": fields or None,
        }

    uploads = [
        make_upload(1, "north", a="object", b="int64"),
        make_upload(2, "south", z="object"),
        make_upload(3, "north", a="object", b="int64"),
        make_upload(4, "north"),
        make_upload(5, "north", a="object", b="float64"),
        make_upload(6, "north", b="float64", c="object"),
    ]
    expected = [(5, 3, True, [], [], ["b"]), (6, 5, False, ["c"], ["a"], [])]
    assert_same_rows(
        deliveries.header_drift(spark, folder_with(uploads=uploads)), expected
    )


def test_skipped_check_or_invalid_report_does_not_end_failure_streak(
    spark, folder_with
):
    failed, passed = (
        json.dumps({"results": [{"category": "vocab", "errors": errors}]})
        for errors in ([{}], [])
    )
    payloads = [failed, '{"results": []}', passed + ',"x":{}', failed, passed, failed]
    report_rows = [
        {"report_id": n, "dataset": "a", "run_at": day(n), "report_json": payload}
        for n, payload in enumerate(payloads, 1)
    ]
    expected = [
        ("a", "vocab", 1, day(1), 2, day(5)),
        ("a", "vocab", 6, day(6), 1, None),
    ]
    streaks_df = reports.failing_check_streaks(
        spark, folder_with(run_reports=report_rows)
    )
    assert_same_rows(streaks_df, expected)


def test_state_lookup_uses_code_then_falls_back_to_unambiguous_name(spark, folder_with):
    inputs = [
        (1, " na", "Alvã", "Hill"),
        (2, "??", "ALVA", None),
        (3, None, "twin", "Hill"),
    ]
    inputs += [(4, "CC", "Own", "Own")]
    rows = [
        dict(zip(("row_id", "state_code", "state_name", "region_name"), row))
        for row in inputs
    ]
    expected = [
        (1, "code", "NA", "Béu", "Shore", True),
        (2, "name", "AA", "Alvã", "Hill", True),
        (3, "none", None, "twin", "Hill", False),
        (4, "code", "CC", "Own", "Own", False),
    ]
    assert_same_rows(
        values.repair_state_fields(spark, folder_with(facilities=rows)), expected
    )


def test_draft_manifest_is_evaluated_against_next_release(spark, folder_with):
    layers = ["b "] * 10 + ["a"] * 9 + ["once", None]
    prior = [
        {"row_id": n, "layer": layer, "lat": float(n)} for n, layer in enumerate(layers)
    ]
    current = [
        {"row_id": 1, "layer": " a", "lat": 45.0},
        {"row_id": 2, "layer": "A", "lat": 45.5},
    ]
    data_dir = folder_with(
        facilities_prior=prior, facilities=[*current, {"row_id": 3, "lat": 0.0}]
    )
    manifest_df = validation.draft_manifest(spark, data_dir).filter(
        "column_name LIKE 'l%'"
    )
    expected = [
        ("layer", "string", 5, ["a", "b"], None, None, 1, True),
        ("lat", "float", 0, None, -25.0, 45.0, 1, False),
        ("lon", "float", 100, None, None, None, 0, False),
    ]
    assert_same_rows(manifest_df, expected)


def test_empty_table_has_zero_cardinality(spark, empty_dir):
    expected = [(name, "all", 0) for name in COLUMNS]
    assert_same_rows(profiles.approx_column_cardinality(spark, empty_dir), expected)


def test_serum_type_matches_at_any_position_in_large_vocabulary(spark, folder_with):
    allowed = [*(f"type {n}" for n in range(1_500)), "SAB"]
    raw_values = ["type 0", "type 1499", "SAB", "Long Name", "TYPE 1499", "SAC", None]
    data_dir = folder_with(
        vocabularies=[
            {"column_name": "serum_type", "allowed": allowed, "case_sensitive": False}
        ],
        serum_aliases=[{"long_name": "long name", "serum_type": "SAB"}],
        facilities=[
            {"row_id": n, "serum_type": value} for n, value in enumerate(raw_values)
        ],
    )
    expected = [
        (0, "type 0", False, "listed"),
        (1, "type 1499", False, "listed"),
        (2, "SAB", False, "listed"),
        (3, "SAB", True, "listed"),
        (4, "TYPE 1499", False, "invalid"),
        (5, "SAC", False, "pattern"),
        (6, None, False, "missing"),
    ]
    assert_same_rows(values.canonical_serum_types(spark, data_dir), expected)
