"""Tests for the evidence in written reports, using synthetic rows and hand-computed results."""

import math

from tablegate import Dataset, Rulebook, Suite
from tablegate.plans import release
from tablegate.reports.evidence import extract_coordinate_evidence, extract_evidence
from tablegate.reports.stored import read_report_files
from tests.support import assert_same_rows, create_df


def test_duplicate_points_are_reported_in_coordinate_order(spark, tmp_path):
    points = [(-math.inf, 1.5), (-20.5, 9.5), (-3.5, -40.5), (-3.5, -4.5), (0.0, 1e-9)]
    points += [(lat + 0.5, 7.5) for lat in range(8, 15)]
    all_points = [point for count, point in enumerate(points, 2) for _ in range(count)]
    all_points += [
        (-0.0, 1e-9),
        (-30.5, 1.5),
        (None, 1.5),
        (None, 1.5),
        (math.nan, None),
    ]
    input_rows = [(row_id, *point) for row_id, point in enumerate(reversed(all_points))]
    dataset = Dataset(
        create_df(spark, input_rows, "row_id long, lat double, lon double")
    )
    report = release.validate(
        dataset, Suite(Rulebook.of()).only("geospatial"), "points"
    )
    report_dir = release.write_reports(spark, report, str(tmp_path))

    evidence_rows = extract_coordinate_evidence(
        read_report_files(spark, report_dir)
    ).collect()
    evidence_by_rule = {row.rule_name: row for row in evidence_rows}
    duplicates = evidence_by_rule["repeated_points"]
    missing = evidence_by_rule["missing_coordinates"]
    assert repr(list(zip(duplicates.point_lats, duplicates.point_lons))) == repr(
        points[:10]
    )
    assert (duplicates.n_locations, duplicates.point_counts) == (
        12,
        [2, 3, 4, 5, 7, 7, 8, 9, 10, 11],
    )
    assert missing[1:6] == (3, [0, 1, 2], 3, 1, 100 * 4 / (2 * len(all_points)))
    [markdown] = (path.read_text() for path in tmp_path.rglob("check_1_geospatial.md"))
    keys_section = markdown[markdown.index("first_keys") :]
    offsets = [
        keys_section.index(number) for number in ("-20.5", "-40.5", "-4.5", "10.5")
    ]
    assert offsets == sorted(offsets)


def test_findings_include_expected_and_actual_values(spark, tmp_path):
    rows = [
        (1, "1234567", "Hill", -10.5, -50.5),
        (2, " 12", "Shore", 80.5, -50.5),
        (3, "1234 567", " Moor", -11.5, -50.5),
        (4, "x", "Moor", 70.5, 10.5),
    ]
    schema = "row_id int, unit_code string, area string, lat double, lon double"
    dataset = Dataset(create_df(spark, rows, schema))
    suite = Suite(
        Rulebook.of(vocabularies=[{"column_name": "area", "allowed": ["Hill"]}])
    )
    report = release.validate(
        dataset, suite.without("schema", "reproducibility", "perf"), "rows"
    )
    report_dir = release.write_reports(spark, report, str(tmp_path), ["json"])
    expected = [
        ("code_format", "unit_code", 2, [r"^\d{7}$"], [" 12", "x"], [], []),
        ("vocab_area", "area", 3, ["Hill"], ["Moor", "Shore"], [2, 1], []),
        ("key_repeated", "unit_code", 2, [], ["1234567"], [2], []),
        ("out_of_bounds", "lat", 2, ["-33.75", "5.27"], [], [], [80.5, 70.5]),
        ("out_of_bounds", "lon", 1, ["-73.99", "-32.39"], [], [], [10.5]),
    ]
    assert_same_rows(extract_evidence(read_report_files(spark, report_dir)), expected)
