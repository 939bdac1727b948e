"""Test jobs that have no reference SQL against pure-Python implementations or error bounds."""

import csv
import io
import math
import re
import shutil
from collections import Counter

import numpy as np
import pytest

from tablegate.queries import (
    changes,
    deliveries,
    locations,
    profiles,
    validation,
    values,
)
from tablegate.register import COLUMNS, STABLE_COLUMNS, TEXT_COLUMNS
from tablegate.rulebook import RULE_TABLES, ColumnSpec
from tablegate.sources.tables import resolve_column_aliases
from tests import plain, workbooks
from tests.support import assert_same_rows, load_distinct_lines, create_df, records


def entries(items) -> list:
    return [item for item in items or () if item is not None]


def load_sorted_facilities(data_dir) -> list[dict]:
    return sorted(records(data_dir, "facilities"), key=lambda row: row["row_id"])


def assert_digests_match_content(digests_and_contents, length=64):
    pairs = set(digests_and_contents)
    assert all(re.fullmatch(f"[0-9a-f]{{{length}}}", digest) for digest, _ in pairs)
    assert (
        len(pairs) == len({digest for digest, _ in pairs}) == len({c for _, c in pairs})
    )


def to_multiset(rows, columns) -> frozenset:
    return frozenset(
        Counter(tuple(plain.given(row[c]) for c in columns) for row in rows).items()
    )


class TestDeclaredFormats:
    @staticmethod
    def reason(rule, raw):
        if raw is None:
            return None if rule["allow_empty"] else "missing"
        value = raw.strip(rule["strip_chars"] or "")
        if {raw, value} & set(entries(rule["special_values"])):
            return None
        if rule["min_length"] is not None and len(value) < rule["min_length"]:
            return "too_short"
        if rule["max_length"] is not None and len(value) > rule["max_length"]:
            return "too_long"
        return None if re.match(rule["regex"] or "", value) else "pattern"

    def outcomes(self, data_dir):
        rows = load_sorted_facilities(data_dir)
        for rule in records(data_dir, "field_rules"):
            name = rule["column_name"]
            if name not in TEXT_COLUMNS:
                yield rule, "skipped", []
                continue
            try:
                re.compile(rule["regex"] or "")
            except re.error:
                yield rule, "broken", []
                continue
            cells = [
                (r["row_id"], name, self.reason(rule, r[name]), r[name]) for r in rows
            ]
            violations = [(*cell, rule["severity"]) for cell in cells if cell[2]]
            yield rule, "fired" if violations else "clean", violations

    def test_field_rule_violations(self, spark, data_dir):
        expected = [cell for _, _, cells in self.outcomes(data_dir) for cell in cells]
        assert_same_rows(validation.field_rule_violations(spark, data_dir), expected)

    def test_field_rule_results(self, spark, data_dir):
        channels = {
            "BLOCKER": "error",
            "MAJOR": "error",
            "MINOR": "warning",
            "INFO": "info",
        }
        expected = []
        for rule, status, cells in self.outcomes(data_dir):
            severity = {"broken": "BLOCKER", "fired": rule["severity"]}.get(status)
            verdict = (rule["column_name"], status, channels.get(severity), severity)
            expected.append((*verdict, len(cells), [cell[0] for cell in cells[:50]]))
        assert_same_rows(validation.field_rule_results(spark, data_dir), expected)


class TestCsvFiles:
    @staticmethod
    def parsed(data_dir):
        """Yield each file's ID, header, schema-aligned records by number, and overlong count."""
        aliases = {
            s["column_name"]: entries(s["aliases"])
            for s in records(data_dir, "column_specs")
        }
        for file in records(data_dir, "csv_files"):
            text = (file["csv_text"] or "").removeprefix("\ufeff")
            # Mask bare carriage returns, which the csv module would treat as record terminators.
            stream = io.StringIO(re.sub("\r(?!\n)", "\x01", text), newline="")
            rows = [
                [field.replace("\x01", "\r") for field in row]
                for row in csv.reader(stream, delimiter=file["field_sep"] or ",")
                if row
            ]
            if not rows or not file["file_name"].lower().endswith(".csv"):
                yield file["file_id"], None, {}, None
                continue
            header, aligned = rows[0], {}
            for record_no, row in enumerate(rows[1:], 1):
                if len(row) <= len(header):
                    cells = dict(reversed(list(zip(header, row + [""] * len(header)))))
                    header_matches = {
                        c: [n for n in (c, *aliases.get(c, ())) if n in cells]
                        for c in COLUMNS
                    }
                    aligned[record_no] = {
                        c: cells[n[0]] or None if n else None
                        for c, n in header_matches.items()
                    }
            yield file["file_id"], header, aligned, len(rows) - 1 - len(aligned)

    def test_ingest_csv_files(self, spark, data_dir):
        expected = [
            (file_id, record_no, *row.values())
            for file_id, _, aligned, _ in self.parsed(data_dir)
            for record_no, row in aligned.items()
        ]
        assert_same_rows(deliveries.ingest_csv_files(spark, data_dir), expected)

    def test_validate_csv_files(self, spark, data_dir):
        specs = [
            spec for spec in records(data_dir, "column_specs") if spec["is_required"]
        ]
        expected = []
        for file_id, header, aligned, n_overlong in self.parsed(data_dir):
            if header is None:
                expected.append(
                    (file_id, "unreadable", 1, None, None, None, None, None)
                )
                continue
            rows = aligned.values()
            code_counts = Counter(
                entries(plain.squeeze(row["unit_code"]) for row in rows)
            )
            error_counts = (
                n_overlong,
                sum(
                    not {s["column_name"], *entries(s["aliases"])} & set(header)
                    for s in specs
                ),
                sum(
                    None in map(plain.number, entries([row["lat"], row["lon"]]))
                    for row in rows
                ),
                sum(n for n in code_counts.values() if n > 1),
            )
            verdict = ("failed", 2) if any(error_counts) else ("passed", 0)
            expected.append((file_id, *verdict, len(rows), *error_counts))
        assert_same_rows(deliveries.validate_csv_files(spark, data_dir), expected)


def test_resolve_header_aliases(spark, data_dir):
    specs = sorted(
        records(data_dir, "column_specs"), key=lambda spec: spec["column_name"]
    )
    expected = []
    for upload in records(data_dir, "uploads"):
        names = list(
            dict.fromkeys(
                entries(f["field_name"] for f in entries(upload["header_fields"]))
            )
        )
        resolved = list(names)
        for spec in specs:
            present_aliases = [
                alias for alias in entries(spec["aliases"]) if alias in resolved
            ]
            if present_aliases and spec["column_name"] not in resolved:
                resolved[resolved.index(present_aliases[0])] = spec["column_name"]
        coordinate_cols = [
            next((name for name in candidates.split() if name in names), None)
            for candidates in (
                "Lat lat latitude Latitude",
                "Lon lon longitude Longitude Lng lng",
            )
        ]
        n_renamed = sum(old != new for old, new in zip(names, resolved))
        expected.append((upload["upload_id"], resolved, n_renamed, *coordinate_cols))
    assert_same_rows(deliveries.resolve_header_aliases(spark, data_dir), expected)


def test_column_aliases_are_resolved_sequentially(spark):
    specs = [ColumnSpec("b", aliases=["x", "y"]), ColumnSpec("a", aliases=["b", "x"])]
    assert resolve_column_aliases(
        create_df(spark, [], "y int, b int"), specs
    ).columns == ["b", "a"]
    assert resolve_column_aliases(
        create_df(spark, [], "y int, x int"), specs
    ).columns == ["b", "a"]


class TestSimilarText:
    def test_vocabulary_suggestions(self, spark, data_dir):
        rows = records(data_dir, "facilities")
        expected = []
        for vocabulary in records(data_dir, "vocabularies"):
            name, allowed = vocabulary["column_name"], entries(vocabulary["allowed"])
            normalize_case = str if vocabulary["case_sensitive"] else str.lower
            observed = {
                plain.trim(row[name]) for row in rows if name in TEXT_COLUMNS
            } - {None}
            for value in (
                v
                for v in observed
                if normalize_case(v) not in map(normalize_case, allowed)
            ):
                scores = [
                    (e, plain.sequence_ratio(plain.fold(value), plain.fold(e)))
                    for e in allowed
                ]
                matches = [pair for pair in scores if pair[1] >= 0.8]
                expected.append(
                    (
                        name,
                        value,
                        *max(matches, key=lambda p: p[1], default=(None, None)),
                    )
                )
        assert_same_rows(values.vocabulary_suggestions(spark, data_dir), expected)


def test_nearest_facility(spark, data_dir):
    rows = [
        row
        for row in records(data_dir, "facilities")
        if plain.has_valid_coordinates(row)
    ]
    points = {row["row_id"]: (row["lat"], row["lon"]) for row in rows}
    ids, (lat, lon) = list(points), np.radians(list(points.values())).T
    unit_vectors = np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    ).T

    actual = locations.nearest_facility(spark, data_dir).collect()
    assert sorted(row.row_id for row in actual) == sorted(ids)
    for row_id, nearest_id, distance in actual:
        index = ids.index(row_id)
        squared_distances = ((unit_vectors - unit_vectors[index]) ** 2).sum(axis=1)
        squared_distances[index] = np.inf
        assert nearest_id != row_id
        for other_id in (nearest_id, ids[squared_distances.argmin()]):
            assert distance == pytest.approx(
                plain.km(points[row_id], points[other_id]), abs=1e-9
            )


class TestFingerprints:
    def test_upload_fingerprints(self, spark, data_dir):
        files = plain.group_by(
            load_distinct_lines(data_dir), lambda line: line["upload_id"]
        )
        contents = {
            upload_id: to_multiset(lines, COLUMNS) for upload_id, lines in files.items()
        }
        ids_by_content = plain.group_by(contents, contents.get)
        actual = changes.upload_fingerprints(spark, data_dir).collect()
        expected = [
            (i, len(files[i]), min(ids_by_content[content]))
            for i, content in contents.items()
        ]
        assert_same_rows([row[:3] for row in actual], expected)
        assert_digests_match_content(
            (row.digest, contents[row.upload_id]) for row in actual
        )

    def test_stable_field_fingerprints_by_state(self, spark, data_dir):
        prior, current = (
            plain.group_by(records(data_dir, table), lambda row: row["state_code"])
            for table in ("facilities_prior", "facilities")
        )
        actual = changes.stable_field_fingerprints(spark, data_dir).collect()
        assert Counter(row.state_code for row in actual) == Counter({*prior, *current})
        digests_and_contents = []
        for state, n_prior, n_current, unchanged, *digests in actual:
            contents = [
                to_multiset(release[state], STABLE_COLUMNS)
                for release in (prior, current)
            ]
            assert (n_prior, n_current) == (len(prior[state]), len(current[state]))
            assert unchanged == (contents[0] == contents[1])
            assert [digest is None for digest in digests] == [
                not content for content in contents
            ]
            digests_and_contents += [pair for pair in zip(digests, contents) if pair[0]]
        assert_digests_match_content(digests_and_contents)

    def test_column_fingerprints(self, spark, data_dir):
        files = plain.group_by(
            load_distinct_lines(data_dir), lambda line: line["upload_id"]
        )
        contents = {
            (upload_id, name): frozenset(
                (line["line_no"], line[name]) for line in lines
            )
            for upload_id, lines in files.items()
            for name in COLUMNS
        }
        original_ids = {
            row["upload_id"]: row["resend_of"] for row in records(data_dir, "uploads")
        }
        expected = []
        for (upload_id, name), content in contents.items():
            original = contents.get((original_ids.get(upload_id), name))
            expected.append((upload_id, name, original and original == content))
        actual = changes.column_fingerprints(spark, data_dir).collect()
        assert_same_rows([(*row[:2], row.same_as_original) for row in actual], expected)
        assert_digests_match_content(
            ((row.digest, contents[row[:2]]) for row in actual), length=8
        )

    def test_release_against_pinned_baseline(self, spark, data_dir):
        rows = records(data_dir, "facilities")
        row_count_diff = abs(len(rows) - len(records(data_dir, "facilities_prior")))
        n_missing = sum(
            plain.given(row[name]) is None for row in rows for name in COLUMNS
        )
        actual = validation.check_reproducibility(spark, data_dir).collect()
        expected = [
            ("fingerprint", "info", "INFO", len(rows), 64),
            ("profile", "info", "INFO", n_missing, 0),
            ("hash_differs", "error", "BLOCKER", 1, 0),
            ("row_count_differs", "error", "MAJOR", row_count_diff, 0),
            ("columns_extra", "warning", "MINOR", 1, 0),
        ]
        assert_same_rows(
            [(*row[:4], len(row.digest or "")) for row in actual], expected
        )


class TestApproximations:
    def test_cardinality(self, spark, data_dir):
        lines = records(data_dir, "upload_rows")
        periods = plain.group_by(lines, lambda line: f"{line['received_at']:%Y-%m}") | {
            "all": lines
        }
        actual = profiles.approx_column_cardinality(spark, data_dir).collect()
        assert sorted(row[:2] for row in actual) == sorted(
            (c, p) for c in COLUMNS for p in periods
        )
        for name, period, estimate in actual:
            exact_count = len({line[name] for line in periods[period]} - {None})
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )

    def test_frequent_values(self, spark, data_dir):
        rows = records(data_dir, "facilities")
        exact_counts = Counter(
            (c, plain.trim(r[c]))
            for r in rows
            for c in TEXT_COLUMNS
            if r[c] is not None
        )
        estimates = {
            row[:2]: row[2]
            for row in profiles.approx_frequent_values(spark, data_dir).collect()
        }
        assert {
            cell for cell, n in exact_counts.items() if n >= 0.01 * len(rows)
        } <= estimates.keys()
        for cell, estimate in estimates.items():
            assert exact_counts[cell] >= 0.005 * len(rows)
            assert abs(estimate - exact_counts[cell]) <= max(0.002 * len(rows), 1)

    def test_outlier_fences(self, spark, data_dir):
        rows = records(data_dir, "facilities")
        actual = locations.approx_outlier_fences(spark, data_dir).collect()
        assert sorted(row.column_name for row in actual) == ["lat", "lon"]
        for name, n_values, q1, q3, lower, upper, n_outliers in actual:
            finite = np.array(
                [v for v in entries(row[name] for row in rows) if math.isfinite(v)]
            )
            rank_tolerance = 0.001 * len(finite) + 1
            for probability, estimate in ((0.25, q1), (0.75, q3)):
                assert (finite < estimate).sum() <= probability * len(
                    finite
                ) + rank_tolerance
                assert (finite <= estimate).sum() >= probability * len(
                    finite
                ) - rank_tolerance
            assert (n_values, lower, upper) == (
                len(finite),
                q1 - 3 * (q3 - q1),
                q3 + 3 * (q3 - q1),
            )
            assert n_outliers == ((finite < lower) | (finite > upper)).sum()

    def test_smoke_sample_of_small_table_returns_all_rows(self, spark, odd_dir):
        sample_df = profiles.smoke_sample(spark, odd_dir)
        rows = records(odd_dir, "facilities")
        assert_same_rows(
            sample_df, [[row[name] for name in sample_df.columns] for row in rows]
        )

    def test_smoke_validation_of_small_table_matches_full_validation(
        self, spark, small_dir
    ):
        smoke_df = validation.smoke_validation(spark, small_dir).drop(
            "n_rows", "carries_over"
        )
        full_df = validation.validate_release(spark, small_dir).select(smoke_df.columns)
        is_comparable = (
            "check_name NOT IN ('reproducibility', 'perf') AND rule_name != 'none'"
        )
        assert_same_rows(smoke_df, full_df.filter(is_comparable).collect())

    def test_smoke_jobs_on_table_larger_than_sample_size(
        self, spark, small_dir, tmp_path
    ):
        for name in RULE_TABLES:
            shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
        template_df = spark.read.parquet(f"{small_dir}/facilities.parquet").limit(0)
        df = spark.range(40_000).selectExpr(
            "id AS row_id", "if(id < 10000, 'x', NULL) unit_code"
        )
        template_df.unionByName(df, True).write.parquet(
            f"{tmp_path}/facilities.parquet"
        )
        ids = {
            row.row_id for row in profiles.smoke_sample(spark, str(tmp_path)).collect()
        }
        n_with_code = sum(row_id < 10_000 for row_id in ids)
        assert len(ids) == 10_000 and 2_350 < n_with_code < 2_650
        errors_df = validation.smoke_validation(spark, str(tmp_path)).filter(
            "channel = 'error'"
        )
        errors_df = errors_df.filter("check_name != 'vocab'").select(
            "rule_name", "n", "carries_over"
        )
        assert_same_rows(
            errors_df,
            [("code_format", n_with_code, True), ("key_repeated", n_with_code, False)],
        )


def test_ingest_workbooks_preserves_cell_values(spark, data_dir):
    aliases = {
        s["column_name"]: entries(s["aliases"])
        for s in records(data_dir, "column_specs")
    }
    expected = []
    for file in records(data_dir, "workbooks"):
        cells = workbooks.read_cells(file["content"], file["sheet_name"])
        header = {
            text: column
            for (row, column), text in sorted(cells.items())[::-1]
            if row == 1
        }
        if header and file["file_name"].lower().endswith(".xlsx"):
            candidate_names = ([name, *aliases.get(name, ())] for name in COLUMNS)
            col_indices = [
                next((header[n] for n in names if n in header), 0)
                for names in candidate_names
            ]
            for row in range(2, max(cells)[0] + 1):
                expected.append(
                    (
                        file["file_id"],
                        row - 1,
                        *(cells.get((row, c)) for c in col_indices),
                    )
                )
    assert expected
    assert_same_rows(deliveries.ingest_workbooks(spark, data_dir), expected)


class TestModels:
    def test_state_prediction_accuracy_on_held_out_rows(self, spark, usual_dir):
        prior_ids = {row["row_id"] for row in records(usual_dir, "facilities_prior")}
        predictions = locations.state_from_coordinates(spark, usual_dir).collect()
        held_out = [
            row
            for row in predictions
            if row.row_id not in prior_ids and row.stated_code
        ]
        assert all(row.predicted_code for row in predictions)
        assert len(held_out) >= 200
        assert np.mean([not row.disagrees for row in held_out]) >= 0.9

    def test_predicts_state_for_every_row_in_bounding_box(self, spark, odd_dir):
        rows = [
            row
            for row in records(odd_dir, "facilities")
            if plain.has_valid_coordinates(row)
        ]
        in_bounds = [
            r
            for r in rows
            if -33.75 <= r["lat"] <= 5.27 and -73.99 <= r["lon"] <= -32.39
        ]
        predictions = locations.state_from_coordinates(spark, odd_dir).collect()
        assert sorted(row.row_id for row in predictions) == sorted(
            row["row_id"] for row in in_bounds
        )
        for _, stated, predicted, disagrees in predictions:
            assert predicted in ("AA", "NA", "CC", "DD")
            assert disagrees == (stated and stated != predicted)
