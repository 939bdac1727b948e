"""Tests for rules, severity grading, settings and isolation of failing checks."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit

from tablegate import (
    Dataset,
    Grade,
    LookupRule,
    RowRule,
    Rulebook,
    Settings,
    Suite,
    TableRule,
)
from tablegate.checks.reproducibility import compute_pin
from tablegate.checks.schema import find_schema_violations
from tablegate.operators import vocabulary as vocabularies
from tablegate.plans.declared_rules import apply_field_rules
from tablegate.queries import locations
from tablegate.rulebook import ColumnSpec, FieldRule, Pin
from tests.support import (
    assert_same_rows,
    create_df,
    max_codegen_method_size,
    get_physical_plan,
)


def outcome(rows, check, rulebook=None, **settings) -> dict:
    suite = Suite(rulebook or Rulebook.of(Settings(**settings))).only(check)
    return {f.rule_name: (f.channel, f.severity, f.n) for f in suite.run(Dataset(rows))}


class TestGrades:
    def severities(self, rows, check, rule_name) -> dict:
        suite = Suite(Rulebook.of()).only(check)
        dataset = Dataset(rows, "id", ["n_bad"])
        findings = suite.findings(dataset, samples=False).filter(
            col("rule_name") == rule_name
        )
        return dict(findings.select("n_bad", "severity").collect())

    @pytest.fixture
    def tables(self, spark):
        """Groups of 200 rows, each keyed by its number of invalid rows (n_bad)."""
        df = spark.range(200).withColumn("n_bad", explode(lit([0, 2, 3, 10, 11])))
        return df.withColumn("bad", expr("id < n_bad"))

    def test_duplicate_key_severity_escalates_strictly_above_one_and_five_percent(
        self, tables
    ):
        df = tables.withColumn("unit_code", expr("if(bad, 'same', string(id))"))
        actual = self.severities(df, "uniqueness", "key_repeated")
        assert actual == {2: "MINOR", 3: "MAJOR", 10: "MAJOR", 11: "BLOCKER"}

    @pytest.mark.parametrize(
        ("rule_name", "lat"),
        [("out_of_bounds", "80.5"), ("missing_coordinates", "NULL")],
    )
    def test_coordinate_severity_escalates_with_violation_count(
        self, tables, rule_name, lat
    ):
        df = tables.selectExpr(
            "*", f"if(bad, {lat}, -10.5) AS Latitude", "-50.5 AS Lng"
        )
        actual = self.severities(df, "geospatial", rule_name)
        assert actual == {2: "MINOR", 3: "MINOR", 10: "MINOR", 11: "MAJOR"}

    def test_size_limits(self, spark):
        df = spark.range(1024).selectExpr("id AS row_id", "repeat('é', 512) AS text")
        assert outcome(df, "perf", warn_mib=1)["total_bytes"] == ("info", "INFO", 2**20)
        assert outcome(df, "perf", warn_mib=0.5)["total_bytes"][:2] == (
            "warning",
            "MINOR",
        )
        actual = outcome(df, "perf", error_mib=0.5, many_rows=1000)
        assert actual["total_bytes"][:2] == ("error", "BLOCKER")
        assert actual["many_rows"] == ("warning", "MINOR", 1024)


class TestSettings:
    @pytest.fixture
    def rows(self, spark):
        values = [
            (1, "a", None, "x;y", "X"),
            (2, "a", None, "x;y;z", "X"),
            (3, "B7", "c", "x", "X"),
        ]
        return create_df(
            spark,
            values,
            "row_id long, `odd.name` string, b string, p string, q string",
        )

    def test_extra_uniqueness_keys(self, rows):
        actual = outcome(
            rows, "uniqueness", extra_keys=[["odd.name", "b"], ["b"], ["absent"]]
        )
        assert actual == {
            "key_repeated:odd.name+b": ("error", "MAJOR", 2),
            "key_unique:b": ("info", "INFO", 1),
        }

    def test_list_tolerance(self, rows):
        actual = outcome(
            rows,
            "coherence",
            list_columns=["p", "q"],
            list_separator=";",
            list_tolerance=1,
        )
        assert actual == {"list_lengths": ("warning", "MINOR", 1)}

    def test_format_rules_and_severity_overrides(self, rows):
        formats = [FieldRule("odd.name", "[a-z]"), FieldRule("b", severity="INFO")]
        actual = outcome(
            rows,
            "constraints",
            formats=formats,
            severity_overrides={"format_b": "MINOR"},
        )
        assert actual == {
            "format_odd.name": ("error", "MAJOR", 1),
            "format_b": ("info", "MINOR", 2),
        }

    def test_configured_severity_determines_channel(self, rows):
        limits = {"max_missing": {"b": 0.5}, "missing_severities": {"b": "MAJOR"}}
        assert outcome(rows, "constraints", **limits) == {
            "missing_b": ("error", "MAJOR", 2)
        }
        code_settings = {
            "code_column": "p",
            "code_pattern": "xy$",
            "code_strip_chars": ";",
        }
        actual = outcome(rows, "constraints", **code_settings, code_severity="INFO")
        assert actual == {"code_format": ("warning", "INFO", 2)}

    def test_custom_coordinate_columns_and_numeric_ranges(self, spark):
        df = create_df(
            spark,
            [(n, "80,5", -50.5) for n in (1, 2)],
            "row_id int, y string, x double",
        )
        geo_settings = {"coordinate_columns": ["y", "x"]}
        assert outcome(df, "geospatial", **geo_settings).keys() == {
            "out_of_bounds",
            "repeated_points",
        }
        actual = outcome(df, "geospatial", **geo_settings, report_repeated_points=False)
        assert actual == {"out_of_bounds": ("error", "MINOR", 2)}
        actual = outcome(df, "constraints", ranges={"y": [0, 80], "x": [-50.5, 0]})
        assert actual == {"range_y": ("error", "MAJOR", 2)}

    def test_schema_violations_include_only_type_mismatches_and_missing_required_columns(
        self, rows
    ):
        specs = [
            ColumnSpec("b", "float"),
            ColumnSpec("gone"),
            ColumnSpec("z", is_required=False),
        ]
        violations = find_schema_violations(Dataset(rows), specs).select(
            "rule_name", "column_name"
        )
        assert_same_rows(
            violations, [("type_differs", "b"), ("required_absent", "gone")]
        )

    def test_vocabulary_supports_regex_patterns(self, rows):
        vocabulary = {
            "column_name": "odd.name",
            "allowed": ["b"],
            "patterns": [r"B\d$"],
        }
        actual = outcome(rows, "vocab", Rulebook.of(vocabularies=[vocabulary]))
        assert actual == {"vocab_odd.name": ("error", "MAJOR", 2)}

    def test_arbitrary_table_passes_empty_rulebook(self, rows):
        findings = Suite(Rulebook.of(Settings(disabled_checks=["perf"]))).run(
            Dataset(rows)
        )
        expected_rules = {
            "unexpected_columns:",
            "no_coordinates",
            "fingerprint",
            "profile",
        }
        assert {finding.rule_name for finding in findings} == expected_rules

    def test_detects_drift_from_pinned_baseline(self, rows):
        pin = compute_pin(Dataset(rows))
        changed_df = rows.withColumn("q", lit("Y"))
        assert outcome(rows.repartition(3), "reproducibility", pin=pin).keys() == {
            "fingerprint",
            "profile",
        }
        assert "hash_differs" in outcome(changed_df, "reproducibility", pin=pin)
        stable_settings = {
            "pin": compute_pin(Dataset(rows), ["p"]),
            "stable_columns": ["p"],
        }
        assert "hash_differs" not in outcome(
            changed_df, "reproducibility", **stable_settings
        )
        actual = outcome(
            rows, "reproducibility", pin=Pin(n_rows=13, columns=["b", "z"])
        )
        assert actual["row_count_differs"] == ("error", "MINOR", 10)
        assert (actual["columns_missing"][2], actual["columns_extra"][2]) == (1, 3)

    def test_manifest_loads_omitted_rule_tables_from_directory(
        self, spark, odd, odd_dir
    ):
        manifest = {
            "rule_tables": odd_dir,
            "vocabularies": [],
            "settings": {"list_tolerance": 2},
        }
        rulebook = Rulebook.from_dict(spark, manifest)
        assert (rulebook.vocabularies, rulebook.settings.list_tolerance) == ([], 2)
        assert_same_rows(
            rulebook.state_names.pairs, odd.rulebook.state_names.pairs.collect()
        )

    def test_rejects_unknown_config_keys_and_check_names(self):
        with pytest.raises(ValueError, match="max_mising"):
            Settings.from_dict({"max_mising": {}})
        with pytest.raises(ValueError, match="vocabs"):
            Rulebook.of(vocabs=[])
        with pytest.raises(ValueError, match="unknown check geo"):
            Suite(Rulebook.of()).without("geo")


class TestOwnChecks:
    def test_lookup_rule_flags_values_missing_from_reference_table(self, spark):
        df = spark.range(100).selectExpr("id AS row_id", "nullif(id % 10, 9) AS owner")
        lookup_df = spark.range(16).selectExpr("id % 8 AS owner")
        rule = LookupRule(
            name="owner", grades=[Grade.of("MAJOR")], accepted=lookup_df, samples=2
        )
        suite = Suite(Rulebook.of(), {}).with_check("mine", [rule])
        assert_same_rows(
            suite.findings(Dataset(df)).select("n", "sample_ids"), [(10, [8, 18])]
        )
        assert_same_rows(
            suite.violations(Dataset(df)).select("row_id"), zip(range(8, 100, 10))
        )

    def test_row_with_null_id_is_counted_but_not_sampled(self, spark):
        df = create_df(spark, [(None, -1), (4, -1), (5, 1)], "row_id long, beds int")
        suite = Suite(Rulebook.of(), {}).with_check(
            "mine", [RowRule.requiring("r", "beds > 0")]
        )
        assert_same_rows(
            suite.findings(Dataset(df)).select("n", "sample_ids"), [(2, [4])]
        )

    def test_check_errors_do_not_abort_other_checks(self, spark):
        def build_broken_check(data, rulebook):
            raise KeyError("a mistake in the check")

        df = spark.range(5).selectExpr("id AS row_id", "'text' AS word")
        total_rule = TableRule(
            name="total", grades=[Grade.of("INFO")], aggregate=F.sum("row_id")
        )
        suite = (
            Suite(Rulebook.of(), {"unbuildable": build_broken_check})
            .with_check("unresolvable", [RowRule.requiring("r", "absent > 0")])
            .with_check(
                "failing_late", [RowRule.requiring("r", "raise_error(word) IS NULL")]
            )
            .with_check("sound", [total_rule])
        )
        findings = {f.check_name: f for f in suite.run(Dataset(df))}
        assert findings.pop("sound").n == 10
        assert [f[1:4] for f in findings.values()] == [
            ("check_failed", "error", "BLOCKER")
        ] * 3
        assert "a mistake in the check" in findings["unbuildable"].message


def test_repeated_regex_group_on_long_value_does_not_break_rules(spark, tmp_path):
    values = [(1, "a " * 50_000, "x"), (2, "ab" * 5_000 + "  c", "xy"), (3, None, "x")]
    df = create_df(spark, values, "row_id long, address string, town string")
    field_rules = [
        {"column_name": "address", "regex": r"^([^\s]\s?)*$", "allow_empty": True},
        {"column_name": "town", "min_length": 2},
    ]
    results = apply_field_rules(
        Dataset(df), Rulebook.of(field_rules=field_rules), str(tmp_path)
    )
    expected = [("address", "fired", [2]), ("town", "fired", [1, 3])]
    assert_same_rows(results.select("column_name", "status", "sample_ids"), expected)


def test_large_vocabulary_preserves_matching_semantics(spark, tmp_path):
    spark.range(1).selectExpr(
        "'town' AS column_name",
        "transform(sequence(1, 200000), n -> 'Town ' || nullif(n, 5)) AS allowed",
        "false AS case_sensitive",
        "false AS allow_null",
        "'MINOR' AS severity",
    ).write.parquet(f"{tmp_path}/vocabularies.parquet")
    towns = [" TOWN 199999", "town 1", "Town 5", None, "Tovn 123456", "Tovn 123456 "]
    df = create_df(spark, enumerate(towns), "row_id long, town string")
    rulebook = Rulebook.from_tables(spark, str(tmp_path))
    suite = Suite(rulebook).only("vocab")
    assert outcome(df, "vocab", rulebook) == {"vocab_town": ("warning", "MINOR", 4)}
    assert_same_rows(suite.violations(Dataset(df)).select("row_id"), zip(range(2, 6)))
    assert suite.offenders(Dataset(df), 1).first().top_values == [("Tovn 123456", 2, 4)]
    suggestions = vocabularies.suggest_corrections(
        df.filter("row_id > 2"), rulebook.vocabularies
    )
    assert_same_rows(suggestions, [("town", "Tovn 123456", "Town 123456", 10 / 11)])


def test_samples_are_lowest_violating_row_ids(spark, odd_dir):
    suite = Suite(Rulebook.from_tables(spark, odd_dir))
    dataset = Dataset(spark.read.parquet(f"{odd_dir}/facilities.parquet"))
    ids_by_rule = dict(
        suite.violations(dataset)
        .groupBy("rule_name")
        .agg(collect_list("row_id"))
        .collect()
    )
    sampled = [finding for finding in suite.run(dataset) if finding.sample_ids]
    assert {"key_repeated", "outliers", "code_format"} <= {
        finding.rule_name for finding in sampled
    }
    for finding in sampled:
        assert finding.n == len(ids_by_rule[finding.rule_name])
        assert (
            finding.sample_ids
            == sorted(ids_by_rule[finding.rule_name])[: len(finding.sample_ids)]
        )
        assert len(finding.sample_ids) >= min(finding.n, 20)


class TestDetails:
    @pytest.fixture(scope="class")
    @classmethod
    def details(cls, spark):
        # The names are synthetic and intentionally contain special characters.
        values = [
            (1, "7", "a\xa0b", -10.5, -50.5),
            (2, "5", "a\u2013b", -10.5, -50.5),
            (3, " 5", None, 80.5, -50.5),
            (4, "7", None, 80.5, 10.5),
            (5, "9", None, None, 10.5),
            (6, "9", None, None, math.nan),
            (7, "9 ", None, -11.5, -50.5),
            (8, "1\u200b", None, -12.5, -50.5),
        ]
        schema = "row_id int, unit_code string, town string, lat double, lon double"
        findings = Suite(Rulebook.of()).run(Dataset(create_df(spark, values, schema)))
        return {
            finding.rule_name: json.loads(finding.details or "{}")
            for finding in findings
        }

    def test_top_duplicate_keys_are_ordered_by_count_then_first_row(self, details):
        top_keys = [
            {"key": ["9"], "n": 3},
            {"key": ["7"], "n": 2},
            {"key": ["5"], "n": 2},
        ]
        assert details["key_repeated"] == {"n_repeated_keys": 3, "top_keys": top_keys}
        assert details["repeated_points"]["first_keys"] == [
            {"key": ["-10.5", "-50.5"], "n": 2}
        ]

    def test_reports_latitude_and_longitude_violations_separately(self, details):
        expected_missing = {
            "n_without_lat": 2,
            "n_without_lon": 1,
            "missing_percent": 100 * 3 / 16,
        }
        assert details["missing_coordinates"] == expected_missing
        assert details["out_of_bounds"] == {
            "n_lat_outside": 2,
            "first_lats": [80.5, 80.5],
            "n_lon_outside": 1,
            "first_lons": [10.5],
        }

    def test_reports_special_characters_and_padding_per_column(self, details):
        characters = {"town": ["nbsp", "en_dash"], "unit_code": ["zero_width"]}
        assert details["special_characters"]["characters"] == characters
        assert details["padded_text"] == {"column_names": ["unit_code"]}

    def test_reports_missing_value_percentage(self, details):
        assert details["profile"]["missing_percent"] == 100 * 9 / 32


@pytest.mark.parametrize("samples", [False, True])
def test_row_and_table_rules_share_one_scan(spark, small_dir, rulebook, samples):
    dataset = Dataset(spark.read.parquet(f"{small_dir}/facilities.parquet"))
    suite = Suite(rulebook).without("geospatial", "uniqueness")
    assert get_physical_plan(suite.findings(dataset, samples)).count("FileScan") == 1


def test_group_outlier_bounds_are_not_recomputed_per_plan_branch(
    spark, small_dir, rulebook
):
    df = spark.read.parquet(f"{small_dir}/upload_rows.parquet")
    group_cols = ["upload_id"]
    findings_df = (
        Suite(rulebook).without("schema").findings(Dataset(df, "line_no", group_cols))
    )
    assert get_physical_plan(findings_df).count("FileScan") == 4
    outliers_df = locations.coordinate_outliers_by_state(spark, small_dir)
    assert get_physical_plan(outliers_df).count("FileScan") == 1


def test_codegen_methods_stay_within_jit_size_limit(
    spark, shuffles_only, small_dir, rulebook
):
    dataset = Dataset(spark.read.parquet(f"{small_dir}/facilities.parquet"))
    assert max_codegen_method_size(Suite(rulebook).findings(dataset)) <= 8000


def test_check_prunes_unused_columns_and_scans_once(spark, small_dir, rulebook):
    dataset = Dataset(spark.read.parquet(f"{small_dir}/facilities.parquet"))
    plan = get_physical_plan(
        Suite(rulebook).only("uniqueness").findings(dataset, samples=False)
    )
    assert re.findall("ReadSchema: struct<(.+)>", plan) == ["unit_code:string"]
