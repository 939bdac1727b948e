"""Tests for mapping tables and a manifest's cross-field rules. All names are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import expr

from tablegate import CrossFieldRule, Dataset, MappingTable, Rulebook, Settings, Suite
from tablegate.operators import mappings, skew
from tablegate.plans import cleaning, release
from tablegate.queries import validation
from tablegate.rulebook import MappingSource
from tests.support import assert_same_rows, create_df, get_physical_plan

ROWS = [
    (1, "a", "Alpha", 1.0, None, "x;y", "X"),
    (2, "a", "Beta", math.nan, 2.0, "x;y;z", "X"),
    (3, "b", "Beta", 1.0, math.nan, None, "X"),
    (4, "b", "Old", None, None, " ; ", "X;Y"),
    (5, "z", "Zeta", 1.0, 2.0, "x", "X"),
    (6, None, "Alpha", 1.0, 2.0, "x", "X"),
    (7, "c", "Gamma", 1.0, 2.0, "x", "X"),
    (8, "a\n", "", 1.0, 2.0, "x", "X"),
    (9, "a", None, 1.0, 2.0, "x", "X"),
]
SCHEMA = "row_id long, code string, `the.name` string, y double, x double, p string, q string"


@pytest.fixture(params=["constant", "broadcast", "shuffled"])
def any_size(request, monkeypatch):
    if request.param != "constant":
        monkeypatch.setattr(mappings, "INLINE_PAIRS", 0)
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "HOT_ROWS", 2)


def collect_pairs(table: MappingTable) -> set:
    return set(map(tuple, table.pairs.select("key", "value").collect()))


def test_mapping_flattens_lists_and_accepts_scalars(spark):
    table = MappingSource(entries={"a": ["A", None, "Á"], "b": "B", "c": []}).open(
        spark
    )
    assert collect_pairs(table) == {
        ("a", "A"),
        ("a", None),
        ("a", "Á"),
        ("b", "B"),
        ("c", None),
    }
    assert collect_pairs(table.leading()) == {("a", "A"), ("b", "B")}


def test_inverted_mapping_keeps_latest_entry(spark):
    groups = {"West": ["a", "b"], "East": "b"}
    source = MappingSource(entries=groups, inverted=True, latest_only=True)
    assert collect_pairs(source.open(spark)) == {("a", "West"), ("b", "East")}
    region_rows = [
        {"region_name": "East", "list_no": 2, "state_codes": ["b"]},
        {"region_name": "West", "list_no": 1, "state_codes": ["b", "a", None]},
    ]
    regions = Rulebook.of(region_states=region_rows).state_regions
    assert collect_pairs(regions) == {("a", "West"), ("b", "East")}


def test_looks_up_keys_and_values(spark, any_size):
    table = MappingSource(entries={"a": ["A", "Á"], "c": []}).open(spark)
    df = create_df(
        spark, enumerate(["a", "a", "a", "c", "z", None]), "id long, key string"
    )
    result_df = table.with_value(df, "key", "name").select(
        "key", "name", table.has_key("key")
    )
    null_value_rows = [("c", None, True), ("z", None, False), (None, None, False)]
    assert_same_rows(result_df, [("a", "A", True)] * 3 + null_value_rows)
    assert "NestedLoop" not in get_physical_plan(result_df)


def test_manifest_supports_multiple_rules_of_each_kind(spark, tmp_path, any_size):
    history = [
        (1, "b", "Old"),
        (2, "b", "Beta"),
        (3, "b", None),
        (4, "a", "Alpha"),
        (5, "c", None),
    ]
    create_df(spark, history, "no int, k string, v string").write.parquet(
        f"{tmp_path}/history"
    )
    source = {"path": f"{tmp_path}/history", "key": "k", "value": "v"}
    latest_source = source | {"order": "no", "latest_only": True}
    mapping_rule = {"kind": "mapping", "columns": ["code", "the.name"]}
    length_rule = {"kind": "list_lengths", "columns": ["p", "q"], "separator": ";"}
    rules_by_name = {
        "y_needs_x": {
            "kind": "required_if",
            "columns": ["y", "x"],
            "severity": "BLOCKER",
        },
        "code.needs name": {"kind": "required_if", "columns": ["code", "the.name"]},
        "absent": {"kind": "required_if", "columns": ["y", "elsewhere"]},
        "equal_lists": length_rule | {"severity": "MINOR"},
        "close_lists": length_rule | {"severity": "INFO", "tolerance": 1},
        "any.pair": mapping_rule | {"mapping": source},
        "last_pair": mapping_rule
        | {"mapping": latest_source, "unknown_keys_pass": True},
        "spelled_out": mapping_rule
        | {"mapping": {"entries": {"a": "Beta"}}, "key_pattern": "a|z"},
    }
    rules = [{"name": name} | rule for name, rule in rules_by_name.items()]
    (tmp_path / "rules.json").write_text(
        json.dumps({"settings": {"cross_fields": rules}})
    )
    suite = Suite(Rulebook.from_manifest(spark, f"{tmp_path}/rules.json")).only(
        "coherence"
    )
    findings_df = suite.findings(Dataset(create_df(spark, ROWS, SCHEMA)))
    expected = [
        ("y_needs_x", "error", "BLOCKER", [1, 3]),
        ("code.needs name", "error", "MAJOR", [9]),
        ("equal_lists", "warning", "MINOR", [1, 2, 4]),
        ("close_lists", "info", "INFO", [2, 4]),
        ("any.pair", "error", "MAJOR", [2, 5, 7, 8]),
        ("last_pair", "error", "MAJOR", [2, 4]),
        ("spelled_out", "error", "MAJOR", [1, 5]),
    ]
    assert_same_rows(
        findings_df.select("rule_name", "channel", "severity", "sample_ids"), expected
    )


@pytest.mark.parametrize(("severity", "passes"), [("MINOR", True), ("MAJOR", False)])
def test_only_error_channel_rules_fail_the_check(spark, severity, passes):
    rule = CrossFieldRule("pair", "required_if", ["y", "x"], severity)
    suite = Suite(Rulebook.of(Settings(cross_fields=[rule]))).only("coherence")
    report = release.validate(Dataset(create_df(spark, ROWS, SCHEMA)), suite, "rows")
    [result] = json.loads(report.to_json())["results"]
    assert (result["category"], result["passed"]) == ("coherence", passes)
    assert [(finding["rule"], finding["count"]) for finding in report.findings()] == [
        ("pair", 2)
    ]


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"kind": "equal"}, "a kind among"),
        ({"severity": "HIGH"}, "a severity among"),
        ({"columns": "ab"}, "two columns"),
        ({"kind": "mapping"}, "needs a mapping"),
        ({"kind": "mapping", "mapping": {}}, "either a path or entries"),
        (
            {"kind": "mapping", "mapping": {"path": "p", "latest_only": True}},
            "their order",
        ),
        ({"tolerence": 1}, "tolerence"),
        ({"name": "FIRST"}, "several cross-field rules are named first"),
    ],
)
def test_rejects_invalid_rules(changes, reason):
    rule = {"name": "first", "kind": "required_if", "columns": ["a", "b"]}
    with pytest.raises(ValueError, match=reason):
        Settings.from_dict(
            {"cross_fields": [rule, rule | {"name": "second"} | changes]}
        )


def test_large_mapping_is_not_collected_to_driver(spark, tmp_path, monkeypatch):
    def guarded_collect(df):
        collected = original_collect(df)
        assert len(collected) <= mappings.INLINE_PAIRS + 1
        return collected

    codes_df = spark.range(1_000_000).withColumn("state_code", expr("'S' || id"))
    names_df = codes_df.selectExpr(
        "state_code", "array('Name ' || id, 'Alias ' || id) AS accepted_names"
    )
    names_df.write.parquet(f"{tmp_path}/state_names.parquet")
    # Each region also lists the first state code of the previous region.
    spark.range(10_000).selectExpr(
        "'R' || id AS region_name",
        "id AS list_no",
        "transform(array_append(sequence(0, 99), -100), n -> 'S' || (100 * id + n)) AS state_codes",
    ).write.parquet(f"{tmp_path}/region_states.parquet")
    rows = [
        (1, "S999999", "Alias 999999", "R9999"),
        (2, "S999999", "Name 1", "R9999"),
        (3, "S500000", "Name 500000", "R5000"),
        (4, "S500000", "Name 500000", "R5001"),
        (5, "S1000000", "Name 7", "R0"),
    ]
    schema = "row_id long, state_code string, state_name string, region_name string"
    create_df(spark, rows, schema).write.parquet(f"{tmp_path}/facilities.parquet")

    original_collect = type(codes_df).collect
    monkeypatch.setattr(type(codes_df), "collect", guarded_collect)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2**20)
    findings_df = validation.check_coherence(spark, str(tmp_path)).select(
        "rule_name", "sample_ids"
    )
    assert_same_rows(
        findings_df, [("state_name_mismatch", [2, 5]), ("region_mismatch", [3])]
    )


def test_state_repair_is_identical_for_inline_and_shuffled_mappings(
    spark, odd, odd_dir, monkeypatch
):
    def collect_repaired_rows():
        rulebook = Rulebook.from_tables(spark, odd_dir)
        return cleaning.with_consistent_state(odd.facilities, rulebook).collect()

    inline_result = collect_repaired_rows()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(mappings, "INLINE_PAIRS", 0)
    assert_same_rows(collect_repaired_rows(), inline_result)
