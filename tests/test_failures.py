"""Tests that check errors become findings with few retries and infrastructure errors propagate."""

import pytest
from py4j.protocol import Py4JJavaError, Py4JNetworkError
from pyspark.errors import PythonException
from pyspark.sql.functions import udf

from tablegate import Dataset, RowRule, Rulebook, Suite
from tablegate.checks import evaluation
from tablegate.plans import failures
from tablegate.sources.workspace import SharedDirNotConfiguredError


def make_suite(conditions: list) -> Suite:
    suite = Suite(Rulebook.of(), {})
    for index, condition in enumerate(conditions):
        suite = suite.with_check(
            f"check_{index}", [RowRule.requiring("rule", condition)]
        )
    return suite


@pytest.fixture
def data(spark) -> Dataset:
    return Dataset(
        spark.range(0, 5, 1, 1).selectExpr("id AS row_id", "'(' || id AS word")
    )


@pytest.mark.parametrize("n_suspects", [1, 2, 10, 15])
def test_bisection_finds_first_failure_within_four_attempts(n_suspects):
    def run_attempt(candidates):
        attempts.append(candidates)
        if failing_index in candidates:
            raise ValueError(failing_index)

    for failing_index in range(n_suspects + 1):
        attempts = []
        failure = failures.bisect_first_failure(range(n_suspects), run_attempt)
        assert (
            failure is None
            if failing_index == n_suspects
            else (failure[0], *failure[1].args) == (failing_index, failing_index)
        )
        assert len(attempts) <= 4


@pytest.mark.parametrize(("bad", "limit"), [({0}, 6), ({9}, 6), ({2, 3}, 11)])
def test_each_failing_check_among_ten_adds_at_most_five_evaluations(
    data, monkeypatch, bad, limit
):
    def spy_findings(*args, **kwargs):
        calls.append(args)
        return original_findings(*args, **kwargs)

    calls, original_findings = [], evaluation.findings
    monkeypatch.setattr(evaluation, "findings", spy_findings)
    suite = make_suite(
        ["int(word) > 0" if index in bad else "row_id > 1" for index in range(10)]
    )
    actual = [(finding.rule_name, finding.n) for finding in suite.run(data)]
    assert actual == [
        ("check_failed", 1) if n in bad else ("rule", 2) for n in range(10)
    ]
    assert len(calls) <= limit


def test_rule_and_data_errors_become_findings(data):
    conditions = [
        "1 / (row_id - 3) > 0",
        "regexp_like('a', word)",
        udf(lambda word: {}[word], "boolean")("word"),
    ]
    findings = make_suite(conditions).findings(data, now=True).collect()
    assert [finding.rule_name for finding in findings] == ["check_failed"] * 3
    assert (
        "DIVIDE_BY_ZERO" in findings[0].message
        and "Unclosed group" in findings[1].message
    )


def test_storage_error_propagates(spark, tmp_path):
    spark.range(0, 5, 1, 1).toDF("row_id").write.parquet(f"{tmp_path}/rows")
    data = Dataset(spark.read.parquet(f"{tmp_path}/rows"))
    # Deliberately corrupt the file after Spark has listed it.
    [part_file] = (tmp_path / "rows").glob("part-*")
    part_file.write_bytes(bytes(part_file.stat().st_size))
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        make_suite(["row_id > 1"]).run(data)


def test_worker_out_of_memory_error_propagates(data):
    def raise_memory_error(word):
        raise MemoryError("made up for the test")

    with pytest.raises(PythonException, match="MemoryError"):
        make_suite([udf(raise_memory_error, "boolean")("word")]).run(data)


@pytest.mark.parametrize(
    "fault", [Py4JNetworkError, TimeoutError, MemoryError, SharedDirNotConfiguredError]
)
def test_infrastructure_error_while_building_rules_fails_fast(data, fault):
    def failing_check(data, rulebook):
        raise fault("made up for the test")

    with pytest.raises(fault):
        Suite(Rulebook.of(), {"check": failing_check}).run(data)
