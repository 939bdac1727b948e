"""Test that the outlier rule reuses the shared scan's quantile sketch and remains exact."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col

from tablegate import Dataset, Grade, OutlierRule, Rulebook, Suite
from tablegate.operators import quantiles
from tablegate.plans.release import TOP_VALUES
from tablegate.queries import validation
from tests.support import assert_same_rows, get_physical_plan

N_ROWS = 30_002


def count_release_scans(findings_df) -> int:
    """Count release table scans in the executed plan. A reused shuffle shows its scan only once."""
    findings_df.collect()
    final_plan = get_physical_plan(findings_df).partition("== Initial Plan ==")[0]
    scans = [line for line in final_plan.splitlines() if "FileScan" in line]
    return sum(
        "accepted_names" not in scan and "state_codes" not in scan for scan in scans
    )


def test_geospatial_check_takes_three_scans(spark, small_dir):
    assert count_release_scans(validation.check_geospatial(spark, small_dir)) == 3


def test_full_suite_with_top_values_takes_five_scans(spark, small_dir, rulebook):
    dataset = Dataset(spark.read.parquet(f"{small_dir}/facilities.parquet"))
    assert (
        count_release_scans(Suite(rulebook).findings(dataset, top_values=TOP_VALUES))
        == 5
    )


def test_intermediate_jobs_add_no_extra_scans(spark):
    def count_rows_read(ids: pa.Array) -> pa.Array:
        n_read.add(len(ids))
        return ids.is_valid()

    n_read = spark.sparkContext.accumulator(0)
    df = spark.range(100).selectExpr("id AS row_id", "id / 7 AS lat", "id / 9 AS lon")
    df = df.filter(arrow_udf(count_rows_read, "boolean")("row_id"))
    Suite(Rulebook.of()).only("geospatial").run(Dataset(df))
    assert n_read.value == 3 * 100


def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    uniform = np.linspace(0, 1, N_ROWS)
    # Put 1,000 values at each IQR fence, closer to it than the sketch's approximation error.
    near_fences = uniform.copy()
    near_fences[:1_000] = -1.25 + rng.normal(0, 1e-7, 1_000)
    near_fences[-1_000:] = 2.25 + rng.normal(0, 1e-7, 1_000)
    return {
        "heavy_tails": rng.standard_cauchy(N_ROWS),
        "near_fences": rng.permutation(near_fences),
        "one_hot_value": np.where(uniform < 0.9, 5.0, rng.normal(5, 1, N_ROWS)),
        "gaps": np.select(
            [uniform < 0.3, uniform > 0.999], [math.nan, math.inf], uniform
        ),
        "infinite_quartile": np.where(uniform > 0.6, math.inf, uniform),
        "few": np.where(uniform < 0.01, rng.standard_cauchy(N_ROWS), math.nan),
    }


def iqr_outlier_mask(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        q1, q3 = np.nanquantile(values, [0.25, 0.75])
        return (values < q1 - 3 * (q3 - q1)) | (values > q3 + 3 * (q3 - q1))


@pytest.mark.parametrize("cluster_width", [8, 5_000])
def test_outliers_match_exact_iqr_reference(spark, monkeypatch, cluster_width):
    monkeypatch.setattr(quantiles, "shuffle_width", lambda spark: cluster_width)
    values = columns()
    df = spark.createDataFrame(pa.table({"row_id": np.arange(N_ROWS)} | values))
    rule_columns = {"all": list(values), "close": ["near_fences", "infinite_quartile"]}
    rules = [
        OutlierRule(
            name=name,
            grades=[Grade.of("MINOR")],
            values={c: col(c) for c in cols},
            samples=30,
        )
        for name, cols in rule_columns.items()
    ]
    suite = Suite(Rulebook.of(), {}).with_check("own", rules)
    findings_df = suite.findings(Dataset(df, staged=True))
    outlier_counts = {
        name: sum(iqr_outlier_mask(values[c]) for c in cols)
        for name, cols in rule_columns.items()
    }
    outlier_ids = {
        name: np.flatnonzero(counts).tolist() for name, counts in outlier_counts.items()
    }
    expected = [(name, len(ids), ids[:30]) for name, ids in outlier_ids.items()]
    assert_same_rows(findings_df.select("rule_name", "n", "sample_ids"), expected)
