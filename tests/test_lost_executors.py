"""Test that job results can be recomputed after executor loss."""

import pytest

from tablegate.queries import catalog
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when a host is lost."""
    spark_env = spark._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", ["site_clusters"])
def test_jobs_that_truncate_lineage_or_sample_recompute_same_rows(spark, odd_dir, name):
    result_df = catalog()[name](spark, odd_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(result_df, expected)
