"""Test that records are matched however many rows share a blocking key. Names are synthetic."""

from dataclasses import replace

from pyspark.sql.functions import explode, expr, lit

from tablegate.plans.linkage import Linker
from tests.support import assert_same_rows

# With these weights, a match requires both a similar name and the same coordinates.
WEIGHTS = {"name": [0, -3, -1, 3, 4, 5], "point": [0, -3, -2, -1, 3]}


def test_misspelled_name_matches_regardless_of_coordinate_block_size(spark):
    block_sizes = explode(lit([20, 21, 5_000])).alias("size")
    df = spark.range(5_000).select("id", block_sizes).filter("id < size")
    df = df.withColumn("row_id", expr("10000 * size + id")).selectExpr(
        "row_id",
        "md5(string(row_id)) AS unit_name",
        "size / -1000 AS lat",
        "-50.5D AS lon",
        *(
            f"string(row_id) AS {name}"
            for name in ("town", "address", "phone", "source_path")
        ),
        "if(id = 3, 'shared with the lines', NULL) AS services",
    )
    trained_linker = Linker.train(df.filter("row_id % 10000 < 20"), df)
    weights = {name: WEIGHTS.get(name, [0, 0, 0.5]) for name in trained_linker.weights}
    linker = replace(trained_linker, bias=-4.0, weights=weights)

    null_cols = dict.fromkeys(
        ("town", "address", "phone", "source_path"), lit(None).cast("string")
    )
    overrides = {
        "unit_name": expr("'x' || unit_name"),
        "services": lit("shared with the lines"),
    }
    lines_df = df.filter("row_id % 10000 = 17").withColumns(null_cols | overrides)
    links_df = linker.link(lines_df, ["row_id"]).select("row_id", "matched_row_id")
    assert_same_rows(links_df, [(10_000 * size + 17,) * 2 for size in (20, 21, 5_000)])


def test_blocking_keys_subsumed_by_rare_name_or_point_are_pruned(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id",
        "if(id < 30, 'common name', md5(string(id))) AS unit_name",
        "id / -10 AS lat",
        "-50.5D AS lon",
        *(
            f"string(id) AS {name}"
            for name in ("town", "address", "phone", "source_path")
        ),
        "string(NULL) AS services",
    )
    linker = Linker.train(df, df)
    assert linker.holders.filter("matched_row_id >= 30").count() == 4 * 170
    links_df = linker.link(df, ["row_id"]).select("row_id", "matched_row_id")
    assert_same_rows(links_df, [(row_id, row_id) for row_id in range(200)])
