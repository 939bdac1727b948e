"""Compare operators with pure-Python references, using low thresholds to exercise skew handling."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tablegate.operators import components, diff, quantiles, skew, spatial
from tablegate.operators.fingerprints import column_digests, fingerprints
from tablegate.operators.keys import require_unique
from tablegate.operators.ordering import (
    max_aggregate,
    lowest,
    join_by_position,
    total,
    with_window_aggregates,
    with_range_bucket,
)
from tablegate.operators.profile import frequent_values
from tablegate.operators.quantiles import exact_quantiles, find_outlier_cells
from tablegate.operators.ranking import collect_smallest, deterministic_sample
from tests import plain
from tests.support import assert_same_rows, create_df, get_physical_plan


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(skew, "TILE_ROWS", 10)


@pytest.fixture
def rng():
    return random.Random(3)


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class TestSkew:
    @pytest.fixture
    def rows(self, rng):
        return [(i, rng.choice([0, None, rng.randrange(40)])) for i in range(3000)]

    @pytest.mark.parametrize("keep_unmatched", [False, True])
    def test_skew_join_is_correct_and_balanced(
        self, spark, shuffles_only, rows, keep_unmatched
    ):
        df = create_df(spark, rows, "id long, key long")
        lookup_df = df.groupBy("key").count().filter("key IS DISTINCT FROM 7")
        joined_df = skew.skew_join(df, lookup_df, ["key"], "count", keep_unmatched)
        counts = Counter(key for _, key in rows if key not in (None, 7))
        expected = [
            (i, key, counts.get(key))
            for i, key in rows
            if keep_unmatched or key in counts
        ]
        assert_same_rows(joined_df, expected)
        assert max_partition_share(joined_df) < 0.25

    @pytest.mark.parametrize("keep_unmatched", [False, True])
    @pytest.mark.parametrize("facts_fit", [False, True])
    def test_adaptive_join_avoids_shuffle_only_below_broadcast_threshold(
        self, spark, shuffles_only, monkeypatch, rows, facts_fit, keep_unmatched
    ):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000 if facts_fit else 1_000)
        df = create_df(spark, rows, "id long, key long")
        lookup_df = df.groupBy("key").count().filter("key IS DISTINCT FROM 7")
        joined_df = skew.adaptive_join(df, lookup_df, ["key"], "count", keep_unmatched)
        counts = Counter(key for _, key in rows if key not in (None, 7))
        expected = [
            (i, key, counts.get(key))
            for i, key in rows
            if keep_unmatched or key in counts
        ]
        assert_same_rows(joined_df, expected)
        assert ("hashpartitioning" not in get_physical_plan(joined_df)) == facts_fit

    def test_tiled_join_is_correct_and_balanced(self, spark, shuffles_only, rows):
        left, right = rows[:400], rows[400:600]
        joined_df = skew.tiled_join(
            create_df(spark, left, "a long, key long"),
            create_df(spark, right, "b long, key long"),
            "key",
            expr("(a + b) % 3 > 0"),
        )
        pairs = [
            (a, k, b)
            for a, k in left
            for b, other in right
            if k == other and k is not None
        ]
        assert_same_rows(joined_df, [(a, k, b) for a, k, b in pairs if (a + b) % 3])
        assert max_partition_share(joined_df) < 0.25


class TestOrdering:
    def test_window_aggregates_span_range_buckets(self, spark, rng):
        rows = [
            (rng.choice("aaab"), rng.randrange(3), i, rng.choice([None, i]))
            for i in range(500)
        ]
        df = with_range_bucket(
            create_df(spark, rows, "g string, t long, id long, v long"), ["t", "id"]
        )
        result_df = with_window_aggregates(
            df,
            ["g"],
            ["t", "id"],
            before={"rank": total(lit(1)), "high": max_aggregate(col("v"))},
            after={"low": lowest(col("v"))},
            overall={"size": total(lit(1))},
        )
        expected = []
        for group in plain.group_by(sorted(rows), lambda row: row[0]).values():
            for k, row in enumerate(group):
                preceding, following = (
                    [r[3] for r in frame if r[3] is not None]
                    for frame in (group[:k], group[k + 1 :])
                )
                expected.append(
                    (
                        row[2],
                        k,
                        max(preceding, default=None),
                        min(following, default=None),
                        len(group),
                    )
                )
        assert_same_rows(
            result_df.select("id", "rank", "high", "low", "size"), expected
        )

    def test_range_buckets_are_balanced_despite_ties_and_extreme_values(self, spark):
        df = spark.range(20_000).selectExpr(
            "if(id % 3 = 0, 0, id * id * id) AS t", "id"
        )
        bucket_sizes = [
            row["count"]
            for row in with_range_bucket(df, ["t", "id"], 10)
            .groupBy("slab")
            .count()
            .collect()
        ]
        assert len(bucket_sizes) == 10 and max(bucket_sizes) < 4_000

    def test_join_by_position(self, spark, rng):
        left_ids = [-(2**63), 2**63 - 1, *rng.sample(range(10**6), 2000)]
        right_ids = range(1500)
        joined_df = join_by_position(
            create_df(spark, zip(left_ids, left_ids), "id long, a long"),
            create_df(spark, zip(right_ids, right_ids), "id long, b long"),
            "id",
        )
        assert_same_rows(joined_df.drop("position"), zip(sorted(left_ids), right_ids))


class TestRanking:
    def test_collect_smallest_combines_with_other_aggregates(self, spark):
        df = spark.range(1000).selectExpr(
            "least(id, 2) AS g", "nullif(id % 500, 0) AS item"
        )
        result_df = df.groupBy("g").agg(F.count("*"), collect_smallest("item", 3))
        assert_same_rows(result_df, [(0, 1, []), (1, 1, [1]), (2, 998, [1, 2, 2])])

    def test_sample_is_exact_size_uniform_and_deterministic(self, spark):
        df = spark.range(100_000)
        sample_ids = sorted(
            row.id for row in deterministic_sample(df, "id", 10_000).collect()
        )
        resampled_df = deterministic_sample(
            df.orderBy(desc("id")).repartition(3), "id", 10_000
        )
        assert len(set(sample_ids)) == 10_000 and sample_ids == sorted(
            row.id for row in resampled_df.collect()
        )
        assert all(
            850 <= n <= 1150 for n in Counter(i // 10_000 for i in sample_ids).values()
        )


class TestQuantiles:
    @pytest.mark.parametrize("n_tasks", [8, 20_000])
    @pytest.mark.parametrize("by", [[], ["g"]])
    def test_exact_for_large_and_small_groups(
        self, spark, monkeypatch, rng, by, n_tasks
    ):
        monkeypatch.setattr(quantiles, "shuffle_width", lambda spark: n_tasks)
        groups = {
            "large": [rng.lognormvariate(0, 3) for _ in range(40_002)],
            "sorted": [float(i) for i in range(10_000)],
            "tied": [rng.choice([1.0, 1.0, rng.random() * 2]) for _ in range(15_000)],
            "two values": [0.0] * 7_500 + [1.0] * 7_500,
            "huge": [
                rng.choice([-1, 1]) * rng.uniform(1e307, 8e307) for _ in range(10_001)
            ],
            "small": [3.0, 1.0, 2.0, 10.0],
            "single": [5.0],
        }
        rows = [
            (name, v)
            for name, values in groups.items()
            for v in [*values, None, math.nan]
        ]
        probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "top": 0.9999}
        cells_df = create_df(spark, rows, "g string, value double").withColumn(
            "column_name", col("g")
        )
        result_df = exact_quantiles(cells_df, by, probabilities).drop("g")
        expected = [
            (g, len(v), *np.quantile(v, list(probabilities.values())).tolist())
            for g, v in groups.items()
        ]
        assert_same_rows(result_df, expected)

    def test_infinite_quartiles_produce_no_outliers(self, spark):
        rows = [("a", math.inf), ("b", 1.0)] * 9 + [("a", 1.0), ("b", math.inf)]
        outliers_df = find_outlier_cells(
            create_df(spark, rows, "column_name string, value double")
        )
        assert_same_rows(outliers_df.select("column_name", "value"), [("b", math.inf)])


def test_connected_components_contracts_path_and_star_graphs(spark, monkeypatch, rng):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 150)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [(i, i + 1) for i in range(400)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2100, leaf) for leaf in range(2000, 2200)] + [(-1, -2), (-2, -1)]
    labels = components.connected_components(
        create_df(spark, edges, "id_a long, id_b long")
    ).collect()
    actual = [
        sorted(row.node for row in rows)
        for rows in plain.group_by(labels, lambda r: r.component).values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, plain.connected_components({n for e in edges for n in e}, edges))
    )


class TestSpatial:
    SCHEMA = "row_id long, lat double, lon double"

    @pytest.fixture
    def points(self, rng):
        def sample_points(lat, lon, spread, count):
            return [
                (lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
                for _ in range(count)
            ]

        polar = [
            (90 - rng.uniform(0, 0.004), rng.uniform(-180, 180)) for _ in range(40)
        ]
        clusters = (
            sample_points(-10, -50, 1e-5, 80)
            + sample_points(-10, -50, 0.012, 200)
            + sample_points(0, 0, 1e-13, 5)
        )
        antimeridian = sample_points(60, 179.997, 0.003, 15) + sample_points(
            60, -180, 0.003, 15
        )
        return dict(
            enumerate(
                clusters
                + clusters[:9]
                + polar
                + antimeridian
                + sample_points(-80, -170, 160, 20)
            )
        )

    def table(self, spark, points):
        return create_df(
            spark, [(i, *point) for i, point in points.items()], self.SCHEMA
        )

    def close_pairs(self, points):
        return [
            (a, b)
            for a, b in combinations(points, 2)
            if plain.km(points[a], points[b]) <= 0.1
        ]

    def test_find_pairs_within_radius(self, spark, points):
        row_counts = {
            ids[0]: len(ids) for ids in plain.group_by(points, points.get).values()
        }
        pairs = self.close_pairs({i: points[i] for i in row_counts})
        expected = [
            (a, b, plain.km(points[a], points[b]), row_counts[a] * row_counts[b])
            for a, b in pairs
        ]
        assert_same_rows(
            spatial.find_pairs_within_radius(self.table(spark, points), "row_id", 0.1),
            expected,
        )

    def test_cluster_sites(self, spark, points):
        sites = plain.connected_components(points, self.close_pairs(points))
        expected = [
            (min(site), len(site), len({points[i] for i in site})) for site in sites
        ]
        assert_same_rows(
            spatial.cluster_sites(self.table(spark, points), "row_id", 0.1), expected
        )

    @pytest.mark.parametrize("broadcast", [0, 60])
    def test_nearest_neighbours(self, spark, monkeypatch, points, broadcast):
        monkeypatch.setattr(spatial, "MAX_BROADCAST_SEARCHES", broadcast)
        result_df = spatial.nearest_neighbours(self.table(spark, points), "row_id")
        expected = [
            (a, min(plain.km(p, q) for b, q in points.items() if a != b))
            for a, p in points.items()
        ]
        assert_same_rows(result_df.drop("nearest_id"), expected)

    @pytest.mark.parametrize(
        ("points", "expected"),
        [
            ({1: (5.0, 5.0), 2: (math.nan, 5.0)}, [(1, None, None)]),
            (
                {1: (0.0, 0.0), 2: (0.0, 180.0)},
                [(1, 2, 6371 * math.pi), (2, 1, 6371 * math.pi)],
            ),
        ],
    )
    def test_nearest_neighbours_of_single_and_antipodal_points(
        self, spark, points, expected
    ):
        assert_same_rows(
            spatial.nearest_neighbours(self.table(spark, points), "row_id"), expected
        )


class TestFingerprints:
    BASE = [("ab", "c", 1.0), ("", None, 0.0), ("x", "y", None)]
    EQUAL = [BASE[::-1], [BASE[0], ("", None, -0.0), ("x", "y", math.nan)]]
    DIFFERENT = [
        BASE + BASE[:1],
        BASE + BASE[:1] * 2,
        [("a", "bc", 1.0), *BASE[1:]],
        [("ab;c", None, 1.0), *BASE[1:]],
        [("ab", "c", 1.0000000000000002), *BASE[1:]],
        [BASE[0], (None, "", 0.0), BASE[2]],
        [("ab", "y", 1.0), BASE[1], ("x", "c", None)],
    ]

    def test_digests_match_only_for_equal_content(self, spark):
        tables = [self.BASE, *self.EQUAL, *self.DIFFERENT]
        rows = [
            (table_id, *row) for table_id, table in enumerate(tables) for row in table
        ]
        df = create_df(spark, rows, "t int, a string, b string, c double").repartition(
            5
        )
        digests = [
            row.digest for row in fingerprints(df, "abc", ["t"]).orderBy("t").collect()
        ]
        assert len(set(digests[:3])) == 1
        assert len(set(digests)) == 1 + len(self.DIFFERENT)
        assert fingerprints(df.filter("t = 0"), "cba").first().digest == digests[0]

    def test_column_digests_support_any_data_type(self, spark):
        typed_exprs = ["array(id)", "struct(id)", "binary(string(id))", "timestamp(id)"]
        df = spark.range(2).selectExpr("id", *typed_exprs).toDF("id", *"abcd")
        digests_df = column_digests(df, "abcd", ["id"]).select("column_name", "digest")
        assert digests_df.distinct().count() == 8


def test_diff_of_identical_tables_is_empty(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/facilities.parquet")
    assert diff.diff_rows(df, df, "row_id").isEmpty()
    summary = diff.compare_by_position(df, df, "row_id").first()
    assert summary.columns_match and summary.cell_differences == summary.n_both_missing


def test_frequent_values_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE string(id) END"
    [result] = frequent_values(
        spark.range(400_000).selectExpr(f"{value_expr} AS c"), ["c"]
    ).collect()
    assert result.value == "often" and abs(result.approx_rows - 4_000) <= 400


def test_require_unique(spark):
    require_unique(create_df(spark, [(1,), (None,), (None,)], "key int"), "key")
    with pytest.raises(ValueError, match="occurs 2 times"):
        require_unique(create_df(spark, [(1,), (1,)], "key int"), "key")
