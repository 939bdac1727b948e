"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash sketch positions and, for each position, routes every set to
the child matching its token. With an average of 1 / threshold positions per node, a similar pair
shares one path in expectation at any depth, while dissimilar pairs diverge quickly. Small nodes
become leaves and are compared by brute force. Independent trees recover the pairs that a single
tree misses.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tablegate.functions.columns import once
from tablegate.llm.shingles import N_PLANES, N_TOKENS
from tablegate.operators.skew import skew_join
from tablegate.sources.workspace import materialize

_MAX_TREES = 1_000
_MEMBERS_PER_BUCKET = 512


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest parameters, sized to find a pair exactly at the threshold with probability ``recall``.

    The guarantee holds even for pairs that reach ``max_depth``, and accounts for sketch filtering
    in the leaves. The forest size depends only on these fields, never on the row count.
    """

    threshold: float = 0.75
    recall: float = 0.999
    leaf_size: int = 64
    max_depth: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth > 0):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and max_depth >= 1"
            )

    @property
    def n_trees(self) -> int:
        """Minimum number of trees that stays within 90% of the false negative budget."""
        mismatch_rate = np.arange(N_TOKENS + 1) / N_TOKENS
        n_positions, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            path_miss_prob = mismatch_rate + (1 - mismatch_rate) * miss_prob
            miss_prob = path_miss_prob**n_positions * (
                1 - extra_prob + extra_prob * path_miss_prob
            )
        pmf = _binomial_pmf(1 - self.threshold)
        for n_trees in range(1, _MAX_TREES):
            if pmf @ miss_prob**n_trees <= 0.9 * (1 - self.recall):
                return n_trees
        raise ValueError(f"{N_TOKENS} tokens cannot give this recall at this threshold")

    @property
    def max_differences(self) -> int:
        """Maximum sketch distance allowed, using the remaining 10% of the false negative budget."""
        pmf = _binomial_pmf((1 - self.threshold) * (1 - 2.0**-N_PLANES))
        return int(np.searchsorted(np.cumsum(pmf), 1 - 0.1 * (1 - self.recall)))


def find_candidate_groups(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Assign sets (ref, tokens, planes) to groups (group, ref) so that similar sets share a group.

    Pairs are never materialized. Each level is processed for all trees with one count and one skew
    join over (node, ref) rows, which spreads large nodes across partitions. A large node is emitted
    as a group unchanged if splitting on MinHash tokens would barely shrink it, or if it is at the
    maximum depth; ``rare_tokens`` splits those groups further.
    """
    roots = sequence(lit(1).cast("bigint"), lit(forest.n_trees))
    active = sets.select("ref", "tokens", "planes", roots.alias("nodes"))
    leaves = []
    groups = []
    for depth in range(1, forest.max_depth + 1):
        members = _with_node_sizes(
            materialize(_expand_nodes(active, 1 / forest.threshold))
        )
        leaves.append(members.filter(col("size") <= forest.leaf_size))
        oversized = members.filter(col("size") > forest.leaf_size)
        if depth == forest.max_depth or oversized.isEmpty():
            break
        classified = materialize(
            _split_off_dense_clusters(oversized, active.drop("nodes"), forest)
        )
        groups.append(classified.select(explode("families").alias("group"), "ref"))
        active = classified.filter(size("nodes") > 0).drop("families")

    groups.append(oversized.select("group", "ref"))
    groups.append(
        _filter_leaves_by_sketch(
            reduce(DataFrame.union, leaves), sets, forest.max_differences
        )
    )
    return _merge_overlapping_groups(reduce(DataFrame.union, groups))


def merge_similar_groups(members: DataFrame) -> DataFrame:
    """Merge each group (group, ref) into a lower-ID group containing most of its members, if any.

    This avoids repeating comparisons across groups without transitively chaining small groups.
    """
    members, with_lowest = _with_lowest_group(members)
    votes = with_lowest.groupBy("group", "lowest").count()
    target = expr(
        "if(2 * max(count) > sum(count), max_by(lowest, count), group) AS into"
    )
    return _reassign_groups(
        members, votes.groupBy("group").agg(target, F.sum("count").alias("size"))
    )


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``N_TOKENS`` trials with success probability ``p``."""
    counts = np.arange(N_TOKENS + 1)
    coefficients = np.array([math.comb(N_TOKENS, n) for n in counts], float)
    return coefficients * p**counts * (1 - p) ** counts[::-1]


def _expand_nodes(active: DataFrame, avg_positions: float) -> DataFrame:
    """Return the (ref, node) rows of the next tree level.

    Sketch positions are derived by hashing the node ID, so all members of a node use the same ones.
    """
    node, choice = col("node"), col("choice")
    n_choices = floor(avg_positions + pmod(xxhash64(node), lit(2**20)) / 2**20)
    token = col("tokens")[pmod(xxhash64(node, choice), lit(N_TOKENS)).cast("int")]
    return (
        active.select("ref", "tokens", explode("nodes").alias("node"))
        .withColumn("choice", explode(sequence(lit(1), n_choices)))
        .select("ref", xxhash64(node, choice, token).alias("node"))
    )


def _with_node_sizes(members: DataFrame) -> DataFrame:
    """Add each node's ``size`` and its minimum ref as ``group``, dropping singleton nodes."""
    nodes = members.groupBy("node").agg(
        count("*").alias("size"), F.min("ref").alias("group")
    )
    return materialize(
        skew_join(members, materialize(nodes.filter("size > 1")), ["node"], "size")
    )


def _sketch_distance(a: Column, b: Column) -> Column:
    """Count the token positions at which the bit planes of two sketches differ."""
    plane_diffs = (a[n].bitwiseXOR(b[n]) for n in range(N_PLANES))
    return bit_count(reduce(lambda acc, x: acc.bitwiseOR(x), plane_diffs))


def _split_off_dense_clusters(
    oversized: DataFrame, sets: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Separate each set's oversized nodes into dense clusters (``families``) and other ``nodes``.

    A node is a dense cluster, and is not expanded further, if all but a few members have a
    similarity of at least half the threshold to a random pivot member. Very large nodes are
    bucketed, with one pivot per bucket.
    """
    bucket = pmod("ref", ceil(col("size") / _MEMBERS_PER_BUCKET))
    pivot = min_by("planes", "ref").over(Window.partitionBy("node", bucket))
    max_distance = N_TOKENS * (1 - forest.threshold / 2) * (1 - 2.0**-N_PLANES)
    n_outliers = count_if(_sketch_distance(col("planes"), col("drawn")) > max_distance)
    nodes = (
        oversized.join(sets.select("ref", "planes"), "ref")
        .withColumn("drawn", pivot)
        .groupBy("node", "size")
        .agg(
            (n_outliers <= least(col("size") / 8, lit(forest.leaf_size))).alias(
                "is_family"
            )
        )
    )
    return (
        skew_join(oversized.drop("size"), materialize(nodes), ["node"], "size")
        .groupBy("ref")
        .agg(
            expr("collect_set(group) FILTER (WHERE is_family) AS families"),
            expr("collect_list(node) FILTER (WHERE NOT is_family) AS nodes"),
        )
        .join(sets, "ref")
    )


def _filter_leaves_by_sketch(
    leaves: DataFrame, sets: DataFrame, max_differences: int
) -> DataFrame:
    """Keep members whose sketch is close to another in the same leaf.

    Each leaf becomes a group, identified by its minimum remaining ref.
    """

    def are_close(a: Column, b: Column) -> Column:
        n_differences = _sketch_distance(a["planes"], b["planes"])
        return (a["ref"] != b["ref"]) & (n_differences <= max_differences)

    candidates = F.filter(
        "members", lambda a: exists("members", lambda b: are_close(a, b))
    )
    return (
        leaves.join(sets.select("ref", "planes"), "ref")
        .groupBy("node")
        .agg(collect_list(struct("ref", "planes")).alias("members"))
        .select(once(candidates["ref"]).alias("refs"))
        .select(array_min("refs").alias("group"), explode("refs").alias("ref"))
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the lowest-ID group that shares a member with it.

    Every tree finds parts of the same cluster, so merging avoids fetching its texts once per tree.
    """
    members, with_lowest = _with_lowest_group(members)
    mapping = with_lowest.groupBy("group").agg(
        F.min("lowest").alias("into"), count("*").alias("size")
    )
    return _reassign_groups(members, mapping)


def _with_lowest_group(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated members, without and with each ref's ``lowest`` group ID."""
    members = materialize(members.repartition("ref").distinct())
    return members, members.withColumn(
        "lowest", F.min("group").over(Window.partitionBy("ref"))
    )


def _reassign_groups(members: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = skew_join(members, materialize(mapping), ["group"], "size")
    return joined.select(col("into").alias("group"), "ref").distinct()
