"""Connected components for graphs of any diameter."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tablegate.kernels.graph import label_components
from tablegate.operators.skew import skew_join
from tablegate.sources.workspace import materialize

# Maximum number of edges to process in a single task (16 MB).
MAX_TASK_EDGES = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) labels for a graph given as bigint edges (id_a, id_b).

    Each component is labelled with one of its node ids. Nodes missing from the result are
    singleton components. Each step contracts every node into its lowest-ranked neighbour under a
    pseudorandom ordering. This shrinks the graph by a constant factor, even for long paths, until
    it fits in a single task (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges_df = materialize(_normalize_edges(edges_df))
    leader_dfs = []
    while edges_df.count() > MAX_TASK_EDGES:
        leader_dfs.append(materialize(_choose_leaders(edges_df, step=len(leader_dfs))))
        edges_df = materialize(
            _normalize_edges(_contract_edges(edges_df, leader_dfs[-1]))
        )

    labels_df = edges_df.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
    labels_df = materialize(labels_df)
    for leaders_df in reversed(leader_dfs):
        labels_df = materialize(_propagate_labels(leaders_df, labels_df))
    return labels_df


def with_component(rows: DataFrame, id_column: str, labels_df: DataFrame) -> DataFrame:
    """Add each row's ``component`` label, defaulting to the row's own id."""
    labelled_df = rows.join(
        labels_df.withColumnRenamed("node", id_column), id_column, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", id_column))


def clusters_by_shared_keys(
    rows: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return each id with its ``cluster_id`` (the cluster's lowest id) and ``cluster_size``.

    Two rows are connected if they match on any key column; nulls never match. Rows that share a key
    are connected to the lowest id instead of pairwise, which keeps the edge count linear.
    """
    rows = materialize(rows.select(id_column, *keys))

    def build_edges(key: str) -> DataFrame:
        keyed_df = rows.filter(isnotnull(key)).select(col(id_column).alias("id_b"), key)
        min_ids_df = keyed_df.groupBy(key).agg(
            F.min("id_b").alias("id_a"), count("*").alias("n")
        )
        return skew_join(keyed_df, min_ids_df.filter("n > 1"), [key], "n").select(
            "id_a", "id_b"
        )

    labels_df = connected_components(reduce(DataFrame.union, map(build_edges, keys)))
    clusters_df = labels_df.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    node_clusters_df = skew_join(labels_df, clusters_df, ["component"], "cluster_size")
    return rows.join(
        node_clusters_df.withColumnRenamed("node", id_column), id_column, "left"
    ).select(
        id_column,
        coalesce("cluster_id", id_column).alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.filter("id_a != id_b").select(
        least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
    )
    return ordered_df.distinct()


def _choose_leaders(edges_df: DataFrame, step: int) -> DataFrame:
    """Return each node's degree and leader: the lowest-ranked of itself and its neighbours."""

    def rank(node_column: str) -> Column:
        # Rank by id in the first step, so a star centred on its lowest id contracts immediately.
        return xxhash64(node_column, lit(step)) if step else col(node_column)

    directed_edges_df = edges_df.toDF("node", "other").union(
        edges_df.select("id_b", "id_a")
    )
    min_neighbours_df = directed_edges_df.groupBy("node").agg(
        min_by("other", rank("other")).alias("other"), count("*").alias("degree")
    )
    leader = when(rank("other") < rank("node"), col("other")).otherwise(col("node"))
    return min_neighbours_df.select("node", "degree", leader.alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("id_a", "id_b"), ("id_b", "id_a")):
        joined_df = skew_join(
            edges_df,
            leaders_df.withColumnRenamed("node", endpoint),
            [endpoint],
            "degree",
        )
        edges_df = joined_df.select(col("leader").alias(endpoint), other_endpoint)
    return edges_df


def _propagate_labels(leaders_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Propagate each leader's component label to the nodes that were contracted into it."""
    leader_labels_df = with_component(
        leaders_df.groupBy("leader").count(), "leader", labels_df
    )
    return skew_join(leaders_df, leader_labels_df, ["leader"], "count").select(
        "node", "component"
    )
