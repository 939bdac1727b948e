"""Near-duplicate detection: Chosen Path candidate generation, verified on full shingle sets."""

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tablegate.kernels.graph import label_components
from tablegate.llm import rare_tokens, shingles
from tablegate.llm.chosen_path import (
    ChosenPathForest,
    find_candidate_groups,
    merge_similar_groups,
)
from tablegate.llm.frames import (
    as_bytes,
    pack_row,
    make_text_udf,
    unpack_row,
    with_struct_fields,
)
from tablegate.operators.components import connected_components, with_component
from tablegate.operators.ranking import first_rows
from tablegate.operators.skew import skew_join
from tablegate.sources.workspace import materialize, stage

# Approximate document and byte limits for the blocks a candidate group is split into. A task
# compares one or two blocks at a time.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 2**21
# Approximate size of the sample replicated to all of a group's blocks, as a fraction of one block.
_REGROUP_SAMPLE_FRACTION = 1 / 16


def find_duplicate_clusters(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row, dropping other columns.

    Two documents share an edge if the Jaccard similarity of their shingle sets, after ASCII
    lowercasing, is at least the forest's threshold. ``component_id`` is the minimum id in the
    connected component, and only that document is kept. Every edge is verified exactly, identical
    sets are always connected, and any other edge is found with at least the forest's recall.

    A text with fewer than ``shingle_words`` words is a single shingle, and null or blank text has
    no shingles. Rows without shingles or with a null id match nothing and are kept. Rows that share
    an id are treated as one document, with the edges of all its texts. Empty input returns an empty
    DataFrame.
    """
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("ref"))
    sketch_udf = make_text_udf(
        partial(shingles.sketch, shingle_words), shingles.SKETCH_SCHEMA
    )
    sketches = stage(with_struct_fields(texts, sketch_udf("text")).drop("text"))

    # Deduplicate identical shingle sets so that only the first copy is indexed in the forest.
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representative = F.min(
        struct(col("doc_id").alias("id_a"), "ref", "tokens", "planes")
    ).alias("first")
    distinct_sets = eligible.groupBy("digest").agg(
        representative, count("*").alias("n_copies")
    )
    distinct_sets = stage(distinct_sets.select("digest", "n_copies", "first.*"))
    duplicated_sets = distinct_sets.filter("n_copies > 1").select(
        "digest", "n_copies", "id_a"
    )
    exact_duplicates = skew_join(
        eligible.select("doc_id", "digest"), duplicated_sets, ["digest"], "n_copies"
    )

    groups = materialize(find_candidate_groups(distinct_sets, forest))
    edges = _verify_candidates(
        texts, groups, Fraction(str(forest.threshold)), shingle_words
    )
    min_ids = _min_id_per_component(
        edges.union(exact_duplicates.select("id_a", "doc_id"))
    )
    # Null ids have no match either way; using the hash as their join key avoids partition skew.
    joined = sketches.withColumn("id", coalesce("doc_id", "ref")).join(
        min_ids, "id", "left"
    )
    component_id = when(isnotnull("doc_id"), coalesce("lowest", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows that ``find_duplicate_clusters`` keeps, deduplicated by id and text."""
    duplicates = find_duplicate_clusters(docs, forest, shingle_words).filter("NOT kept")
    # Hash rows with a null id to avoid skew. The literal is needed because a null text alone would
    # hash to a small number, which could collide with a real id.
    join_key = coalesce("doc_id", xxhash64("text", lit("no id")))
    packed = pack_row(docs, key=join_key, content=xxhash64("doc_id", "text"))
    retained = packed.join(
        duplicates.select(col("doc_id").alias("key")), "key", "left_anti"
    )
    return unpack_row(first_rows(retained, ["content"], 1, by=["key", "content"]))


def _verify_candidates(
    texts: DataFrame, groups: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return enough verified edges (id_a, id_b) to connect all similar documents in each group.

    Most groups fit in a single block. Members of oversized groups are regrouped by their rarest
    shingles, so only true clusters of near-duplicates stay together. Such a cluster's shortest
    member and a small sample are replicated to all its blocks, which connects most of it in linear
    time. Only members outside the largest component are then compared with every block, since no
    other edge can change the components.
    """
    compare_tiles = partial(_link_within_tiles, threshold, shingle_words)
    candidates = texts.join(groups, "ref", "left_semi")
    weight = greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / BLOCK_DOCUMENTS))
    deduplicated = first_rows(candidates, ["doc_id"], 1, by=["ref"])
    with_sizes = deduplicated.withColumn("n_bytes", octet_length("text"))
    texts = stage(with_sizes.withColumn("weight", weight))

    members = _with_group_stats(groups, texts)
    is_oversized = col("size") > BLOCK_DOCUMENTS
    if not (oversized := members.filter(is_oversized)).isEmpty():
        oversized_texts = stage(texts.join(oversized, "ref", "left_semi"))
        subgroups = merge_similar_groups(
            rare_tokens.regroup_by_rare_shingles(
                oversized_texts, threshold, shingle_words
            )
        )
        members = members.filter(~is_oversized).union(
            _with_group_stats(subgroups, oversized_texts).filter("size > 1")
        )

    is_sampled = (
        pmod(xxhash64("ref"), col("n_blocks") * round(1 / _REGROUP_SAMPLE_FRACTION))
        == 0
    )
    is_replicated = is_sampled | (col("ref") == col("shortest"))
    blocks = when(is_replicated, _all_blocks("n_blocks")).otherwise(
        array(_assigned_block("n_blocks"))
    )
    edges = compare_tiles(
        members.select("ref", "group", explode(blocks).alias("tile")), texts
    )

    multi_block_members = members.filter("n_blocks > 1")
    if multi_block_members.isEmpty():
        return edges
    labeled = materialize(
        with_component(multi_block_members, "doc_id", connected_components(edges))
    )
    return edges.union(compare_tiles(_tile_unmatched_members(labeled), texts))


def _with_group_stats(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's doc_id and weight, and its group's n_blocks, size and shortest member."""
    members = groups.join(texts.select("ref", "doc_id", "n_bytes", "weight"), "ref")
    group_stats = members.groupBy("group").agg(
        _n_blocks().alias("n_blocks"),
        count("*").alias("size"),
        F.min(struct("n_bytes", "ref"))["ref"].alias("shortest"),
    )
    return materialize(skew_join(members, materialize(group_stats), ["group"], "size"))


def _n_blocks() -> Column:
    # Sum as decimals so that the result does not depend on aggregation order.
    return ceil(F.sum(least("weight", lit(1)).cast("decimal(10, 9)"))).cast("bigint")


def _assigned_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("group", "ref"), col(n_blocks_col))


def _all_blocks(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _tile_unmatched_members(members: DataFrame) -> DataFrame:
    """Return (ref, group, tile), pairing each block of unmatched members with each group block."""
    component_sizes = members.groupBy("group", "component").count()
    largest = F.max(struct("count", "component"))["component"]
    main_components = component_sizes.groupBy("group").agg(
        largest.alias("main"), F.sum("count").alias("n")
    )
    members = materialize(
        skew_join(members, materialize(main_components), ["group"], "n").drop("n")
    )

    is_unmatched = col("component") != col("main")
    unmatched_by_group = members.filter(is_unmatched).groupBy("group")
    unmatched_stats = unmatched_by_group.agg(
        _n_blocks().alias("n_stray_blocks"), F.max("size").alias("n")
    )

    def tile_id(unmatched_block: Column, block: Column) -> Column:
        return unmatched_block * col("n_blocks") + block

    member_tiles = transform(
        _all_blocks("n_stray_blocks"), lambda i: tile_id(i, _assigned_block("n_blocks"))
    )
    unmatched_tiles = transform(
        _all_blocks("n_blocks"), lambda i: tile_id(_assigned_block("n_stray_blocks"), i)
    )
    tiles = when(is_unmatched, array_union(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    joined = skew_join(members, materialize(unmatched_stats), ["group"], "n")
    return joined.select("ref", "group", explode(tiles).alias("tile"))


def _link_within_tiles(
    threshold: Fraction, shingle_words: int, tiles: DataFrame, texts: DataFrame
) -> DataFrame:
    """Compare all texts within each tile and keep a spanning forest of the resulting edges."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = shingles.shingle_sets(as_bytes(tile["text"]), shingle_words)
        left, right = shingles.find_similar_pairs(shingle_sets, threshold)
        ids = tile["doc_id"].to_numpy()
        edges = pa.table({"id_a": ids[left], "id_b": ids[right]})
        if len(edges) < len(ids):
            return edges
        star_edges = pa.Table.from_batches(label_components(edges.to_batches()))
        return star_edges.rename_columns(edges.column_names)

    tile_texts = tiles.join(texts, "ref").select("group", "tile", "doc_id", "text")
    return materialize(
        tile_texts.groupBy("group", "tile").applyInArrow(
            find_edges, "id_a long, id_b long"
        )
    )


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges)
    component_stats = labels.groupBy("component").agg(
        expr("min(node) lowest"), expr("count(*) n")
    )
    return skew_join(
        labels, materialize(component_stats), ["component"], "n"
    ).selectExpr("node id", "lowest")
