"""Fuzzy text joins. Candidate pairs are generated from signatures or tries, then scored exactly.

``find_similar_pairs`` and ``find_best_matches`` have no false negatives.
``find_similar_trigram_pairs`` trades a small, bounded loss of recall for a search cost that is
independent of text length.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablegate.functions.columns import ColumnOrName, as_column, once
from tablegate.kernels import mates, strings
from tablegate.operators.buckets import (
    CROWDED_ROWS,
    split_by_buckets,
    refined,
    filter_bucket_pairs,
)
from tablegate.operators.skew import (
    skew_join,
    adaptive_join,
    add_column_suffix,
    tiled_join,
)
from tablegate.operators.text_index import TextIndex, sample_texts
from tablegate.session import shuffle_width
from tablegate.sources.workspace import materialize

# False positives grow quadratically with bucket size, so larger buckets are split using more
# selective signatures. Each entry is (minimum bucket size, signature selectivity).
SHARPNESS = ((2_000_000, 8), (100_000, 6), (3_000, 4), (0, 2))

# Above this many texts, each would need hundreds of signatures. Short texts are instead shuffled
# with about a dozen coarse signatures per level, and the selective ones are computed in each task.
JOINED_TEXTS = 50_000
_COARSE_SIGNATURE_DEPTH = 2

# Maximum bucket size for a single task: for texts, whose signatures the task can recompute, and
# for rows that only carry a sketch.
SIFTED_TEXTS = 200_000
SIFTED_SKETCHES = 50_000

# Edit distance limits to try first. A probe matched within one of them skips the wider searches.
NARROW_SEARCHES = (1, 3)

# Indexing a text costs as much as dozens of comparisons. Above INDEXED_TEXTS texts in total, small
# blocks with at most FEW_TEXTS probes or at most FEW_TEXTS entries are therefore compared pairwise.
INDEXED_TEXTS = 50_000
FEW_TEXTS = 32
_SMALL_BLOCK_SIZE = 10_000

_SIGNATURE_BATCH_CHARS = 2**17


class SimilarityMeasure(ABC):
    """Base class for a text similarity metric and its match threshold."""

    substitutes: bool

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold lies in (0, 1], not at {threshold}"
            )
        self.threshold = threshold
        self.budget = strings.EditBudget(1 - Fraction(str(threshold)), self.substitutes)

    @abstractmethod
    def score(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """Return the similarity score, or null if it is below the threshold."""

    def may_hold(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """Return a cheap prefilter condition that never rejects a similar pair."""
        limit = self.max_distance(F.length(a), F.length(b))
        return call_function("levenshtein", a, b, limit) >= 0

    def max_distance(self, length_a: Column, length_b: Column) -> Column:
        """Return the maximum edit distance between similar texts of the given lengths."""
        base_length = (
            greatest(length_a, length_b) if self.substitutes else length_a + length_b
        )
        # Use integer arithmetic so that a pair exactly at the threshold is not lost to rounding.
        numer, denom = self.budget.slack.as_integer_ratio()
        return call_function(
            "div", base_length.cast("bigint") * numer, lit(denom)
        ).cast("int")

    def reach(self, length: Column, similarity: Column) -> Column:
        """Return the edit radius that covers all matches with at least the given similarity."""
        edits = length * (1 - similarity) / similarity * (1 if self.substitutes else 2)
        return floor(edits + 1e-6).cast("int")

    def max_flips(self, length_a: Column, length_b: Column) -> Column:
        """Return the maximum sketch Hamming distance, or -1 if the lengths rule out a match."""
        edits = self.max_distance(length_a, length_b)
        gap = F.abs(length_a - length_b)
        return when(gap > edits, -1).otherwise(
            2 * edits - gap if self.substitutes else edits
        )


class SequenceRatio(SimilarityMeasure):
    """Twice the number of characters in longest-common-substring matches, over the total length.

    The score is not symmetric: swapping the two texts can change it.
    """

    substitutes = False

    def score(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
        count_matches = arrow_udf(
            strings.matching_characters, "int"
        ).asNondeterministic()
        total_length = F.length(a) + F.length(b)
        ratio = when(total_length == 0, 1.0).otherwise(
            count_matches(a, b) * 2 / total_length
        )
        return get(F.filter(array(ratio), lambda value: value >= self.threshold), 0)


class Levenshtein(SimilarityMeasure):
    """Normalized Levenshtein similarity: 1 - distance / length of the longer text."""

    substitutes = True

    def score(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        distance = levenshtein(a, b)
        similarity = 1 - distance / greatest(F.length(a), F.length(b), lit(1))
        return when(distance <= self.max_distance(F.length(a), F.length(b)), similarity)


def find_similar_pairs(
    texts: DataFrame, measure: SimilarityMeasure, block: Sequence[str] = ()
) -> DataFrame:
    """Find all similar pairs of distinct texts (id, text), using ``block`` as the blocking key.

    Returns the columns id_a, id_b, text_a, text_b and similarity, with id_a < id_b.
    """

    @arrow_udf(strings.SIGNATURES_TYPE)
    def level_signatures_udf(text: pa.Array) -> pa.Array:
        return strings.level_signatures(text, budget)

    budget = measure.budget
    texts = texts.select("id", "text", *block).filter("text IS NOT NULL")
    signed = materialize(
        _compute_signatures(texts, level_signatures_udf("text"), block)
    )
    signer = strings.SignatureGenerator(budget, sample_texts(signed))
    levels = _explode_signature_buckets(signed, "text").withColumnRenamed(
        "signature", "level"
    )
    candidate_dfs = []
    if signed.count() > JOINED_TEXTS:
        sizes = (
            levels.filter(col("level") < strings.LONG_LEVEL).groupBy("bucket").count()
        )
        hot_buckets = materialize(
            sizes.toDF("bucket", "size").filter(col("size") > CROWDED_ROWS)
        )
        regular_rows, hot_rows = split_by_buckets(
            levels, hot_buckets, hot_buckets.count()
        )
        levels = regular_rows.drop("size")
        candidate_dfs.append(_find_pairs_in_large_buckets(hot_rows, signer))
    members, largest = refined(levels, partial(_with_edit_signatures, signer))
    candidate_dfs.append(_find_close_sketch_pairs(members, measure.max_flips, largest))
    pairs = _with_texts(
        reduce(DataFrame.union, candidate_dfs), signed.select(texts.columns)
    )
    for name in block:
        pairs = pairs.filter(col(f"{name}_a") == col(f"{name}_b"))
    return _score_pairs(pairs.select("id_a", "id_b", "text_a", "text_b"), measure)


def find_best_matches(
    probes: DataFrame,
    entries: DataFrame,
    measure: SimilarityMeasure,
    block: Sequence[str] = (),
) -> DataFrame:
    """Add the ``matched_id`` and ``similarity`` of the most similar entry to each probe.

    ``probes`` needs a ``text`` column and ``entries`` needs ``id`` and ``text``. Matches must have
    equal ``block`` columns. Ties are broken by lowest id, and nulls never match. Probe texts are
    deduplicated, and only those without an exact match are searched. The search uses a
    ``TextIndex`` unless the block is small enough to compare pairwise.
    """
    keys = [*block, "text"]
    probes = materialize(probes)
    combined = entries.select(*keys, "id", lit(0).alias("n_probes")).unionByName(
        probes.select(*keys, lit(1).alias("n_probes")), allowMissingColumns=True
    )
    texts = materialize(
        combined.dropna(subset=keys)
        .groupBy(keys)
        .agg(F.min("id").alias("id"), F.sum("n_probes").alias("n_probes"))
        .withColumn(
            "_block", to_json(array(*(as_column(b).cast("string") for b in block)))
        )
    )
    nearest = _find_nearest_entries(
        texts.selectExpr("_block AS block", "text", "id"), measure
    )
    matches = (
        texts.filter("n_probes > 0")
        .join(nearest.withColumnRenamed("block", "_block"), ["_block", "text"], "left")
        .select(
            *keys,
            "n_probes",
            coalesce("id", "nearest_id").alias("matched_id"),
            when(isnull("id"), col("similarity")).otherwise(1.0).alias("similarity"),
        )
    )
    joined = skew_join(
        probes, materialize(matches), keys, "n_probes", keep_unmatched=True
    )
    return joined.drop("n_probes")


def find_similar_trigram_pairs(
    texts: DataFrame, threshold: float, recall: float = 0.98, band_size: int = 6
) -> DataFrame:
    """Find pairs of distinct texts with a trigram Jaccard similarity of at least ``threshold``.

    Candidates come from MinHash LSH. Pairs have id_a < id_b and an exact ``similarity``. A pair at
    the threshold is found with probability at least ``recall``, and more similar pairs almost
    always; the outcome depends only on the two texts. A larger ``band_size`` produces more
    signatures but fewer false positives, which suits billions of texts. Texts shorter than three
    characters are excluded.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie strictly between 0 and 1")
    texts = materialize(texts.select("id", "text")).filter(F.length("text") >= 3)
    # Allocate 90% of the false negative budget to LSH banding and 10% to the sketch filter.
    n_bands = math.ceil(
        math.log(0.9 * (1 - recall)) / math.log(1 - threshold**band_size)
    )
    bits = strings.SKETCH_BITS
    p_flip = (1 - threshold) / 2
    pmf = [
        math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
        for n in range(bits + 1)
    ]
    max_hamming = int(np.searchsorted(np.cumsum(pmf), 1 - 0.1 * (1 - recall)))

    @arrow_udf(strings.SIGNATURES_TYPE)
    def minhash_udf(text: pa.Array) -> pa.Array:
        return strings.minhash_signatures(text, n_bands, band_size)

    def find_candidates(rows: pa.Table) -> mates.PairBatches:
        sketch_words = [rows[name].to_numpy() for name in ("sketch_low", "sketch_high")]
        return mates.find_close_sketch_pairs(
            rows["bucket"].to_numpy(), sketch_words, max_hamming
        )

    signed = materialize(_compute_signatures(texts, minhash_udf("text")).drop("text"))
    members = _explode_signature_buckets(signed).drop("length", "signature")

    def trigrams(column: str) -> Column:
        return regexp_extract_all(column, lit("(?s)(?=(...))."), 1)

    jaccard = "size(array_intersect(a, b)) / size(array_union(a, b))"
    return (
        _with_texts(
            filter_bucket_pairs(members, find_candidates, SIFTED_SKETCHES), texts
        )
        .select(
            "id_a", "id_b", trigrams("text_a").alias("a"), trigrams("text_b").alias("b")
        )
        .select("id_a", "id_b", once(expr(jaccard)).alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def _find_nearest_entries(texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return block, text, nearest_id and similarity for the probes (rows with a null id).

    Probes without a match may be omitted.
    """
    if texts.count() <= INDEXED_TEXTS:
        return _find_nearest_in_index(texts, measure)
    min_side_count = least(count("id"), count_if(isnull("id")))
    blocks = texts.groupBy("block").agg(
        count("*").alias("size"), min_side_count.alias("fewer")
    )
    searchable = materialize(
        adaptive_join(texts, blocks.filter("fewer > 0"), ["block"], "size")
    )
    is_small = (col("fewer") <= FEW_TEXTS) & (col("size") <= _SMALL_BLOCK_SIZE)
    small, large = (
        searchable.filter(cond).select(texts.columns) for cond in (is_small, ~is_small)
    )

    probes = small.filter("id IS NULL").selectExpr("block", "text AS text_a")
    entries = add_column_suffix(small.filter("id IS NOT NULL"), "_b", keep=["block"])
    # These rows are small but expensive to compare, so prevent AQE from coalescing partitions.
    repartitioned = entries.repartition(shuffle_width(texts.sparkSession), "block")
    scored = _score_pairs(repartitioned.join(probes, "block"), measure)
    matches = _select_best_match(scored.select("block", "text_a", "id_b", "similarity"))
    return (
        matches
        if large.isEmpty()
        else matches.union(_find_nearest_in_index(large, measure))
    )


def _select_best_match(scores: DataFrame) -> DataFrame:
    """Keep the best (block, text, id, similarity) row per block and text; lowest id breaks ties."""
    columns = ["block", "text", "nearest_id", "similarity"]
    sort_key = when(isnotnull("similarity"), struct(-col("similarity"), "nearest_id"))
    by_text = scores.toDF(*columns).groupBy("block", "text")
    return by_text.agg(min_by("nearest_id", sort_key), F.max("similarity")).toDF(
        *columns
    )


def _find_nearest_in_index(texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return block, text, nearest_id and similarity for each probe (row with a null id).

    nearest_id and similarity are null if there is no match. Each pass raises the edit distance
    limit, while the best match so far reduces the radius that still has to be searched.
    """
    index = TextIndex.of(texts.filter("id IS NOT NULL"))
    unmatched_exprs = [
        "block",
        "text",
        "id AS nearest_id",
        "double(NULL) AS similarity",
    ]
    pending = texts.filter("id IS NULL").selectExpr(*unmatched_exprs)
    resolved_dfs = []
    min_similarity = coalesce("similarity", lit(measure.threshold))
    radius = measure.reach(F.length("text"), min_similarity)
    for limit in [*map(lit, NARROW_SEARCHES), radius]:
        probes = pending.withColumn("edits", least(radius, limit)).filter("edits > 0")
        if probes.isEmpty():
            break
        matches = _score_pairs(index.candidates(probes, measure.budget), measure)
        scores = pending.union(matches.select("block", "text_a", "id_b", "similarity"))
        best_matches = materialize(_select_best_match(scores))
        resolved_dfs.append(best_matches.filter(radius <= limit))
        pending = best_matches.filter(radius > limit)
    return reduce(DataFrame.union, resolved_dfs, pending)


def _with_edit_signatures(
    signer: strings.SignatureGenerator, members: DataFrame, depth: int
) -> DataFrame:
    """Add ``signatures`` for each text's level, with selectivity based on the bucket ``size``."""
    min_sizes, choices = zip(*SHARPNESS)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["length"].to_numpy()) // _SIGNATURE_BATCH_CHARS
            for rows in (
                batch.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
            ):
                selectivity = np.select(
                    [rows["size"].to_numpy() >= n for n in min_sizes], choices
                )
                sigs = signer.signatures(
                    rows["text"], rows["level"].to_numpy(), selectivity, depth
                )
                yield rows.append_column("signatures", sigs)

    schema = members.withColumn("signatures", lit(None).cast("array<bigint>")).schema
    return members.mapInArrow(add_signatures, schema)


def _find_pairs_in_large_buckets(
    levels: DataFrame, signer: strings.SignatureGenerator
) -> DataFrame:
    """Return id pairs of short texts that share a bucket and are within the edit budget.

    The result may include a few false positives.
    """

    @arrow_udf("array<bigint>")
    def signature_udf(text: pa.Array, level: pa.Array) -> pa.Array:
        return signer.signatures(
            text, level.to_numpy(), np.full(len(text), _COARSE_SIGNATURE_DEPTH), 0
        )

    signed = levels.withColumn(
        "signatures", signature_udf.asNondeterministic()("text", "level")
    )
    sketch = expr("sketch_low ^ sketch_high AS sketch")
    members = (
        materialize(
            signed.select("id", "text", "level", sketch, "bucket", "signatures")
        )
        .withColumn("signature", explode("signatures"))
        .selectExpr(
            "id", "text", "level", "sketch", "xxhash64(bucket, signature) AS bucket"
        )
    )
    return filter_bucket_pairs(
        members, partial(mates.within_budget, signer=signer), SIFTED_TEXTS
    )


def _compute_signatures(
    texts: DataFrame, signature_expr: Column, block: Sequence[str] = ()
) -> DataFrame:
    block_key = xxhash64(lit(0), *block).alias("block_key")
    return (
        texts.repartition(shuffle_width(texts.sparkSession), "text", *block)
        .withColumn("signed", signature_expr)
        .select(*texts.columns, F.length("text").alias("length"), block_key, "signed.*")
    )


def _explode_signature_buckets(signed: DataFrame, *keep: str) -> DataFrame:
    """Explode to one row per ``signature``, hashed with the block key to form a ``bucket``."""
    bucket = xxhash64("block_key", "signature").alias("bucket")
    exploded = signed.withColumn("signature", explode("signatures"))
    return exploded.select(
        "id", "length", "sketch_low", "sketch_high", *keep, "signature", bucket
    )


def _find_close_sketch_pairs(
    members: DataFrame, max_hamming: Callable[..., Column], largest: int
) -> DataFrame:
    """Return id pairs with similar sketches, once per shared bucket.

    Most pairs in a bucket are false positives. The join condition drops those whose sketch Hamming
    distance exceeds the ``max_hamming`` allowed for their lengths.
    """
    sketches = members.select("bucket", "id", "length", "sketch_low", "sketch_high")
    hamming = "bit_count(sketch_low_a ^ sketch_low_b) + bit_count(sketch_high_a ^ sketch_high_b)"
    are_close = expr(hamming) <= max_hamming(col("length_a"), col("length_b"))
    sides = (
        add_column_suffix(sketches, suffix, keep=["bucket"]) for suffix in ("_a", "_b")
    )
    condition = expr("id_a < id_b") & are_close
    return tiled_join(*sides, "bucket", condition, largest=largest).select(
        "id_a", "id_b"
    )


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate the id pairs and join in the text for each side."""
    # Pairs are small but expensive to score, so prevent AQE from coalescing partitions by size.
    repartitioned = pairs.repartition(shuffle_width(texts.sparkSession), "id_a", "id_b")
    with_text_a = repartitioned.distinct().join(add_column_suffix(texts, "_a"), "id_a")
    return with_text_a.join(add_column_suffix(texts, "_b"), "id_b")


def _score_pairs(pairs: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    return (
        pairs.filter(measure.may_hold("text_a", "text_b"))
        .withColumn("similarity", measure.score("text_a", "text_b"))
        .filter("similarity IS NOT NULL")
    )
