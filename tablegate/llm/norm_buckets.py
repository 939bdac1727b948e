"""Top-k inner product search over sparse integer vectors (LEMP: Teflioudi et al., 2015).

Vectors arrive in buckets, by descending norm. Each query's threshold is its k-th best score so far.
By the Cauchy-Schwarz inequality, a vector with too small a norm cannot reach the threshold, which
prunes either a whole bucket and all later ones, or the tail of a bucket. For the remaining vectors,
a partial score is computed on the query's highest-impact coordinates and an upper bound on the
rest. Only vectors that could still reach the threshold are scored exactly, in integer arithmetic.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablegate.llm.words import ranges

# Bounds are doubles, so inflate them by far more than any floating-point rounding error.
_BOUND_SAFETY_FACTOR = 1 + 1e-6
# Maximum fraction of the threshold contributed by coordinates that are bounded instead of summed.
_BOUNDED_SHARE = 0.25

# Sorts by descending score, then by id with nulls last.
_HIT_DTYPE = np.dtype(
    [("loss", np.int64), ("has_no_id", np.bool_), ("doc_id", np.int64)]
)


class Query(NamedTuple):
    """A sparse query: positive weights on distinct coordinates, and the minimum score to return."""

    coordinates: np.ndarray
    weights: np.ndarray
    floor: int = 1


class TopKSearcher:
    """Track the top ``k`` vectors per query. ``tally`` counts pruned and scored pairs."""

    def __init__(self, queries: Sequence[Query], n_coordinates: int, k: int):
        self._queries = queries
        self._k = k
        self._dense = np.zeros(n_coordinates, np.int64)
        self._norms = (
            np.array([np.linalg.norm(query.weights) for query in queries])
            * _BOUND_SAFETY_FACTOR
        )
        self._to_beat = np.array([query.floor for query in queries], np.int64)
        self._hits = [np.empty(0, _HIT_DTYPE)] * len(queries)
        self.tally = Counter()

    def offer(self, vectors: pa.RecordBatch) -> None:
        """Search a bucket of non-empty vectors (doc_id, norm, coordinates, values).

        The vectors must be sorted by descending norm.
        """
        norms = vectors["norm"].to_numpy()
        active_queries = np.flatnonzero(self._norms * norms[0] >= self._to_beat)
        self.tally["too_short"] += (len(self._queries) - len(active_queries)) * len(
            vectors
        )
        bucket = _NormBucket(vectors) if len(active_queries) else None
        for query_index in active_queries:
            query = self._queries[query_index]
            threshold = self._to_beat[query_index]
            n_eligible = np.searchsorted(
                -norms, -threshold / self._norms[query_index], "right"
            )
            candidates = bucket.contenders(query, n_eligible, threshold, self._k)
            self.tally.update(
                too_short=len(norms) - n_eligible, bounded=n_eligible - len(candidates)
            )
            self.tally["scored"] += len(candidates)
            if len(candidates):
                self._dense[query.coordinates] = query.weights
                self._admit(query_index, bucket.hits(candidates, self._dense))
                self._dense[query.coordinates] = 0

    def result(self) -> pa.RecordBatch:
        """Return (query, doc_id, score), where ``query`` is the index of the query."""
        hits = np.concatenate([np.empty(0, _HIT_DTYPE), *self._hits])
        query_indices = np.repeat(
            np.arange(len(self._hits)), list(map(len, self._hits))
        )
        ids = pa.array(hits["doc_id"].copy(), mask=hits["has_no_id"].copy())
        return pa.record_batch(
            {"query": query_indices, "doc_id": ids, "score": -hits["loss"]}
        )

    def _admit(self, query_index: int, hits: np.ndarray) -> None:
        qualifying = hits[-hits["loss"] >= self._to_beat[query_index]]
        top_k = self._hits[query_index] = np.sort(
            np.concatenate([self._hits[query_index], qualifying])
        )[: self._k]
        if len(top_k) == self._k:
            self._to_beat[query_index] = -top_k["loss"][-1]


class _NormBucket:
    """Vectors stored by row and as an inverted index, with the maximum value per coordinate."""

    def __init__(self, vectors: pa.RecordBatch):
        self._ids = vectors["doc_id"].fill_null(0).to_numpy()
        self._has_no_id = vectors["doc_id"].is_null().to_numpy(zero_copy_only=False)
        self._norms = vectors["norm"].to_numpy() * _BOUND_SAFETY_FACTOR
        self._sizes = vectors["values"].value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._coordinates, self._values = (
            vectors[name].flatten().to_numpy().astype(np.int64)
            for name in ("coordinates", "values")
        )

        keys = np.sort(self._coordinates << 32 | np.arange(len(self._values)))
        order = keys & 2**32 - 1
        list_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        self._listed = keys[list_starts] >> 32
        self._list_starts = list_starts
        self._list_sizes = np.diff(list_starts, append=len(keys))
        self._list_rows = np.repeat(np.arange(len(vectors)), self._sizes)[order]
        self._list_values = self._values[order].astype(float)
        self._highest = np.maximum.reduceat(self._list_values, list_starts)

    def contenders(
        self, query: Query, n_rows: int, threshold: int, k: int
    ) -> np.ndarray:
        """Return the rows among the first ``n_rows`` whose upper bound could reach the top k."""
        list_ids = np.searchsorted(self._listed, query.coordinates).clip(
            max=len(self._listed) - 1
        )
        is_indexed = self._listed[list_ids] == query.coordinates
        list_ids = list_ids[is_indexed]
        weights = query.weights[is_indexed].astype(float)
        order = np.argsort(weights * self._highest[list_ids])
        list_ids = list_ids[order]
        weights = weights[order]
        upper_bounds = np.append(0, np.cumsum(weights * self._highest[list_ids]))
        n_bounded = np.searchsorted(upper_bounds, _BOUNDED_SHARE * threshold) - 1

        sizes = self._list_sizes[list_ids[n_bounded:]]
        postings = ranges(self._list_starts[list_ids[n_bounded:]], sizes)
        rows = self._list_rows[postings]
        values = self._list_values[postings]
        partial_scores = np.bincount(
            rows, values * np.repeat(weights[n_bounded:], sizes), n_rows
        )[:n_rows]
        residual_sq_norms = (
            self._norms[:n_rows] ** 2 - np.bincount(rows, values**2, n_rows)[:n_rows]
        )
        residual_bounds = np.minimum(
            np.linalg.norm(weights[:n_bounded]) * residual_sq_norms**0.5,
            upper_bounds[n_bounded],
        )
        # Partial scores are lower bounds on the full scores, so they can raise the threshold.
        threshold = max(
            threshold, np.partition(partial_scores, -k)[-k] if n_rows >= k else 0
        )
        return np.flatnonzero(
            (partial_scores + residual_bounds) * _BOUND_SAFETY_FACTOR >= threshold
        )

    def hits(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score the given rows exactly against a dense weight vector and return them as hits."""
        sizes = self._sizes[rows]
        hits = np.empty(len(rows), _HIT_DTYPE)
        entries = ranges(self._starts[rows], sizes)
        products = weights[self._coordinates[entries]] * self._values[entries]
        hits["loss"] = -np.add.reduceat(products, np.cumsum(sizes) - sizes)
        hits["has_no_id"], hits["doc_id"] = self._has_no_id[rows], self._ids[rows]
        return hits
