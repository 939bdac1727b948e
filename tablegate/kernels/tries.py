"""Trie search with a bounded edit distance over one page of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablegate.kernels.ragged import Texts, ranges
from tablegate.kernels.strings import EditBudget

# A traversal step that would compute more edit-distance cells than this is split into batches.
STEP_CELLS = 2**21

# Each allowed edit doubles the node size up to which comparing the rows' sketches is cheaper than
# descending further.
_MAX_DOUBLINGS = 7

_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class TrieForest:
    """One trie over the ``key`` column for each distinct ``tree`` value in ``rows``.

    The rows are sorted, so a node is just the range of rows that share a prefix. ``steps`` counts
    the nodes and rows visited by searches.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("tree", "ascending"), ("key", "ascending")])
        self.steps = 0
        self._keys = Texts(self.rows["key"])
        trees = self.rows["tree"].combine_chunks().dictionary_encode()
        self._trees = trees.dictionary
        self._roots = np.searchsorted(
            trees.indices.to_numpy(), np.arange(len(self._trees) + 1)
        )
        self._shared = np.append(self._keys.shared_with_previous(), -1)
        self._shared[self._roots] = -1

    def stems(self) -> pa.Table:
        """Return a few (tree, key) prefixes that cover this page and barely overlap other pages.

        Only the first and last trees can extend beyond the page. Their keys are truncated just
        after they diverge from both the first and the last key.
        """
        lcp = self._shared[1:-1]
        lcp_first = np.minimum.accumulate(np.concatenate([lcp[:1], lcp]))
        lcp_last = np.minimum.accumulate(np.concatenate([lcp, lcp[-1:]])[::-1])[::-1]
        lengths = (
            np.maximum(lcp_first, lcp_last) + 1 if len(lcp) else self._keys.lengths
        )
        starts = np.flatnonzero(self._shared[:-1] < lengths)
        selected = self.rows.take(starts)
        prefixes = [
            key[:n] for key, n in zip(selected["key"].to_pylist(), lengths[starts])
        ]
        return pa.table(
            {"tree": selected["tree"], "key": pa.array(prefixes, selected["key"].type)}
        )

    def reached(
        self, queries: pa.Table, budget: EditBudget, sifting: bool = False
    ) -> _PairBatches:
        """Yield (query, row) index pairs, descending each trie until a node holds a single row.

        A query has a ``tree``, a ``key`` and a maximum number of ``edits``, of which at most
        ``lead_edits`` may fall in its first ``lead`` characters. It reaches every row whose key is
        a prefix of a text within these limits. With ``sifting``, the descent stops early at small
        nodes and yields all of their rows.
        """
        tree_ids = pc.index_in(queries["tree"], self._trees).fill_null(-1).to_numpy()
        tables = _DistanceTables(
            queries, substitution_cost=1 if budget.substitutes else 2
        )
        magnitudes = np.where(tree_ids < 0, -1, np.frexp(tables.edits)[1])
        for magnitude in np.unique(magnitudes[magnitudes >= 0]):
            query_ids = np.flatnonzero(magnitudes == magnitude)
            leaf_size = (
                2 ** min(tables.edits[query_ids].max(), _MAX_DOUBLINGS)
                if sifting
                else 1
            )
            yield from self._walk(tables, query_ids, tree_ids[query_ids], leaf_size)

    def candidates(self, queries: pa.Table, budget: EditBudget) -> _PairBatches:
        """Yield the ``reached`` pairs that pass the length, sketch and alignment filters."""
        query_keys = Texts(queries["key"])
        edits = queries["edits"].to_numpy()
        sketches = list(zip(query_keys.sketches(), self._keys.sketches()))
        for query_ids, row_ids in self.reached(queries, budget, sifting=True):
            hamming = sum(
                np.bitwise_count(q[query_ids] ^ r[row_ids]) for q, r in sketches
            )
            matches = np.flatnonzero(hamming <= 2 * edits[query_ids])
            query_ids, row_ids, hamming = (
                query_ids[matches],
                row_ids[matches],
                hamming[matches],
            )
            a = query_keys.lengths[query_ids]
            b = self._keys.lengths[row_ids]
            max_edits = np.minimum(edits[query_ids], budget.edits(a, b))
            len_diff = np.abs(a - b)
            max_indels = 2 * max_edits - len_diff if budget.substitutes else max_edits
            mask = (len_diff <= max_edits) & (hamming <= max_indels)
            query_ids, row_ids, max_indels = (
                query_ids[mask],
                row_ids[mask],
                max_indels[mask],
            )
            band_radius = int(max_edits[mask].max(initial=0))
            mask = (
                query_keys.indels(query_ids, self._keys, row_ids, band_radius)
                <= max_indels
            )
            yield query_ids[mask], row_ids[mask]

    def _walk(
        self,
        tables: "_DistanceTables",
        query_ids: np.ndarray,
        tree_ids: np.ndarray,
        leaf_size: int,
    ) -> _PairBatches:
        """Traverse the tries for all queries in lockstep, one character at a time."""
        stack = [
            (
                0,
                query_ids,
                self._roots[tree_ids],
                self._roots[tree_ids + 1],
                tables.first_rows(query_ids),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            query_ids, start, stop, band = frontier
            bounds = np.flatnonzero(self._shared <= depth)
            first_child = np.searchsorted(bounds, start)
            n_children = np.searchsorted(bounds, stop) - first_child
            if len(query_ids) > 1 and n_children.sum() * len(band) > STEP_CELLS:
                halves = zip(*(np.array_split(part, 2, axis=-1) for part in frontier))
                stack += [(depth, *half) for half in halves]
                continue

            children = ranges(first_child, n_children)
            query_ids, start, stop = (
                query_ids.repeat(n_children),
                bounds[children],
                bounds[children + 1],
            )
            band = band.repeat(n_children, axis=1)
            band, in_budget = tables.next_rows(
                query_ids, band, depth, self._keys.at(start, depth)
            )
            is_leaf = stop - start <= leaf_size
            is_match = is_leaf & (in_budget | (self._keys.lengths[start] == depth))
            sizes = stop[is_match] - start[is_match]
            self.steps += len(query_ids) + sizes.sum()
            yield query_ids[is_match].repeat(sizes), ranges(start[is_match], sizes)
            if (active := in_budget & ~is_leaf).any():
                frontier = (
                    part.compress(active, axis=-1)
                    for part in (query_ids, start, stop, band)
                )
                stack.append((depth + 1, *frontier))


class _DistanceTables:
    """Edit distances between the prefixes of query keys and the path to a trie node.

    Only a band around each table's diagonal is stored, as a matrix with one column per
    (query, node) pair. Distances that exceed a query's limits are set to a value above every limit.
    """

    def __init__(self, queries: pa.Table, substitution_cost: int):
        self._keys = Texts(queries["key"])
        self._substitution_cost = substitution_cost
        limits = (queries[name].to_numpy() for name in ("edits", "lead", "lead_edits"))
        self.edits, self._lead, self._lead_edits = limits

    def first_rows(self, query_ids: np.ndarray) -> np.ndarray:
        radius = int(self.edits[query_ids].max())
        prefix_lens = np.arange(
            -radius, radius + 1, dtype=np.min_scalar_type(-4 * (radius + 2))
        )
        return np.where(prefix_lens < 0, radius + 1, prefix_lens)[:, None].repeat(
            len(query_ids), axis=1
        )

    def next_rows(
        self,
        query_ids: np.ndarray,
        band: np.ndarray,
        depth: int,
        characters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band advanced by one character, and a mask of columns still within limits."""
        radius, dtype = len(band) // 2, band.dtype.type
        run_bounds = np.flatnonzero(np.diff(query_ids, prepend=-1, append=-1))
        run_ids = query_ids[run_bounds[:-1]]
        run_lengths = np.diff(run_bounds)
        prefix_lens = np.arange(depth + 1 - radius, depth + 2 + radius)[:, None]
        limits = np.where(
            prefix_lens < self._lead[run_ids],
            self._lead_edits[run_ids],
            self.edits[run_ids],
        )
        limits[(prefix_lens < 0) | (prefix_lens > self._keys.lengths[run_ids])] = -1

        mismatches = (
            self._keys.at(run_ids, prefix_lens - 1).repeat(run_lengths, axis=1)
            != characters
        )
        next_band = band + mismatches * dtype(self._substitution_cost)
        np.minimum(next_band[:-1], band[1:] + 1, out=next_band[:-1])
        for shift in (2**power for power in range(radius.bit_length())):
            np.minimum(
                next_band[shift:], next_band[:-shift] + shift, out=next_band[shift:]
            )
        in_budget = next_band <= limits.astype(dtype).repeat(run_lengths, axis=1)
        return np.where(in_budget, next_band, dtype(radius + 1)), in_budget.any(axis=0)
