"""Top-k inner product search within score windows, between two blocks of integer vectors.

The index follows L2AP (Anastasiu and Karypis, "L2AP: Fast cosine similarity search with prefix L-2
norm bounds", 2014). By the Cauchy-Schwarz inequality, a suffix of the dimensions contributes at
most the product of the two vectors' suffix norms. A suffix that cannot reach the threshold on its
own is omitted from the index, and is evaluated only for candidate pairs that survive pruning.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import to_binary_array, changes, positions_in_runs

# Suffixes start at multiples of this many dimensions.
STRIP_SIZE = 8

# Maximum fraction of the threshold that the unindexed suffix may contribute. Any value up to 1 is
# exact; a smaller one indexes a few more dimensions and leaves far fewer candidates to verify.
OMITTED_FRACTION = 0.5

# Fraction of the window's range by which the threshold sits below the upper bound in each pass.
THRESHOLD_RELAXATION_STEPS = (0.2, 0.35, 0.5, 1)

# Scores are accumulated for this many queries and rows at a time.
TILE_QUERIES, TILE_ROWS = 128, 2048

_ROUNDING_TOLERANCE = 1e-12


class Vectors(NamedTuple):
    """A block of vectors. `tails[i, s]` is the L2 norm of the suffix of vector i from strip s."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "Vectors":
        """Build a block from the `id`, `label` and `vector` columns, zero-padding short vectors."""
        vectors = table["vector"].combine_chunks()
        num_strips = dim // STRIP_SIZE + 1
        values = np.zeros((len(table), dim), np.int64)
        values[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten()
        )
        sq_norms = np.zeros((len(table), num_strips + 1))
        for strip in reversed(range(num_strips)):
            segment = values[:, strip * STRIP_SIZE :][:, :STRIP_SIZE].astype(float)
            sq_norms[:, strip] = sq_norms[:, strip + 1] + np.einsum(
                "ij,ij->i", segment, segment
            )
        if sq_norms.max() >= 2**61:
            raise OverflowError(
                "a vector is so long that its scores do not fit 64 bits"
            )
        return cls(
            table["id"].to_numpy(), table["label"].to_numpy(), values, np.sqrt(sq_norms)
        )

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[indices] for column in self))

    def without_surplus_copies(self, max_ids: int) -> "Vectors":
        """Sort by label, keeping the `max_ids` smallest ids for each distinct (label, vector)."""
        keys = np.column_stack([self.labels, self.values])
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        group_ids = (
            to_binary_array(keys.ravel(), offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.lexsort([self.ids, group_ids, self.labels])
        is_group_start = changes(group_ids[order])
        id_rank = np.cumsum(changes(group_ids[order], self.ids[order]))
        return self.take(
            order[id_rank - np.maximum.accumulate(id_rank * is_group_start) < max_ids]
        )


class Hits(NamedTuple):
    """Matching rows for each score window. Windows are numbered in query-major order."""

    windows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int, *others: "Hits") -> "Hits":
        """Merge with `others` and return the top `k` per window, breaking ties by smallest id."""
        hits = Hits(*map(np.concatenate, zip(self, *others)))
        order = np.lexsort([hits.ids, -hits.scores, hits.windows])
        order = order[positions_in_runs(changes(hits.windows[order])) < k]
        return Hits(*(column[order] for column in hits))


NO_HITS = Hits(*np.zeros((3, 0), np.int64))


class ThresholdIndex:
    """An inverted index over the leading dimensions of queries, each with its own threshold.

    Queries are sorted by indexed prefix length, so each dimension's posting list is a contiguous
    range starting at the first query. Dimensions with identical posting lists share one matrix.
    """

    def __init__(
        self, queries: Vectors, thresholds: np.ndarray, max_suffix_norms: np.ndarray
    ):
        suffix_bounds = queries.tails * max_suffix_norms
        cuts = (suffix_bounds[:, :-1] >= OMITTED_FRACTION * thresholds[:, None]).sum(
            axis=1
        )
        self._order = np.argsort(-cuts, kind="stable")
        self._queries, self.cuts = queries.take(self._order), cuts[self._order]
        self._thresholds = (thresholds - _ROUNDING_TOLERANCE * suffix_bounds[:, 0])[
            self._order
        ]
        # float64 multiplication is much faster, and represents every integer below 2^53 exactly.
        self._number = np.float64 if suffix_bounds.max() < 2**52 else np.int64
        self._postings = []
        boundaries = np.unique(np.append(self.cuts, 0))
        for start, stop in zip(boundaries, boundaries[1:]):
            dims = slice(start * STRIP_SIZE, stop * STRIP_SIZE)
            entries = self._queries.values[self.cuts >= stop, dims]
            self._postings.append((dims, entries.astype(self._number)))

    def probe(
        self, rows: Vectors, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, row index and exact score for pairs that may reach the threshold."""
        queries, candidates = self._queries, []
        prefix_scores = np.zeros((len(queries.ids), len(rows.ids)), self._number)
        for dims, entries in self._postings:
            prefix_scores[: len(entries)] += (
                entries @ rows.values[:, dims].astype(self._number).T
            )

        group_offsets = [*np.flatnonzero(changes(self.cuts)), len(self.cuts)]
        for group in map(slice, group_offsets, group_offsets[1:]):
            cut = self.cuts[group.start]
            bound = prefix_scores[group] + np.outer(
                queries.tails[group, cut], rows.tails[:, cut]
            )
            is_candidate = bound >= self._thresholds[group, None]
            is_candidate &= (queries.labels[group, None] == rows.labels) == same_label
            query_idx, row_idx = np.nonzero(is_candidate)
            query_idx += group.start
            scores = prefix_scores[query_idx, row_idx].astype(np.int64)
            for dim in range(cut * STRIP_SIZE, rows.values.shape[1]):
                scores += queries.values[query_idx, dim] * rows.values[row_idx, dim]
            candidates.append((self._order[query_idx], row_idx, scores))
        return tuple(map(np.concatenate, zip(*candidates)))


def top_k_per_window(
    queries: Vectors,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    rows: Vectors,
    k: int,
    same_label: bool,
) -> Hits:
    """Return the top `k` rows per score window. Bounds are inclusive, with one array row per query.

    A query matches rows with its own label if `same_label` is set, otherwise rows with any other
    label, and never its own id. Each pass relaxes the thresholds of windows with fewer than `k`
    hits, down to their lower bounds.
    """
    rows = rows.without_surplus_copies(k + 1)
    max_suffix_norms = rows.tails.max(axis=0)
    norm_bound = np.ceil(
        queries.tails[:, :1] * max_suffix_norms[0] * (1 + _ROUNDING_TOLERANCE)
    ).astype(np.int64)
    upper = np.minimum(max_scores, norm_bound)
    lower = np.maximum(min_scores, -norm_bound)
    window_ids = np.arange(upper.size).reshape(upper.shape)
    label_order = np.argsort(queries.labels, kind="stable")

    def search_tile(indices: np.ndarray) -> Hits:
        query_tile = queries.take(indices)
        tile_hits = NO_HITS
        cutoffs = np.where(
            is_active[indices], threshold[indices], norm_bound[indices]
        ).min(axis=1)
        index = ThresholdIndex(query_tile, cutoffs, max_suffix_norms)
        start = np.searchsorted(rows.labels, query_tile.labels[0]) if same_label else 0
        stop = (
            np.searchsorted(rows.labels, query_tile.labels[-1], "right")
            if same_label
            else None
        )
        for offset in range(len(rows.ids))[start:stop:TILE_ROWS]:
            row_tile = rows.take(slice(offset, offset + TILE_ROWS))
            query, row, scores = index.probe(row_tile, same_label)
            query, score = indices[query], scores[:, None]
            in_range = (
                is_active[query]
                & (threshold[query] <= score)
                & (score <= ceiling[query])
            )
            hit, window = np.nonzero(
                in_range & (queries.ids[query] != row_tile.ids[row])[:, None]
            )
            new_hits = Hits(
                window_ids[query[hit], window], row_tile.ids[row[hit]], scores[hit]
            )
            tile_hits = tile_hits.best(k, new_hits)
        return tile_hits

    hits, is_active, ceiling = NO_HITS, upper >= lower, upper
    for fraction in THRESHOLD_RELAXATION_STEPS:
        threshold = lower + ((upper - lower) * (1 - fraction)).astype(np.int64)
        pending = label_order[is_active[label_order].any(axis=1)]
        tiles = (
            pending[i : i + TILE_QUERIES] for i in range(0, len(pending), TILE_QUERIES)
        )
        hits = hits.best(k, *map(search_tile, tiles))
        is_active &= (
            np.bincount(hits.windows, minlength=upper.size).reshape(upper.shape) < k
        )
        ceiling = threshold - 1
    return hits
