"""Top-k inner product search over sparse, non-negative integer vectors, within one task.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Every query has a *threshold*: the score a
vector must reach to enter its top k. Vectors are processed in buckets of similar norm, largest first.

1. By Cauchy-Schwarz, if a query's norm times the bucket's maximum norm is below its threshold, the query can
   skip this bucket and all later ones.
2. Within a bucket, partial products use only a query's largest coordinates. The remainder has two upper bounds:
   one from the bucket's maximum value per coordinate, and one from the residual norms of both vectors.
3. Pairs that can still reach the threshold are scored exactly, using integer arithmetic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallywick.llm.tasks import lengths_to_offsets, iter_balanced_ranges, concat_ranges

# A bucket ends once norms have dropped by 10%, subject to these size limits.
_BUCKET_RATIO = 0.9
_MIN_BUCKET = 256
_MAX_BUCKET = 2048

# Partial products include coordinates until the rest can contribute less than this fraction of the threshold.
_FOCUS_SHARE = 0.5

# Bounds are computed in floating point, so thresholds are scaled by this factor to allow for rounding error.
_TOLERANCE_FACTOR = 1 - 1e-6

# Approximate limit on the number of elements in an intermediate array.
_MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in CSR format: vector ``i`` is slice ``bounds[i]:bounds[i + 1]`` of ``coordinates`` and ``values``."""

    coordinates: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of stored entries in each vector."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the vector that each entry belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.sqrt(
            np.bincount(self.owners, self.values.astype(float) ** 2, len(self))
        )

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the vectors at ``indices``, in that order."""
        positions = concat_ranges(self.bounds[indices], self.sizes[indices])
        return SparseVectors(
            self.coordinates[positions],
            self.values[positions],
            lengths_to_offsets(self.sizes[indices]),
        )

    def tail_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive suffix sums of the integer ``values`` within each vector."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.bounds[1:]][self.owners] - prefix_sums[:-1]


class TopKInnerProductSearch:
    """Track each query's top ``k`` among all added vectors, breaking ties by smallest id.

    ``thresholds`` are scores that ``k`` vectors elsewhere are known to reach. ``work`` counts the pairs that
    enter each of the three steps.
    """

    def __init__(
        self, queries: SparseVectors, k: int, thresholds: np.ndarray | None = None
    ) -> None:
        by_weight = np.lexsort([-queries.values, queries.owners])
        self._queries = SparseVectors(
            queries.coordinates[by_weight], queries.values[by_weight], queries.bounds
        )
        self._k = k
        self._bars = (
            np.ones(len(queries), np.int64)
            if thresholds is None
            else np.maximum(thresholds, 1)
        )
        self.best = np.empty((3, 0), np.int64)
        self.work: Counter[str] = Counter()

    def add(self, vectors: SparseVectors, ids: np.ndarray) -> None:
        """Search ``vectors`` and update ``best``, whose three rows hold query indices, vector ids and scores."""
        self.work["pairs"] += len(self._queries) * len(vectors)
        for vector_idx in _bucket_by_norm(vectors.lengths):
            is_active = (
                self._queries.lengths * vectors.lengths[vector_idx[0]]
                >= _TOLERANCE_FACTOR * self._bars
            )
            if not is_active.any():
                return
            bucket = _NormBucket(vectors.take(vector_idx))
            active_idx = np.flatnonzero(is_active)
            self.work["in_open_buckets"] += len(active_idx) * len(vector_idx)
            for start, end in iter_balanced_ranges(
                lengths_to_offsets(self._queries.sizes[active_idx] * len(vector_idx)),
                8 * _MAX_CELLS,
            ):
                self._search(active_idx[start:end], bucket, ids[vector_idx])

    def _search(
        self, active_idx: np.ndarray, bucket: _NormBucket, ids: np.ndarray
    ) -> None:
        queries = self._queries.take(active_idx)
        query_idx, vector_idx = bucket.candidates(
            queries, _TOLERANCE_FACTOR * self._bars[active_idx], self._k
        )
        self.work["scored"] += len(query_idx)
        for start, end in iter_balanced_ranges(
            lengths_to_offsets(queries.sizes[query_idx]), _MAX_CELLS
        ):
            scores = bucket.products(
                queries.take(query_idx[start:end]), vector_idx[start:end]
            )
            self._keep(
                np.stack(
                    [
                        active_idx[query_idx[start:end]],
                        ids[vector_idx[start:end]],
                        scores,
                    ]
                )
            )

    def _keep(self, candidates: np.ndarray) -> None:
        candidates = candidates[:, candidates[2] >= self._bars[candidates[0]]]
        if candidates.size:
            merged = np.hstack([self.best, candidates])
            merged = merged[:, np.lexsort([merged[1], -merged[2], merged[0]])]
            ranks = (
                np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
            )
            self.best, (query_idx, _, scores) = (
                merged[:, ranks <= self._k],
                merged[:, ranks == self._k],
            )
            self._bars[query_idx] = scores


def _bucket_by_norm(norms: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(
                negated_norms, _BUCKET_RATIO * negated_norms[start], "right"
            )
            - start
        )
        end = start + min(max(num_similar, _MIN_BUCKET), _MAX_BUCKET)
        yield order[start:end]
        start = end


class _NormBucket:
    """An inverted index over vectors of similar norm, with entries sorted by coordinate."""

    def __init__(self, vectors: SparseVectors) -> None:
        self._size = len(vectors)
        self._lengths = vectors.lengths
        keys = vectors.coordinates.astype(np.int64) * self._size + vectors.owners
        order = np.argsort(keys)
        # Append a sentinel that matches no key, so lookups need no bounds check.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(vectors.values[order], 0)
        self._members = vectors.owners[order]
        starts = np.flatnonzero(np.diff(self._keys // self._size, prepend=-1))
        self._peaks = np.zeros(len(self._keys), np.int64)
        self._peaks[starts] = np.maximum.reduceat(self._values, starts)

    def candidates(
        self, queries: SparseVectors, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of pairs whose upper bound reaches the query's threshold."""
        min_keys = queries.coordinates.astype(np.int64) * self._size
        starts = np.searchsorted(self._keys, min_keys)
        ends = np.searchsorted(self._keys, min_keys + self._size)
        weights = np.where(ends > starts, queries.values, 0)
        max_terms = weights * self._peaks[starts]
        squares = weights**2
        suffix_bounds = np.minimum(
            queries.tail_sums(max_terms),
            np.sqrt(queries.tail_sums(squares)) * self._lengths[0],
        )
        in_focus = suffix_bounds >= _FOCUS_SHARE * thresholds[queries.owners]

        counts = (ends - starts)[in_focus]
        positions = concat_ranges(starts[in_focus], counts)
        pair_idx = (
            np.repeat(queries.owners[in_focus] * self._size, counts)
            + self._members[positions]
        )
        values = self._values[positions].astype(float)
        shape = (len(queries), self._size)
        partial_scores = np.bincount(
            pair_idx, np.repeat(weights[in_focus], counts) * values, np.prod(shape)
        )
        nonzero = np.flatnonzero(partial_scores)
        query_idx, vector_idx = np.divmod(nonzero, self._size)

        def sum_residual(terms: np.ndarray) -> np.ndarray:
            return np.bincount(
                queries.owners[~in_focus], terms[~in_focus], len(queries)
            )[query_idx]

        residual_sq_norms = np.maximum(
            self._lengths[vector_idx] ** 2 / _TOLERANCE_FACTOR
            - np.bincount(pair_idx, values**2)[nonzero],
            0,
        )
        upper_bounds = partial_scores[nonzero] + np.minimum(
            sum_residual(max_terms), np.sqrt(sum_residual(squares) * residual_sq_norms)
        )
        # Partial scores are lower bounds, so for queries with over k candidates the k-th best is also a threshold.
        over_k = np.flatnonzero(
            np.bincount(
                query_idx[upper_bounds >= thresholds[query_idx]], minlength=len(queries)
            )
            > k
        )
        if len(over_k):
            local_thresholds = (
                _TOLERANCE_FACTOR
                * np.partition(partial_scores.reshape(shape)[over_k], -k)[:, -k]
            )
            thresholds = np.maximum(
                thresholds, np.bincount(over_k, local_thresholds, len(queries))
            )
        is_candidate = upper_bounds >= thresholds[query_idx]
        return query_idx[is_candidate], vector_idx[is_candidate]

    def products(self, queries: SparseVectors, vector_idx: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query ``i`` with bucket vector ``vector_idx[i]``."""
        keys = (
            queries.coordinates.astype(np.int64) * self._size
            + vector_idx[queries.owners]
        )
        positions = np.searchsorted(self._keys, keys)
        terms = np.where(
            self._keys[positions] == keys, queries.values * self._values[positions], 0
        )
        return np.diff(lengths_to_offsets(terms)[queries.bounds])
