"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts all shingle sets by its own key of eight MinHash values. Sets that share the first four
values form a bucket, called a *region*. In a small region, all pairs are candidates. In an oversized one,
each set is paired with the earlier set that shares its longest prefix. With 24 trees, the probability that
two sets share no region is 3e-6 at similarity 0.8 and 2e-8 at 0.85.

Eight values cannot distinguish documents generated from the same template. These sets are re-indexed in
*deep* trees with forty values per key, and each is paired with its neighbours in sort order. Those
neighbours share its longest prefixes, so the effective prefix length grows with the size of the cluster
while the work per set stays constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywick.functions.expressions import aliased_columns
from tallywick.llm.shingles import PARITY_LONGS, compute_minhashes, compute_shingle_sets
from tallywick.llm.tasks import (
    Columns,
    to_binary_array,
    to_list_array,
    map_batches,
    map_texts,
    to_byte_buffer,
)
from tallywick.sources.scratch import materialize

KEY_FIELDS = "regions array<long>, branches array<int>"

_REGION_DIGITS, _BRANCH_DIGITS = 4, 4
_NEAREST_NEIGHBORS = 2
_DEEP_DIGITS, _DEEP_NEIGHBOURS = 40, 16


def compute_tree_keys(sets: list[np.ndarray], num_trees: int) -> Columns:
    """Compute each set's key in every tree: four 16-bit MinHashes (region) and four 8-bit MinHashes (branch)."""
    minhashes = compute_minhashes(
        sets, num_trees * (_REGION_DIGITS + _BRANCH_DIGITS)
    ).reshape(len(sets) * num_trees, -1)
    regions = np.ascontiguousarray(minhashes[:, :_REGION_DIGITS]).view(np.int64)
    branches = minhashes[:, _REGION_DIGITS:].astype(np.uint8).view(np.int32)
    return [
        to_list_array(part.ravel(), num_trees * np.arange(len(sets) + 1))
        for part in (regions, branches)
    ]


def find_forest_candidates(
    keys: DataFrame, region_size: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs ``node, other``, and each ``node`` in a region that was not exhaustively paired.

    ``keys`` has one row per set. All trees are sorted together, range-partitioned by the full key and the
    node, so even a region holding a third of all sets causes no skew.
    """
    entries = keys.selectExpr(
        "node", "posexplode(arrays_zip(regions, branches)) AS (tree, key)"
    )
    entries = entries.selectExpr(
        "key.regions ^ tree AS region", "key.branches AS branch", "node"
    )
    scan = partial(_find_neighbors, region_size=region_size)
    neighbors = map_batches(
        entries.sort("region", "branch", "node"),
        scan,
        "node binary, other binary, depth int",
    )
    neighbors = materialize(
        neighbors.groupBy("node", "other").agg(
            *aliased_columns(depth="max(depth)", is_near="bool_or(depth IS NULL)")
        ),
        scratch_dir,
    )
    rank_sql = "row_number() OVER (PARTITION BY node ORDER BY depth DESC NULLS LAST, other) AS nearness"
    pairs = (
        neighbors.filter("node != other")
        .selectExpr("*", rank_sql)
        .filter(f"is_near OR nearness <= {_NEAREST_NEIGHBORS}")
    )
    return (
        pairs.select("node", "other"),
        neighbors.filter("depth IS NOT NULL").select("node").distinct(),
    )


def deep_candidates(
    members: DataFrame,
    shingle_size: int,
    min_percent: int,
    num_trees: int,
    iteration: int,
    scratch_dir: str,
) -> DataFrame:
    """Return distinct pairs ``node, other`` from different components that are neighbours in a deep tree.

    ``members`` has ``node``, ``component``, ``parity`` and ``text``. Each ``iteration``, starting at 1, builds
    different trees. Pairs whose set sizes or parity sketches rule out a match are pruned.
    """

    def compute_deep_keys(texts: pa.Array) -> Columns:
        sets = compute_shingle_sets(texts, shingle_size)
        num_hashes = num_trees * _DEEP_DIGITS
        minhashes = compute_minhashes(sets, num_hashes, iteration * num_hashes).astype(
            np.uint8
        )
        keys = to_binary_array(
            minhashes.ravel(), _DEEP_DIGITS * np.arange(len(sets) * num_trees + 1)
        ).cast(pa.binary())
        return [
            list(map(len, sets)),
            to_list_array(keys, num_trees * np.arange(len(sets) + 1)),
        ]

    passthrough_cols = ["node", "component", "parity"]
    keys = materialize(
        map_texts(
            members,
            compute_deep_keys,
            "size long, keys array<binary>",
            passthrough_cols,
        ),
        scratch_dir,
    )
    entries = keys.selectExpr(
        *passthrough_cols, "size", "posexplode(keys) AS (tree, key)"
    ).sort("tree", "key", "node")
    scan = partial(_find_deep_neighbors, min_percent=min_percent)
    pairs = map_batches(entries.drop("key"), scan, "one binary, two binary")
    return pairs.select(
        *aliased_columns(node="greatest(one, two)", other="least(one, two)")
    ).distinct()


def _find_deep_neighbors(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[Columns]:
    previous_tail: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*previous_tail, batch])
        previous_tail = [batch.slice(max(batch.num_rows - _DEEP_NEIGHBOURS, 0))]
        trees = batch["tree"].to_numpy()
        sizes = batch["size"].to_numpy()
        components = batch["component"].dictionary_encode().indices.to_numpy()
        parities = (
            batch["parity"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, PARITY_LONGS)
        )
        for offset in range(1, _DEEP_NEIGHBOURS + 1):
            left = slice(None, -offset)
            right = slice(offset, None)
            hamming_distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=np.int64
            )
            min_difference = np.maximum(
                hamming_distance, np.abs(sizes[left] - sizes[right])
            )
            is_candidate = (100 + min_percent) * min_difference <= (
                100 - min_percent
            ) * (sizes[left] + sizes[right])
            rows = np.flatnonzero(
                is_candidate
                & (trees[left] == trees[right])
                & (components[left] != components[right])
            )
            yield [batch["node"].take(rows), batch["node"].take(rows + offset)]


def _find_neighbors(
    batches: Iterator[pa.RecordBatch], region_size: int
) -> Iterator[Columns]:
    """Yield pairs from sorted entries. In oversized regions, ``depth`` is the pair's common prefix length.

    A region at a batch boundary may continue in another batch, so it is treated as oversized.
    """
    for batch in batches:
        regions = batch["region"].to_numpy()
        branches = batch["branch"].to_numpy()
        nodes = batch["node"]
        ranks = to_byte_buffer(nodes)[0].view(">u8")[::2]
        region_ids = np.cumsum(np.append(False, regions[1:] != regions[:-1]))
        is_oversized = (
            (np.bincount(region_ids)[region_ids] > region_size)
            | (region_ids == 0)
            | (region_ids == region_ids[-1])
        )

        rows = np.flatnonzero(~is_oversized)
        pair_chunks = [np.empty((2, 0), int)]
        for offset in range(1, region_size):
            rows = rows[region_ids[rows + offset] == region_ids[rows]]
            pairs = np.array([rows, rows + offset])
            pair_chunks.append(
                np.where(ranks[pairs[0]] > ranks[pairs[1]], pairs, pairs[::-1])
            )
        later, earlier = np.hstack(pair_chunks)
        yield [nodes.take(later), nodes.take(earlier), pa.nulls(len(later), pa.int32())]

        rows = np.flatnonzero(is_oversized)
        rows = rows[np.argsort(ranks[rows])]
        neighbors = rows.copy()
        depths = np.zeros(len(rows), np.int32)
        for branch_depth in range(_BRANCH_DIGITS + 1):
            prefixes = (
                region_ids[rows] << 32 | branches[rows].view(np.uint32)
            ) >> 8 * (_BRANCH_DIGITS - branch_depth)
            _, first_indices, inverse = np.unique(
                prefixes, return_index=True, return_inverse=True
            )
            has_earlier = rows[first_indices[inverse]] != rows
            neighbors[has_earlier], depths[has_earlier] = (
                rows[first_indices[inverse]][has_earlier],
                _REGION_DIGITS + branch_depth,
            )
        yield [nodes.take(rows), nodes.take(neighbors), depths]
