"""Exact similarity join for edges that nearest-neighbour search can miss in dense regions of the forest.

Prefix filtering orders shingles by ascending frequency. Similar sets must share a shingle in their prefixes,
and the number of remaining shingles bounds the other set's size (Xiao, Wang, Lin and Yu, "Efficient similarity
joins for near duplicate detection", WWW 2008). Sets that share only boilerplate are pruned immediately, and
sets in the same component are never compared. These filters cannot prune templated documents, which go
through deeper trees first. Any sets still unconnected are then compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywick.functions.expressions import with_columns, aliased_columns, record
from tallywick.llm.clusters import label_components
from tallywick.llm.rows import find_hot_keys, lookup_join
from tallywick.llm.shingles import PARITY_LONGS, compute_shingle_sets
from tallywick.llm.tasks import Columns, lengths_to_offsets, to_list_array, map_texts
from tallywick.sources.scratch import materialize

# Each task loads two blocks of about this many sets and compares one small batch at a time against a full block.
BLOCK_SETS = 4096
_SETS_PER_BATCH = 32


class PrefixFilterIndex:
    """An inverted index of the prefix shingles of ``members``, a table of ``node``, ``parity`` and ``text``."""

    def __init__(
        self, members: DataFrame, shingle_width: int, min_percent: int, scratch_dir: str
    ) -> None:
        def extract_shingles(texts: pa.Array) -> Columns:
            shingle_sets = compute_shingle_sets(texts, shingle_width)
            sizes = list(map(len, shingle_sets))
            return [
                sizes,
                to_list_array(
                    np.concatenate(shingle_sets).view(np.int64),
                    lengths_to_offsets(sizes),
                ),
            ]

        shingles = map_texts(
            members, extract_shingles, "size long, shingles array<long>", ["node"]
        )
        shingles = shingles.selectExpr("node", "size", "explode(shingles) AS shingle")

        # To avoid skew, hot shingles are spread across tasks instead of counted, and sort last in every set.
        is_hot = find_hot_keys(shingles, ["shingle"])
        frequency = f"count(*) OVER (PARTITION BY shingle, if({is_hot}, node, NULL))"
        shared = with_columns(
            shingles, holders=f"if({is_hot}, {2**63 - 1}, {frequency})"
        ).filter("holders > 1")
        remaining = "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))"
        prefixes = with_columns(shared, remaining=remaining).filter(
            f"100 * remaining >= {min_percent} * size"
        )
        max_match_size = (
            f"remaining * {100 + min_percent} div {min_percent} - size AS reach"
        )
        entries = prefixes.selectExpr("shingle", "node", "size", max_match_size).join(
            members.select("node", "parity"), "node"
        )
        self._entries = materialize(entries, scratch_dir)
        self._busy = find_hot_keys(self._entries, ["shingle"])
        self._parities = members.select("node", "parity")
        self._min_percent = min_percent
        self._folder = scratch_dir

    def pairs_with_centres(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs between each set and the centre of each of its prefix shingles.

        A shingle's centre is its indexed set with the largest ``reach - size``. This connects the variants
        of one original in linear time, even when they are not similar to each other.
        """
        entries = self._hopeful(components)
        return self._candidates(entries.selectExpr("entry AS one", "centre AS two"))

    def remaining_pairs(
        self, components: DataFrame, max_unconnected: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cross-component candidate pairs that pass the filters, and the deferred index entries.

        If more than ``max_unconnected`` of a shingle's sets lie outside its centre's component, the shingle
        produces no pairs and all its sets are deferred. Any edge missing from the candidates therefore has
        two deferred endpoints, and ``unsettled_pairs`` finds it.
        """
        entries = with_columns(
            self._hopeful(components), is_stray="entry.component != centre.component"
        )
        entries = materialize(
            entries.selectExpr("shingle", "entry", "is_stray", "centre.node AS other"),
            self._folder,
        )
        unconnected = entries.filter("is_stray").selectExpr("shingle", "entry AS two")
        postings = entries.selectExpr("shingle", "entry AS one", "other")
        exceeds_limit = (
            "false" if max_unconnected is None else f"count > {max_unconnected}"
        )
        deferred_shingles = (
            unconnected.groupBy("shingle")
            .count()
            .filter(exceeds_limit)
            .select("shingle")
        )
        join_on_shingle = partial(lookup_join, keys=["shingle"], busy=self._busy)
        within_limit = join_on_shingle(
            unconnected, deferred_shingles, spread_by="two.node", how="left_anti"
        )
        pairs = join_on_shingle(
            postings.drop("other"), within_limit, spread_by="one.node", how="inner"
        )
        deferred = join_on_shingle(
            postings, deferred_shingles, spread_by="one.node", how="left_semi"
        )
        size_aggs = aliased_columns(size="max(one.size)", reach="max(one.reach)")
        return self._candidates(pairs), deferred.groupBy(
            *aliased_columns(node="one.node"), "other"
        ).agg(*size_aggs)

    def unsettled_pairs(self, deferred: DataFrame, components: DataFrame) -> DataFrame:
        """Return all cross-component pairs of deferred sets that pass the size and parity filters.

        ``deferred`` must be materialized, and links each ``node`` to the centre (``other``) of each deferred shingle.
        Similar sets share such a shingle, so they fall in the same connected component (``circle``) of that graph.
        Each such cluster is split into blocks, and each pair of blocks is compared in its own group. The number
        of comparisons is quadratic in the cluster size, but memory is bounded.
        """
        clusters = label_components(
            deferred.select("node", "other"), self._folder
        ).toDF("node", "circle")
        sets = deferred.groupBy("node").agg(
            *aliased_columns(size="max(size)", reach="max(reach)")
        )
        sets = (
            sets.join(clusters, "node")
            .join(self._parities, "node")
            .join(components, "node", "left")
        )
        sets = materialize(
            with_columns(sets, component="coalesce(component, node)"), self._folder
        )
        cluster_aggs = aliased_columns(
            blocks=f"ceil(count(*) / {BLOCK_SETS})",
            is_mixed="min(component) != max(component)",
        )
        mixed_clusters = sets.groupBy("circle").agg(*cluster_aggs).filter("is_mixed")
        eligible = lookup_join(
            sets, mixed_clusters, ["circle"], spread_by="node", how="inner"
        )
        replicated = with_columns(
            eligible,
            block="pmod(xxhash64(node), blocks)",
            partner="explode(sequence(0, blocks - 1))",
        )
        pair_cols = aliased_columns(
            low="least(block, partner)",
            high="greatest(block, partner)",
            side="int(sign(block - partner))",
        )
        block_pairs = replicated.select(*sets.columns, *pair_cols).groupBy(
            "circle", "low", "high"
        )
        min_percent = self._min_percent

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _find_candidate_pairs(
                pa.concat_batches(list(batches)), min_percent
            )

        return block_pairs.applyInArrow(compare_blocks, "node binary, other binary")

    def _hopeful(self, components: DataFrame) -> DataFrame:
        """Return the index entries whose shingle spans multiple components and has a set of compatible size."""
        fields = {name: name for name in ("node", "size", "reach", "parity")}
        entry = record(
            slack="reach - size", **fields, component="coalesce(component, node)"
        )
        entries = self._entries.join(components, "node", "left").select(
            "shingle", *aliased_columns(entry=entry)
        )
        bound_aggs = aliased_columns(
            centre="max(entry)",
            least_size="min(entry.size)",
            most_reach="max(entry.reach)",
        )
        mixed_agg = aliased_columns(
            is_mixed="min(entry.component) != max(entry.component)"
        )
        shingle_stats = (
            entries.groupBy("shingle")
            .agg(*bound_aggs, *mixed_agg)
            .filter("is_mixed AND centre.slack >= 0")
        )
        joined = lookup_join(
            entries,
            shingle_stats,
            ["shingle"],
            spread_by="entry.node",
            how="inner",
            busy=self._busy,
        )
        return joined.filter("entry.size <= most_reach AND entry.reach >= least_size")

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        hamming_distance = " + ".join(
            f"bit_count(one.parity[{i}] ^ two.parity[{i}])" for i in range(PARITY_LONGS)
        )
        candidates = pairs.filter(
            "one.size <= two.reach AND two.size <= one.reach AND one.component != two.component AND "
            f"{100 + self._min_percent} * ({hamming_distance}) <= {100 - self._min_percent} * (one.size + two.size)"
        )
        endpoints = aliased_columns(
            node="greatest(one.node, two.node)", other="least(one.node, two.node)"
        )
        return candidates.select(*endpoints).distinct()


def _find_candidate_pairs(
    sets: pa.RecordBatch, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs across two blocks (``side`` -1 and 1) or within a single block (``side`` 0)."""
    side, sizes, max_match_sizes = (
        sets[name].to_numpy() for name in ("side", "size", "reach")
    )
    components = sets["component"].dictionary_encode().indices.to_numpy()
    parities = (
        sets["parity"].flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_LONGS)
    )
    left_block = np.flatnonzero(side <= 0)
    right_block = np.flatnonzero(side >= 0)
    right_parities = np.ascontiguousarray(parities[right_block].T)
    for start in range(0, len(left_block), _SETS_PER_BATCH):
        left_batch = left_block[start : start + _SETS_PER_BATCH]
        distances = np.zeros((len(left_batch), len(right_block)), np.int32)
        for left_bits, right_bits in zip(parities[left_batch].T, right_parities):
            distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
        thresholds = (100 - min_percent) * (
            sizes[left_batch, None] + sizes[right_block]
        )
        rows, columns = np.nonzero(
            ((100 + min_percent) * distances <= thresholds)
            & (components[left_batch, None] != components[right_block])
        )
        left = left_batch[rows]
        right = right_block[columns]
        mask = (
            (sizes[left] <= max_match_sizes[right])
            & (sizes[right] <= max_match_sizes[left])
            & ((side[left] != 0) | (left < right))
        )
        if mask.any():
            yield pa.record_batch(
                {
                    "node": sets["node"].take(left[mask]),
                    "other": sets["node"].take(right[mask]),
                }
            )
