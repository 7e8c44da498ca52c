"""Connected components of a fingerprint graph, computed by iterative partition-local contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallywick.functions.expressions import aliased_columns
from tallywick.llm.rows import lookup_join
from tallywick.llm.tasks import Columns, map_batches
from tallywick.sources.scratch import materialize


def label_components(
    edges_df: DataFrame, scratch_dir: str, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges_df``, a materialized table of two binary columns.

    Each iteration contracts the connected nodes within every partition. When a node gets different roots in
    different partitions, those roots become edges in the next iteration. Edges are repartitioned evenly, so
    high-degree nodes do not cause skew. Every iteration is materialized to ``scratch_dir``.
    """
    root_mappings: list[DataFrame] = []
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        find_roots = partial(_find_local_roots, seed=len(root_mappings))
        roots_df = materialize(
            map_batches(
                edges_df.repartition(num_partitions),
                find_roots,
                "node binary, component binary",
            ),
            scratch_dir,
        )
        if num_partitions == 1:
            break
        root_mappings.append(
            materialize(
                roots_df.groupBy("node").agg(*aliased_columns(target="min(component)")),
                scratch_dir,
            )
        )
        remaining_edges_df = (
            roots_df.join(root_mappings[-1], "node")
            .filter("component != target")
            .drop("node")
        )
        edges_df = materialize(remaining_edges_df.distinct(), scratch_dir)

    for mapping_df in reversed(root_mappings):
        joined_df = lookup_join(
            mapping_df,
            roots_df.withColumnRenamed("node", "target"),
            ["target"],
            spread_by="node",
        )
        roots_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, target) AS component"),
            scratch_dir,
        )
    return roots_df


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    """Map each node in a partition to its root, the node with the lowest hash in its local component.

    Changing the hash seed on each iteration ensures that long chains also contract.
    """
    if not (batches := list(batches)):
        return
    encoded = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in batches]
    ).dictionary_encode()
    hashes = (
        xxhash.xxh3_64_intdigest(node, seed) for node in encoded.dictionary.to_pylist()
    )
    hash_order = np.argsort(np.fromiter(hashes, np.uint64))
    edges = np.argsort(hash_order)[encoded.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(hash_order))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
    yield [
        encoded.dictionary.take(hash_order),
        encoded.dictionary.take(hash_order[roots]),
    ]
