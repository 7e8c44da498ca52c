"""Group near-duplicate documents by word shingle similarity.

Documents with identical shingle sets are first collapsed into one *node*, so exact duplicates add no
comparisons. An LSH forest generates candidate node pairs, and each pair is verified against the full sets.
Only the texts of candidate nodes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.llm.clusters import label_components
from tallywick.llm.crowds import PrefixFilterIndex
from tallywick.llm.lsh_forest import (
    KEY_FIELDS,
    deep_candidates,
    find_forest_candidates,
    compute_tree_keys,
)
from tallywick.llm.rows import ROW_KEY, find_hot_keys, lookup_join, drop_rows
from tallywick.llm.shingles import (
    are_similar,
    compute_fingerprints,
    parity,
    compute_shingle_sets,
)
from tallywick.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    iter_text_slices,
    normalized_text,
)
from tallywick.operators.skew import KeyFilter
from tallywick.sources.scratch import materialize, temporary_folder


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their shingles of ``shingle_words`` words have at least ``min_percent`` Jaccard similarity.
    More ``trees`` reduce false negatives. An LSH region with more than ``region_size`` sets is oversized.
    Oversized regions are always resolved exactly; ``max_strays`` only selects the strategy. If at most that many
    unconnected sets share a rare shingle, or it is None, they are joined on that shingle. The rest are re-indexed
    in deep trees, and any still unconnected are compared block by block, which is quadratic on templated text.
    """

    min_percent: int = 80
    shingle_words: int = 5
    trees: int = 24
    region_size: int = 6
    max_strays: int | None = 32


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Null
    texts and texts without words match nothing. Each row is evaluated on its own text, even if its id is
    duplicated; a row with a null id is kept only if all ids in its group are null. Other columns are ignored,
    texts are never truncated, and empty input returns no rows.
    """
    return _assign_groups(docs, config).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``kept`` rows of ``docs`` with all their columns, deduplicated by id and text."""
    with temporary_folder(docs.sparkSession) as scratch_dir:
        row_counts = (
            _assign_groups(docs, config, scratch_dir).groupBy("row", "kept").count()
        )
        duplicates = materialize(row_counts.filter("NOT kept OR count > 1"))
    return drop_rows(
        docs,
        duplicates.filter("NOT kept").select("row"),
        duplicates.filter("kept").select("row"),
    )


def _assign_groups(
    docs: DataFrame, config: SimilarityConfig, result_dir: str | None = None
) -> DataFrame:
    texts = docs.select(F.expr(ROW_KEY), normalized_text())
    with temporary_folder(docs.sparkSession) as scratch_dir:
        sketches = materialize(_compute_sketches(texts, config), scratch_dir)
        components = _find_components(
            texts, sketches.filter("node IS NOT NULL"), config, scratch_dir
        )
        assignments = lookup_join(
            sketches.select("row", "n_shingles", "node"),
            components,
            ["node"],
            spread_by="row",
        )
        assignments = materialize(
            with_columns(assignments, component="coalesce(component, node)").drop(
                "node"
            ),
            result_dir,
        )
    canonical_ids = assignments.groupBy("component").agg(
        *aliased_columns(leader="min(row.doc_id)")
    )
    joined = lookup_join(assignments, canonical_ids, ["component"], spread_by="row")
    return with_columns(
        with_columns(joined, component_id="coalesce(leader, row.doc_id)"),
        kept="component_id <=> row.doc_id",
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return ``node`` and its connected ``component`` for each node with at least one match."""
    keys = nodes.select("node", "regions", "branches").distinct()
    pairs, dense_nodes = find_forest_candidates(keys, config.region_size, scratch_dir)
    pairs = materialize(pairs, scratch_dir)
    members = _members(texts, nodes, pairs, dense_nodes, config, scratch_dir)
    components = label_components(
        materialize(_verify_pairs(pairs, members, config), scratch_dir), scratch_dir
    )

    def merge_components(pairs: DataFrame) -> DataFrame:
        if (pairs := materialize(pairs, scratch_dir)).isEmpty():
            return components
        return label_components(
            materialize(
                components.union(_verify_pairs(pairs, members, config)), scratch_dir
            ),
            scratch_dir,
        )

    prefix_index = PrefixFilterIndex(
        members.filter("is_crowded"),
        config.shingle_words,
        config.min_percent,
        scratch_dir,
    )
    components = merge_components(prefix_index.pairs_with_centres(components))
    pairs, unresolved = prefix_index.remaining_pairs(components, config.max_strays)
    components = merge_components(pairs)
    if (unresolved := materialize(unresolved, scratch_dir)).isEmpty():
        return components
    unresolved_members = materialize(
        members.join(unresolved.select("node").distinct(), "node"), scratch_dir
    )
    components = _refine_components(unresolved_members, components, config, scratch_dir)
    return merge_components(prefix_index.unsettled_pairs(unresolved, components))


def _refine_components(
    members: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Re-index ``members`` in new deep trees until an iteration finds no match. No pair is compared twice."""
    lsh_params = (config.shingle_words, config.min_percent, config.trees)
    compared = None
    for iteration in count(1):
        assignments = with_columns(
            members.join(components, "node", "left"),
            component="coalesce(component, node)",
        )
        pairs = deep_candidates(assignments, *lsh_params, iteration, scratch_dir)
        pairs = materialize(
            (
                pairs
                if compared is None
                else pairs.join(compared, ["node", "other"], "left_anti")
            ),
            scratch_dir,
        )
        if (
            pairs.isEmpty()
            or (
                edges := materialize(_verify_pairs(pairs, members, config), scratch_dir)
            ).isEmpty()
        ):
            return components
        compared = pairs if compared is None else compared.union(pairs)
        components = label_components(
            materialize(components.union(edges), scratch_dir), scratch_dir
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = compute_shingle_sets(batch, config.shingle_words)
        return [
            list(map(len, sets)),
            compute_fingerprints(sets),
            *compute_tree_keys(sets, config.trees),
        ]

    return map_texts(
        texts, sketch_batch, f"n_shingles long, node binary, {KEY_FIELDS}", ["row"]
    )


def _members(
    texts: DataFrame,
    nodes: DataFrame,
    pairs: DataFrame,
    dense_nodes: DataFrame,
    config: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Return ``node``, ``is_crowded``, ``parity`` and one ``text`` per node in a candidate pair or oversized region."""

    def compute_features(batch: pa.Array) -> Columns:
        sets = compute_shingle_sets(batch, config.shingle_words)
        return [compute_fingerprints(sets), list(map(parity, sets)), batch]

    candidates = with_columns(_explode_pair_nodes(pairs), is_crowded="false").union(
        with_columns(dense_nodes, is_crowded="true")
    )
    candidates = candidates.groupBy("node").agg(
        *aliased_columns(is_crowded="bool_or(is_crowded)")
    )
    candidates = materialize(
        nodes.groupBy("node")
        .agg(*aliased_columns(row="min(row)"))
        .join(candidates, "node"),
        scratch_dir,
    )
    candidate_texts = KeyFilter(candidates.select("row")).keep(texts, spread_by="text")
    features = map_texts(
        candidate_texts,
        compute_features,
        "node binary, parity array<long>, text string",
        keep=[],
    )
    return materialize(
        features.dropDuplicates(["node"]).join(candidates.drop("row"), "node"),
        scratch_dir,
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *node_cols, texts, other_texts in iter_text_slices(batches):
            is_match = are_similar(
                texts, other_texts, config.shingle_words, config.min_percent
            )
            yield [col.filter(is_match) for col in node_cols]

    texts = KeyFilter(_explode_pair_nodes(pairs)).keep(
        members.select("node", "text"), spread_by="node"
    )
    with_text = lookup_join(pairs, texts, ["node"], spread_by="other", how="inner")
    other_texts = texts.toDF("other", "other_text")
    text_pairs = lookup_join(
        with_text,
        other_texts,
        ["other"],
        spread_by="node",
        how="inner",
        busy=find_hot_keys(pairs, ["other"]),
    )
    return map_batches(
        text_pairs.select("node", "other", "text", "other_text"),
        verify_batches,
        "node binary, other binary",
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(node, other)) AS node")
