"""Tests that pruned search matches brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallywick.llm.norm_buckets import SparseVectors, TopKInnerProductSearch
from tallywick.llm.ranked_search import Bm25Params, search
from tallywick.llm.tasks import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_top_k(rows, items, k):
    docs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in rows
        if tokenize_terms(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def compute_bm25(term_freqs, query_freqs):
        length_norm = 75 + 25 * term_freqs.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            * query_freqs[term]
            for term in query_freqs.keys() & term_freqs.keys()
        )

    for item_id, text in set(items):
        query_freqs = Counter(tokenize_terms(text))
        scores = [
            (doc_id, compute_bm25(term_freqs, query_freqs))
            for doc_id, term_freqs in docs
        ]
        ranked = sorted(
            (hit for hit in scores if hit[1] > 0),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(ranked[:k], start=1)
        )


def to_sparse_vectors(dense):
    row_indices, col_indices = np.nonzero(dense)
    return SparseVectors(
        col_indices,
        dense[row_indices, col_indices],
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200_000])
def test_ranking_matches_brute_force_on_edge_case_and_random_texts(spark, block_bytes):
    rng = random.Random(12)
    rows = [
        *make_edge_case_rows(),
        *(
            (n, " ".join(generate_words(rng, rng.randint(1, 150))))
            for n in range(100, 900)
        ),
    ]
    rows += [(n, rows[50][1]) for n in range(1300, 900, -1)]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, ", ".join(generate_words(rng, 12)).upper()) for n in range(50, 70)),
    ]
    items += [(3, "one"), (3, "no id"), (None, rows[50][1]), (99, "unheard")]
    docs = with_conflicting_columns(create_df(spark, rows))
    queries = with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    results_df = search(docs, queries, 5, Bm25Params(12, 25), block_bytes=block_bytes)
    assert to_sorted_tuples(results_df) == to_sorted_tuples(
        brute_force_top_k(rows, items, 5)
    )


def test_empty_documents_or_queries_return_no_rows(spark):
    for rows, items in (([], [(1, "word")]), ([(1, "word")], [])):
        assert (
            search(
                create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
            ).collect()
            == []
        )


@pytest.mark.parametrize("seed", range(20))
def test_buckets_and_coordinate_bounds_prune_most_pairs_and_preserve_top_k(seed):
    rng, k = np.random.default_rng(seed), 1 + seed % 7
    scale = rng.choice([1, 1, 1, 5, 40], (3000, 1)) * 10 ** (seed % 6)
    vectors = rng.integers(1, 4, (3000, 60)) * (rng.random((3000, 60)) < 0.2) * scale
    queries = rng.integers(1, 50, (30, 60)) * (rng.random((30, 60)) < 0.15)
    ids = rng.permutation(3000)
    top_k = TopKInnerProductSearch(to_sparse_vectors(queries), k)
    for batch_indices in np.array_split(np.arange(3000), 2):
        top_k.add(to_sparse_vectors(vectors[batch_indices]), ids[batch_indices])

    expected = [
        (query_index, ids[vector_index], scores[vector_index])
        for query_index, scores in enumerate(queries @ vectors.T)
        for vector_index in np.lexsort([ids, -scores])[:k]
        if scores[vector_index]
    ]
    assert list(map(tuple, top_k.best.T)) == expected
    assert top_k.work["in_open_buckets"] < top_k.work["pairs"] / 2
    assert top_k.work["scored"] < top_k.work["in_open_buckets"] / 10
