"""Tests for benchmark decontamination, comparing the multi-pattern search with a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from tallywick.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    create_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in set(rows):
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), sorted(matched_positions), sorted_ids, len(
            matched_positions
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize(("window", "bytes_per_pass"), [(13, 1 << 20), (8, 200)])
def test_matches_brute_force_on_small_alphabet_with_partial_matches(
    spark, window, bytes_per_pass
):
    rng = random.Random(window)

    def make_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ",\n", "_"])
            for _ in range(length)
        )

    items = [
        (n, make_text(size))
        for n, size in enumerate([0, 6, 9, 12, 13, 14, 20, 30, 40, 13, 13, 25])
    ]
    items += [
        (20, items[5][1]),
        items[6],
        (21, None),
        (None, make_text(7)),
        (22, "One!"),
        (23, "word5 word6"),
    ]
    rows = [
        *make_edge_case_rows(),
        *((100 + n, make_text(rng.randrange(700))) for n in range(60)),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    result_df = find_contamination(
        docs,
        create_df(spark, items, ITEMS_SCHEMA),
        OverlapRule(window, 5, bytes_per_pass),
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_contamination(rows, items, window)
    )


def test_drops_at_five_percent_overlap_without_matching_across_documents(spark):
    rng = random.Random(1)
    item = generate_words(rng, 13)
    texts = [
        item + generate_words(rng, 247),
        item + generate_words(rng, 248),
        item[:6],
        item[6:],
        item[:12],
    ]
    docs = with_conflicting_columns(
        create_df(spark, enumerate(map(" ".join, texts))).coalesce(1)
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 4]


def test_handles_empty_tables(spark):
    assert find_contamination(
        create_df(spark, []), create_df(spark, [(1, "text")], ITEMS_SCHEMA)
    ).isEmpty()
    assert drop_contaminated(
        make_edge_case_documents(spark), create_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(make_edge_case_rows())
