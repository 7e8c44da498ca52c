"""Tests that near-duplicate groups match a brute-force pairwise comparison, even with dense LSH forest buckets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallywick.llm.clusters import label_components
from tallywick.llm.crowds import PrefixFilterIndex
from tallywick.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    create_df,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_words,
)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: list[str], percent: int):
    words = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    pairs = combinations([n for n, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    )
    return [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_adversarial_corpus() -> list[str]:
    """Build exact duplicates, variants with and without their original, a chain, and texts with shared boilerplate."""
    rng = random.Random(4)

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = f"edit{rng.random()}"
        return words

    original, omitted_original, chain, footer = (
        generate_words(rng, length) for length in (130, 100, 400, 70)
    )
    texts = [original] * 40 + [
        [word.upper() for word in original],
        ["few", "words"],
        ["Few", "words"],
        [],
        [],
    ]
    texts += [apply_random_edits(original, rng.randint(1, 5)) for _ in range(160)]
    texts += [
        apply_random_edits(omitted_original, rng.randint(1, 3)) for _ in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [generate_words(rng, rng.randint(1, 30)) + footer for _ in range(80)]
    # Threshold boundaries: pairs sharing exactly 85 and 80 of 100 shingles, and one fewer than each.
    for size in (89, 88, 84, 83):
        full_text = generate_words(rng, 104)
        texts += [full_text, full_text[:size]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def generate_template_variants(count: int) -> list[str]:
    """Generate distinct variants of a template with 20 binary slots. Those differing in up to three match at 85%."""
    rng = random.Random(6)
    template = generate_words(rng, 200)
    slot_masks = rng.sample(range(1 << 20), count)
    return [
        " ".join(
            f"{w}{mask >> i // 10 & 1}" if i % 10 == 5 else w
            for i, w in enumerate(template)
        )
        for mask in slot_masks
    ]


@pytest.mark.parametrize(
    ("percent", "options"), [(80, {}), (85, {}), (85, {"max_strays": None})]
)
def test_groups_match_brute_force(spark, percent, options):
    texts = make_adversarial_corpus()
    groups = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), SimilarityConfig(percent, **options)
    )
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        brute_force_near_duplicates(texts, percent)
    )


def test_deep_trees_group_template_variants_without_comparing_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    filter_pairs = PrefixFilterIndex._candidates

    def candidates_spy(index, pairs):
        pair_counts.append(pairs.count())
        return filter_pairs(index, pairs)

    monkeypatch.setattr(PrefixFilterIndex, "_candidates", candidates_spy)
    texts = generate_template_variants(700)
    expected = brute_force_near_duplicates(texts, 85)
    assert to_sorted_tuples(
        find_near_duplicate_groups(
            create_df(spark, enumerate(texts)), SimilarityConfig(85)
        )
    ) == to_sorted_tuples(expected)
    assert sum(
        not is_representative for *_, is_representative in expected
    ) > 200 and sum(pair_counts) < 50 * len(texts)


def test_finds_pairs_missed_by_deep_trees(spark, monkeypatch):
    empty_pairs_df = create_df(spark, [], "node binary, other binary")
    monkeypatch.setattr(
        "tallywick.llm.near_duplicates.deep_candidates", lambda *_: empty_pairs_df
    )
    monkeypatch.setattr("tallywick.llm.crowds.BLOCK_SETS", 200)
    texts = generate_template_variants(700)
    groups = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), SimilarityConfig(85)
    )
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        brute_force_near_duplicates(texts, 85)
    )


def test_drops_only_duplicates_from_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert to_sorted_tuples(drop_near_duplicates(docs)) == to_sorted_tuples(
        set(docs.filter("NOT doc_id <=> 5").collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).isEmpty()


def test_labels_components_spanning_multiple_tasks(spark, tmp_path):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(400, 401), (402, 402)]
    )
    edges_df = create_df(
        spark,
        [(b"%03d" % a, b"%03d" % b) for a, b in edges],
        "node binary, other binary",
    )
    labels = {
        int(node): label
        for node, label in label_components(edges_df, str(tmp_path), 90).collect()
    }
    actual = {
        node: min(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
