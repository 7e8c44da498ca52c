"""Tests for the quality and toxicity classifiers, including accuracy on held-out documents."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tallywick.llm.compression import (
    COMPRESSION_LEVEL,
    MARGIN,
    PADDING,
    ZSTD_PARAMETERS,
)
from tallywick.llm.labels import sample_training_data
from tallywick.llm.rule_ensemble import (
    TEXT_FEATURES,
    RuleEnsemble,
    _fit_lasso,
    _parse_tree_paths,
    score_quality,
    train_rule_ensemble,
)
from tallywick.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    create_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, mark int"
# Mild placeholders for abusive language, made up for these tests.
INSULTS = ["nitwit", "dunce", "buffoon", "numbskull", "oaf"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_documents(spark, corrupt_words, spoiled_label: int):
    """Return documents (about 20% corrupted), their true labels, and a training sample.

    Held-out labels are flipped before sampling to expose label leakage.
    """
    rng, rows, true_labels = random.Random(7), [], {}
    for doc_id in range(600):
        words = generate_words(rng, rng.randint(40, 200))
        is_corrupted = rng.random() < 0.2
        rows.append(
            (doc_id, " ".join(corrupt_words(rng, words) if is_corrupted else words))
        )
        true_labels[doc_id] = spoiled_label if is_corrupted else 1 - spoiled_label
    docs = create_df(spark, rows)
    labels = create_df(
        spark,
        [(n, label ^ is_held_out(n)) for n, label in true_labels.items()],
        LABELS_SCHEMA,
    )
    return docs, true_labels, sample_training_data(docs, labels, "mark", 1000)


def count_held_out_errors(scored_df, true_labels, threshold: float) -> int:
    return sum(
        is_held_out(row.doc_id) and (row.score >= threshold) != true_labels[row.doc_id]
        for row in scored_df.collect()
    )


def assert_scores_edge_case_rows(scored_df) -> None:
    rows = scored_df.collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[0] == scores[1]


def test_rule_ensemble_detects_low_quality_text(spark):
    def corrupt_words(chance, words):
        return chance.choice(
            [[f"{w}###" for w in words], [w.upper() for w in words], words[:3] * 30]
        )

    docs, true_labels, sample = make_labelled_documents(
        spark, corrupt_words, spoiled_label=0
    )
    model = train_rule_ensemble(sample, trees=10, penalty=0.01)
    assert count_held_out_errors(score_quality(docs, model), true_labels, 0.5) <= 2
    assert 0 < len(model.weights) < 40 and " if " in str(model)
    assert_scores_edge_case_rows(score_quality(make_edge_case_documents(spark), model))


def test_rules_compile_to_native_spark_expression(spark, capsys):
    model = RuleEnsemble(
        0.0, {(("n_words", ">", 1.0), ("digit_share", "<=", 0.5)): 40.0}
    )
    scored_df = score_quality(
        create_df(spark, enumerate(["one", "two words", "22 333"])), model
    )
    assert [score for _, score in to_sorted_tuples(scored_df)] == [0.5, 1.0, 0.5]
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_lasso_matches_reference_proximal_gradient_descent():
    rng, penalty = np.random.default_rng(2), 0.02
    rule_matches = rng.random((400, 8)) < 0.4
    labels = (
        rng.random(400) < 1 / (1 + np.exp(1 - rule_matches @ [3, -2, 1, 0, 0, 0, 0, 0]))
    ).astype(int)
    features = np.column_stack([np.ones(400), rule_matches])
    weights = np.zeros(9)
    for _ in range(5000):
        weights -= features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / 400
        weights[1:] = np.sign(weights[1:]) * np.maximum(
            np.abs(weights[1:]) - penalty, 0
        )
    assert (
        _fit_lasso(rule_matches, labels, penalty) == pytest.approx(weights, abs=1e-3)
        and 0 in weights
    )


def test_parses_each_tree_path_into_a_rule():
    first_feature, second_feature, *_ = TEXT_FEATURES
    tree = """
    If (feature 0 <= 9.0)
     If (feature 0 <= 2.0)
      Predict: 0.0
     Else (feature 0 > 2.0)
      Predict: 1.0
    Else (feature 0 > 9.0)
     If (feature 1 <= 0.5)
      Predict: 1.0
     Else (feature 1 > 0.5)
      Predict: 0.0
    """
    left = (first_feature, "<=", 9)
    right = (first_feature, ">", 9)
    rules = [
        {left},
        {(first_feature, "<=", 2)},
        {left, (first_feature, ">", 2)},
        {right},
    ]
    assert list(map(set, _parse_tree_paths(tree))) == [
        *rules,
        {right, (second_feature, "<=", 0.5)},
        {right, (second_feature, ">", 0.5)},
    ]


def abuse(chance, words):
    for _ in range(1 + len(words) // 60):
        words.insert(
            chance.randrange(len(words)),
            chance.choice(INSULTS).title() + chance.choice(",! "),
        )
    return words


def test_compression_model_detects_sparse_toxic_words(spark):
    docs, true_labels, sample = make_labelled_documents(spark, abuse, spoiled_label=1)
    model = train_toxicity(sample)
    assert count_held_out_errors(score_toxicity(docs, model), true_labels, 0.7) <= 1
    assert_scores_edge_case_rows(score_toxicity(make_edge_case_documents(spark), model))
    assert (
        score_toxicity(create_df(spark, [(0, "repetition " * 5000)]), model)
        .first()
        .n_flagged
        == 0
    )
    assert to_sorted_tuples(
        drop_toxic(make_edge_case_documents(spark), model, 0.7)
    ) == to_sorted_tuples(make_edge_case_documents(spark))
    assert (
        sum(true_labels[row.doc_id] for row in drop_toxic(docs, model, 0.7).collect())
        <= 2
    )


# Synthetic toxic phrases whose individual words are harmless.
@pytest.mark.parametrize("phrase", ["get lost", "nobody wants you here"])
def test_detects_toxic_phrase_whose_words_are_equally_common_in_both_classes(
    spark, phrase
):
    rng = random.Random(5)

    def make_examples(count: int):
        rows = []
        for label in [1, 0, 0, 0, 0] * count:
            words = generate_words(rng, rng.randint(60, 160))
            for part in [phrase] if label else phrase.split():
                words.insert(rng.randrange(len(words)), part)
            rows.append((" ".join(words), int(phrase in " ".join(words))))
        return create_df(spark, rows, "text string, label int")

    scored_rows = score_toxicity(
        make_examples(100), train_toxicity(make_examples(100)), keep=["label"]
    ).collect()
    flagged_labels = [row.label for row in scored_rows if row.score >= 0.7]
    assert sum(flagged_labels) >= 0.95 * len(flagged_labels) and sum(
        flagged_labels
    ) >= 0.9 * sum(row.label for row in scored_rows)


def test_toxicity_scores_match_per_window_compression_reference(spark):
    docs, _, sample = make_labelled_documents(spark, abuse, spoiled_label=1)
    model, separator = train_toxicity(sample), b"\xfd"

    def make_compressed_size_fn(content: bytes):
        dictionary = zstandard.ZstdCompressionDict(
            MARGIN + content + MARGIN, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL, write_content_size=0, **ZSTD_PARAMETERS
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return (
            lambda window: len(compressor.compress(window + PADDING))
            - len(compressor.compress(separator + PADDING))
            + 1
        )

    dicts = model.dictionaries
    toxic_size = make_compressed_size_fn(dicts.toxic)
    combined_size = make_compressed_size_fn(dicts.ordinary + dicts.toxic)
    ordinary_size = make_compressed_size_fn(dicts.ordinary + b"-" * len(dicts.toxic))
    baseline_size = make_compressed_size_fn(b"")
    texts = [
        row.text
        for df in (docs, make_edge_case_documents(spark))
        for row in df.select("text").collect()
    ]
    for row in score_toxicity(create_df(spark, enumerate(texts)), model).collect():
        words = re.findall(
            rb"[0-9a-z\x80-\xff]+",
            "".join(c.lower()[0] for c in texts[row.doc_id] or "").encode(),
        )
        words = [
            bytes(total % 256 for total in accumulate(word + b" ")) for word in words
        ]
        windows = [
            separator + separator.join(words[max(start, 0) : start + 4]) + separator
            for start in range(-2, len(words), 2)
            if words
        ]
        candidates = [
            (baseline_size(w) - toxic_size(w), ordinary_size(w) - combined_size(w))
            for w in windows
            if toxic_size(w) < min(len(w), baseline_size(w))
        ]
        flags = [
            [saving >= min_saving and gain >= min_gain for saving, gain in candidates]
            for min_saving, min_gain in model.thresholds
        ]
        flag_counts = list(map(sum, flags))
        features = [
            1,
            *map(
                math.log1p,
                flag_counts
                + [50 * count / (len(windows) + 25) for count in flag_counts],
            ),
        ]
        assert (row.n_windows, row.n_flagged) == (
            len(windows),
            sum(map(any, zip(*flags))),
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-np.dot(features, model.weights)))
        )


def test_learns_stem_from_few_examples_with_multiple_word_forms(spark):
    rng = random.Random(3)
    word_forms = ["buffoons", "buffoonish", "buffoonery"]

    def make_examples(num_toxic: int, num_non_toxic: int) -> list[tuple[str, int]]:
        return [
            (" ".join(generate_words(rng, 80) + word_forms * label), label)
            for label in [1] * num_toxic + [0] * num_non_toxic
        ]

    model = train_toxicity(
        create_df(spark, make_examples(4, 40), "text string, label int")
    )
    scored_df = score_toxicity(
        create_df(spark, make_examples(10, 50), "text string, label int"),
        model,
        keep=["label"],
    )
    assert all((row.score >= 0.7) == row.label for row in scored_df.collect())


def test_training_matches_local_fit_without_collecting_texts_to_driver(spark):
    rng = random.Random(9)
    labels = [1, 0, 0, 0, 0] * 60
    word_lists = [
        abuse(rng, generate_words(rng, 800)) if label else generate_words(rng, 800)
        for label in labels
    ]
    # Interleave a unique number with each text's words so that no text is dropped as a near-duplicate.
    texts = [
        f" {index} ".join(words) + f" {index}" for index, words in enumerate(word_lists)
    ]
    sample = create_df(spark, zip(texts, labels), "text string, label int")
    sorted_sample = sample.orderBy(F.xxhash64("text")).toArrow()
    expected = ToxicityModel.fit(
        sorted_sample["text"].combine_chunks(), sorted_sample["label"].to_numpy() == 1
    )
    # Warm up before measuring: a session's first training run also imports modules and ships the package.
    train_toxicity(sample.limit(0))
    tracemalloc.start()
    try:
        model, (_, peak_bytes) = train_toxicity(sample), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model == expected
    assert peak_bytes < sorted_sample["text"].nbytes


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0), (3, 0), (5, None), (None, 1)]])
def test_models_score_after_training_on_empty_or_single_class_data(spark, marks):
    docs = make_edge_case_documents(spark)
    sample = sample_training_data(
        docs, create_df(spark, marks, LABELS_SCHEMA), "mark", 10
    )
    quality_model = train_rule_ensemble(sample)
    toxicity_model = train_toxicity(sample)
    assert_scores_edge_case_rows(score_quality(docs, quality_model))
    assert all(
        row.score < 0.5 for row in score_toxicity(docs, toxicity_model).collect()
    )
    assert score_quality(create_df(spark, []), quality_model).isEmpty()
    assert score_toxicity(create_df(spark, []), toxicity_model).isEmpty()


def test_training_sample_respects_limit_and_excludes_held_out_documents(spark):
    docs = create_df(spark, [(n, str(n)) for n in range(90)])
    labels = create_df(spark, [(n, 1) for n in range(90)], LABELS_SCHEMA)
    sampled_ids = [
        int(row.text)
        for row in sample_training_data(
            docs, labels.union(labels), "mark", 25
        ).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == 25 and not any(
        map(is_held_out, sampled_ids)
    )
