"""Tests that the transducer's token counts match the tokenizers library."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallywick.llm.inputs import resolve_tokenizer_path
from tallywick.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    create_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_reference_regardless_of_chunk_boundaries(path, library):
    counter = TokenCounter(Path(path).read_text("utf-8"), chunk_bytes=5)

    @settings(max_examples=200, deadline=None, database=None)
    @given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
    def check(texts):
        assert counter.count(pa.array(texts)).tolist() == list(map(library, texts))

    check()


def test_count_is_correct_across_multiple_scans_and_recompilation(path, library):
    counter = TokenCounter(
        Path(path).read_text("utf-8"), chunk_bytes=7, max_transitions=10
    )
    assert counter.count(pa.array([EDGE_CASE_TEXTS[-1]])).tolist() == [
        library(EDGE_CASE_TEXTS[-1])
    ]


def test_counts_tokens_in_edge_case_rows(spark, path, library):
    expected = [
        (doc_id, len((text or "").encode()), library(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        count_tokens(make_edge_case_documents(spark), path)
    ) == to_sorted_tuples(expected)
    assert count_tokens(create_df(spark, []), path).isEmpty()


def test_invalid_utf8_counts_as_replacement_characters(spark, path, library):
    # The middle byte is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(docs, path).first().n_tokens == library("a�b")


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
