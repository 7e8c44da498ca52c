"""Integration tests for the jobs and pipeline stages on the sample corpus."""

from __future__ import annotations

import zlib
from array import array
from functools import partial
from hashlib import sha256
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallywick.llm import jobs
from tallywick.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
)
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.sources.scratch import materialize
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    make_edge_case_rows,
    run_corpus_sql,
)
from tests.llm.test_secret_scan import BASE_RULES, find_base_matches
from tests.support.results import assert_same_rows, sorted_rows


@pytest.fixture(scope="module")
def corpus(samples):
    return samples / "sf0.01"


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return dict(
        sorted_rows(
            pq.read_table(corpus / "documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_matches,
        jobs.benchmark_overlaps,
        jobs.filter_interactions,
        jobs.line_frequency_verdicts,
        jobs.near_duplicate_components,
    ],
)
def test_job_matches_reference_sql(spark, corpus, job):
    assert_same_rows(
        job(spark, str(corpus)), run_corpus_sql(corpus, load_plain_sql(job.__name__))
    )


def test_secret_spans_match_reference_scan(spark, corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        matches = find_base_matches(text)
        digest = sha256(
            ",".join(
                f"{kind}:{start}:{end}" for kind, start, end, _ in matches
            ).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in matches) for kind in BASE_RULES),
                digest,
            )
        )
    assert [
        row[:5] for row in sorted_rows(jobs.secret_spans(spark, str(corpus)))
    ] == expected


def test_token_jobs_match_reference_tokenizers(spark, corpus, texts):
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
        for name in ("word_bpe_49k", "byte_bpe_50k")
    )
    sp_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    digests, counts, encoded, offset = [], [], [], 0
    for doc_id, text in texts.items():
        ids = array("I", [*word_tokenizer.encode(text).ids, 2])
        count = len(byte_tokenizer.encode(text))
        piece_ids = sp_tokenizer.encode(text)
        digests.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        counts.append((doc_id, len(text.encode()), count, count > 1024))
        encoded.append((doc_id, piece_ids, len(piece_ids), True))
        offset += len(ids)
    assert sorted_rows(jobs.token_record_digests(spark, str(corpus))) == digests
    assert sorted_rows(jobs.token_counts(spark, str(corpus))) == counts
    assert sorted_rows(jobs.piece_ids(spark, str(corpus))) == encoded


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(jobs.quality_scores, "quality", 0), (jobs.toxicity_scores, "toxic", 1)],
)
def test_held_out_precision_and_recall_on_minority_class(
    spark, samples, job, label, rare
):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        job(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    predicates = (
        f"predicted = {rare} AND {label} = {rare}",
        f"predicted = {rare}",
        f"{label} = {rare}",
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        *(f"count_if({predicate})" for predicate in predicates)
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.8 * actual_positives
    )


def test_each_filter_drops_rows_and_token_ids_decode_to_masked_text(
    spark, corpus, texts, monkeypatch
):
    stage_inputs = []

    def record_stage_input(stage, spark, docs, data_dir):
        stage_inputs.append((docs.dtypes, docs.count()))
        return stage(spark, docs, data_dir)

    instrumented_stages = [
        (name, partial(record_stage_input, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", instrumented_stages)
    sp_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    decoded_texts = {
        row.doc_id: sp_tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, str(corpus)).collect()
    }

    schemas, row_counts = zip(*stage_inputs)
    assert all(schema == schemas[0] for schema in schemas)
    assert all(
        0.8 * before < after < before for before, after in pairwise(row_counts[:4])
    )
    assert len(decoded_texts) == row_counts[3] and all(
        len(text) == len(texts[doc_id]) for doc_id, text in decoded_texts.items()
    )
    assert any(
        ".example.com" in texts[doc_id] for doc_id in decoded_texts
    ) and ".example.com" not in "".join(decoded_texts.values())


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_and_empty_input(spark, corpus, is_empty):
    docs = create_df(spark, []) if is_empty else make_edge_case_documents(spark)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(corpus)))
    assert docs.count() == (0 if is_empty else len(make_edge_case_rows()) - 2)
