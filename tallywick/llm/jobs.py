"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Tokenizer files are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import json
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import resolve_masking_key
from tallywick.llm.decontamination import find_contamination
from tallywick.llm.filter_audit import EXACT_DUPLICATE, audit_filters
from tallywick.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    TOXICITY_THRESHOLD,
    MAX_TRAINING_DOCUMENTS,
    read_table,
    resolve_tokenizer_path,
    build_toxicity_model,
)
from tallywick.llm.labels import HOLDOUT_PREDICATE, sample_training_data
from tallywick.llm.line_frequency import filter_frequent_lines
from tallywick.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tallywick.llm.pieces import encode_pieces
from tallywick.llm.pseudonyms import pseudonymize
from tallywick.llm.ranked_search import Bm25Params, search
from tallywick.llm.rule_ensemble import score_quality, train_rule_ensemble
from tallywick.llm.secret_scan import scan_secrets
from tallywick.llm.token_counts import count_tokens
from tallywick.llm.token_records import (
    TextEncoder,
    read_index,
    read_records,
    write_records,
)
from tallywick.llm.tool_calls import link_tool_calls
from tallywick.llm.toxicity import score_toxicity
from tallywick.sources.scratch import resolve_working_folder

log = logging.getLogger(__name__)

# Failure conditions: too short (A), too repetitive (B), too much uppercase (C), markup (D), exact duplicate (E).
AUDITED_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * (octet_length(text) - octet_length(regexp_replace(text, '[A-Z]+', ''))) > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": EXACT_DUPLICATE,
}


def token_record_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as a binary record, then read it back and return its offset, length and checksum."""
    output_dir = resolve_working_folder(spark, output)
    encoder = TextEncoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        by_word=True,
    )
    write_records(read_table(spark, data_dir, "documents"), output_dir, encoder)
    records = read_records(read_index(spark, output_dir), output_dir, packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Score each document with a rule ensemble trained on at most ``max_documents`` examples of ``labels.quality``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_rule_ensemble(
        sample_training_data(docs, labels, "quality", max_documents)
    )
    log.info("quality rules:\n%s", model)
    return _with_verdict(score_quality(docs, model), 0.5)


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, *, masking_key: str | None = None
) -> DataFrame:
    """Replace personal numbers, dates and addresses in each document with keyed, format-preserving pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, resolve_masking_key(spark, masking_key))


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, min_percent: int = 85
) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(min_percent)
    )


def tool_messages(
    spark: SparkSession, data_dir: str, *, tools: str | None = None
) -> DataFrame:
    """Normalize each turn of ``conversations`` into canonical messages with linked, ordered and validated tool calls.

    ``tools`` is the path to a JSON file that maps each tool name to its argument schema.
    """
    schemas = json.loads(Path(tools).read_text("utf-8")) if tools else {}
    return link_tool_calls(read_table(spark, data_dir, "conversations"), schemas)


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Score each document with lexicons learned from at most ``max_documents`` examples of ``labels.toxic``."""
    model = build_toxicity_model(spark, data_dir, max_documents)
    return _with_verdict(
        score_toxicity(read_table(spark, data_dir, "documents"), model),
        TOXICITY_THRESHOLD,
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    context_tokens: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return counts.selectExpr("*", f"n_tokens > {context_tokens} AS over_limit")


def piece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, its text without per-source boilerplate, and whether enough remains."""
    return filter_frequent_lines(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    overlaps = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count each filter's removals by source and label across all 120 permutations of the five filters.

    If ``output`` is set, the ids that fail each filter are saved there.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    losses = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}
    return audit_filters(docs, AUDITED_FILTERS, labels, losses, output=output)


def benchmark_matches(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the top-ranked documents for each benchmark item, using BM25 with weak length normalization."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, items, top, Bm25Params(k1_tenths=12, b_percent=25))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples.

    Each source is treated as an owner, and each of its documents as a repository.
    """

    def spans_expr(findings: str) -> str:
        return f"array_join(transform({findings}, f -> concat_ws(':', f.kind, f.start, f.`end`)), ',')"

    def count_expr(condition: str) -> str:
        return f"bigint(size(filter(findings, f -> {condition})))"

    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"""{count_expr(f"f.kind = '{kind}'")} AS n_{kind}"""
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({spans_expr('filter(findings, f -> f.is_base)')}, 256) AS base_sha256",
        f"{spans_expr('findings')} AS spans",
        *(
            f"""{count_expr(f"f.verdict = '{verdict}'")} AS n_{verdict}"""
            for verdict in ("live", "example")
        ),
        f"""{spans_expr("filter(findings, f -> f.verdict = 'live')")} AS live_spans""",
    )


def _with_verdict(scored: DataFrame, threshold: float) -> DataFrame:
    prediction_exprs = (
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
    return scored.selectExpr(*prediction_exprs, *scored.columns[2:])
