"""Pipeline stages that turn raw documents into token ids for training.

Each stage takes a session, the previous stage's output and the directory of auxiliary tables. All but the
last preserve the input columns, regardless of their names. Every stage processes texts without truncation,
treats duplicate rows identically unless documented otherwise, and returns no rows for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import get_configured_masking_key
from tallywick.llm.decontamination import drop_contaminated
from tallywick.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    TOXICITY_THRESHOLD,
    read_table,
    resolve_tokenizer_path,
    build_toxicity_model,
)
from tallywick.llm.near_duplicates import drop_near_duplicates
from tallywick.llm.pieces import encode_pieces
from tallywick.llm.pseudonyms import derive_key_from_content, pseudonymize
from tallywick.llm.toxicity import drop_toxic

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labelled data in ``data_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, data_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group that shares 80% of its five-word shingles.

    Texts without words are all kept, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with realistic pseudonyms. All rows are kept, and null texts remain null.

    If no masking key is configured, one is derived from the unmasked texts. Pseudonyms are then
    deterministic across reruns but do not match those of any other corpus.
    """
    if not (key := get_configured_masking_key(spark)):
        log.warning(
            "no masking key is set, so these pseudonyms will match those of no other corpus"
        )
    return pseudonymize(docs, key or derive_key_from_content(docs), count_as=None)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by round-trip decoding. Null texts have no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
