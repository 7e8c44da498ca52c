"""Input tables, tokenizer files and models shared by the jobs and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallywick.llm.labels import sample_training_data
from tallywick.llm.toxicity import ToxicityModel, train_toxicity

TOXICITY_THRESHOLD = 0.7
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Maximum number of labelled documents used to train a classifier.
MAX_TRAINING_DOCUMENTS = 8000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Only the submitting host needs access."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_toxicity_model(
    spark: SparkSession, data_dir: str, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on at most ``max_documents`` documents, excluding the holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(sample_training_data(docs, labels, "toxic", max_documents))
