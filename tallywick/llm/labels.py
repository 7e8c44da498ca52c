"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.tasks import normalized_text

# Hold out a deterministic third of all ids from training, for measuring accuracy.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 3 = 1"


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``text`` and a 0/1 ``label`` for at most ``max_documents`` ids, sampled by id hash.

    Holdout ids and null labels are excluded. Conflicting labels for an id resolve to 1.
    """
    train_labels = labels.selectExpr("doc_id", f"int(`{label_col}`) AS label").filter(
        f"label IN (0, 1) AND NOT {HOLDOUT_PREDICATE}"
    )
    sampled = train_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = sampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return (
        docs.select("doc_id", normalized_text())
        .join(F.broadcast(sampled), "doc_id")
        .select("text", "label")
    )
