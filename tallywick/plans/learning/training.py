"""Shared model utilities: the holdout split, reproducible training and model persistence."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallywick.operators.caching import cached

log = logging.getLogger(__name__)

SEED = 20250601

# Hold out a quarter of the customers, with all their rows, for model evaluation.
IS_HOLDOUT = "left(customer_id, 1) IN ('0', '1', '2', '3')"


def to_numeric_features(**features: str) -> dict[str, str]:
    """Cast feature expressions to double, replacing nulls with 0."""
    return {name: f"coalesce(double({expr}), 0)" for name, expr in features.items()}


def signed_log_expr(cents: str) -> str:
    """Return a SQL expression for the sign-preserving log transform of an amount."""
    return f"sign({cents}) * log1p(abs({cents}) / 100)"


@contextmanager
def training_rows(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by key; partition count and size both grow with the input.

    Spark ML seeds its sampling per partition and row, so a deterministic layout makes training
    reproducible across runs, across clusters and after executor loss.
    """
    num_partitions = math.isqrt(rows.count() // 1000) + 1
    with cached(
        rows.repartition(num_partitions, key).sortWithinPartitions(key)
    ) as sorted_df:
        yield sorted_df


def fit_forest(
    rows: DataFrame,
    key: str,
    features: Iterable[str],
    classes: Sequence[str],
    forest: RandomForestClassifier,
) -> PipelineModel:
    """Train ``forest`` on rows whose ``label`` is an index into ``classes``."""
    if rows.isEmpty():
        raise ValueError("there are no labelled rows to learn from")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labelled_df = rows.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    )
    with training_rows(labelled_df, key) as train_df:
        model = forest.setSeed(SEED).fit(assembler.transform(train_df))
    # The training summary references the session, which cannot be serialized once it has observed any metric.
    model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([assembler, model])


def with_probabilities(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Score the rows and add ``probabilities``, an array with one entry per class."""
    scored_df = model.transform(rows).withColumn(
        "probabilities", vector_to_array("probability")
    )
    return scored_df.select(*rows.columns, "probabilities")


def save_model(model: PipelineModel, folder: str, name: str) -> str:
    """Save a new timestamped version of a model and return its path."""
    path = f"{folder}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(path)
    log.info("saved %s", path)
    return path
