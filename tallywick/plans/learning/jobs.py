"""Jobs that train and save a model, score every row and log evaluation metrics on held-out customers."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallywick.config import EXPORT_DAY, EXPORT_TIME
from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.plans.facts import (
    EVENT_KEY,
    read_activity,
    read_facts,
    build_transaction_facts,
)
from tallywick.plans.learning import event_scores, patterns, recurrence, segments
from tallywick.plans.learning.training import IS_HOLDOUT, save_model
from tallywick.plans.rules.scoring import DEFAULT_SCORING_CONFIG, Scoring
from tallywick.schemas import (
    APP_EVENTS,
    CARDS,
    CRM_PROFILES,
    CUSTOMERS,
    LOANS,
    MARKET_DATA,
    TRANSACTIONS,
)
from tallywick.sources.dataset import Dataset
from tallywick.sources.scratch import (
    materialize,
    temporary_folder,
    resolve_working_folder,
)
from tallywick.sources.table import Table

log = logging.getLogger(__name__)


def behaviour_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster customers into segments by transaction count, outflow, inflow and card usage."""
    features = materialize(
        segments.build_behaviour_features(read_facts(spark, data_dir))
    )
    clusters = segments.fit_clusters(
        features, "customer_id", list(segments.BEHAVIOUR_FEATURES), count
    )
    clusters.save(
        Table(
            spark,
            f"{resolve_working_folder(spark, output)}/segment_centres",
            segments.CLUSTER_LAYOUT,
        )
    )
    return clusters.assign(features).selectExpr(
        *features.columns, "cluster AS segment_id"
    )


def pattern_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = EXPORT_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each customer's behavioural pattern, training a model unless ``model_path`` is given."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.read(CUSTOMERS)
    features = patterns.build_pattern_features(
        customers,
        read_facts(spark, data_dir),
        read_activity(spark, data_dir),
        dataset.read(LOANS),
        dataset.read(CRM_PROFILES),
        as_of,
    )
    labels = customers.selectExpr(
        "customer_id", "pattern_type", f"{IS_HOLDOUT} AS held_out"
    )
    labelled = materialize(features.join(labels, "customer_id"))
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = patterns.fit_pattern_model(labelled.filter("NOT held_out"))
        save_model(model, resolve_working_folder(spark, output), "patterns")

    predictions = patterns.predict_patterns(labelled, model)
    recall_aggs = aliased_columns(recall="avg(int(predicted_pattern = pattern_type))")
    for row in sorted(
        predictions.filter("held_out")
        .groupBy("pattern_type")
        .agg(*recall_aggs)
        .collect()
    ):
        log.info("held-out recall of %s: %.3f", row.pattern_type, row.recall)
    return predictions.select(
        "customer_id", "held_out", "predicted_pattern", "confidence"
    )


def recurring_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each transaction's probability of being recurring, training a model unless ``model_path`` is given."""
    facts = build_transaction_facts(
        Dataset(spark, data_dir).read(TRANSACTIONS), keep=["is_recurring"]
    )
    features = recurrence.build_recurrence_features(facts, "is_recurring")
    labelled = materialize(with_columns(features, held_out=IS_HOLDOUT))
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = recurrence.fit_recurrence_model(labelled.filter("NOT held_out"))
        save_model(model, resolve_working_folder(spark, output), "recurrence")

    predictions = recurrence.predict_recurrence(labelled, model)
    metrics = predictions.filter("held_out").selectExpr(
        "avg(int(is_recurring)) FILTER (WHERE predicted)",
        "avg(int(predicted)) FILTER (WHERE is_recurring)",
    )
    log.info("held-out precision: %s, recall: %s", *metrics.first())
    return predictions.select("transaction_id", "held_out", "score", "predicted")


def learned_event_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    observed_until: datetime = EXPORT_TIME,
    model_path: str | None = None,
) -> DataFrame:
    """Add anomaly and relevance scores to each enriched event, training models unless ``model_path`` is given.

    ``explored`` is the relevance model's target. It is null for events whose follow-up window extends
    past ``observed_until``, the end of the app event history.
    """
    scorer = scoring.scorer(spark, data_dir, APP_EVENTS, CRM_PROFILES, LOANS, CARDS)
    market = Dataset(spark, data_dir).read(MARKET_DATA)
    with temporary_folder(spark) as scratch_dir:
        features = event_scores.build_event_features(
            scorer, market, observed_until, scratch_dir
        )
        features = materialize(with_columns(features, held_out=IS_HOLDOUT))
    if model_path:
        model = event_scores.EventScoreModel.load(spark, model_path)
    else:
        model = event_scores.EventScoreModel.fit(features.filter("NOT held_out"))
        model.save(spark, resolve_working_folder(spark, output))

    scored = model.score(features)
    mse = scored.filter("held_out").selectExpr(
        "avg(pow(relevance_score - int(explored), 2))"
    )
    log.info("held-out mean squared error of relevance: %s", mse.first()[0])
    return scored.selectExpr(
        *EVENT_KEY,
        "customer_id",
        "event_time",
        "array_join(labels, '|') AS detected_patterns",
        "anomaly_score",
        "relevance_score",
        "held_out",
        "explored",
    )
