"""Anomaly and relevance models for enriched events. Neither uses ground-truth tags or personal data.

The *anomaly* score is the percentile rank, among training events, of the event's distance to its nearest
centroid. The *relevance* score is the probability that the customer uses a non-essential app feature
within the follow-up window, which indicates that a message is worth sending.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.dates import timestamp_literal
from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.operators.windows import asof_join
from tallywick.plans.facts import CUSTOMER_KEY, EVENT_KEY
from tallywick.plans.features.context import with_market_readings
from tallywick.plans.features.engagement import IS_OTHER_FEATURE, SESSION_DROP_EXPR
from tallywick.plans.learning.segments import CLUSTER_LAYOUT, ClusterModel, fit_clusters
from tallywick.plans.learning.training import (
    fit_forest,
    to_numeric_features,
    save_model,
    signed_log_expr,
    with_probabilities,
)
from tallywick.plans.rules.scorer import Scorer
from tallywick.sources.folder import Folder
from tallywick.sources.table import Table

FOLLOW_UP_WINDOW = timedelta(days=7)
_NUM_BEHAVIOUR_CLUSTERS = 8
_NUM_RANKS = 200


def _log_ratio_expr(value: str, baseline: str) -> str:
    return f"ln((abs({value}) + 100) / (abs({baseline}) + 100))"


ANOMALY_FEATURES = to_numeric_features(
    size=signed_log_expr("amount_cents"),
    size_to_counterpart=_log_ratio_expr("amount_cents", "amount_avg_cents"),
    size_to_category=_log_ratio_expr("amount_cents", "avg_90d_cents"),
    size_to_largest=f"greatest({_log_ratio_expr('least(amount_cents, 0)', 'w90_min_cents')}, 0)",
    category_to_income="log1p(try_divide(amount_30d_cents, income_cents))",
    session_drop=f"greatest(coalesce({SESSION_DROP_EXPR}, 0), -3)",
)
RELEVANCE_FEATURES = ANOMALY_FEATURES | to_numeric_features(
    is_app_event="event_kind = 'app'",
    is_new_customer="is_cold_start",
    customer_activity="log1p(w90_count)",
    fired_rules="cardinality(labels)",
    mortgage_interest="mortgage_signals",
    investment_interest="investment_signals",
    drifting_away="churn_signals",
    ignored_pushes="push_ignore_streak",
    usual_session="avg_session_duration_30d",
    saving_trend="try_divide(w180_slope_cents, income_cents)",
    stressed_loans="silent_stress_loans + overdue_stress_loans",
    highest_card_usage="card_usage",
    market_movement="market_movement",
)


def build_event_features(
    scorer: Scorer, market: DataFrame, observed_until: datetime, scratch_dir: str
) -> DataFrame:
    """Build the features for each scored event, along with its rule ``labels`` and the ``explored`` target."""
    events = scorer.events().select(*EVENT_KEY, *CUSTOMER_KEY, "event_time")
    market_aggs = aliased_columns(
        market_movement="max(abs(try_divide(double(metric_change), double(metric_value))))"
    )
    market_features = (
        with_market_readings(events, market).groupBy(*EVENT_KEY).agg(*market_aggs)
    )
    outcomes = with_follow_up_label(
        events, scorer.activity, observed_until, scorer.busy
    )
    return (
        scorer.enrich(scratch_dir)
        .join(market_features, list(EVENT_KEY), "left")
        .join(outcomes.select(*EVENT_KEY, "explored"), list(EVENT_KEY), "left")
        .select(
            *events.columns,
            "labels",
            "explored",
            *aliased_columns(**RELEVANCE_FEATURES),
        )
    )


def with_follow_up_label(
    events: DataFrame,
    activity: DataFrame,
    observed_until: datetime,
    busy: str | None = None,
) -> DataFrame:
    """Add ``explored``: whether the customer used a non-essential feature within the follow-up window.

    The label is null (right-censored) if the window extends past ``observed_until``.
    """
    # Shift each visit's effective time back by the follow-up window so the as-of join looks ahead that far.
    effective_at = f"timestamp_micros(unix_micros(event_time) - {FOLLOW_UP_WINDOW // timedelta(microseconds=1)})"
    visits = activity.filter(IS_OTHER_FEATURE)
    joined = asof_join(
        events,
        visits,
        CUSTOMER_KEY,
        {"_visit_at": "event_time"},
        effective_at=effective_at,
        busy=busy,
    )
    is_window_complete = (
        f"event_time <= {timestamp_literal(observed_until - FOLLOW_UP_WINDOW)}"
    )
    explored_expr = f"if({is_window_complete}, (_visit_at > event_time) IS TRUE, NULL)"
    return with_columns(joined, explored=explored_expr).drop("_visit_at")


@dataclass(frozen=True)
class EventScoreModel:
    """Normal-behaviour clusters and distance quantiles for anomaly scoring, plus the relevance classifier."""

    usual: ClusterModel
    rank_cuts: Sequence[float]
    relevance: PipelineModel

    @classmethod
    def fit(cls, features: DataFrame) -> EventScoreModel:
        """Fit on ``build_event_features`` output, training the relevance classifier on labelled events only."""
        clusters = fit_clusters(
            features, "event_id", list(ANOMALY_FEATURES), _NUM_BEHAVIOUR_CLUSTERS
        )
        percentiles = ", ".join(
            str(rank / _NUM_RANKS) for rank in range(1, _NUM_RANKS + 1)
        )
        cutoffs = (
            clusters.assign(features)
            .selectExpr(f"percentile_approx(distance, array({percentiles}))")
            .first()[0]
        )
        labelled = features.filter("explored IS NOT NULL")
        train_df = labelled.selectExpr(
            "event_id", *RELEVANCE_FEATURES, "double(explored) AS label"
        )
        forest = RandomForestClassifier(numTrees=20, maxDepth=5, minInstancesPerNode=10)
        return cls(
            clusters,
            cutoffs or [0.0],
            fit_forest(
                train_df, "event_id", RELEVANCE_FEATURES, ("idle", "explored"), forest
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EventScoreModel:
        """Load a model from the path returned by ``save``."""
        clusters = ClusterModel.load(
            Table(spark, f"{path}/usual_behaviour", CLUSTER_LAYOUT),
            list(ANOMALY_FEATURES),
        )
        return cls(
            clusters,
            json.loads(Folder(spark, path).read_text("rank_cuts.json")),
            PipelineModel.load(path),
        )

    def save(self, spark: SparkSession, output_dir: str) -> str:
        """Save all model artifacts as a new version, keeping earlier versions, and return its path."""
        path = save_model(self.relevance, output_dir, "event_scores")
        self.usual.save(Table(spark, f"{path}/usual_behaviour", CLUSTER_LAYOUT))
        Folder(spark, path).create_text("rank_cuts.json", json.dumps(self.rank_cuts))
        return path

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``relevance_score``, both in the range [0, 1]."""
        cutoffs_sql = ", ".join(f"{cutoff}D" for cutoff in self.rank_cuts)
        rank_expr = f"cardinality(filter(array({cutoffs_sql}), cut -> cut < distance)) / {_NUM_RANKS}"
        ranked = with_columns(
            self.usual.assign(features), anomaly_score=rank_expr
        ).drop("cluster", "distance")
        return with_columns(
            with_probabilities(ranked, self.relevance),
            relevance_score="least(probabilities[1], 1)",
        )
