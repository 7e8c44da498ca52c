"""Classifier for recurring transactions, based on the payment history with each counterpart."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from tallywick.functions.dates import month_index_sql
from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.functions.statistics import with_mean_and_stddev
from tallywick.operators.skew import lookup_join
from tallywick.plans.learning.training import (
    fit_forest,
    to_numeric_features,
    signed_log_expr,
    with_probabilities,
)
from tallywick.plans.rollups.metrics import AMOUNT_AGGREGATES, to_partial_aggregates
from tallywick.schemas import CHANNELS

FEATURES = to_numeric_features(
    has_counterpart="has_counterpart",
    size=signed_log_expr("amount_cents"),
    hour="pmod(unix_seconds(event_time), 86400) div 3600",
    payments="txn_count",
    months="months_active",
    payments_per_month="txn_count / months_active",
    month_coverage="months_active / month_span",
    amount_variation="try_divide(amount_deviation, abs(amount_mean))",
    amount_surprise="try_divide(abs(amount_cents / 100 - amount_mean), abs(amount_mean))",
    day_spread="sqrt(greatest(day_squares / txn_count - pow(day_sum / txn_count, 2), 0))",
    day_surprise="abs(day(day) - day_sum / txn_count)",
    **{f"via_{channel}": f"channel = '{channel}'" for channel in CHANNELS},
)

# The key includes the category so that payments without a counterpart, such as fees, still form a series.
_SERIES_KEY = ("customer_id", "counterpart", "merchant_category")


def build_recurrence_features(facts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute ``FEATURES`` for each transaction: the regularity of its series and its deviation from that series."""
    aggs = {
        **AMOUNT_AGGREGATES,
        "day_sum": "sum(day_sum)",
        "day_squares": "sum(day_squares)",
    }
    partials = with_columns(
        to_partial_aggregates(facts),
        calendar_month=month_index_sql("day"),
        day_sum="day(day)",
        day_squares="day(day) * day(day)",
    )
    monthly = partials.groupBy(*_SERIES_KEY, "calendar_month").agg(
        *aliased_columns(**aggs)
    )
    span_expr = "max(calendar_month) - min(calendar_month) + 1"
    series = monthly.groupBy(*_SERIES_KEY).agg(
        *aliased_columns(**aggs, months_active="count(*)", month_span=span_expr)
    )
    series = with_mean_and_stddev(series, "amount", "txn_count")
    joined = lookup_join(facts, series, _SERIES_KEY, spread_by="transaction_id")
    return joined.select(
        "transaction_id", "customer_id", *passthrough_cols, *aliased_columns(**FEATURES)
    )


def fit_recurrence_model(labelled: DataFrame) -> PipelineModel:
    """Train on ``build_recurrence_features`` output labelled with ``is_recurring``."""
    forest = RandomForestClassifier(
        numTrees=10, maxDepth=7, minInstancesPerNode=5, featureSubsetStrategy="0.5"
    )
    train_df = labelled.selectExpr(
        "transaction_id", *FEATURES, "double(is_recurring) AS label"
    )
    return fit_forest(
        train_df, "transaction_id", FEATURES, ("one_off", "recurring"), forest
    )


def predict_recurrence(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the probability of being recurring as ``score``, and the thresholded flag as ``predicted``."""
    scored = with_columns(
        with_probabilities(features, model), score="least(probabilities[1], 1)"
    )
    return with_columns(scored, predicted="score >= 0.5")
