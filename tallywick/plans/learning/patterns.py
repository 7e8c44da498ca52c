"""Classifier for customer behavioural patterns, using baselines, app usage, loans and CRM metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from tallywick.functions.dates import start_of_day, timestamp_literal
from tallywick.functions.expressions import with_columns, aliased_columns, text
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import filter_date_range
from tallywick.plans.features.engagement import (
    IS_OTHER_FEATURE,
    VIEWS_INVESTMENTS,
    VIEWS_MORTGAGES,
)
from tallywick.plans.learning.training import (
    fit_forest,
    to_numeric_features,
    signed_log_expr,
    with_probabilities,
)
from tallywick.schemas import PATTERNS

_LABEL_ARRAY_EXPR = f"array({', '.join(map(text, PATTERNS))})"
_RECENT_DAYS = 90

FEATURES = to_numeric_features(
    is_business="segment = 'pmi'",
    is_affluent="segment = 'affluent'",
    transactions="log1p(w365_count)",
    recent_transaction_share="try_divide(w90_count, w365_count)",
    income=signed_log_expr("income_cents"),
    quarter_flow=signed_log_expr("w90_sum_cents"),
    quarter_flow_to_income="try_divide(w90_sum_cents, income_cents)",
    quarter_trend_to_income="try_divide(w90_slope_cents, income_cents)",
    half_year_trend_to_income="try_divide(w180_slope_cents, income_cents)",
    app_use="log1p(app_events)",
    recent_app_share="try_divide(recent_app_events, app_events)",
    mortgage_views="mortgage_views",
    investment_views="investment_views",
    other_feature_share="try_divide(other_feature_events, app_events)",
    session_trend="coalesce(try_divide(recent_duration, earlier_duration), 1)",
    session_to_usual="coalesce(try_divide(recent_duration, avg_session_duration_30d), 1)",
    credit_line_usage="credit_line_usage",
    days_past_due="days_past_due",
    payment_delay="payment_delay",
    has_profile="profile_id IS NOT NULL",
    has_mortgage="has_mortgage",
    has_investments="has_investments",
    churn_risk="churn_risk_score",
    product_usage="product_usage_score",
    ignored_pushes="push_ignore_streak",
    days_since_contact="days_since_last_contact",
)


def build_pattern_features(
    customers: DataFrame,
    facts: DataFrame,
    activity: DataFrame,
    loans: DataFrame,
    profiles: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute ``FEATURES`` for all customers, including inactive ones, without using labels or personal data."""
    is_recent = f"event_time >= {timestamp_literal(start_of_day(as_of - timedelta(days=_RECENT_DAYS)))}"
    app_usage = (
        filter_date_range(activity, last=as_of).distinct().groupBy("customer_id")
    )
    app_usage = app_usage.agg(
        *aliased_columns(
            app_events="count(*)",
            recent_app_events=f"count_if({is_recent})",
            mortgage_views=f"count_if({is_recent} AND {VIEWS_MORTGAGES})",
            investment_views=f"count_if({is_recent} AND {VIEWS_INVESTMENTS})",
            other_feature_events=f"count_if({IS_OTHER_FEATURE})",
            recent_duration=f"avg(session_duration_s) FILTER (WHERE {is_recent})",
            earlier_duration=f"avg(session_duration_s) FILTER (WHERE NOT {is_recent})",
        )
    )
    loan_stats = loans.groupBy("customer_id").agg(
        *aliased_columns(
            credit_line_usage="max(credit_line_usage_pct)",
            days_past_due="max(days_past_due)",
            payment_delay="max(avg_payment_delay_days)",
        )
    )
    df = customers.select("customer_id", "segment")
    for source in (
        BaselineSnapshot.of_facts(facts, as_of).customers,
        app_usage,
        loan_stats,
        profiles.drop("segment"),
    ):
        df = df.join(source, "customer_id", "left")
    return df.select("customer_id", *aliased_columns(**FEATURES))


def fit_pattern_model(labelled: DataFrame) -> PipelineModel:
    """Train on ``build_pattern_features`` output labelled with ``pattern_type``, using inverse-frequency weights."""
    class_counts = dict(labelled.groupBy("pattern_type").count().collect())
    # Integer-valued weights sum exactly in any order, which keeps the trees deterministic across runs.
    class_weights = ", ".join(
        f"{10 * sum(class_counts.values()) // class_counts.get(name, 1)}D"
        for name in PATTERNS
    )
    label_index = f"int(array_position({_LABEL_ARRAY_EXPR}, pattern_type)) - 1"
    train_df = with_columns(
        labelled,
        label=f"double({label_index})",
        weight=f"array({class_weights})[{label_index}]",
    )
    forest = RandomForestClassifier(
        numTrees=60, maxDepth=6, minInstancesPerNode=2, weightCol="weight"
    )
    return fit_forest(train_df, "customer_id", FEATURES, PATTERNS, forest)


def predict_patterns(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted_pattern`` and its probability as ``confidence``."""
    max_probability = "array_max(probabilities)"
    return with_columns(
        with_probabilities(features, model),
        predicted_pattern=f"element_at({_LABEL_ARRAY_EXPR}, int(array_position(probabilities, {max_probability})))",
        confidence=f"least({max_probability}, 1)",
    )
