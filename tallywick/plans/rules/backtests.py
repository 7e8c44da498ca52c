"""Backtests that evaluate the rules against historical data and ground-truth labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallywick.config import Thresholds
from tallywick.functions.dates import ONE_DAY
from tallywick.functions.expressions import with_columns, aliased_columns, record, text
from tallywick.operators.skew import NO_HOT_KEYS
from tallywick.plans.baselines.counterparts import PROFILE_KEY
from tallywick.plans.baselines.history import with_month_end_profile
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import (
    CUSTOMER_KEY,
    filter_date_range,
    filter_has_counterpart,
)
from tallywick.plans.rules.rulebook import (
    compare_to_average_expr,
    established_flow_exprs,
)
from tallywick.plans.rules.scorer import Scorer

# The ground-truth label that each rule family is meant to detect.
_TARGET_LABELS = {
    "P-01": "real_estate",
    "P-02": "pmi_deterioration",
    "P-03": "pre_churn",
    "P-04": "investment_opportunity",
}


def compute_confusion_counts(
    scorer: Scorer, labelled_customers: DataFrame
) -> DataFrame:
    """Compute each pattern's confusion matrix, precision and recall against the ``pattern_type`` labels.

    A pattern fires on some event if and only if it fires on the customer's maximum signal values, so
    events are aggregated to one row per customer before the rules are evaluated.
    """

    def aggregate_max_signals(events: DataFrame, *signal_cols: str) -> DataFrame:
        return events.groupBy(*CUSTOMER_KEY).agg(
            *aliased_columns(**{name: f"max({name})" for name in signal_cols})
        )

    customers = scorer.entities.with_state(
        labelled_customers.select(*CUSTOMER_KEY, "pattern_type"), NO_HOT_KEYS
    )
    for features in (
        aggregate_max_signals(
            scorer.interest(), "mortgage_signals", "investment_signals"
        ),
        aggregate_max_signals(
            scorer.with_churn_signals(scorer.with_state(scorer.app_use())),
            "churn_signals",
        ),
        scorer.baselines.customers,
    ):
        customers = customers.join(features, "customer_id", "left")

    def confusion_matrix_expr(family: str, target_label: str) -> str:
        rules = (rule for code, rule in scorer.rules.items() if code.startswith(family))
        predicted = f"({' OR '.join(rule.condition for rule in rules)}) IS TRUE"
        actual = f"pattern_type = '{target_label}'"
        return record(
            code=text(family),
            pattern_type=text(target_label),
            true_pos=f"count_if({predicted} AND {actual})",
            false_pos=f"count_if({predicted} AND NOT {actual})",
            false_neg=f"count_if(NOT {predicted} AND {actual})",
            true_neg=f"count_if(NOT {predicted} AND NOT {actual})",
        )

    matrix_structs = ", ".join(
        confusion_matrix_expr(family, target_label)
        for family, target_label in _TARGET_LABELS.items()
    )
    return with_columns(
        customers.selectExpr(f"array({matrix_structs}) AS tables").selectExpr(
            "inline(tables)"
        ),
        precision_rate="try_divide(true_pos, true_pos + false_pos)",
        recall_rate="try_divide(true_pos, true_pos + false_neg)",
    )


def count_alerts_by_threshold(
    facts: DataFrame, percents: Sequence[int], thresholds: Thresholds
) -> DataFrame:
    """Count unusual payments and credits per month for each percentage threshold.

    Each transaction is compared with its profile as of the previous month end.
    """
    is_payment, is_credit = established_flow_exprs(thresholds)
    eligible = with_month_end_profile(filter_has_counterpart(facts)).filter(
        f"{is_payment} OR {is_credit}"
    )
    alert_count_structs = ", ".join(
        record(code=code, threshold_pct=str(percent), alerts=f"count_if({is_unusual})")
        for percent in percents
        for code, is_unusual in (
            (
                "if(is_credit, 'I-03', 'I-01')",
                compare_to_average_expr(">", (100 + percent) / 100),
            ),
            (
                "if(is_credit, 'I-04', 'I-02')",
                compare_to_average_expr("<", (100 - percent) / 100),
            ),
        )
    )
    per_customer = (
        with_columns(eligible, month="trunc(day, 'MM')", is_credit="amount_cents > 0")
        .groupBy("month", "is_credit", "customer_id")
        .agg(
            *aliased_columns(
                eligible="count(*)", trials=f"array({alert_count_structs})"
            )
        )
        .selectExpr("month", "eligible", "inline(trials)")
    )
    return per_customer.groupBy("month", "code", "threshold_pct").agg(
        *aliased_columns(
            eligible="sum(eligible)",
            alerts="sum(alerts)",
            customers_alerted="count_if(alerts > 0)",
        )
    )


def compute_next_payment_errors(facts: DataFrame, as_of: date) -> DataFrame:
    """Compare the predicted and actual next payment date for each profile that is recurring at ``as_of``."""
    predicted = BaselineSnapshot.of_facts(facts, as_of).profiles.filter("is_recurring")
    later_facts = filter_date_range(
        filter_has_counterpart(facts), first=as_of + ONE_DAY
    )
    actual = later_facts.groupBy(*PROFILE_KEY).agg(
        *aliased_columns(actual_next="min(day)")
    )
    return predicted.join(actual, list(PROFILE_KEY), "left").selectExpr(
        *PROFILE_KEY,
        "expected_next",
        "actual_next",
        "datediff(actual_next, expected_next) AS error_days",
    )
