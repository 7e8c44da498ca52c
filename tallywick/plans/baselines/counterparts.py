"""Profiles of each customer's typical payments to and from each counterpart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallywick.config import PROFILE_MONTHS, SUBSCRIPTION_CHANNELS
from tallywick.functions.dates import add_months, date_literal, month_index_sql
from tallywick.functions.expressions import with_columns, aliased_columns, is_in
from tallywick.functions.money import compare, divide_half_even
from tallywick.functions.statistics import with_mean_and_stddev
from tallywick.plans.facts import filter_date_range
from tallywick.plans.rollups.metrics import COUNTERPART_AGGREGATES

PROFILE_KEY = ("customer_id", "counterpart")
DIRECTION_EXPR = "if(amount_avg_cents > 0, 'INBOUND', 'OUTBOUND')"

RECURRING_MONTHS = 3
RECURRING_MAX_INTERVAL_DAYS = 45
SUBSCRIPTION_MAX_VARIATION = 0.15

# Payment timing metrics as (aggregate function, expression over a rollup row). month_bits has one bit per month.
_CALENDAR_AGGREGATES = {
    "first_seen": ("min", "day"),
    "last_seen": ("max", "day"),
    "month_bits": (
        "bit_or",
        f"shiftleft(1, {month_index_sql('as_of')} - {month_index_sql('day')})",
    ),
    "count_30d": ("sum", "if(day >= date_sub(as_of, 30), txn_count, 0)"),
}


def build_counterpart_profiles(partials: DataFrame, as_of: date) -> DataFrame:
    """Build one profile per customer and counterpart seen in the twelve months through ``as_of``."""
    return build_snapshot_profiles(_filter_profile_window(partials, as_of)).drop(
        "as_of"
    )


def condense_counterparts(partials: DataFrame, as_of: date) -> DataFrame:
    """Pre-aggregate to one row per customer and counterpart, preserving the profile for ``as_of``."""
    return with_columns(
        _totals(_filter_profile_window(partials, as_of)), day="last_seen"
    ).drop("as_of")


def build_snapshot_profiles(partials: DataFrame) -> DataFrame:
    """Build profiles from all input rows, grouped by customer, counterpart and the ``as_of`` column.

    The interval assumes evenly spaced payments and 30 days per active calendar month. A payment is
    recurring if it occurs in enough months at a short enough interval, and a subscription if its
    amount is also stable and its latest channel is in ``SUBSCRIPTION_CHANNELS``. These rules use the mean
    and standard deviation rounded to cents. ``last_amount`` is the largest amount in the dominant direction.
    """
    totals_df = with_columns(
        _totals(partials), months_active="bit_count(month_bits)"
    ).drop("month_bits")
    interval_expr = f"{divide_half_even('300 * months_active', 'txn_count')} * 0.1"
    is_stable_amount = compare(
        "amount_std_cents", "<", SUBSCRIPTION_MAX_VARIATION, "abs(amount_avg_cents)"
    )
    return with_mean_and_stddev(totals_df, "amount", "txn_count").select(
        "*",
        *aliased_columns(
            payment_count="txn_count",
            direction=DIRECTION_EXPR,
            last_amount_cents="if(direction = 'INBOUND', amount_max_cents, amount_min_cents)",
            merchant_category="latest.merchant_category",
            channel="latest.channel",
            interval_days=f"CAST(if(months_active >= 2, {interval_expr}, 0) AS DECIMAL(4, 1))",
            is_recurring=f"months_active >= {RECURRING_MONTHS} AND interval_days > 0 "
            f"AND interval_days <= {RECURRING_MAX_INTERVAL_DAYS}",
            is_subscription=f"is_recurring AND abs(amount_avg_cents) > 1 AND {is_stable_amount} "
            f"AND {is_in('channel', SUBSCRIPTION_CHANNELS)}",
            expected_next="date_add(last_seen, int(bround(nullif(interval_days, 0))))",
        ),
    )


def summarize_commitments(profiles_df: DataFrame, as_of: date) -> DataFrame:
    """Summarise recurring payments per customer: counts by direction, subscription cost, overdue count and next due."""
    is_outbound_subscription = "is_subscription AND direction = 'OUTBOUND'"
    is_upcoming = f"expected_next > {date_literal(as_of)}"
    next_payment_expr = (
        f"min(if({is_upcoming}, struct(expected_next, counterpart), NULL))"
    )
    return (
        profiles_df.filter("is_recurring")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                inbound_count="count_if(direction = 'INBOUND')",
                outbound_count="count_if(direction = 'OUTBOUND')",
                subscription_count=f"count_if({is_outbound_subscription})",
                subscription_cost_cents=f"sum(if({is_outbound_subscription}, abs(amount_avg_cents), 0))",
                overdue_count=f"count_if(NOT {is_upcoming})",
                next_due=f"{next_payment_expr}.expected_next",
                next_token=f"{next_payment_expr}.counterpart",
            )
        )
    )


def _filter_profile_window(partials: DataFrame, as_of: date) -> DataFrame:
    return with_columns(
        filter_date_range(partials, add_months(as_of, -PROFILE_MONTHS), as_of),
        as_of=date_literal(as_of),
    )


def _totals(partials: DataFrame) -> DataFrame:
    """Aggregate by profile key and ``as_of``, reusing the calendar columns of pre-aggregated input."""
    input_columns = set(partials.columns)
    calendar_exprs = {
        name: f"{func}({name if name in input_columns else expr})"
        for name, (func, expr) in _CALENDAR_AGGREGATES.items()
    }
    return partials.groupBy(*PROFILE_KEY, "as_of").agg(
        *aliased_columns(**COUNTERPART_AGGREGATES, **calendar_exprs)
    )
