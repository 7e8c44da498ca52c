"""App engagement features. Duplicate deliveries of an event are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.config import INVESTMENT_SCREEN_PREFIX, MORTGAGE_SCREEN_PREFIX
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    union_all,
)
from tallywick.operators.skew import busy_keys
from tallywick.operators.windows import with_running_aggregates, trailing_sums
from tallywick.plans.facts import CUSTOMER_KEY, union_events
from tallywick.plans.features.spending import MONTH_HOURS

IS_ESSENTIAL = "feature_category <=> 'essential'"
IS_OTHER_FEATURE = "(feature_category != 'essential') IS TRUE"
VIEWS_MORTGAGES = f"startswith(screen_name, '{MORTGAGE_SCREEN_PREFIX}')"
VIEWS_INVESTMENTS = f"startswith(screen_name, '{INVESTMENT_SCREEN_PREFIX}')"
IS_INVESTMENT = "merchant_category = 'investment'"

# Per-event inputs to the window aggregations below. Scoring computes all of them in a single pass.
FEATURE_COUNT_EXPRS = {
    "essential_count": f"bigint({IS_ESSENTIAL})",
    "other_count": f"bigint({IS_OTHER_FEATURE})",
}
LAST_OPENED_EXPRS = {"last_opened_at": "if(is_push_opened, event_time, NULL)"}
PRODUCT_SIGNAL_EXPRS = {
    "mortgage_signals": f"bigint({VIEWS_MORTGAGES})",
    "investment_signals": f"bigint({VIEWS_INVESTMENTS} OR {IS_INVESTMENT})",
}
IS_NARROWING = "essential_count > 0 AND other_count = 0"

# Relative drop in session duration from the customer's 30-day average; null if that is unknown.
SESSION_DROP_EXPR = (
    "(bigint(avg_session_duration_30d) - session_duration_s)"
    " / if(avg_session_duration_30d > 0, avg_session_duration_30d, NULL)"
)


def with_feature_usage(activity: DataFrame, busy: str | None = None) -> DataFrame:
    """Add the customer's running feature usage counts, ``narrowing`` and ``last_opened_at`` to each app event.

    Aggregates cover all events up to and including the event time. ``narrowing`` is true while the
    customer has used essential features and no others.
    """
    totals = with_running_aggregates(
        activity.drop("screen_name").distinct(),
        CUSTOMER_KEY,
        sums=FEATURE_COUNT_EXPRS,
        maxima=LAST_OPENED_EXPRS,
        busy=busy or busy_keys(activity, CUSTOMER_KEY),
    )
    return with_columns(totals, narrowing=IS_NARROWING)


def compact_activity(activity: DataFrame, period_expr: str = "0") -> DataFrame:
    """Compact app activity to at most three marker rows per customer and period.

    The markers record the first essential feature use, the first non-essential use and the last opened
    push. Later events get the same ``narrowing`` and ``last_opened_at`` from these as from the full history.
    """

    def marker_expr(
        agg_func: str, condition: str, category: str, is_opened: str = "false"
    ) -> str:
        time_expr = f"{agg_func}(event_time) FILTER (WHERE {condition})"
        return record(
            event_time=time_expr, feature_category=category, is_push_opened=is_opened
        )

    markers = (
        marker_expr("min", IS_ESSENTIAL, "'essential'"),
        marker_expr("min", IS_OTHER_FEATURE, "'other'"),
        marker_expr("max", "is_push_opened", "NULL", is_opened="true"),
    )
    grouped = with_columns(activity, period=period_expr).groupBy(
        *CUSTOMER_KEY, "period"
    )
    aggregated = grouped.agg(*aliased_columns(marks=f"array({', '.join(markers)})"))
    return aggregated.selectExpr(*CUSTOMER_KEY, "inline(marks)").filter(
        "event_time IS NOT NULL"
    )


def compute_product_interest(
    facts: DataFrame, activity: DataFrame, busy: str | None = None
) -> DataFrame:
    """Return each event with the customer's trailing 30-day ``mortgage_signals`` and ``investment_signals``.

    A signal is a view of one of the product's screens. Investment transactions also count as signals.
    """
    screen_views = activity.select(
        "event_id", "customer_id", "event_time", "screen_name"
    ).distinct()
    busy = busy or busy_keys(union_events(facts, activity), CUSTOMER_KEY)
    return trailing_sums(
        union_events(facts, screen_views),
        CUSTOMER_KEY,
        MONTH_HOURS,
        PRODUCT_SIGNAL_EXPRS,
        busy=busy,
    )


def compute_push_streaks(
    activity: DataFrame, profiles: DataFrame, profile_changes: DataFrame
) -> DataFrame:
    """Return each app event with the customer's ``streak`` of ignored pushes and its update time, ``set_at``.

    The CRM profile and its changes set the streak, a delete sets it to null and an opened push resets it
    to 0. On timestamp ties, changes take precedence (highest LSN first), then the profile, then the push.
    """

    def update_expr(time_col: str, priority: int, lsn: str, streak: str) -> str:
        return record(
            set_at=time_col, priority=str(priority), lsn=lsn, streak=f"int({streak})"
        )

    def select_updates(
        df: DataFrame, time_col: str, priority: int, lsn: str, streak: str
    ) -> DataFrame:
        columns = aliased_columns(
            event_time=time_col, _setting=update_expr(time_col, priority, lsn, streak)
        )
        return df.select("customer_id", *columns)

    raw_events = activity.select(
        "event_id", "customer_id", "event_time", "is_push_opened"
    )
    crm_updates = [
        select_updates(profiles, "updated_at", 1, "0L", "push_ignore_streak"),
        select_updates(
            profile_changes,
            "committed_at",
            2,
            "lsn",
            "if(op = 'd', NULL, push_ignore_streak)",
        ),
    ]
    reset_expr = f"if(is_push_opened, {update_expr('event_time', 0, '0L', '0')}, NULL)"
    streak_history = with_running_aggregates(
        union_all(
            [with_columns(raw_events.distinct(), _setting=reset_expr), *crm_updates]
        ),
        CUSTOMER_KEY,
        maxima={"_setting": "_setting"},
        busy=busy_keys(union_all([raw_events, *crm_updates]), CUSTOMER_KEY),
    )
    events = streak_history.filter("event_id IS NOT NULL")
    return events.select(
        "event_id", "customer_id", "_setting.streak", "_setting.set_at"
    )
