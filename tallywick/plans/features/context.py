"""Contextual features that relate events to app activity, market data and entity changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.dates import date_literal, utc_day
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.operators.interval_join import interval_join
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.skew import busy_keys
from tallywick.operators.windows import with_running_aggregates
from tallywick.plans.facts import CUSTOMER_KEY
from tallywick.schemas import ENTITY_TABLES

APP_MATCH_TOLERANCE = timedelta(seconds=5)

# Row limit for broadcasting the per-day market readings (tens of megabytes).
MAX_BROADCAST_READINGS = 500_000


def prepare_transaction_side(facts: DataFrame) -> DataFrame:
    """Project facts to the left input schema of ``match_transactions_to_app_events``."""
    return facts.selectExpr(
        "customer_id AS key", "transaction_id AS id", "event_time AS time"
    )


def prepare_app_side(activity: DataFrame) -> DataFrame:
    """Project app activity to the right input schema of ``match_transactions_to_app_events``.

    The caller is responsible for deduplication.
    """
    return activity.selectExpr(
        "customer_id AS key", "event_id AS id", "event_time AS time"
    )


def match_transactions_to_app_events(
    transactions: DataFrame,
    app_events: DataFrame,
    tolerance: timedelta = APP_MATCH_TOLERANCE,
    busy: str | None = None,
) -> DataFrame:
    """Full outer join per customer within ``tolerance``, labelling rows ``joined``, ``txnOnly`` or ``appOnly``."""
    match_kind_expr = (
        "if(left_id IS NULL, 'appOnly', if(right_id IS NULL, 'txnOnly', 'joined'))"
    )
    return interval_join(transactions, app_events, tolerance, busy).select(
        *aliased_columns(
            transaction_id="left_id",
            event_id="right_id",
            customer_id="key",
            match_kind=match_kind_expr,
        ),
        "gap_us",
    )


def with_market_readings(
    events: DataFrame, market: DataFrame, max_broadcast: int = MAX_BROADCAST_READINGS
) -> DataFrame:
    """Return one row per event and market metric, with the latest reading as of the event time.

    Each reading is exploded to one row per day of its validity interval, which turns the as-of lookup
    into an equi-join on the day. The lookup table scales with metrics and days, not events. It is
    broadcast if its estimated row count is at most ``max_broadcast``, and shuffled otherwise.
    """
    day = utc_day("recorded_at")
    stats = market.selectExpr(
        f"date_add(max({day}), 1) AS horizon",
        f"count(*) + count(DISTINCT metric_name) * (datediff(max({day}), min({day})) + 2) AS rows",
    ).first()
    horizon = date_literal(stats.horizon) if stats.horizon else "CAST(NULL AS DATE)"

    readings = latest_per_key(
        market, ["metric_name", "recorded_at"], "record_id"
    ).selectExpr(
        "metric_name",
        "recorded_at",
        "value AS metric_value",
        "value - previous_value AS metric_change",
        "lead(recorded_at) OVER (PARTITION BY metric_name ORDER BY recorded_at) AS _until",
    )
    last_day = f"coalesce({utc_day('_until')}, {horizon})"
    daily_readings = with_columns(
        readings, _day=f"explode(sequence({day}, {last_day}))"
    )
    if (stats.rows or 0) <= max_broadcast:
        daily_readings = F.broadcast(daily_readings)
    events_with_day = with_columns(
        events, _day=f"least({utc_day('event_time')}, {horizon})"
    )
    in_validity_interval = (
        "recorded_at <= event_time AND (_until IS NULL OR event_time < _until)"
    )
    return (
        events_with_day.join(daily_readings, "_day")
        .filter(in_validity_interval)
        .drop("_day", "_until")
    )


def extract_entity_events(decoded: DataFrame) -> DataFrame:
    """Return deduplicated, valid entity changes that have a customer ID, projected for ``build_timeline``."""
    customer_id_expr = (
        f"coalesce({', '.join(f'{table.name}.customer_id' for table in ENTITY_TABLES)})"
    )
    changes = decoded.filter("status = 'ok'").select(
        *aliased_columns(
            customer_id=customer_id_expr,
            event_time="committed_at",
            kind="source_table",
            ref_id="record_key",
            detail="op",
            lsn="lsn",
        )
    )
    return changes.filter("customer_id IS NOT NULL").distinct()


def build_timeline(
    facts: DataFrame, activity: DataFrame, changes: DataFrame
) -> DataFrame:
    """Union transactions, deduplicated app events and entity changes, numbered per customer in ``seq``.

    ``changes`` is the output of ``extract_entity_events``.
    """
    common_cols = ("customer_id", "event_time")
    transactions = facts.select(
        *common_cols,
        "amount_cents",
        *aliased_columns(
            kind="'txn'", ref_id="transaction_id", detail="merchant_category"
        ),
    )
    app_events = activity.select(
        *common_cols,
        *aliased_columns(kind="'app'", ref_id="event_id", detail="screen_name"),
    )
    return with_running_aggregates(
        union_all([transactions, app_events.distinct(), changes]),
        CUSTOMER_KEY,
        sums={"seq": "1L"},
        tiebreak=["kind", "ref_id", "lsn"],
        busy=busy_keys(union_all([transactions, app_events, changes]), CUSTOMER_KEY),
    )
