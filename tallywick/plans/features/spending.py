"""Transaction features. Windows include both bounds, timestamp ties and the current row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.config import DEFAULT_THRESHOLDS
from tallywick.functions.dates import MICROS_PER_SECOND
from tallywick.functions.expressions import with_columns, record, union_all
from tallywick.functions.money import to_cents
from tallywick.operators.skew import busy_keys
from tallywick.operators.windows import (
    asof_join,
    with_running_aggregates,
    trailing_sums,
)
from tallywick.plans.facts import CUSTOMER_KEY, filter_has_counterpart

WEEK_HOURS = 7 * 24
MONTH_HOURS = 30 * 24
IS_OUTBOUND_WIRE = "channel = 'wire' AND amount_cents < 0"

# Per-row inputs to the window aggregations below. Scoring computes several of them in a single pass.
SPEND_EXPRS = {"spend_7d_cents": "greatest(-amount_cents, 0)"}
WIRE_COUNT_EXPRS = {
    "wires_30d": "bigint(from_app IS NOT NULL)",
    "app_wires_30d": "bigint(from_app)",
}


def follows_app_use_expr(last_app_at: str, max_gap_seconds: int) -> str:
    """Build a SQL predicate for an outbound wire occurring at most ``max_gap_seconds`` after ``last_app_at``.

    It evaluates to null for rows that are not outbound wires.
    """
    in_window = f"unix_micros(event_time) - unix_micros({last_app_at}) <= {max_gap_seconds * MICROS_PER_SECOND}"
    return f"if({IS_OUTBOUND_WIRE}, ({in_window}) IS TRUE, NULL)"


def with_spend_7d(facts: DataFrame, busy: str | None = None) -> DataFrame:
    """Add the customer's trailing 7-day ``debit_count`` and ``spend_7d_cents``."""
    debit_exprs = {"debit_count": "bigint(amount_cents < 0)", **SPEND_EXPRS}
    return trailing_sums(facts, CUSTOMER_KEY, WEEK_HOURS, debit_exprs, busy=busy)


def with_category_30d(facts: DataFrame, busy: str | None = None) -> DataFrame:
    """Add the trailing ``count_30d`` and absolute ``amount_30d_cents`` per customer and merchant category."""
    turnover_exprs = {"count_30d": "1L", "amount_30d_cents": "abs(amount_cents)"}
    return trailing_sums(
        facts,
        (*CUSTOMER_KEY, "merchant_category"),
        MONTH_HOURS,
        turnover_exprs,
        busy=busy,
    )


def with_last_app_event(facts: DataFrame, activity: DataFrame) -> DataFrame:
    """As-of join each fact to the customer's latest app event, breaking ties by highest event ID."""
    app_event_exprs = {"_app": "struct(event_time, event_id, screen_name)"}
    return with_columns(
        asof_join(facts, activity, CUSTOMER_KEY, app_event_exprs),
        last_event_id="_app.event_id",
        last_app_at="_app.event_time",
        last_screen="_app.screen_name",
        gap_us="unix_micros(event_time) - unix_micros(_app.event_time)",
    ).drop("_app")


def get_outbound_wires(
    facts: DataFrame,
    activity: DataFrame,
    max_gap_seconds: int = DEFAULT_THRESHOLDS.app_wire_seconds,
    busy: str | None = None,
) -> DataFrame:
    """Return outbound wires, flagged ``from_app`` if an app event occurred at most ``max_gap_seconds`` earlier."""
    wires = facts.filter(IS_OUTBOUND_WIRE)
    joined = asof_join(
        wires, activity, CUSTOMER_KEY, {"_app_at": "event_time"}, busy=busy
    )
    return with_columns(
        joined, from_app=follows_app_use_expr("_app_at", max_gap_seconds)
    ).drop("_app_at")


def compute_wire_counts(
    facts: DataFrame,
    activity: DataFrame,
    max_gap_seconds: int = DEFAULT_THRESHOLDS.app_wire_seconds,
    busy: str | None = None,
) -> DataFrame:
    """Return ``get_outbound_wires`` rows with the customer's ``wires_30d`` and ``app_wires_30d`` counts."""
    busy = busy or busy_keys(
        union_all([facts.filter(IS_OUTBOUND_WIRE), activity]), CUSTOMER_KEY
    )
    wires = get_outbound_wires(facts, activity, max_gap_seconds, busy)
    return trailing_sums(wires, CUSTOMER_KEY, MONTH_HOURS, WIRE_COUNT_EXPRS, busy=busy)


def with_previous_payment(facts: DataFrame) -> DataFrame:
    """Keep facts with a counterpart and add ``previous_at``, the time of the customer's prior transaction with it."""
    return with_running_aggregates(
        filter_has_counterpart(facts),
        (*CUSTOMER_KEY, "counterpart"),
        maxima={"previous_at": "event_time"},
        tiebreak=["transaction_id"],
        include_current=False,
    )


def with_balance(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the account's running ``balance_cents`` after each fact, starting from the snapshot at ``snapshot_at``.

    ``snapshots`` must have ``account_id``, ``taken_at``, ``lsn`` and ``current_balance``. Each fact uses the
    latest snapshot strictly before it, because a snapshot with the same timestamp already includes it.
    """
    account_key = ["account_id"]
    hot_keys = busy_keys(
        union_all([facts.select(account_key), snapshots.select(account_key)]),
        account_key,
    )
    snapshot_exprs = {
        "_base": record(
            taken_at="taken_at", lsn="lsn", cents=to_cents("current_balance")
        )
    }
    effective_at = "timestamp_micros(unix_micros(taken_at) + 1)"
    joined = asof_join(
        facts,
        snapshots,
        account_key,
        snapshot_exprs,
        effective_at=effective_at,
        busy=hot_keys,
    )
    running_totals = with_running_aggregates(
        with_columns(joined, snapshot_at="_base.taken_at"),
        [*account_key, "snapshot_at"],
        sums={"_moved": "amount_cents"},
        tiebreak=["transaction_id"],
        busy=hot_keys,
    )
    return with_columns(running_totals, balance_cents="_base.cents + _moved").drop(
        "_base", "_moved"
    )
