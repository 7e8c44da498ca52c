"""Metrics on late and out-of-order feed events, used to choose a watermark delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.dates import MICROS_PER_SECOND, utc_day
from tallywick.functions.expressions import aliased_columns, record
from tallywick.operators.windows import with_running_aggregates
from tallywick.plans.changes.decode import decode_messages
from tallywick.schemas import (
    APP_DELIVERIES,
    FEED_TABLES,
    TRANSACTIONS,
    TXN_MESSAGES,
    SourceTable,
)


def normalize_deliveries(feed: SourceTable, df: DataFrame) -> DataFrame:
    """Project a feed's valid rows to ``feed``, ``item``, ``received_at``, ``number`` and the event ``time``."""
    if feed is APP_DELIVERIES:
        column_exprs = {
            "item": "event_id",
            "number": "delivery_id",
            "time": "event_timestamp",
        }
    else:
        df = decode_messages(df, FEED_TABLES[feed]).filter("status = 'ok'")
        event_time = (
            f"{TRANSACTIONS.name}.transaction_date"
            if feed is TXN_MESSAGES
            else "committed_at"
        )
        change_key = "concat_ws(' ', source_table, string(lsn), record_key)"
        column_exprs = {
            "item": change_key,
            "number": "message_id",
            "time": f"if(op = 'd', committed_at, {event_time})",
        }
    return df.select(
        "received_at", *aliased_columns(feed=f"'{feed.name}'", **column_exprs)
    )


def get_first_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate ``normalize_deliveries`` output to each event's first delivery and count its redeliveries."""
    aggregates = aliased_columns(
        first="min(struct(received_at, number, time))", repeats="count(*) - 1"
    )
    return (
        df.groupBy("feed", "item")
        .agg(*aggregates)
        .select("feed", "first.received_at", "first.time", "repeats")
    )


def compute_daily_lateness(events_df: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Count the ``get_first_deliveries`` events that each delay, in seconds, would drop per feed and arrival day.

    ``late`` is measured against arrival time, and ``overtaken`` against the maximum event time of earlier
    arrivals, which is what a watermark tracks. Each feed is a single window partition, so it is always
    treated as a hot key and split into time slices.
    """
    running_max_df = with_running_aggregates(
        events_df,
        ["feed"],
        maxima={"ahead": "time"},
        time="received_at",
        include_current=False,
        busy="true",
    )

    def count_late(reference_time: str, delay: int) -> str:
        return f"count_if(unix_micros({reference_time}) - unix_micros(time) > {delay * MICROS_PER_SECOND})"

    delay_structs = (
        record(
            delay_s=str(d),
            late=count_late("received_at", d),
            overtaken=count_late("ahead", d),
        )
        for d in delays
    )
    daily_df = running_max_df.groupBy(
        "feed", *aliased_columns(day=utc_day("received_at"))
    ).agg(
        *aliased_columns(
            items="count(*)",
            repeats="sum(repeats)",
            early="count_if(time > received_at)",
            losses=f"array({', '.join(delay_structs)})",
        )
    )
    exploded_df = daily_df.selectExpr("*", "inline(losses)")
    return exploded_df.select(
        "feed", "day", "delay_s", "items", "repeats", "early", "late", "overtaken"
    )
