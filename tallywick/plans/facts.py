"""Canonical schemas for transactions and app events, and filters shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import ROLLUP_RETENTION_MONTHS
from tallywick.functions import dates
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    is_in,
    union_all,
)
from tallywick.functions.masking import hmac_token
from tallywick.functions.money import to_cents
from tallywick.schemas import APP_EVENTS, TRANSACTIONS
from tallywick.sources.dataset import Dataset

CUSTOMER_KEY = ("customer_id",)
EVENT_KEY = ("event_kind", "event_id")
ACTIVITY_COLUMNS = (
    "event_id",
    "customer_id",
    "event_time",
    "screen_name",
    "session_duration_s",
    "is_push_opened",
    "feature_category",
)

# Provenance columns identifying a fact's source message. The exported table has none of these.
_PROVENANCE_COLUMN_TYPES = {
    "lsn": "bigint",
    "message_id": "bigint",
    "received_at": "timestamp",
}


def build_transaction_facts(
    transactions_df: DataFrame, masking_key: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build transaction facts with amounts in cents and a UTC ``day``, dropping free text and labels.

    A missing ``counterpart`` becomes an empty string. With ``masking_key`` the counterpart is tokenised,
    which is required for any persisted data; analyses that persist nothing can skip the hashing.
    """
    counterpart_expr = "coalesce(counterpart, '')"
    input_columns = set(transactions_df.columns)
    return transactions_df.select(
        "transaction_id",
        "customer_id",
        "account_id",
        "merchant_category",
        "channel",
        *keep,
        *aliased_columns(
            amount_cents=to_cents("amount"),
            counterpart=(
                hmac_token(counterpart_expr, masking_key)
                if masking_key
                else counterpart_expr
            ),
            has_counterpart=f"{counterpart_expr} != ''",
            event_time="transaction_date",
            day=dates.utc_day("transaction_date"),
            **{
                c: c if c in input_columns else f"CAST(NULL AS {data_type})"
                for c, data_type in _PROVENANCE_COLUMN_TYPES.items()
            },
        ),
    )


def select_app_activity(app_events_df: DataFrame) -> DataFrame:
    """Select the app event columns used for analytics. Redelivered events are not deduplicated."""
    return with_columns(app_events_df, event_time="event_timestamp").select(
        *ACTIVITY_COLUMNS
    )


def union_events(
    facts_df: DataFrame | None = None, activity: DataFrame | None = None
) -> DataFrame:
    """Union facts and app activity into one DataFrame keyed by ``event_kind`` and ``event_id``."""
    event_dfs = []
    if facts_df is not None:
        event_dfs.append(
            with_columns(facts_df, event_kind="'txn'", event_id="transaction_id")
        )
    if activity is not None:
        event_dfs.append(with_columns(activity, event_kind="'app'"))
    return union_all(event_dfs)


def read_facts(
    spark: SparkSession, data_dir: str, masking_key: str | None = None
) -> DataFrame:
    """Read the exported transaction table and convert it to facts."""
    # Masked facts feed the rollups, which can reuse the partitioning by customer and day.
    partition_exprs = (
        (*CUSTOMER_KEY, dates.utc_day("transaction_date")) if masking_key else ()
    )
    return build_transaction_facts(
        Dataset(spark, data_dir).read(TRANSACTIONS, partition_exprs), masking_key
    )


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported app events and select the activity columns."""
    return select_app_activity(Dataset(spark, data_dir).read(APP_EVENTS))


def filter_has_counterpart(facts_df: DataFrame) -> DataFrame:
    """Return the facts that have a counterpart."""
    return facts_df.filter("has_counterpart")


def filter_date_range(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter facts or rollup rows to the UTC days ``first`` to ``last`` inclusive. Either bound is optional.

    Predicates are applied to stored columns to enable row group skipping and month
    partition pruning.
    """
    columns = set(df.columns)

    def on_or_after_expr(day: date) -> str:
        if "event_time" in columns:
            return f"event_time >= {dates.timestamp_literal(dates.start_of_day(day))}"
        return f"day >= {dates.date_literal(day)}"

    predicates = ["true"]
    if first:
        predicates.append(on_or_after_expr(first))
    if last:
        predicates.append(f"NOT {on_or_after_expr(last + dates.ONE_DAY)}")
    if "month" in columns:
        first_month = dates.to_month_key(first or date.min)
        last_month = dates.to_month_key(last or date.max)
        predicates.append(f"month BETWEEN {first_month} AND {last_month}")
    return df.filter(" AND ".join(predicates))


def filter_retention_window(df: DataFrame, as_of: date) -> DataFrame:
    """Filter to the rollup retention window ending on ``as_of``, excluding expired and future rows."""
    return filter_date_range(
        df, dates.first_retained_day(as_of, ROLLUP_RETENTION_MONTHS), as_of
    )


def filter_customers(df: DataFrame, customer_ids: Sequence[str] | None) -> DataFrame:
    """Filter to the given customers, or return all rows if ``customer_ids`` is None."""
    return df if customer_ids is None else df.filter(is_in("customer_id", customer_ids))
