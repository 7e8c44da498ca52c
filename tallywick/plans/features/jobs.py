"""Jobs that each compute one point-in-time feature over the full history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.expressions import with_columns, union_all
from tallywick.functions.money import conform_to_schema
from tallywick.operators.skew import busy_keys, lookup_join
from tallywick.plans.changes.decode import decode_changes, decode_messages
from tallywick.plans.facts import CUSTOMER_KEY, read_activity, read_facts
from tallywick.plans.features import context, engagement, spending
from tallywick.schemas import (
    ACCOUNTS,
    CRM_PROFILES,
    ENTITY_CHANGES,
    ENTITY_TABLES,
    MARKET_DATA,
)
from tallywick.sources.dataset import Dataset
from tallywick.sources.scratch import materialize


def rolling_spend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's trailing 7-day spend and its daily average for each transaction."""
    spend = spending.with_spend_7d(read_facts(spark, data_dir))
    return conform_to_schema(
        with_columns(spend, daily_spend="spend_7d_cents / 100 / 7"),
        "transaction_id string, customer_id string, debit_count bigint, spend_7d decimal(20,2), "
        "daily_spend double",
    )


def rolling_category_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute the customer's trailing 30-day count and absolute amount in its category."""
    return conform_to_schema(
        spending.with_category_30d(read_facts(spark, data_dir)),
        "transaction_id string, customer_id string, merchant_category string, count_30d bigint, "
        "amount_30d decimal(20,2)",
    )


def last_app_event_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each transaction to the customer's latest app event, with unbounded lookback."""
    facts = spending.with_last_app_event(
        read_facts(spark, data_dir), read_activity(spark, data_dir)
    )
    return facts.select(
        "transaction_id",
        "customer_id",
        "last_event_id",
        "last_app_at",
        "last_screen",
        "gap_us",
    )


def wire_origin_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outbound wire, compute the customer's trailing 30-day wire count and app-initiated share."""
    wires = spending.compute_wire_counts(
        read_facts(spark, data_dir), read_activity(spark, data_dir)
    )
    return with_columns(wires, app_share="app_wires_30d / wires_30d").select(
        "transaction_id",
        "customer_id",
        "from_app",
        "wires_30d",
        "app_wires_30d",
        "app_share",
    )


def new_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's first transaction with a counterpart."""
    payments = spending.with_previous_payment(read_facts(spark, data_dir))
    return with_columns(payments, is_new="previous_at IS NULL").select(
        "transaction_id", "customer_id", "counterpart", "is_new", "previous_at"
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance after every transaction, resetting at each new snapshot."""
    dataset = Dataset(spark, data_dir)
    changes = decode_changes(dataset.read(ENTITY_CHANGES), ACCOUNTS).filter("op != 'd'")
    balance_cols = ("account_id", "current_balance")
    snapshots = [
        dataset.read(ACCOUNTS).selectExpr(*balance_cols, "updated_at AS taken_at"),
        materialize(
            changes.selectExpr(*balance_cols, "committed_at AS taken_at", "lsn")
        ),
    ]
    return conform_to_schema(
        spending.with_balance(read_facts(spark, data_dir), union_all(snapshots)),
        "transaction_id string, account_id string, snapshot_at timestamp, balance decimal(20,2)",
    )


def engagement_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature usage counts, the ``narrowing`` flag and the session duration drop for each app event."""
    activity = read_activity(spark, data_dir)
    session_baselines = (
        Dataset(spark, data_dir)
        .read(CRM_PROFILES)
        .select(*CUSTOMER_KEY, "avg_session_duration_30d")
    )
    hot_keys = busy_keys(activity, CUSTOMER_KEY)
    events = engagement.with_feature_usage(activity, hot_keys)
    events = lookup_join(
        events, session_baselines, CUSTOMER_KEY, spread_by="event_id", busy=hot_keys
    )
    return with_columns(events, session_drop=engagement.SESSION_DROP_EXPR).select(
        "event_id",
        "customer_id",
        "essential_count",
        "other_count",
        "narrowing",
        "session_drop",
    )


def intent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count the customer's mortgage and investment signals over the trailing 30 days."""
    events = engagement.compute_product_interest(
        read_facts(spark, data_dir), read_activity(spark, data_dir)
    )
    return events.select(
        "event_kind",
        "event_id",
        "customer_id",
        "mortgage_signals",
        "investment_signals",
    )


def push_ignore_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's streak of ignored push notifications as of each app event."""
    dataset = Dataset(spark, data_dir)
    changes = decode_changes(dataset.read(ENTITY_CHANGES), CRM_PROFILES)
    streak_updates = materialize(
        changes.select(*CUSTOMER_KEY, "committed_at", "lsn", "op", "push_ignore_streak")
    )
    return engagement.compute_push_streaks(
        read_activity(spark, data_dir), dataset.read(CRM_PROFILES), streak_updates
    )


def txn_app_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: timedelta = context.APP_MATCH_TOLERANCE,
) -> DataFrame:
    """Join transactions to the customer's app events within ``tolerance``, keeping unmatched rows of both."""
    return context.match_transactions_to_app_events(
        context.prepare_transaction_side(read_facts(spark, data_dir)),
        context.prepare_app_side(read_activity(spark, data_dir)).distinct(),
        tolerance,
    )


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the value and change of every market metric as of its event time."""
    market = Dataset(spark, data_dir).read(MARKET_DATA)
    return context.with_market_readings(read_facts(spark, data_dir), market).select(
        "transaction_id", "metric_name", "recorded_at", "metric_value", "metric_change"
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transactions, app events and entity changes into one numbered sequence per customer."""
    decoded = decode_messages(
        Dataset(spark, data_dir).read(ENTITY_CHANGES), ENTITY_TABLES
    )
    changes = materialize(context.extract_entity_events(decoded))
    return conform_to_schema(
        context.build_timeline(
            read_facts(spark, data_dir), read_activity(spark, data_dir), changes
        ),
        "customer_id string, seq bigint, event_time timestamp, kind string, ref_id string, "
        "detail string, amount decimal(15,2)",
    )
