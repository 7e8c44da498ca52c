"""Streaming customer profiles: balance, recent spend, wire activity and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import DEFAULT_THRESHOLDS
from tallywick.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.functions.money import conform_to_schema, to_cents
from tallywick.operators.skew import KeyFilter, busy_keys, lookup_join
from tallywick.operators.upsert import UpsertTable
from tallywick.plans.facts import CUSTOMER_KEY
from tallywick.plans.features.engagement import IS_ESSENTIAL, IS_OTHER_FEATURE
from tallywick.plans.features.spending import (
    MONTH_HOURS,
    IS_OUTBOUND_WIRE,
    WEEK_HOURS,
    get_outbound_wires,
)
from tallywick.sources.log import LogTable, Sink
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import Batch, TableLayout, create_bucketed_table

_PROFILE_COLUMNS = (
    "customer_id string, last_txn_at timestamp, last_app_at timestamp, spend_7d decimal(20,2), "
    "wires_30d bigint, app_wires_30d bigint, balance decimal(20,2), narrowing boolean, push_streak int"
)

_WINDOW_COLUMNS = ["customer_id", "event_kind", "event_time", "amount_cents", "channel"]

# The aggregate function and per-event input expression for each running total. All are independent of
# arrival order and unaffected by duplicate app events.
_AGGREGATIONS = {
    "last_txn_at": ("max", "if(event_kind = 'txn', event_time, NULL)"),
    "last_app_at": ("max", "if(event_kind = 'app', event_time, NULL)"),
    "last_opened_at": ("max", "if(is_push_opened, event_time, NULL)"),
    "used_essential": ("max", IS_ESSENTIAL),
    "used_other": ("max", IS_OTHER_FEATURE),
    "booked_cents": ("sum", "if(event_time > balance_at, amount_cents, 0)"),
}


def _build_lookback_predicate(hours: int, seconds: int = 0) -> str:
    lookback_micros = hours * MICROS_PER_HOUR + seconds * MICROS_PER_SECOND
    return f"unix_micros(event_time) >= unix_micros(last_txn_at) - {lookback_micros}"


# Windows end at the latest transaction time, which never decreases, so events before a window can be evicted.
# All later app events are retained, since an arbitrarily late wire may still follow one of them.
_RETENTION_PREDICATE = (
    f"(amount_cents < 0 AND {_build_lookback_predicate(WEEK_HOURS)}) OR ({IS_OUTBOUND_WIRE} AND {_build_lookback_predicate(MONTH_HOURS)}) "
    f"OR event_kind = 'app' AND ({_build_lookback_predicate(MONTH_HOURS, DEFAULT_THRESHOLDS.app_wire_seconds)}) IS NOT FALSE"
)


def create_update_log(spark: SparkSession, path: str, sink: Sink | None) -> LogTable:
    """Create a log table of keyed JSON updates, each tagged with its micro-batch number."""
    return LogTable(
        spark, path, TableLayout("thousand", "batch div 1000", file_format="json"), sink
    )


class LiveProfiles:
    """Upserts the profiles of the customers in each micro-batch, regardless of event order.

    State consists of one row of running totals per customer and the events still within a lookback window.
    Each update is also appended to a log of keyed JSON records.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        accounts: DataFrame,
        crm: DataFrame,
        sink: Sink | None = None,
    ) -> None:
        self._spark = spark
        self._accounts = accounts
        self._crm = crm
        self._profiles = UpsertTable(
            create_bucketed_table(
                spark, f"{base_dir}/customer_profiles", "customer_id"
            ),
            CUSTOMER_KEY,
            "batch",
        )
        self._recent = create_bucketed_table(
            spark, f"{base_dir}/state/recent_events", "customer_id"
        )
        self.updates = create_update_log(spark, f"{base_dir}/profile_updates", sink)

    def process(self, events: DataFrame, batch: Batch) -> None:
        """Process a micro-batch of transactions and app events, reading state only for its customers."""
        if self._profiles.table.has(batch):
            return
        with temporary_folder(self._spark) as temp_dir:
            transactions = events.filter("event_kind = 'txn'")
            app_events = events.filter("event_kind = 'app'")
            customer_filter = KeyFilter(
                materialize(events.select(*CUSTOMER_KEY).distinct(), temp_dir)
            )
            hot_keys = busy_keys(events, CUSTOMER_KEY)
            totals = materialize(
                self._totals(transactions, app_events, customer_filter, hot_keys),
                temp_dir,
            )
            window_events = transactions.select(_WINDOW_COLUMNS).unionByName(
                app_events.select(_WINDOW_COLUMNS).distinct()
            )
            self._recent.append(
                _filter_retained_events(window_events, totals, hot_keys), batch
            )
            profiles = materialize(self._complete(totals, customer_filter), temp_dir)
            records = conform_to_schema(profiles, _PROFILE_COLUMNS).select(
                *aliased_columns(key="customer_id", value="struct(*)")
            )
            self.updates.append(with_columns(records, batch=f"{batch.number}L"), batch)
            # Upsert the profiles last, so a retry of this batch starts from the same totals.
            self._profiles.put(with_columns(profiles, batch=f"{batch.number}L"), batch)
        self._recent.compact(
            lambda df: _filter_retained_events(df, self._profiles.read())
        )

    def current(self) -> DataFrame:
        """Return the current profile of every customer with at least one event."""
        return conform_to_schema(self._profiles.read(), _PROFILE_COLUMNS)

    def _totals(
        self,
        transactions: DataFrame,
        app_events: DataFrame,
        customer_filter: KeyFilter,
        busy: str,
    ) -> DataFrame:
        join_keys = [*CUSTOMER_KEY, "account_id"]
        snapshots = customer_filter.keep(self._accounts, "account_id").selectExpr(
            *join_keys, "updated_at AS balance_at"
        )
        events = union_all(
            [
                lookup_join(
                    transactions, snapshots, join_keys, spread_by="event_id", busy=busy
                ),
                app_events,
            ]
        )
        input_dfs = [
            events.select(
                *CUSTOMER_KEY,
                *aliased_columns(
                    **{name: expr for name, (_, expr) in _AGGREGATIONS.items()}
                ),
            )
        ]
        if self._profiles.table.exists():
            input_dfs.append(self._profiles.read(customer_filter))
        agg_exprs = {
            name: f"{agg_func}({name})" for name, (agg_func, _) in _AGGREGATIONS.items()
        }
        return (
            union_all(input_dfs)
            .groupBy(*CUSTOMER_KEY)
            .agg(*aliased_columns(**agg_exprs))
        )

    def _complete(self, totals: DataFrame, customer_filter: KeyFilter) -> DataFrame:
        stored_events = customer_filter.keep(
            self._recent.read(self._recent.partitions_of(customer_filter.keys)),
            "event_time",
        )
        hot_keys = busy_keys(stored_events, CUSTOMER_KEY)
        recent_events = _join_last_transaction_time(stored_events, totals, hot_keys)
        app_events = recent_events.filter("event_kind = 'app'")
        wires = get_outbound_wires(
            recent_events.filter(_build_lookback_predicate(MONTH_HOURS)),
            app_events,
            busy=hot_keys,
        )
        input_dfs = [
            recent_events.filter(
                f"amount_cents < 0 AND {_build_lookback_predicate(WEEK_HOURS)}"
            ).select(*CUSTOMER_KEY, "amount_cents"),
            wires.select(*CUSTOMER_KEY, "from_app"),
            customer_filter.keep(self._accounts, "account_id"),
        ]
        window_aggs = {
            "spend_7d_cents": "-sum(amount_cents)",
            "wires_30d": "count(from_app)",
            "app_wires_30d": "count_if(from_app)",
        }
        opening_balance_expr = f"sum({to_cents('current_balance')})"
        metrics = (
            union_all(input_dfs)
            .groupBy(*CUSTOMER_KEY)
            .agg(*aliased_columns(**window_aggs, opening_cents=opening_balance_expr))
        )
        crm = customer_filter.keep(self._crm, "customer_id").select(
            *CUSTOMER_KEY, "push_ignore_streak", "updated_at"
        )
        joined = totals.join(metrics, "customer_id", "left").join(
            crm, "customer_id", "left"
        )
        return joined.select(
            *totals.columns,
            *aliased_columns(
                **{name: f"coalesce({name}, 0)" for name in window_aggs},
                balance_cents="opening_cents + booked_cents",
                narrowing="used_essential AND NOT used_other",
                push_streak="if(last_opened_at > updated_at, 0, push_ignore_streak)",
            ),
        )


def _join_last_transaction_time(
    events: DataFrame, totals: DataFrame, busy: str | None
) -> DataFrame:
    last_event_times = totals.select(*CUSTOMER_KEY, "last_txn_at", "last_app_at")
    return lookup_join(
        events,
        last_event_times,
        CUSTOMER_KEY,
        spread_by="event_time",
        how="inner",
        busy=busy,
    )


def _filter_retained_events(
    events: DataFrame, totals: DataFrame, busy: str | None = None
) -> DataFrame:
    return (
        _join_last_transaction_time(events, totals, busy)
        .filter(_RETENTION_PREDICATE)
        .select(_WINDOW_COLUMNS)
    )
