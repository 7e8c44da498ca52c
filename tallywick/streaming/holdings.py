"""Maintain each customer's live balance, card credit and loan stress as products are added and removed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.dates import from_micros, timestamp_literal
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    union_all,
)
from tallywick.functions.money import conform_to_schema, to_cents
from tallywick.operators.parallel import run_concurrently
from tallywick.operators.skew import KeyFilter, lookup_join
from tallywick.operators.upsert import SoftDeleteTable, UpsertTable
from tallywick.plans.changes.decode import select_table_changes, decode_messages
from tallywick.plans.facts import CUSTOMER_KEY
from tallywick.plans.rules.entities import IS_ACTIVE_CREDIT_CARD
from tallywick.schemas import (
    ACCOUNTS,
    CARDS,
    CRM_PROFILES,
    CUSTOMERS,
    ENTITY_CHANGES,
    LOANS,
    SourceTable,
)
from tallywick.sources.log import Sink
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import Batch, create_bucketed_table
from tallywick.streaming.counts import MessageCounts
from tallywick.streaming.profiles import create_update_log

_COLUMNS = (
    "customer_id string, active_pattern string, has_mortgage boolean, account_count bigint, balance decimal(20,2), "
    "credit_cards bigint, card_limit decimal(20,2), card_used decimal(20,2), max_usage_pct decimal(5,2), "
    "max_days_past_due int"
)

# Columns that each source table contributes to a customer's holdings. None contain PII.
_COLUMNS_BY_SOURCE = {
    CUSTOMERS: {"active_pattern": "active_pattern"},
    CRM_PROFILES: {"has_mortgage": "has_mortgage"},
    ACCOUNTS: {
        "balance_cents": to_cents("current_balance"),
        "balance_at": "coalesce(committed_at, updated_at)",
    },
    CARDS: {
        f"card_{name}": f"if({IS_ACTIVE_CREDIT_CARD}, plafond_{name}, NULL)"
        for name in ("limit", "used")
    },
    LOANS: {"usage_pct": "credit_line_usage_pct", "days_past_due": "days_past_due"},
}
_AGGREGATIONS = {
    "active_pattern": "max(active_pattern)",
    "has_mortgage": "max(has_mortgage)",
    "account_count": "count(balance_at)",
    "balance_cents": "sum(balance_cents)",
    "credit_cards": "count(card_limit)",
    "card_limit": "coalesce(sum(card_limit), 0)",
    "card_used": "coalesce(sum(card_used), 0)",
    "max_usage_pct": "max(usage_pct)",
    "max_days_past_due": "max(days_past_due)",
    "holds_nothing": "count(record_key) = 0",
}


def build_holdings_input(
    facts_df: DataFrame, entity_changes_df: DataFrame
) -> DataFrame:
    """Union transactions and raw change messages into one stream."""
    return union_all(
        [facts_df.select("account_id", "event_time", "amount_cents"), entity_changes_df]
    )


class LiveHoldings:
    """Recomputes holdings for the customers affected by each micro-batch, regardless of input order.

    Entities are bucketed by customer and bookings by account. A booking is retained even if its account is
    unknown or has a newer balance, because a future change may move the balance timestamp back.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        tables: Mapping[SourceTable, DataFrame],
        sink: Sink | None = None,
    ) -> None:
        self._spark = spark
        self._tables = tables
        entity_table = create_bucketed_table(
            spark, f"{output_dir}/state/entities", "customer_id", also_by=["record_key"]
        )
        self._entities = SoftDeleteTable(entity_table, ["source_table", "record_key"])
        self._bookings = create_bucketed_table(
            spark, f"{output_dir}/state/bookings", "account_id"
        )
        self._holdings = UpsertTable(
            create_bucketed_table(
                spark, f"{output_dir}/customer_holdings", "customer_id"
            ),
            CUSTOMER_KEY,
            "batch",
        )
        self._updates = create_update_log(spark, f"{output_dir}/holding_updates", sink)
        self._counts = MessageCounts(spark, output_dir, ENTITY_CHANGES.name)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch from ``build_holdings_input``. Customers left with no holdings get a tombstone."""
        if self._holdings.table.has(batch):
            return
        with temporary_folder(self._spark) as temp_dir:
            messages_df = batch_df.filter("message_id IS NOT NULL").select(
                ENTITY_CHANGES.columns
            )
            decoded_df = self._counts.store(
                decode_messages(messages_df, list(_COLUMNS_BY_SOURCE)), batch, temp_dir
            )
            changes_df = union_all(
                _parts(table, select_table_changes(decoded_df, table))
                for table in _COLUMNS_BY_SOURCE
            )
            bookings_df = batch_df.filter("account_id IS NOT NULL").select(
                "account_id", "event_time", "amount_cents"
            )
            writes = [
                lambda: self._store(changes_df, batch),
                lambda: self._bookings.append(bookings_df, batch),
            ]
            run_concurrently(self._spark, writes)

            customer_filter = self._touched(changes_df, bookings_df, temp_dir)
            holdings_df = materialize(
                with_columns(
                    self._total(customer_filter, temp_dir), batch=f"{batch.number}L"
                ),
                temp_dir,
            )
            output_df = conform_to_schema(
                holdings_df, f"{_COLUMNS}, holds_nothing boolean, batch bigint"
            )
            value_expr = record(**{name: name for name in output_df.columns[:-2]})
            updates_df = output_df.select(
                "batch",
                *aliased_columns(
                    key="customer_id", value=f"if(holds_nothing, NULL, {value_expr})"
                ),
            )
            self._updates.append(updates_df, batch)
            self._holdings.put(output_df, batch)
        self._bookings.compact()

    def current(self) -> DataFrame:
        """Return the holdings of every customer referenced by at least one entity."""
        return conform_to_schema(
            self._holdings.read().filter("NOT holds_nothing"), _COLUMNS
        )

    def _store(self, changes_df: DataFrame, batch: Batch) -> None:
        snapshot_metadata = {
            "op": "'r'",
            "lsn": "bigint(NULL)",
            "committed_at": "timestamp(NULL)",
        }
        tables_to_load = {} if self._entities.table.exists() else self._tables
        snapshot_dfs = (
            _parts(table, with_columns(df, **snapshot_metadata))
            for table, df in tables_to_load.items()
        )
        self._entities.move(union_all([changes_df, *snapshot_dfs]), batch)

    def _touched(
        self, changes_df: DataFrame, bookings_df: DataFrame, temp_dir: str
    ) -> KeyFilter:
        """Return a filter for current and former owners of the batch's entities (all customers on the first batch)."""
        entities_df = self._entities.table.read().filter("customer_id IS NOT NULL")
        if self._holdings.table.exists():
            keys_df = (
                changes_df.select("record_key")
                .union(bookings_df.select("account_id"))
                .distinct()
            )
            entities_df = KeyFilter(materialize(keys_df, temp_dir)).keep(
                entities_df, spread_by="last_lsn"
            )
        return KeyFilter(
            materialize(entities_df.select(*CUSTOMER_KEY).distinct(), temp_dir)
        )

    def _total(self, customer_filter: KeyFilter, temp_dir: str) -> DataFrame:
        entities_df = materialize(self._entities.live(customer_filter), temp_dir)
        accounts_df = entities_df.filter("balance_at IS NOT NULL").selectExpr(
            "record_key AS account_id", *CUSTOMER_KEY, "balance_at"
        )
        min_balance_at = from_micros(
            accounts_df.selectExpr("unix_micros(min(balance_at))").first()[0] or 0
        )
        bookings_df = self._bookings.read(self._bookings.partitions_of(accounts_df))
        recent_df = bookings_df.filter(
            f"event_time > {timestamp_literal(min_balance_at)}"
        )
        account_bookings_df = KeyFilter(accounts_df.select("account_id")).keep(
            recent_df, spread_by="event_time"
        )
        joined_df = lookup_join(
            account_bookings_df,
            accounts_df,
            ["account_id"],
            spread_by="event_time, amount_cents",
            how="inner",
        )
        balance_deltas_df = joined_df.filter("event_time > balance_at").selectExpr(
            *CUSTOMER_KEY, "amount_cents AS balance_cents"
        )
        return (
            union_all([entities_df, balance_deltas_df, customer_filter.keys])
            .groupBy(*CUSTOMER_KEY)
            .agg(*aliased_columns(**_AGGREGATIONS))
        )


def _parts(table: SourceTable, versions_df: DataFrame) -> DataFrame:
    metadata_columns = {
        "source_table": f"'{table.name}'",
        "record_key": table.key,
        "last_lsn": "lsn",
    }
    return versions_df.select(
        *CUSTOMER_KEY,
        *aliased_columns(
            **metadata_columns, is_deleted="op = 'd'", **_COLUMNS_BY_SOURCE[table]
        ),
    )
