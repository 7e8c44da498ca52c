"""Downstream stores fed by the bank's CDC feeds, with permanent customer erasure across all of them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    text,
    union_all,
)
from tallywick.functions.masking import hmac_token
from tallywick.functions.money import conform_to_schema
from tallywick.operators.parallel import run_concurrently
from tallywick.plans.baselines.publishing import BaselineCache, BaselinePublisher
from tallywick.plans.changes.capture import masked_rows
from tallywick.plans.changes.decode import decode_messages
from tallywick.plans.changes.merge import Replica
from tallywick.plans.facts import CUSTOMER_KEY, build_transaction_facts
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    DAILY,
    EXPORT_BATCH,
    LEDGER,
    Warehouse,
)
from tallywick.schemas import (
    FEED_TABLES,
    MASKED_FIELDS,
    PUBLISHED_TABLES,
    TRANSACTIONS,
    SourceTable,
)
from tallywick.sources.scratch import temporary_folder
from tallywick.sources.table import Batch
from tallywick.streaming.counts import MessageCounts
from tallywick.streaming.suppression import (
    Erasures,
    SuppressionSet,
    erasable,
    surviving_changes,
)


def union_tagged_feeds(feeds: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Union the feeds, tagging each message with its ``feed`` name."""
    return union_all(
        with_columns(messages_df, feed=text(feed.name))
        for feed, messages_df in feeds.items()
    )


class DownstreamStores:
    """Maintains masked replicas of tables with customer ids, the ledger, rollups, and the baseline log and cache."""

    def __init__(
        self, spark: SparkSession, folder: str, masking_key: str, as_of: date
    ) -> None:
        self._spark = spark
        self._masking_key = masking_key
        self._as_of = as_of
        self._replicas = {
            t.name: Replica(spark, folder, t)
            for t in PUBLISHED_TABLES
            if "customer_id" in t.columns
        }
        self._warehouse = Warehouse(spark, folder)
        self._cache = BaselineCache(spark, folder)
        self._publisher = BaselinePublisher(self._warehouse, self._cache)
        self._counts = {
            feed: MessageCounts(spark, folder, feed.name) for feed in FEED_TABLES
        }
        self._erased = SuppressionSet(spark, folder)
        tables = erasable(
            *self._replicas.values(), self._warehouse, self._publisher, self._cache
        )
        self._erasures = Erasures(self._erased, tables)

    def load(self, tables: Mapping[SourceTable, DataFrame]) -> None:
        """Bootstrap any stores that do not exist yet from the source tables."""
        masked_tables = {
            table.name: masked_rows(df, self._masking_key)
            for table, df in tables.items()
        }

        def load_facts() -> None:
            self._warehouse.add(
                build_transaction_facts(masked_tables[TRANSACTIONS.name]), EXPORT_BATCH
            )
            self._publisher.publish(self._as_of, datetime.now(UTC), EXPORT_BATCH)

        replica_loads = (
            partial(replica.load, masked_tables[name])
            for name, replica in self._replicas.items()
        )
        run_concurrently(self._spark, [load_facts, *replica_loads])

    def follow(
        self,
        messages_df: DataFrame,
        name: str = "downstream",
        every: timedelta | None = None,
    ) -> None:
        """Consume a stream from ``union_tagged_feeds``, processing erasure requests as they arrive."""
        self._erasures.follow(messages_df, name, self._process, every)

    def erase(self, customer_ids: DataFrame) -> None:
        """Add the ids to the suppression set, delete their rows, finish pending erasures and verify every store."""
        self._erased.add(customer_ids)
        self._erasures.carry_out()

    def confirm(self) -> None:
        """Raise ``RemovalIncomplete`` if erased rows remain in unreferenced files from a previous run."""
        self._erasures.confirm()

    def census(self) -> DataFrame:
        """Summarize the data held for each customer that appears in any store."""
        store_dfs = [
            *(
                replica.current().selectExpr(*CUSTOMER_KEY, "1 AS replica_rows")
                for replica in self._replicas.values()
            ),
            self._warehouse.merged(LEDGER).select(
                *CUSTOMER_KEY,
                *aliased_columns(ledger_rows="1", ledger_sum_cents="amount_cents"),
            ),
            self._warehouse.merged(DAILY).selectExpr(*CUSTOMER_KEY, "1 AS daily_rows"),
            self._warehouse.merged(COUNTERPART_DAILY).selectExpr(
                *CUSTOMER_KEY, "1 AS counterpart_rows"
            ),
            self._publisher.log.read().selectExpr("key AS customer_id", "1 AS records"),
            self._cache.messages().selectExpr(
                "key AS customer_id", "value.w365Count AS w365_count"
            ),
        ]
        sum_cols = (
            "replica_rows",
            "ledger_rows",
            "ledger_sum_cents",
            "daily_rows",
            "counterpart_rows",
        )
        aggregations = aliased_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in sum_cols},
            in_log="count(records) > 0",
            w365_count="max(w365_count)",
        )
        return conform_to_schema(
            union_all(store_dfs).groupBy(*CUSTOMER_KEY).agg(*aggregations),
            "customer_id string, replica_rows bigint, ledger_rows bigint, ledger_sum decimal(20,2), "
            "daily_rows bigint, counterpart_rows bigint, in_log boolean, w365_count bigint",
        )

    def _process(self, messages_df: DataFrame, batch: Batch) -> None:
        with temporary_folder(self._spark) as temp_folder:
            run_concurrently(
                self._spark,
                (
                    partial(self._take, feed, messages_df, batch, temp_folder)
                    for feed in FEED_TABLES
                ),
            )
        self._warehouse.compact()

    def _take(
        self, feed: SourceTable, messages_df: DataFrame, batch: Batch, temp_folder: str
    ) -> None:
        tables = FEED_TABLES[feed]
        decoded_df = self._erased.apply(
            decode_messages(messages_df.filter(f"feed = '{feed.name}'"), tables), tables
        )
        masked_df = with_columns(
            decoded_df, **{table.name: self._masked_row(table) for table in tables}
        )
        materialized_df = self._counts[feed].store(masked_df, batch, temp_folder)
        changes_by_table = {
            table.name: surviving_changes(materialized_df, table) for table in tables
        }
        writes = [
            partial(self._replicas[name].apply, df, batch=batch)
            for name, df in changes_by_table.items()
        ]
        if TRANSACTIONS.name in changes_by_table:
            facts_df = build_transaction_facts(
                changes_by_table[TRANSACTIONS.name].filter("op != 'd'")
            )
            writes.append(partial(self._add_facts, facts_df, batch))
        run_concurrently(self._spark, writes)

    def _masked_row(self, table: SourceTable) -> str:
        fields = {
            name: f"{table.name}.{name}"
            for name in self._replicas[table.name].source.columns
        }
        fields |= {
            name: hmac_token(fields[name], self._masking_key)
            for name in MASKED_FIELDS
            if name in fields
        }
        return record(**fields)

    def _add_facts(self, facts_df: DataFrame, batch: Batch) -> None:
        self._warehouse.add(facts_df, batch)
        self._publisher.refresh(facts_df, self._as_of, datetime.now(UTC), batch)
