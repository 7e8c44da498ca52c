"""Publish baselines to a log and cache the latest baseline for each customer."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import COLD_START_TRANSACTIONS
from tallywick.functions.dates import date_literal, month_key_sql, timestamp_literal
from tallywick.functions.expressions import with_columns, union_all
from tallywick.operators.parallel import run_concurrently
from tallywick.operators.skew import KeyFilter
from tallywick.operators.upsert import UpsertTable, DataFrameTransform
from tallywick.plans.baselines.records import (
    MESSAGE_SCHEMA,
    MESSAGE_VERSION_EXPR,
    build_baseline_messages,
    create_empty_messages,
)
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.baselines.totals import WindowTotals
from tallywick.plans.facts import filter_retention_window
from tallywick.plans.rollups.warehouse import ROLLUPS, Warehouse
from tallywick.sources.log import LogTable, Sink
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import Batch, TableLayout, Table, create_bucketed_table

log = logging.getLogger(__name__)


def open_baseline_log(
    spark: SparkSession, output_dir: str, sink: Sink | None = None
) -> LogTable:
    """Open the log of published baseline messages in a job's output directory."""
    return LogTable(
        spark,
        f"{output_dir}/baselines",
        TableLayout("month", month_key_sql("as_of"), file_format="json"),
        sink,
    )


@dataclass(frozen=True)
class RefreshCounts:
    """Counts of customer records that were published or failed validation during a refresh."""

    published: int = 0
    failed: int = 0


class BaselineCache:
    """Cache of the latest baseline per customer. Entries never expire and are never overwritten by older records."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = create_bucketed_table(spark, f"{output_dir}/baseline_cache", "key")
        self._rows = UpsertTable(self.table, ["key"], MESSAGE_VERSION_EXPR)

    def put(
        self,
        messages_df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert baseline messages, which may be out of order or contain duplicates."""
        self._rows.put(messages_df.select("key", "as_of", "value"), batch, progress)

    def put_round(
        self,
        messages_df: DataFrame,
        batch: Batch | None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert messages from a single computation, which are already unique per customer."""
        self._rows.put_distinct(
            messages_df.select("key", "as_of", "value"), batch, progress
        )

    def catch_up(
        self, log_table: Table, filter_fn: DataFrameTransform = lambda df: df
    ) -> None:
        """Upsert messages that pass ``filter_fn`` from committed log directories the cache has not yet read."""
        committed_dirs = log_table.folders()
        if unread_dirs := sorted(
            set(committed_dirs) - set(self.table.progress().get("folders", ()))
        ):
            # A file that goes missing mid-read was compacted into a new directory, which the next call picks up.
            reader = self.table.spark.read.schema(MESSAGE_SCHEMA).option(
                "ignoreMissingFiles", True
            )
            self.put(
                filter_fn(reader.json(unread_dirs, recursiveFileLookup=True)),
                progress={"folders": committed_dirs},
            )

    def messages(self, keys: KeyFilter | None = None) -> DataFrame:
        """Return the currently cached messages, optionally filtered by ``key``."""
        if not self.table.exists():
            return create_empty_messages(self.table.spark)
        return self._rows.read(keys)


class BaselinePublisher:
    """Computes baselines from a warehouse's rollups and appends them to a log of keyed JSON."""

    def __init__(
        self,
        warehouse: Warehouse,
        cache: BaselineCache | None = None,
        cold_start: int = COLD_START_TRANSACTIONS,
        sink: Sink | None = None,
    ) -> None:
        self.log = open_baseline_log(warehouse.spark, warehouse.folder, sink)
        self.totals = WindowTotals(warehouse)
        self._targets = [self.log, *([cache.table] if cache else [])]
        self._warehouse = warehouse
        self._cache = cache
        self._cold_start = cold_start

    def seed_cache(self, as_of: date, computed_at: datetime, batch: Batch) -> None:
        """Cache all valid customer records without publishing them. Idempotent per ``batch``."""
        if not self._cache.table.has(batch):
            self._cache.put_round(
                self._messages(as_of, computed_at).filter("is_sound"), batch
            )

    def publish(
        self,
        as_of: date,
        computed_at: datetime,
        batch: Batch | None = None,
        customer_filter: KeyFilter | None = None,
        *,
        even_if_empty: bool = False,
    ) -> RefreshCounts:
        """Publish valid records for the selected customers (all by default). Idempotent per ``batch``.

        With ``even_if_empty``, selected customers with no retained transactions get a zero-filled record.
        """
        if batch and all(table.has(batch) for table in self._targets):
            return RefreshCounts()
        with temporary_folder(self._warehouse.spark) as temp_dir:
            messages_df = materialize(
                self._messages(as_of, computed_at, customer_filter, even_if_empty),
                temp_dir,
            )
            counts = RefreshCounts(
                *messages_df.selectExpr(
                    "count_if(is_sound)", "count_if(NOT is_sound)"
                ).first()
            )
            valid_df = messages_df.filter("is_sound").drop("is_sound")
            progress = {"as_of": as_of.isoformat()}
            write_tasks = [lambda: self.log.append(valid_df, batch, progress)]
            if self._cache:
                write_tasks.append(
                    lambda: self._cache.put_round(valid_df, batch, progress)
                )
            run_concurrently(self._warehouse.spark, write_tasks)
        log.info(
            "baselines of %s: %d published, %d failed",
            as_of,
            counts.published,
            counts.failed,
        )
        return counts

    def refresh(
        self,
        changes_df: DataFrame,
        as_of: date,
        computed_at: datetime,
        batch: Batch | None = None,
        *,
        even_if_empty: bool = False,
    ) -> RefreshCounts:
        """Republish baselines for the customers in ``changes_df``. Nothing is written if it is empty."""
        with temporary_folder(self._warehouse.spark) as temp_dir:
            changed_customers = KeyFilter(
                materialize(changes_df.select("customer_id").distinct(), temp_dir)
            )
            log.info("%d customers changed", changed_customers.size)
            if not changed_customers.size:
                return RefreshCounts()
            return self.publish(
                as_of,
                computed_at,
                batch,
                changed_customers,
                even_if_empty=even_if_empty,
            )

    def _messages(
        self,
        as_of: date,
        computed_at: datetime,
        customer_filter: KeyFilter | None = None,
        even_if_empty: bool = False,
    ) -> DataFrame:
        daily_df, counterpart_daily_df = self._rollups(as_of, customer_filter)
        if even_if_empty:
            daily_df = union_all(
                [
                    filter_retention_window(daily_df, as_of).drop("month"),
                    with_columns(customer_filter.keys, day=date_literal(as_of)),
                ]
            )
        return build_baseline_messages(
            BaselineSnapshot(daily_df, counterpart_daily_df, as_of, self._cold_start),
            computed_at,
        )

    def _rollups(
        self, as_of: date, customer_filter: KeyFilter | None
    ) -> list[DataFrame]:
        if customer_filter is None:
            return [self._warehouse.partials(store) for store in ROLLUPS]
        return self.totals.read(as_of, customer_filter) or [
            customer_filter.keep(
                self._warehouse.partials(store), spread_by="day, amount_sum_cents"
            )
            for store in ROLLUPS
        ]


def filter_recently_ingested(
    ledger_df: DataFrame, now: datetime, lookback_minutes: int
) -> DataFrame:
    """Return ledger rows ingested no earlier than ``lookback_minutes`` before ``now``."""
    return ledger_df.filter(
        f"ingested_at >= {timestamp_literal(now - timedelta(minutes=lookback_minutes))}"
    )
