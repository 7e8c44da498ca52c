"""Storage and maintenance of the ledger and rollup tables."""

from __future__ import annotations

import hmac
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import (
    LEDGER_RETENTION_DAYS,
    ROLLUP_RETENTION_MONTHS,
    resolve_masking_key,
)
from tallywick.functions import dates
from tallywick.functions.expressions import with_columns
from tallywick.operators.parallel import Result, run_concurrently
from tallywick.operators.sieve import merge_duplicates
from tallywick.operators.upsert import read_merged
from tallywick.plans.facts import CUSTOMER_KEY, read_facts
from tallywick.plans.rollups import metrics
from tallywick.schemas import TRANSACTIONS
from tallywick.sources.dataset import Dataset
from tallywick.sources.removal import RemovalIncomplete, purge_and_list_residual_folders
from tallywick.sources.table import Batch, TableLayout, Table

# Batch ID for the initial load of the exported table, which is idempotent.
EXPORT_BATCH = Batch("export", 0)


@dataclass(frozen=True)
class FactExport:
    """Masked facts from the exported table, with a ``version`` that changes with its files or the masking key."""

    facts: DataFrame
    version: str | None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, masking_key: str | None = None
    ) -> FactExport:
        """Read the export from a folder of input tables. A database source has no version."""
        key = resolve_masking_key(spark, masking_key)
        source_version = Dataset(spark, data_dir).version(TRANSACTIONS)
        version = (
            source_version
            and hmac.digest(key.encode(), source_version.encode(), "sha256").hex()
        )
        return cls(read_facts(spark, data_dir, key), version)


def _ledger_retention_filter(now: datetime, _: str) -> tuple[date, str]:
    cutoff = now - timedelta(days=LEDGER_RETENTION_DAYS)
    return dates.day_of(cutoff), f"transaction_date > {dates.timestamp_literal(cutoff)}"


def _rollup_retention_filter(now: datetime, day_tz: str) -> tuple[date, str]:
    first_day = dates.first_retained_day(
        dates.day_of(now, day_tz), ROLLUP_RETENTION_MONTHS
    )
    return first_day, f"day >= {dates.date_literal(first_day)}"


@dataclass(frozen=True, eq=False)
class StoreSpec:
    """Specification of a table derived from facts.

    ``live_rows`` takes a timestamp and a time zone and returns the first retained day and the retention predicate.
    ``keys`` are the columns that ``merge`` groups by, if any.
    """

    name: str
    layout: TableLayout
    build: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    live_rows: Callable[[datetime, str], tuple[date, str]]
    keys: Sequence[str] = ()

    def merge_stored(self, partials: DataFrame) -> DataFrame:
        """Apply ``merge`` to rows that are cheap to re-read. Keys with a single row skip the shuffle."""
        return (
            merge_duplicates(partials, self.keys, self.merge)
            if self.keys
            else self.merge(partials)
        )


LEDGER = StoreSpec(
    "ledger",
    TableLayout(
        "month",
        dates.month_key_sql(dates.utc_day("transaction_date")),
        ["customer_id", "transaction_date"],
        lookup_by=CUSTOMER_KEY,
        few_partitions=True,
    ),
    metrics.ledger_rows,
    lambda df: df,
    _ledger_retention_filter,
)
DAILY = StoreSpec(
    "daily",
    TableLayout(
        "month",
        dates.month_key_sql("day"),
        metrics.DAILY_KEY,
        lookup_by=CUSTOMER_KEY,
        few_partitions=True,
    ),
    metrics.daily_rollup,
    metrics.merge_daily,
    _rollup_retention_filter,
    metrics.DAILY_KEY,
)
COUNTERPART_DAILY = StoreSpec(
    "counterpart_daily",
    TableLayout(
        "month",
        dates.month_key_sql("day"),
        metrics.COUNTERPART_KEY,
        lookup_by=CUSTOMER_KEY,
        few_partitions=True,
    ),
    metrics.counterpart_rollup,
    metrics.merge_counterparts,
    _rollup_retention_filter,
    metrics.COUNTERPART_KEY,
)
ROLLUPS = (DAILY, COUNTERPART_DAILY)
ALL_STORES = (LEDGER, *ROLLUPS)


class Warehouse:
    """A set of stores, kept as month-partitioned tables under one folder.

    New facts are appended as partial aggregates, so write cost depends only on batch size, even for
    late-arriving facts. Partial aggregates are merged on read, and ``consolidate`` persists the merge.

    Rollup days and months use the ``day_tz`` time zone; None uses the stored zone. Tables written in
    another zone are rejected, because their days cannot be regrouped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stores: Sequence[StoreSpec] = ALL_STORES,
        day_tz: str | None = dates.UTC_ZONE,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = {
            store: Table(spark, f"{folder}/{store.name}", store.layout)
            for store in stores
        }
        stored_zones = {
            table.progress().get("day_tz", dates.UTC_ZONE)
            for table in self.tables.values()
            if table.exists()
        }
        self.day_tz = day_tz or min(stored_zones, default=dates.UTC_ZONE)
        if conflicting_zones := stored_zones - {self.day_tz}:
            raise ValueError(
                f"{folder} counts days in {conflicting_zones.pop()}, not in {self.day_tz}; use a new output"
            )

    def dated(self, facts: DataFrame) -> DataFrame:
        """Set each fact's ``day`` using the warehouse's time zone."""
        return with_columns(facts, day=dates.local_date_sql("event_time", self.day_tz))

    def partials(self, store: StoreSpec) -> DataFrame:
        """Read the stored rows without merging, so a key may have several rows."""
        return self.tables[store].read()

    def merged(
        self, store: StoreSpec, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given months (all by default), merged to one row per key."""
        return read_merged(self.tables[store], store.merge_stored, months)

    def add(self, facts: DataFrame, batch: Batch, now: datetime | None = None) -> None:
        """Append masked facts to every table that does not have this batch yet, skipping rows expired as of ``now``."""

        def append_batch(store: StoreSpec, table: Table) -> None:
            is_retained = store.live_rows(now, self.day_tz)[1] if now else "true"
            table.append(
                store.build(self.dated(facts)).filter(is_retained),
                batch,
                {"day_tz": self.day_tz},
            )

        self._each(append_batch)

    def load(self, export: FactExport, *, only_missing: bool = False) -> None:
        """Load the export into every table, or with ``only_missing`` into those that do not exist yet.

        A table loaded from a different export is rebuilt. If a stream has since appended to it, the load
        raises ``ValueError`` instead, because a rebuild would lose the stream's facts.
        """
        self._each(
            lambda store, table: (
                None
                if only_missing and table.exists()
                else self._load(store, table, export)
            )
        )

    def backfill(self, export: FactExport) -> None:
        """Overwrite the month partitions that the export covers, and record the export as loaded."""
        backfill_batch = Batch(EXPORT_BATCH.writer, time.time_ns())
        facts = self.dated(export.facts)
        self._each(
            lambda store, table: table.replace(
                store.build(facts), None, backfill_batch, self._origin(export)
            )
        )

    def compact(self) -> None:
        """Merge the partial aggregates of recent batches once enough have accumulated."""
        self._each(lambda store, table: table.compact(store.merge))

    def consolidate(self) -> None:
        """Rewrite every table with one row per key."""
        self._each(lambda store, table: table.overwrite(store.merge(table.read())))

    def sweep(self, now: datetime) -> None:
        """Run ``expire`` and raise ``RemovalIncomplete`` if any folder still contains expired rows."""
        if residual_folders := self.expire(now):
            raise RemovalIncomplete(residual_folders)

    def expire(self, now: datetime) -> list[str]:
        """Delete rows expired as of ``now``, and return the folders from earlier runs that still contain any.

        Fully expired month partitions are dropped without being read, the cutoff month is rewritten if it
        has an expired row, and later months are left unchanged.
        """
        return [
            folder
            for residual_folders in self._each(partial(self._sweep, now=now))
            for folder in residual_folders
        ]

    def _origin(self, export: FactExport) -> dict[str, str | None]:
        return {EXPORT_BATCH.writer: export.version, "day_tz": self.day_tz}

    def _each(self, action: Callable[[StoreSpec, Table], Result]) -> list[Result]:
        return run_concurrently(
            self.spark, (partial(action, *entry) for entry in self.tables.items())
        )

    def _load(self, store: StoreSpec, table: Table, export: FactExport) -> None:
        export_metadata = self._origin(export)
        facts = self.dated(export.facts)
        has_changed = table.progress().get(EXPORT_BATCH.writer) != export.version
        if not table.has(EXPORT_BATCH):
            table.append(store.build(facts), EXPORT_BATCH, export_metadata)
        elif table.writers().keys() != {EXPORT_BATCH.writer}:
            if has_changed:
                raise ValueError(
                    f"{table.path} was started from another export or masking key; use a new output"
                )
        elif has_changed or export.version is None:
            table.overwrite(store.build(facts), export_metadata)

    def _sweep(self, store: StoreSpec, table: Table, now: datetime) -> list[str]:
        first_day, is_retained = store.live_rows(now, self.day_tz)
        cutoff_month = dates.to_month_key(first_day)
        expired_months = {
            month for month in table.partitions() if int(month) < cutoff_month
        }
        months_to_rewrite = {str(cutoff_month)}
        if table.read(months_to_rewrite).filter(f"NOT {is_retained}").isEmpty():
            months_to_rewrite.clear()
        if expired_months or months_to_rewrite:
            table.replace(
                self.merged(store, months_to_rewrite).filter(is_retained),
                expired_months | months_to_rewrite,
            )
        return purge_and_list_residual_folders(
            table, lambda df: df.filter(f"NOT {is_retained}")
        )
