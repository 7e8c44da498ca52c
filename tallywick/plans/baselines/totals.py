"""Pre-aggregate rollups for one ``as_of`` date so that repeated refreshes avoid rescanning them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallywick.operators.parallel import run_concurrently
from tallywick.operators.skew import KeyFilter
from tallywick.plans.baselines.counterparts import condense_counterparts
from tallywick.plans.baselines.windows import condense_daily
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    DAILY,
    ROLLUPS,
    StoreSpec,
    Warehouse,
)
from tallywick.sources.table import Batch, create_bucketed_table

_COMPACTORS_BY_STORE = {DAILY: condense_daily, COUNTERPART_DAILY: condense_counterparts}


class WindowTotals:
    """Pre-aggregated totals per (customer, age band) and per (customer, counterpart), bucketed by customer.

    The totals are rebuilt from the rollups once a day, after which each micro-batch appends only its own facts.
    Reading a customer scans one bucket instead of fifteen monthly partitions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.tables = {
            store: create_bucketed_table(
                warehouse.spark,
                f"{warehouse.folder}/window_totals/{store.name}",
                "customer_id",
            )
            for store in ROLLUPS
        }

    def add(self, facts: DataFrame, batch: Batch, as_of: date) -> None:
        """Update the totals with facts that the warehouse has just ingested.

        A stream's first batch is skipped because it holds the backlog and is often the only batch.
        """
        if batch.number:
            run_concurrently(
                self._warehouse.spark,
                (partial(self._add, store, facts, batch, as_of) for store in ROLLUPS),
            )

    def read(self, as_of: date, customer_filter: KeyFilter) -> list[DataFrame] | None:
        """Return both rollups in pre-aggregated form for the selected customers, or None if the totals are stale."""
        if any(
            table.progress() != self._made_from(store, as_of)
            for store, table in self.tables.items()
        ):
            return None
        bucket_dfs = (
            table.read(table.partitions_of(customer_filter.keys))
            for table in self.tables.values()
        )
        return [
            customer_filter.keep(df, spread_by="day, amount_sum_cents")
            for df in bucket_dfs
        ]

    def _made_from(self, store: StoreSpec, as_of: date) -> dict:
        source_table = self._warehouse.tables[store]
        return {
            "as_of": as_of.isoformat(),
            "batches": source_table.writers(),
            **source_table.progress(),
        }

    def _add(
        self, store: StoreSpec, facts: DataFrame, batch: Batch, as_of: date
    ) -> None:
        table = self.tables[store]
        compact_fn = partial(_COMPACTORS_BY_STORE[store], as_of=as_of)
        target_progress = self._made_from(store, as_of)
        previous_progress = target_progress | {
            "batches": target_progress["batches"] | {batch.writer: batch.number - 1}
        }
        if table.progress() == previous_progress:
            table.append(
                compact_fn(store.build(self._warehouse.dated(facts))),
                progress=target_progress,
            )
            table.compact(compact_fn)
        elif table.progress() != target_progress:
            table.overwrite(
                compact_fn(self._warehouse.partials(store)), target_progress
            )
            table.purge()
