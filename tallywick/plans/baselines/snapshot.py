"""Daily baseline snapshots, represented as three flat lookup tables for joining to events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property, partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import COLD_START_TRANSACTIONS
from tallywick.functions.expressions import with_columns
from tallywick.operators.parallel import run_concurrently
from tallywick.operators.skew import KeyFilter
from tallywick.operators.upsert import UpsertTable
from tallywick.plans.baselines.counterparts import (
    PROFILE_KEY,
    build_counterpart_profiles,
)
from tallywick.plans.baselines.windows import (
    compute_window_breakdown,
    compute_window_stats,
)
from tallywick.plans.facts import (
    CUSTOMER_KEY,
    filter_date_range,
    filter_has_counterpart,
)
from tallywick.plans.rollups.metrics import (
    to_partial_aggregates,
    fact_breakdown,
    rollup_breakdown,
)
from tallywick.sources.table import create_bucketed_table


class Baselines(Protocol):
    """Interface to the tables that describe each customer's normal behaviour for scoring."""

    @property
    def customers(self) -> DataFrame:
        """Window metrics, one row per customer."""

    @property
    def breakdown(self) -> DataFrame:
        """Category and channel metrics, one row per customer, dimension and entry."""

    @property
    def profiles(self) -> DataFrame:
        """Counterpart profiles, one row per customer and counterpart."""


class BaselineSnapshot:
    """Baselines derived from daily and counterpart rollups. Each table is built lazily on first access."""

    def __init__(
        self,
        daily_df: DataFrame,
        counterpart_daily_df: DataFrame,
        as_of: date,
        cold_start: int = COLD_START_TRANSACTIONS,
    ) -> None:
        self.as_of = as_of
        self._daily = daily_df
        self._counterpart_daily = counterpart_daily_df
        self._cold_start = cold_start

    @classmethod
    def of_facts(
        cls, facts_df: DataFrame, as_of: date, cold_start: int = COLD_START_TRANSACTIONS
    ) -> BaselineSnapshot:
        """Build a snapshot directly from facts, for jobs that have no stored rollups."""
        partials_df = to_partial_aggregates(facts_df)
        return cls(partials_df, filter_has_counterpart(partials_df), as_of, cold_start)

    @cached_property
    def customers(self) -> DataFrame:
        """Window metrics, one row per customer."""
        return compute_window_stats(self._daily, self.as_of, self._cold_start)

    @cached_property
    def breakdown(self) -> DataFrame:
        """Category and channel metrics, one row per customer, dimension and entry."""
        recent_df = filter_date_range(
            self._daily, self.as_of - timedelta(days=90), self.as_of
        )
        breakdown_fn = (
            rollup_breakdown
            if "category_counts" in recent_df.columns
            else fact_breakdown
        )
        return compute_window_breakdown(breakdown_fn(recent_df), self.as_of)

    @cached_property
    def profiles(self) -> DataFrame:
        """Counterpart profiles, one row per customer and counterpart."""
        return build_counterpart_profiles(self._counterpart_daily, self.as_of)


class BaselineTables(NamedTuple):
    """Container for the three prebuilt baseline DataFrames."""

    customers: DataFrame
    breakdown: DataFrame
    profiles: DataFrame


class StoredBaselines:
    """Baselines persisted as three tables in a job's output directory, bucketed by customer."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._parts = {
            name: UpsertTable(
                create_bucketed_table(
                    spark, f"{output_dir}/baseline_{name}", "customer_id"
                ),
                key_columns,
                "version",
            )
            for name, key_columns in zip(
                BaselineTables._fields,
                (CUSTOMER_KEY, (*CUSTOMER_KEY, "dimension", "entry"), PROFILE_KEY),
            )
        }

    def replace(self, baselines: Baselines, version: int) -> None:
        """Overwrite all stored baselines."""
        self._write(
            baselines,
            version,
            lambda upsert_table, df: upsert_table.table.overwrite(df),
        )

    def put(self, baselines: Baselines, version: int) -> None:
        """Upsert baselines recomputed for the same day with additional facts, so no rows need deleting."""
        self._write(baselines, version, UpsertTable.put)

    def read(self, customer_filter: KeyFilter | None = None) -> BaselineTables:
        """Read the stored baselines, optionally filtered by customer."""
        return BaselineTables(
            *(
                upsert_table.read(customer_filter).drop("version")
                for upsert_table in self._parts.values()
            )
        )

    def _write(
        self,
        baselines: Baselines,
        version: int,
        write_fn: Callable[[UpsertTable, DataFrame], None],
    ) -> None:
        def write_table(name: str) -> None:
            write_fn(
                self._parts[name],
                with_columns(getattr(baselines, name), version=f"{version}L"),
            )

        run_concurrently(
            self._spark, (partial(write_table, name) for name in self._parts)
        )
