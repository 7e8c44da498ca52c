"""Jobs that build, inspect, repair and expire the daily rollups."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import EXPORT_DAY, SWEEP_TIME, resolve_masking_key
from tallywick.functions.dates import UTC_ZONE, date_literal
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.functions.money import conform_to_schema
from tallywick.plans.changes.decode import extract_change_facts
from tallywick.plans.facts import read_facts, filter_retention_window
from tallywick.plans.rollups import metrics
from tallywick.plans.rollups.corrections import (
    compute_monthly_drift,
    repair_daily_rollup,
)
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    DAILY,
    LEDGER,
    FactExport,
    Warehouse,
)
from tallywick.schemas import TXN_MESSAGES
from tallywick.sources.dataset import Dataset
from tallywick.sources.scratch import (
    materialize,
    temporary_folder,
    resolve_working_folder,
)

AMOUNT_COLUMNS_DDL = "txn_count bigint, amount_sum decimal(20,2), amount_min decimal(15,2), amount_max decimal(15,2)"
MOMENT_COLUMNS_DDL = f"{AMOUNT_COLUMNS_DDL}, amount_avg double, amount_std double"
COUNTERPART_DAY_COLUMNS_DDL = (
    f"customer_id string, counterpart_token string, day date, {MOMENT_COLUMNS_DDL}, "
    "merchant_category string, channel string"
)


def daily_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Backfill the daily rollup from the full history, overwriting the month partitions it covers.

    Returns the stored metrics for each day, with an exact count of distinct counterparts.
    """
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), [DAILY], day_tz)
    warehouse.backfill(FactExport.read(spark, data_dir, masking_key))
    by_day = warehouse.dated(read_facts(spark, data_dir)).groupBy(*metrics.DAILY_KEY)
    exact_counts_df = by_day.agg(
        *aliased_columns(distinct_counterparts="count(DISTINCT counterpart)")
    )
    return conform_to_schema(
        metrics.with_exact_moments(warehouse.merged(DAILY)).join(
            exact_counts_df, list(metrics.DAILY_KEY)
        ),
        f"customer_id string, day date, {MOMENT_COLUMNS_DDL}, income decimal(20,2), "
        "distinct_counterparts bigint",
    )


def counterpart_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Backfill the counterpart rollup from the full history, overwriting the month partitions it covers."""
    warehouse = Warehouse(
        spark, resolve_working_folder(spark, output), [COUNTERPART_DAILY], day_tz
    )
    warehouse.backfill(FactExport.read(spark, data_dir, masking_key))
    rollup_df = metrics.format_counterpart_rollup(warehouse.merged(COUNTERPART_DAILY))
    return conform_to_schema(rollup_df, COUNTERPART_DAY_COLUMNS_DDL)


def compact_counterpart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically compact a stored counterpart rollup to one row per key.

    Here ``data_dir`` is the output folder of the job that writes the rollup.
    """
    warehouse = Warehouse(spark, data_dir, [COUNTERPART_DAILY], day_tz=None)
    warehouse.consolidate()
    return conform_to_schema(
        metrics.format_counterpart_rollup(warehouse.merged(COUNTERPART_DAILY)),
        f"customer_id string, counterpart_token string, day date, partial_count int, {MOMENT_COLUMNS_DDL}, "
        "merchant_category string, channel string",
    )


def daily_category_channel_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's daily transactions by merchant category and by channel."""
    breakdown_df = metrics.fact_breakdown(read_facts(spark, data_dir))
    totals_df = breakdown_df.groupBy(*metrics.DAILY_KEY, "dimension", "entry").agg(
        *aliased_columns(txn_count="count(*)", abs_amount_cents="sum(abs_amount_cents)")
    )
    return conform_to_schema(
        totals_df,
        "customer_id string, day date, dimension string, entry string, txn_count bigint, "
        "abs_amount decimal(20,2)",
    )


def distinct_counterparts_sketch(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = EXPORT_DAY,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Estimate each customer's distinct counterparts over three windows from the daily HLL sketches."""
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), [DAILY], day_tz)
    warehouse.load(FactExport.read(spark, data_dir, masking_key))

    def approx_distinct_expr(condition: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(counterpart_sketch) FILTER (WHERE {condition}))"

    age_days_expr = f"datediff({date_literal(as_of)}, day)"
    return (
        filter_retention_window(warehouse.merged(DAILY), as_of)
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                active_days="count(*)",
                distinct_30d=approx_distinct_expr(f"{age_days_expr} <= 30"),
                distinct_90d=approx_distinct_expr(f"{age_days_expr} <= 90"),
                distinct_all=approx_distinct_expr("true"),
            )
        )
    )


def corrected_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    masking_key: str | None = None,
) -> DataFrame:
    """Repair the stored daily rollup so that corrected and deleted transactions are retracted."""
    resolved_key = resolve_masking_key(spark, masking_key)
    export = FactExport.read(spark, data_dir, resolved_key)
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), [DAILY])
    warehouse.load(export)
    with temporary_folder(spark) as scratch:
        repair_daily_rollup(
            warehouse,
            export.facts,
            _load_masked_changes(spark, data_dir, resolved_key, scratch),
        )
    return conform_to_schema(
        warehouse.merged(DAILY),
        f"customer_id string, day date, {AMOUNT_COLUMNS_DDL}, income decimal(20,2)",
    )


def rollup_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in the append-only rollups caused by updates, deletes and redelivered messages."""
    changes_df = _load_masked_changes(spark, data_dir, resolve_masking_key(spark))
    return conform_to_schema(
        compute_monthly_drift(read_facts(spark, data_dir), changes_df),
        "customer_id string, month date, appended_count bigint, appended_sum decimal(20,2), "
        "true_count bigint, true_sum decimal(20,2), drift decimal(20,2)",
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = SWEEP_TIME,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Expire ledger rows after 14 days and rollup rows after 15 months.

    Tables missing from ``output`` are first built from the export. Returns each month's row count
    before the sweep, and its row count and amount after it. Raises ``RemovalIncomplete`` if
    expired rows remain in files from an earlier run.
    """
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), day_tz=day_tz)
    warehouse.load(FactExport.read(spark, data_dir, masking_key), only_missing=True)
    keys = ["table_name", "month"]
    before_df = materialize(
        _read_stored_rows(warehouse)
        .groupBy(keys)
        .agg(*aliased_columns(rows_before="count(*)"))
    )
    warehouse.sweep(now)
    after_df = (
        _read_stored_rows(warehouse)
        .groupBy(keys)
        .agg(*aliased_columns(rows="count(*)", cents="sum(cents)"))
    )
    return conform_to_schema(
        with_columns(
            before_df.join(after_df, keys, "left"),
            month="make_date(month div 100, month % 100, 1)",
            rows_after="coalesce(rows, 0)",
            amount_after_cents="coalesce(cents, 0)",
        ),
        "table_name string, month date, rows_before bigint, rows_after bigint, "
        "amount_after decimal(20,2)",
    )


def _load_masked_changes(
    spark: SparkSession, data_dir: str, masking_key: str, scratch: str | None = None
) -> DataFrame:
    return materialize(
        extract_change_facts(Dataset(spark, data_dir).read(TXN_MESSAGES), masking_key),
        scratch,
    )


def _read_stored_rows(warehouse: Warehouse) -> DataFrame:
    return union_all(
        table.read().selectExpr(
            f"'{table_spec.name}' AS table_name",
            "month",
            f"{'amount_cents' if table_spec is LEDGER else 'amount_sum_cents'} AS cents",
        )
        for table_spec, table in warehouse.tables.items()
    )
