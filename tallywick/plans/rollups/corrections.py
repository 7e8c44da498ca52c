"""Reconciliation of the append-only rollups with corrected and deleted transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.operators.sieve import anti_join, semi_join
from tallywick.plans.changes.merge import apply_changes
from tallywick.plans.rollups.metrics import DAILY_KEY, daily_rollup
from tallywick.plans.rollups.warehouse import DAILY, Warehouse
from tallywick.sources.scratch import materialize, temporary_folder


def apply_fact_changes(exported_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply CDC changes from ``extract_change_facts`` to the exported facts and drop deleted rows."""
    return apply_changes(
        with_columns(exported_df, op="'r'"), changes_df, "transaction_id", "lsn"
    ).filter("op != 'd'")


def repair_daily_rollup(
    warehouse: Warehouse, exported_df: DataFrame, changes_df: DataFrame
) -> None:
    """Recompute every customer-day affected by a change, using the current facts.

    ``changes_df`` must hold all masked changes since the export. Min/max values and sketches do not
    support retraction, so each day is recomputed in full; days with no remaining facts are removed.
    """
    daily_table = warehouse.tables[DAILY]
    keys = list(DAILY_KEY)
    original_versions_df = semi_join(
        exported_df, changes_df.select("transaction_id").distinct()
    )
    all_versions_df = union_all([original_versions_df, changes_df.filter("op != 'd'")])
    with temporary_folder(daily_table.spark) as scratch:
        affected_keys_df = materialize(all_versions_df.select(keys).distinct(), scratch)
        if months := daily_table.partitions_of(affected_keys_df):
            recomputed_df = daily_rollup(
                semi_join(apply_fact_changes(exported_df, changes_df), affected_keys_df)
            )
            unchanged_df = anti_join(warehouse.merged(DAILY, months), affected_keys_df)
            daily_table.replace(recomputed_df.unionByName(unchanged_df), months)


def compute_monthly_drift(exported_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the customer-months whose count or sum differs between the append-only and current facts."""
    appended_df = union_all([exported_df, changes_df.filter("op != 'd'")])
    current_df = apply_fact_changes(exported_df, changes_df)
    combined_df = union_all(
        [
            with_columns(appended_df, is_true="false"),
            with_columns(current_df, is_true="true"),
        ]
    )
    totals_df = combined_df.groupBy(
        "customer_id", *aliased_columns(month="trunc(day, 'MM')")
    ).agg(
        *aliased_columns(
            appended_count="count_if(NOT is_true)",
            appended_sum_cents="sum(if(is_true, 0, amount_cents))",
            true_count="count_if(is_true)",
            true_sum_cents="sum(if(is_true, amount_cents, 0))",
        )
    )
    drift_df = with_columns(
        totals_df, drift_cents="appended_sum_cents - true_sum_cents"
    )
    return drift_df.filter("appended_count != true_count OR drift_cents != 0")
