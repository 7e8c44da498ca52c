"""A deduplicated table that stores each transaction change exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.dates import month_key_sql, utc_day
from tallywick.operators.skew import exclude_existing_keys
from tallywick.plans.changes.decode import select_table_changes, decode_messages
from tallywick.schemas import TRANSACTIONS, TXN_MESSAGES
from tallywick.sources.scratch import temporary_folder
from tallywick.sources.table import Batch, TableLayout, Table
from tallywick.streaming.counts import MessageCounts
from tallywick.streaming.suppression import SuppressionSet

_KEY = ["transaction_id", "lsn"]
_COLUMNS = [*_KEY, "op", "committed_at", "customer_id", "amount", "transaction_date"]


class ChangeLog:
    """Deduplicates redelivered messages against the target table.

    A watermark would evict old keys and miss very late duplicates, while state without a watermark
    would grow unbounded. A duplicate has the same commit time as its original, so only rows within
    the batch's commit time range need to be scanned.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        layout = TableLayout(
            "month", month_key_sql(utc_day("committed_at")), ["committed_at"]
        )
        self.table = Table(spark, f"{folder}/transaction_changes", layout)
        self.erased = SuppressionSet(spark, folder)
        self._counts = MessageCounts(spark, folder, TXN_MESSAGES.name)

    def process(self, messages_df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch's changes, excluding duplicates and changes for erased customers."""
        if self.table.has(batch):
            return
        with temporary_folder(self.table.spark) as temp_folder:
            decoded_df = self.erased.apply(
                decode_messages(messages_df, [TRANSACTIONS]), [TRANSACTIONS]
            )
            changes_df = (
                select_table_changes(
                    self._counts.store(decoded_df, batch, temp_folder), TRANSACTIONS
                )
                .select(_COLUMNS)
                .distinct()
            )
            if self.table.exists():
                changes_df = exclude_existing_keys(
                    changes_df, self._committed_around(changes_df), _KEY
                )
            self.table.append(changes_df, batch)
        self.table.compact()

    def read(self) -> DataFrame:
        """Return all changes received so far, including deletes."""
        return self.table.read().select(_COLUMNS)

    def _committed_around(self, changes_df: DataFrame) -> DataFrame:
        months, start_us, end_us = changes_df.selectExpr(
            f"collect_set(string({self.table.layout.expression}))",
            "coalesce(unix_micros(min(committed_at)), 0)",
            "coalesce(unix_micros(max(committed_at)), 0)",
        ).first()
        in_range = f"committed_at BETWEEN timestamp_micros({start_us}) AND timestamp_micros({end_us})"
        return self.table.read(months).filter(in_range)
