"""Merge typed CDC changes into a table and track row history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.dates import month_key_sql, utc_day
from tallywick.functions.expressions import with_columns
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.sieve import anti_join
from tallywick.operators.upsert import SoftDeleteTable
from tallywick.operators.versions import with_next_version
from tallywick.schemas import TRANSACTIONS, SourceTable
from tallywick.sources.table import Batch, TableLayout, Table, create_bucketed_table

# Deleted transactions have no date, so their tombstones are stored in month partition 0.
_TRANSACTION_MONTH_LAYOUT = TableLayout(
    "month",
    f"coalesce({month_key_sql(utc_day('transaction_date'))}, 0)",
    ["transaction_id"],
    lookup_by=["transaction_id"],
    few_partitions=True,
)


class Replica:
    """A persisted replica of a source table, kept in sync through CDC.

    The highest LSN wins for each key, regardless of arrival order. Deleted keys are kept as hidden
    tombstones, so a late-arriving older change cannot overwrite or restore a row.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, source: SourceTable
    ) -> None:
        self.source = source
        partition_by_month = source.name == TRANSACTIONS.name
        if partition_by_month:
            self.table = Table(
                spark, f"{output_dir}/{source.name}", _TRANSACTION_MONTH_LAYOUT
            )
        else:
            self.table = create_bucketed_table(
                spark, f"{output_dir}/{source.name}", source.key
            )
        self.rows = SoftDeleteTable(
            self.table, [source.key], ["last_lsn", "committed_at"]
        )
        self._write = self.rows.move if partition_by_month else self.rows.put

    def load(self, snapshot_df: DataFrame) -> None:
        """Bootstrap a new replica from a snapshot. Any change takes precedence over the snapshot rows."""
        if not self.table.exists():
            self._write(
                _with_default_cdc_columns(snapshot_df.select(self.source.columns))
            )

    def apply(
        self,
        changes_df: DataFrame,
        snapshot_df: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Apply changes atomically. ``snapshot_df`` provides the initial state for a new replica."""
        fence_predicates = [
            f"({key_predicate}) AND (committed_at >= timestamp_micros({cutoff_micros})) IS NOT TRUE"
            for key_predicate, cutoff_micros in self._fences().items()
        ]
        versions_df = self._versions(
            changes_df.filter(f"NOT ({' OR '.join(fence_predicates or ['false'])})")
        )
        if snapshot_df is not None and not self.table.exists():
            self.table.append(
                apply_changes(
                    _with_default_cdc_columns(snapshot_df),
                    versions_df,
                    self.source.key,
                    "last_lsn",
                ),
                batch,
            )
        else:
            self._write(versions_df, batch)

    def repair(self, changes_df: DataFrame, fences: Mapping[str, int]) -> None:
        """Apply corrections derived from a later snapshot and record its ``fences`` in the same commit.

        A fence maps a key predicate to a cutoff time in microseconds. The snapshot already reflects all changes
        to matching keys committed before the cutoff, so subsequent ``apply`` calls ignore them.
        """
        existing_fences = self._fences()
        updated_fences = {
            key_predicate: max(
                cutoff_micros, existing_fences.get(key_predicate, cutoff_micros)
            )
            for key_predicate, cutoff_micros in fences.items()
        }
        self._write(
            self._versions(changes_df),
            None,
            {"fences": existing_fences | updated_fences},
        )

    def current(self) -> DataFrame:
        """Return non-deleted rows. ``last_lsn`` is the LSN of the latest change, or null if never changed."""
        return self.rows.live().drop("committed_at")

    def _fences(self) -> dict[str, int]:
        return self.table.progress().get("fences", {})

    def _versions(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.selectExpr(
            *self.source.columns,
            "lsn AS last_lsn",
            "committed_at",
            "op = 'd' AS is_deleted",
        )


def deduplicate_changes(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate valid messages to one row per table, key and LSN, dropping the raw JSON and delivery metadata."""
    valid_df = decoded_df.filter("status = 'ok'").drop(
        "raw_json", "message_key", "message_id", "received_at"
    )
    return valid_df.distinct()


def with_validity_range(changes_df: DataFrame) -> DataFrame:
    """Add a validity range to each deduplicated change, from its commit to that of the key's next change by LSN."""
    versions_df = with_columns(changes_df, valid_from="committed_at")
    return with_next_version(
        versions_df, ["source_table", "record_key"], "lsn", {"valid_to": "valid_from"}
    )


def apply_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, key_column: str, version_column: str
) -> DataFrame:
    """Return each key's latest change by ``version_column``, falling back to its snapshot row. Deletes are kept."""
    unchanged_df = anti_join(snapshot_df, changes_df.select(key_column).distinct())
    return latest_per_key(changes_df, [key_column], version_column).unionByName(
        unchanged_df
    )


def _with_default_cdc_columns(snapshot_df: DataFrame) -> DataFrame:
    return with_columns(
        snapshot_df,
        last_lsn="bigint(NULL)",
        committed_at="timestamp(NULL)",
        is_deleted="false",
    )
