"""Merge-on-read tables that append upserts and deduplicate them at read time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.operators.ranking import latest_per_key_prefiltered, latest_per_key
from tallywick.operators.sieve import split_by_bloom_filter, split_by_key_frequency
from tallywick.operators.skew import KeyFilter
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import Batch, Table
from tallywick.sources.volume import has_bulk_source

DataFrameTransform = Callable[[DataFrame], DataFrame]


def read_merged(
    table: Table,
    merge: DataFrameTransform,
    partitions: Collection[str] | None = None,
    row_filter: DataFrameTransform = lambda df: df,
) -> DataFrame:
    """Read the given partitions (all by default), apply ``row_filter`` and return one row per key.

    Keys are unique within each write, so a partition with a single write needs no shuffle.
    """
    write_counts = {
        partition: n
        for partition, n in table.partitions().items()
        if partitions is None or partition in partitions
    }
    partitions_to_merge = {
        partition for partition, count in write_counts.items() if count > 1
    }
    single_write_df = row_filter(
        table.read(write_counts.keys() - partitions_to_merge)
    ).drop(table.layout.column)
    return (
        merge(row_filter(table.read(partitions_to_merge)))
        .select(single_write_df.columns)
        .union(single_write_df)
        if partitions_to_merge
        else single_write_df
    )


class UpsertTable:
    """A table that resolves each key to the row with the highest ``version``.

    Writes are append-only, so their cost depends on the batch size rather than the table size. Duplicate and
    stale rows have no effect, so writes can arrive in any order.
    """

    def __init__(self, table: Table, keys: Sequence[str], version: str) -> None:
        self.table = table
        self._keys = list(keys)
        self._version = version

    def put(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows whose keys never change partition."""
        self.put_distinct(self._newest(self.table.with_partition(df)), batch, progress)

    def put_distinct(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows that are already unique by key, without deduplicating the batch."""
        self.table.append(df, batch, progress)
        self.table.compact(self._newest)

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the latest rows, optionally filtered by values that determine their partition and so allow pruning."""
        if key_filter is None:
            return read_merged(self.table, self._newest_of_stored)
        partitions = self.table.partitions_of(key_filter.keys)
        key = self._keys[-1]
        if set(key_filter.keys.columns) <= set(self._keys):
            return read_merged(
                self.table,
                self._newest,
                partitions,
                lambda df: key_filter.keep(df, key),
            )
        # A newer version in the same partition may no longer match the filter, so merge all versions of a key first.
        candidate_filter = KeyFilter(
            key_filter.keep(self.table.read(partitions), key).select(key).distinct()
        )
        return key_filter.keep(
            read_merged(
                self.table,
                self._newest,
                partitions,
                lambda df: candidate_filter.keep(df, key),
            ),
            key,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, [*self._keys, self.table.layout.column], self._version
        )

    def _newest_of_stored(self, df: DataFrame) -> DataFrame:
        return latest_per_key_prefiltered(
            df, [*self._keys, self.table.layout.column], self._version
        )


class SoftDeleteTable(UpsertTable):
    """An ``UpsertTable`` versioned by ``order_by`` that keeps deleted keys as ``is_deleted`` tombstones."""

    def __init__(
        self, table: Table, keys: Sequence[str], order_by: Sequence[str] = ("last_lsn",)
    ) -> None:
        super().__init__(table, keys, f"{', '.join(order_by)}, NOT is_deleted")
        self._order = list(order_by)

    def put(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert changes like ``UpsertTable.put``. The input should be cheap to rescan."""
        self.put_distinct(
            self._newest_of_stored(self.table.with_partition(df)), batch, progress
        )

    def move(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows that may change partition, writing a tombstone to the previous partition.

        This keeps each partition self-contained. Superseded versions remain readable until the next ``move``.
        """
        if not self.table.exists():
            self.table.append(
                latest_per_key_prefiltered(df, self._keys, self._version),
                batch,
                progress,
            )
        elif not (batch and self.table.has(batch)):
            self.table.compact(self._newest)
            with temporary_folder(self.table.spark) as temp_dir:
                updates_df = self._winners(df, temp_dir)
                changes_df = union_all(
                    [updates_df, self._left_behind(updates_df)]
                ).select(*df.columns, self.table.layout.column)
                self.table.append(changes_df, batch, progress)

    def live(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the latest rows, excluding soft-deleted keys."""
        return self.read(key_filter).filter("NOT is_deleted").drop("is_deleted")

    def deciding(self, condition: str) -> DataFrame:
        """Return the latest version per key among the rows matching ``condition``, including tombstones."""
        return latest_per_key(
            self.table.read().filter(condition), self._keys, self._version
        )

    def rewrite(
        self, partitions: Collection[str], transform: DataFrameTransform
    ) -> None:
        """Overwrite partitions with their transformed latest rows, permanently removing older versions.

        ``transform`` may drop rows or modify any non-key column.
        """
        stored_df = self.table.read(partitions)
        to_merge_df, *unique_dfs = (
            split_by_key_frequency(stored_df, self._keys, more_than=1)
            if has_bulk_source(stored_df)
            else [stored_df]
        )
        merged_df = self._newest(
            self.table.with_partition(transform(self._newest(to_merge_df)))
        )
        self.table.replace(
            union_all([merged_df, *map(transform, unique_dfs)]).select(
                stored_df.columns
            ),
            partitions,
        )

    def _winners(self, df: DataFrame, temp_dir: str) -> DataFrame:
        """Return rows with a new key or a newer version, listing the partitions of their live versions in ``_places``.

        Reads only keys and versions. For a small batch against a large table, skips pages that cannot hold its keys.
        """
        key = self._keys[-1]
        version_expr = f"struct({self._version})"
        incoming_df = materialize(
            self.table.with_partition(
                latest_per_key_prefiltered(df, self._keys, self._version)
            ),
            temp_dir,
        )
        versions_df = self.table.read().select(
            *self._keys, *self._order, "is_deleted", self.table.layout.column
        )
        live_partitions_expr = (
            f"collect_set({self.table.layout.column}) FILTER (WHERE NOT is_deleted)"
        )
        key_filter = KeyFilter(incoming_df.select(key))
        matched_df = key_filter.keep(
            (
                versions_df
                if key_filter.is_small
                else split_by_bloom_filter(versions_df, key_filter.keys)[0]
            ),
            spread_by=self._order[0],
        )
        existing_df = matched_df.groupBy(*self._keys).agg(
            *aliased_columns(_held=f"max({version_expr})", _places=live_partitions_expr)
        )
        candidates_df, insert_dfs = incoming_df, []
        if has_bulk_source(incoming_df):
            existing_df = materialize(existing_df, temp_dir)
            candidates_df, *insert_dfs = split_by_bloom_filter(
                incoming_df, existing_df.select(self._keys)
            )
        joined_df = candidates_df.join(existing_df, self._keys, "left")
        return union_all(
            [
                materialize(
                    joined_df.filter(f"_held IS NULL OR {version_expr} > _held"),
                    temp_dir,
                ),
                *insert_dfs,
            ]
        )

    def _left_behind(self, updates_df: DataFrame) -> DataFrame:
        partition_col = self.table.layout.column
        key = self._keys[-1]
        moved_df = updates_df.selectExpr(
            *self._keys,
            *self._order,
            f"explode(array_remove(_places, {partition_col})) AS {partition_col}",
        )
        stored_df = self.table.read(
            {str(row[0]) for row in moved_df.select(partition_col).distinct().collect()}
        )
        previous_df = self._newest(
            KeyFilter(moved_df.select(key)).keep(stored_df, spread_by=self._order[0])
        )
        return with_columns(
            previous_df.drop(*self._order).join(moved_df, [*self._keys, partition_col]),
            is_deleted="true",
        )
