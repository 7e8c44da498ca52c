"""Tables with atomic, idempotent writes, backed by plain Parquet or JSON files.

Spark's built-in overwrite deletes a partition before its replacement is in place, so a job that fails
midway loses data. Here every write goes to a new directory, and a small commit file then lists the
directories that make up the table::

    ledger/_commits/0000000007.json
    ledger/write=0-3f9c-7/month=202506/part-00000.parquet

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.functions.expressions import with_columns, empty_dataframe
from tallywick.functions.formats import JSON_OPTIONS
from tallywick.sources.folder import Folder
from tallywick.sources.volume import (
    BULK_JSON_OPTIONS,
    PARQUET_OPTIONS,
    has_bulk_source,
    estimate_max_source_bytes,
)

# Retain recent commit files so that one is not deleted between a reader listing it and opening it.
_NUM_RETAINED_COMMITS = 8

# Number of writes in a single tier that triggers compaction.
COMPACT_AFTER_WRITES = 32
BUCKETS_SETTING = "spark.tallywick.table.buckets"

_BYTES_PER_READ_TASK = 64 << 20
# Compressed JSON files are not splittable, so each is read by a single task.
_ROWS_PER_COMPRESSED_FILE = 250_000

# Small pages, small row groups and a Bloom filter let key lookups skip most non-matching rows.
# The filter's false positive rate must be low enough to rule out thousands of keys at once.
_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 512,
    "parquet.block.size": 32 << 20,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
}
# Parquet only honors candidates.number when set per column. Without it, even a tiny file gets a 128 KB filter.
_BLOOM_FILTER = {"enabled": True, "fpp": "0.00001", "candidates.number": 12}

# Maps each write ID to its partition values.
_PartitionsByWrite = dict[str, list[str]]


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and file layout of a table. Parquet files are sorted; JSON logs preserve row order.

    ``lookup_by`` lists the columns used for point lookups. With ``few_partitions`` (e.g. monthly partitions),
    bulk writes skip the shuffle that would consolidate rows into fewer files.
    """

    column: str
    expression: str
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    lookup_by: Sequence[str] = ()
    few_partitions: bool = False

    @property
    def options(self) -> dict[str, Any]:
        """The options for Spark's reader and writer."""
        if self.file_format == "json":
            return JSON_OPTIONS
        bloom_opts = {
            f"parquet.bloom.filter.{k}#{col}": v
            for col in self.lookup_by
            for k, v in _BLOOM_FILTER.items()
        }
        return PARQUET_OPTIONS | (_LOOKUP_OPTIONS | bloom_opts if bloom_opts else {})


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict[str, Any] | None = None
    partitioning: str | None = None
    writes: _PartitionsByWrite = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table whose partitioning is fixed at creation. Partition values are passed as strings."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = Folder(spark, path)
        self._created: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest().version

    def has(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return self._latest().batches.get(batch.writer, -1) >= batch.number

    def writers(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        return self._latest().batches

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata that writers committed along with their data."""
        return self._latest().progress

    def partitions(self) -> Counter[str]:
        """Return the number of writes in each non-empty partition."""
        return Counter(
            part for parts in self._latest().writes.values() for part in parts
        )

    def folders(self) -> list[str]:
        """Return the paths of the committed partition directories."""
        return self._folders(self._latest().writes)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the partition column added."""
        return with_columns(df, **{self.layout.column: self._latest().partitioning})

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in ``df``."""
        partitions_df = (
            self.with_partition(df)
            .selectExpr(f"string({self.layout.column})")
            .distinct()
        )
        return {row[0] for row in partitions_df.collect()}

    def read(
        self, partitions: Collection[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read committed rows, optionally filtered by partition and version. The result is valid until a purge."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        writes = {
            w: parts
            for w, parts in commit.writes.items()
            if not after_version or _version(w) > after_version
        }
        return self._read(
            commit,
            _filter_partitions(
                writes, lambda part: partitions is None or part in partitions
            ),
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df``, unless ``batch`` has already been committed."""
        self.replace(df, (), batch, progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, unless ``batch`` has already been committed.

        If ``partitions`` is None, replace the partitions present in ``df`` (dynamic partition overwrite).
        """
        if batch and self.has(batch):
            return
        base, df = self._latest(), self.with_partition(df)
        new_writes = self._write(df, tier=0)
        dropped_partitions = (
            set(*new_writes.values()) if partitions is None else partitions
        )
        retained_writes = _filter_partitions(
            base.writes, lambda part: part not in dropped_partitions
        )
        self._commit(
            base,
            writes=retained_writes | new_writes,
            schema=df.schema.jsonValue(),
            batches=base.batches | ({batch.writer: batch.number} if batch else {}),
            progress={**base.progress, **(progress or {})},
        )

    def overwrite(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, self.partitions(), progress=progress)

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Once a tier reaches ``COMPACT_AFTER_WRITES`` writes, ``merge`` them into one write in the next tier.

        A stream can call this after every micro-batch: the number of directories stays small, and each row is
        rewritten only a logarithmic number of times.
        """
        base = self._latest()
        tier, count = max(
            Counter(map(_parse_compaction_tier, base.writes)).items(),
            key=itemgetter(1),
            default=(0, 0),
        )
        if count >= COMPACT_AFTER_WRITES:
            to_compact = {
                write: parts
                for write, parts in base.writes.items()
                if _parse_compaction_tier(write) == tier
            }
            retained_writes = {
                write: parts
                for write, parts in base.writes.items()
                if write not in to_compact
            }
            compacted_df = self.with_partition(merge(self._read(base, to_compact)))
            self._commit(
                base, writes=retained_writes | self._write(compacted_df, tier + 1)
            )
            self.purge()

    def obsolete(self) -> list[str]:
        """List directories that were replaced or never committed, relative to the table path."""
        commit, obsolete_paths = self._latest(), []
        for folder in self._folder.names():
            write = folder.removeprefix("write=")
            if write in commit.writes:
                active_paths = {
                    self._name(write, part) for part in commit.writes[write]
                }
                obsolete_paths += {
                    f"{folder}/{name}" for name in self._folder.names(folder)
                } - active_paths
            elif folder != write:
                obsolete_paths.append(folder)
        return sorted(obsolete_paths)

    def purge(self) -> list[str]:
        """Delete the obsolete files written by this instance and return the remaining obsolete paths.

        Files from earlier runs are never deleted here: other jobs may still be reading them, so their
        cleanup is left to the storage operator.
        """
        return [f"{self.path}/{name}" for name in self._remove_own(self.obsolete())]

    def _remove_own(self, paths: Sequence[str]) -> list[str]:
        """Delete any of ``paths`` that this instance created and return the rest."""
        owned_paths = self._created.intersection(paths)
        for path in owned_paths:
            self._folder.remove(path)
        self._created -= owned_paths
        return [path for path in paths if path not in owned_paths]

    def _read(self, commit: _Commit, writes: _PartitionsByWrite) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not (folders := self._folders(writes)):
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.options(
            basePath=self.path, mode="FAILFAST", **self.layout.options
        )
        df = reader.load(folders, self.layout.file_format, schema).selectExpr(
            *schema.names
        )
        if not (self.layout.few_partitions and has_bulk_source(df)):
            return df
        # Coalesce so that many files don't produce many small tasks, which makes map-side aggregation ineffective.
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.coalesce(
            max(parallelism, estimate_max_source_bytes(df) // _BYTES_PER_READ_TASK)
        )

    def _folders(self, writes: _PartitionsByWrite) -> list[str]:
        return [
            f"{self.path}/{self._name(write, part)}"
            for write in writes
            for part in writes[write]
        ]

    def _write(self, df: DataFrame, tier: int) -> _PartitionsByWrite:
        write = f"{tier}-{uuid.uuid4().hex}-{self.version() + 1}"
        partition_col = self.layout.column
        folder = f"write={write}"
        if self.layout.file_format == "parquet":
            if tier or not (self.layout.few_partitions and has_bulk_source(df)):
                # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
                df = df.hint("rebalance", partition_col)
            df = df.sortWithinPartitions(partition_col, *self.layout.sort_by)
        self._created.add(folder)
        writer = df.write.partitionBy(partition_col).options(**self.layout.options)
        if self.layout.file_format == "json" and has_bulk_source(df):
            writer = writer.options(
                maxRecordsPerFile=_ROWS_PER_COMPRESSED_FILE, **BULK_JSON_OPTIONS
            )
        writer.save(f"{self.path}/{folder}", self.layout.file_format)
        parts = [name.partition("=")[2] for name in self._folder.names(folder)]
        self._created.update(self._name(write, part) for part in parts)
        return {write: parts} if parts else {}

    def _commit(self, base: _Commit, **changes: Any) -> None:
        version = base.version + 1
        commit_json = json.dumps(asdict(base) | changes | {"version": version})
        self._folder.create_text(_get_commit_path(version), commit_json)
        self._created.add(_get_commit_path(version))
        self._remove_own([_get_commit_path(version - _NUM_RETAINED_COMMITS)])

    def _name(self, write: str, partition: str) -> str:
        return f"write={write}/{self.layout.column}={partition}"

    def _latest(self) -> _Commit:
        commit_files = self._folder.names("_commits")
        if not commit_files:
            return _Commit(partitioning=self.layout.expression)
        return _Commit(
            **json.loads(self._folder.read_text(f"_commits/{commit_files[-1]}"))
        )


def create_bucketed_table(
    spark: SparkSession, path: str, key: str, also_by: Sequence[str] = ()
) -> Table:
    """Return a table bucketed by a string key. ``BUCKETS_SETTING`` sets the count at creation (default: one per core).

    UUIDs are bucketed by range and other keys by hash. With ranges, a key falls within the page min/max bounds of
    only one bucket, so a multi-key lookup reads one page per key instead of one per key in every bucket.
    """
    num_buckets = int(
        spark.conf.get(BUCKETS_SETTING, None) or spark.sparkContext.defaultParallelism
    )
    range_expr = f"bigint(conv(left({key}, 8), 16, 10)) * {num_buckets} >> 32"
    bucket_expr = f"int(if({key} RLIKE '^[0-9a-f]{{8}}-', {range_expr}, pmod(xxhash64({key}), {num_buckets})))"
    return Table(
        spark,
        path,
        TableLayout("bucket", bucket_expr, [key], lookup_by=[key, *also_by]),
    )


def _filter_partitions(
    writes: _PartitionsByWrite, predicate: Callable[[str], bool]
) -> _PartitionsByWrite:
    filtered_writes = {
        write: list(filter(predicate, parts)) for write, parts in writes.items()
    }
    return {write: parts for write, parts in filtered_writes.items() if parts}


def _parse_compaction_tier(write: str) -> int:
    return int(write.partition("-")[0])


def _version(write: str) -> int:
    return int(write.rpartition("-")[2])


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
