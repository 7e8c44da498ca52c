"""Read the bank's input tables as batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallywick.schemas import FEED_TABLES, SourceTable
from tallywick.sources import jdbc, kafka
from tallywick.sources.folder import Folder
from tallywick.sources.volume import is_bulk_size

# Maximum number of input files per micro-batch. If unset, batches are limited by size in bytes.
FILES_PER_BATCH_SETTING = "spark.tallywick.stream.maxFilesPerTrigger"
_BATCH_BYTES_PER_CORE = 256 << 20

_ROW_GROUP_BYTES = 128 << 20
_BYTES_PER_TASK = 256 << 10


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader with an explicit schema and a bounded micro-batch size."""
    reader = spark.readStream.schema(schema)
    if max_files := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each input table as a ``<name>.parquet`` file or subdirectory.

    For batch reads ``location`` may also be the JDBC URL of the source database.
    """

    spark: SparkSession
    location: str

    def read(self, table: SourceTable, repartition_by: Sequence[str] = ()) -> DataFrame:
        """Read the table with its declared schema.

        A small table is often a single row group, which only one task can read. Callers with expensive
        per-row work can pass ``repartition_by`` expressions to increase parallelism. Message feeds are
        repartitioned automatically, because parsing them costs far more than the shuffle.
        """
        if self.location.startswith("jdbc:"):
            return jdbc.read_table(self.spark, self.location, table)
        df = self.spark.read.schema(table.ddl).parquet(
            f"{self.location}/{table.name}.parquet"
        )
        return self._spread_if_small(df, table, repartition_by)

    def stream(self, table: SourceTable) -> DataFrame:
        """Stream the table's existing and new files, or its Kafka topics if any are configured."""
        if topics := kafka.get_feed_topics(self.spark, table):
            return kafka.stream_messages(self.spark, topics)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        df = create_file_stream_reader(self.spark, table.ddl).parquet(
            f"{self.location}/{{{table.name}.parquet}}"
        )
        return self._spread_if_small(df, table, ())

    def version(self, table: SourceTable) -> str | None:
        """Return a fingerprint of the table's file metadata, or None for JDBC. File contents are not read."""
        if self.location.startswith("jdbc:"):
            return None
        files = self.spark.read.load(
            f"{self.location}/{table.name}.parquet",
            "binaryFile",
            recursiveFileLookup=True,
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))"
            ).first()[0]
        )

    def has_backlog(self) -> bool:
        """Return whether any file-based message feed is large enough to count as a bulk load."""
        file_feeds = (
            feed for feed in FEED_TABLES if not kafka.get_feed_topics(self.spark, feed)
        )
        return any(is_bulk_size(self._size(feed)) for feed in file_feeds)

    def _size(self, table: SourceTable) -> int:
        return Folder(self.spark, self.location).size(f"{table.name}.parquet")

    def _spread_if_small(
        self, df: DataFrame, table: SourceTable, keys: Sequence[str]
    ) -> DataFrame:
        keys = [table.key] if table in FEED_TABLES else keys
        size_bytes = self._size(table) if keys else 0
        num_partitions = min(
            size_bytes // _BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        if num_partitions <= 1 or size_bytes >= _ROW_GROUP_BYTES:
            return df
        files = Folder(self.spark, self.location).names(f"{table.name}.parquet")
        return (
            df.repartition(num_partitions, *map(F.expr, keys))
            if len(files) < num_partitions
            else df
        )
