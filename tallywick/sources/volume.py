"""Classify input as a bulk load or a small batch by its estimated size.

Small batches benefit from fewer jobs and files, and bulk loads from less data movement. The classification only
affects the execution strategy: the output rows are the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BULK_BYTES = 8 << 20
# Spark estimates a source of unknown size, such as a database or a broker, at close to Long.MaxValue.
_UNKNOWN_SIZE_BYTES = 1 << 56

# Ids and tokens are hex strings, which Zstandard compresses by half and Snappy does not compress at all.
PARQUET_OPTIONS = {"compression": "zstd"}
# Spark can read a mix of compressed and uncompressed JSON files from the same folder.
BULK_JSON_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def estimate_max_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source of ``df`` from plan statistics, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def has_bulk_source(df: DataFrame) -> bool:
    """Return whether ``df`` reads at least one bulk-sized source and none of unknown size."""
    return is_bulk_size(estimate_max_source_bytes(df))


def is_bulk_size(size_bytes: int) -> bool:
    """Return whether the size is known and meets the bulk threshold."""
    return BULK_BYTES <= size_bytes < _UNKNOWN_SIZE_BYTES
