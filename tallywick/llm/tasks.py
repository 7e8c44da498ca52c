"""Helpers for applying vectorized functions to a DataFrame's texts in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywick.sources.shipping import ship_package

# An operator's intermediate arrays are tens of times larger than its input text.
SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

NORMALIZED_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    _configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    fields_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns of each input row, followed by the ``fields_ddl`` fields computed from ``text``.

    ``func`` receives full texts from ``normalized_text``. A new field replaces a passthrough column of the same name.
    """
    passthrough_columns, schema = resolve_passthrough_columns(docs, keep, fields_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *passthrough_arrays, texts in iter_text_slices(batches):
            yield [*passthrough_arrays, *func(texts)]

    return map_batches(
        select_with_positional_names(docs, *passthrough_columns, normalized_text()),
        process_batches,
        schema,
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose normalized text satisfies ``predicate``. Only the text column leaves the JVM."""
    _configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        masks = (
            predicate(text_slice)
            for (text_slice,) in iter_text_slices([pa.record_batch({"text": texts})])
        )
        return pa.array(np.concatenate([np.empty(0, bool), *masks]))

    return docs.where(matches_predicate(normalized_text()))


def resolve_passthrough_columns(
    df: DataFrame, keep: Sequence[str], fields_ddl: str
) -> tuple[list[Column], StructType]:
    """Return the ``keep`` columns not replaced by a new field, and the combined output schema."""
    new_fields = StructType.fromDDL(fields_ddl)
    passthrough_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in keep
        if name.lower() not in new_fields.names
    ]
    return (
        passthrough_columns,
        StructType([*df.select(*passthrough_columns).schema, *new_fields]).toNullable(),
    )


def select_with_positional_names(df: DataFrame, *columns: Column) -> DataFrame:
    """Select columns with positional aliases to avoid name collisions."""
    return df.select(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )


def normalized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return F.expr(f"{NORMALIZED_TEXT_SQL} AS text")


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in row-aligned slices of about ``SLICE_BYTES``. Text must be the last column."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch.columns[-1])
        for start, end in iter_balanced_ranges(offsets, SLICE_BYTES):
            yield batch.slice(start, end - start).columns
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain the last slice's memory.
            pa.default_memory_pool().release_unused()


def iter_balanced_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Group whole items into index ranges spanning about ``target_size``. Item ``i`` spans ``offsets[i:i + 2]``."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES`` unless the session already sets a limit.

    By default a batch holds 10,000 texts, which both the JVM and Python buffer several times off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    ship_package(spark.sparkContext)
