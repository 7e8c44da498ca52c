"""Helpers for writing streaming input incrementally and capturing sink output."""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywick.schemas import (
    APP_EVENTS,
    ENTITY_CHANGES,
    TRANSACTIONS,
    TXN_MESSAGES,
    SourceTable,
)
from tests.support.awkward import make_edge_case_bank
from tests.support.bank import Bank, Record

MESSAGE_TABLES = (TXN_MESSAGES, ENTITY_CHANGES)
EVENT_TABLES = (TRANSACTIONS, APP_EVENTS)


def write_input_half(
    data_dir: Path, streamed_tables: tuple[SourceTable, ...], split_index: int
) -> str:
    """Write one half of a hash split of the streamed tables. Split 0 also includes all other tables."""
    row_indices = iter(range(10**6))

    def is_in_split(table: SourceTable, _: Record) -> bool:
        return split_index == (
            zlib.crc32(str(next(row_indices)).encode()) % 2
            if table in streamed_tables
            else 0
        )

    return make_edge_case_bank().write(data_dir, is_in_split)


def write_input_rows(bank: Bank, data_dir: Path, *rows: Record) -> str:
    """Append only the given fixture rows to the input tables in ``data_dir``."""
    return bank.write(
        data_dir, lambda _, row: any(row is selected_row for selected_row in rows)
    )


class FakeBroker:
    """In-memory message broker. When ``is_down`` is set, it stores the records and then raises."""

    def __init__(self) -> None:
        self.records: list[Row] = []
        self.is_down = False

    def __call__(self, df: DataFrame) -> None:
        self.records += df.collect()
        if self.is_down:
            raise ConnectionError("simulated outage")


@contextmanager
def running(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> Iterator[tuple[StreamingQuery, Future]]:
    """Run a job's single streaming query in the background for the duration of a ``with`` block."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active or [future.result()]
        try:
            yield query, future
        finally:
            query.stop()
