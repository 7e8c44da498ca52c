"""Start checkpointed streaming queries and await their termination."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywick.sources.table import Batch

BatchHandler = Callable[[DataFrame, Batch], None]

_POLL_SECONDS = 1
_SETTINGS_LOCK = threading.Lock()


def run_streams(
    writer_factories: Mapping[str, Callable[[], DataStreamWriter]],
    base_dir: str,
    every: timedelta | None = None,
    on_idle: Callable[[], None] = lambda: None,
    starting: Callable[[], AbstractContextManager] = nullcontext,
) -> None:
    """Run named streaming queries, each of which may read the output of earlier ones.

    By default, the queries process the available input sequentially and stop. If ``every`` is set, they trigger
    at that interval until one terminates, and ``on_idle`` is called whenever all of them are waiting for input.
    Each query is started inside the context manager returned by ``starting``.
    """
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        for name, build_writer in writer_factories.items():
            writer = (
                build_writer()
                .trigger(**trigger)
                .option("checkpointLocation", f"{base_dir}/checkpoints/{name}")
            )
            with starting():
                query = writer.start()
            stack.callback(query.stop)
            queries.append(query)
            if not every:
                query.awaitTermination()
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            if all(map(_is_idle, queries)):
                on_idle()


def run_batches(
    stream: DataFrame,
    base_dir: str,
    name: str,
    batch_handler: BatchHandler,
    every: timedelta | None = None,
    on_idle: Callable[[], None] = lambda: None,
) -> None:
    """Run a single stream through ``run_streams``, calling ``batch_handler`` for each micro-batch.

    Batches never run concurrently with each other or with ``on_idle``. After a failure, the last batch is
    replayed with the same ``Batch``, which tables use to skip writes they have already committed.
    """
    batch_lock = threading.Lock()

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        with batch_lock:
            batch_handler(batch_df, Batch(name, batch_number))

    def handle_idle() -> None:
        with batch_lock:
            on_idle()

    run_streams(
        {name: lambda: stream.writeStream.foreachBatch(handle_batch)},
        base_dir,
        every,
        handle_idle,
    )


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within a ``with`` block. Streams started inside it retain the overrides."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
