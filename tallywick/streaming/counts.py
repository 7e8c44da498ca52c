"""Counts of read, valid, rejected and suppressed messages per micro-batch.

The counts are collected as observed metrics while a batch is processed, so they need no extra scan.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tallywick.functions.expressions import aliased_columns, text, union_all
from tallywick.sources.folder import Folder
from tallywick.sources.scratch import materialize
from tallywick.sources.table import Batch, TableLayout, Table

log = logging.getLogger(__name__)

# The status of a valid message for an erased customer.
SUPPRESSED = "suppressed"

# Every message in "read" is also counted in exactly one of the other three metrics.
COUNT_AGGREGATIONS = {
    "read": "count(*)",
    "good": "count_if(status = 'ok')",
    "rejected": f"count_if(status NOT IN ('ok', '{SUPPRESSED}'))",
    "suppressed": f"count_if(status = '{SUPPRESSED}')",
}

_FINAL_REPORT_TIMEOUT_SECONDS = 120


def materialize_with_counts(
    decoded_df: DataFrame, temp_folder: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize decoded messages without their raw JSON and key, counting them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        decoded_df.drop("raw_json", "message_key").observe(
            observation, *aliased_columns(**COUNT_AGGREGATIONS)
        ),
        temp_folder,
    )
    return materialized_df, observation.get


class MessageCounts:
    """Stores one feed's message counts in a job's output folder: one row per micro-batch, even after retries."""

    def __init__(self, spark: SparkSession, folder: str, feed: str) -> None:
        self.feed = feed
        self.table = Table(
            spark,
            f"{folder}/message_counts/{feed}",
            TableLayout("feed", text(feed), file_format="json"),
        )

    def add(self, batch: Batch, metrics: Mapping[str, int]) -> None:
        """Store one batch's ``COUNT_AGGREGATIONS`` results."""
        metric_literals = {name: f"{metrics[name]}L" for name in COUNT_AGGREGATIONS}
        columns = aliased_columns(
            stream=text(batch.writer), batch=f"{batch.number}L", **metric_literals
        )
        self.table.append(
            self.table.spark.range(0, 1, numPartitions=1).select(*columns), batch
        )
        self.table.compact()
        log.info("%s, batch %d: %s", batch.writer, batch.number, dict(metrics))

    def store(self, decoded_df: DataFrame, batch: Batch, temp_folder: str) -> DataFrame:
        """Materialize the messages, store their counts and return the materialized DataFrame."""
        materialized_df, metrics = materialize_with_counts(decoded_df, temp_folder)
        self.add(batch, metrics)
        return materialized_df

    def observed(self, decoded_df: DataFrame) -> DataFrame:
        """Attach count metrics to a stream of decoded messages, for ``listening`` to collect."""
        return decoded_df.observe(self.feed, *aliased_columns(**COUNT_AGGREGATIONS))


@contextmanager
def listening(stream: str, counts: Collection[MessageCounts]) -> Iterator[str]:
    """Yield a query name and store the ``observed`` counts of the query run under it in the ``with`` block.

    Use this for streams that write to a built-in Spark sink. Spark reports progress just after committing
    a batch, so that batch's counts are lost if the process is killed in between.
    """
    listener = _MessageCountsListener(stream, counts)
    query_manager = next(iter(counts)).table.spark.streams
    query_manager.addListener(listener)
    try:
        yield listener.query_name
    finally:
        listener.await_last_report()
        query_manager.removeListener(listener)
    if listener.failure:
        raise listener.failure


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the message counts of all feeds in a job's output folder."""
    if not (feeds := Folder(spark, folder).names("message_counts")):
        raise FileNotFoundError(f"no stream has counted messages in {folder}")
    counts_df = union_all(
        MessageCounts(spark, folder, feed).table.read() for feed in feeds
    )
    return counts_df.select("feed", "stream", "batch", *COUNT_AGGREGATIONS)


class _MessageCountsListener(StreamingQueryListener):
    def __init__(self, stream: str, counts: Collection[MessageCounts]) -> None:
        self.query_name = f"counted-{uuid.uuid4().hex}"
        self.failure: Exception | None = None
        self._counts = counts
        self._stream = stream
        self._run = None
        self._has_ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name == self.query_name:
            observed_metrics = event.progress.observedMetrics
            zero_counts = dict.fromkeys(COUNT_AGGREGATIONS, 0)
            try:
                for counts in self._counts:
                    metrics = (
                        observed_metrics[counts.feed].asDict()
                        if counts.feed in observed_metrics
                        else zero_counts
                    )
                    counts.add(Batch(self._stream, event.progress.batchId), metrics)
            except Exception as exc:
                # Re-raised later: Spark only logs listener errors, so the job would succeed with counts missing.
                self.failure = exc

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self._has_ended.set()

    def await_last_report(self) -> None:
        if self._run and not self._has_ended.wait(_FINAL_REPORT_TIMEOUT_SECONDS):
            self.failure = TimeoutError("the stream's last counts were not reported")
