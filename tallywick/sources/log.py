"""Log tables of published records, and a relay that forwards committed records to a sink.

This is the *transactional outbox* pattern: a job only writes to the log, and a ``LogRelay`` then sends the
committed records to a broker. Uncommitted records from a failed job are therefore never delivered.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.expressions import with_columns
from tallywick.functions.formats import to_message_json
from tallywick.operators.caching import cached
from tallywick.sources.folder import Folder
from tallywick.sources.table import Batch, TableLayout, Table

# Accepts a DataFrame with ``key``, ``value`` and ``record_id`` columns, e.g. ``kafka.publish``.
Sink = Callable[[DataFrame], None]


def with_record_id(committed_df: DataFrame) -> DataFrame:
    """Add ``record_id``, a hash of all columns that consumers can use to deduplicate records."""
    return with_columns(
        committed_df, record_id=f"sha2({to_message_json('struct(*)')}, 256)"
    )


class LogTable(Table):
    """A table that tags each row with the ``sequence`` number of the commit that added it.

    If a ``sink`` is given, records are relayed after every commit, and any backlog from a previous run is
    sent on construction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        sink: Sink | None = None,
    ) -> None:
        super().__init__(spark, path, layout)
        self._send = (
            LogRelay(self, f"{path}/_sent", sink).drain if sink else lambda: None
        )
        self._send()

    def commits(self) -> DataFrame:
        """Return a stream that triggers a micro-batch whenever the log has new commits."""
        return self.spark.readStream.option("ignoreMissingFiles", True).text(
            f"{self.path}/_commits/*.json"
        )

    def sequence(self) -> int:
        """Return the sequence number of the latest publishing commit, or 0 if there is none."""
        return self.progress().get("sequence", 0)

    def since(self, sequence: int) -> DataFrame:
        """Return the rows published after ``sequence``, without scanning earlier folders."""
        return self.read(after_version=sequence).filter(f"sequence > {sequence}")

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Publish rows unless ``batch`` is already committed, then compact the table if needed."""
        super().append(df, batch, progress)
        self.compact()

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """See ``Table.replace``. Rows that already have a ``sequence`` are rewritten but not resent."""
        if "sequence" not in df.columns:
            sequence = self.version() + 1
            df = with_columns(df, sequence=f"{sequence}L")
            progress = {**(progress or {}), "sequence": sequence}
        super().replace(df, partitions, batch, progress)
        self._send()


class LogRelay:
    """Forwards a log's committed records to a sink and tracks its position in a checkpoint folder.

    Delivery is at-least-once: the checkpoint is written after sending, so a restart may resend records with
    the same ids but never skips any. A log can have multiple relays, each with its own checkpoint.
    """

    def __init__(self, log: LogTable, checkpoint_path: str, sink: Sink) -> None:
        self._log = log
        self._notes = Folder(log.spark, checkpoint_path)
        self._sink = sink
        self._own_note: str | None = None

    def position(self) -> int:
        """Return the ``sequence`` up to which (inclusive) all records have been sent."""
        return max(map(int, self._notes.names()), default=0)

    def drain(self, *, at_once: bool = False) -> None:
        """Send pending records one commit at a time, in order, or as a single batch if ``at_once`` is set."""
        last_sent = self.position()
        last_committed = self._log.sequence()
        if last_committed <= last_sent:
            return
        with cached(
            self._log.since(last_sent).filter(f"sequence <= {last_committed}")
        ) as unsent_df:
            sequences = (
                []
                if at_once
                else [
                    row[0] for row in unsent_df.select("sequence").distinct().collect()
                ]
            )
            for sequence in sorted({last_committed, *sequences}):
                self._sink(
                    with_record_id(
                        unsent_df
                        if at_once
                        else unsent_df.filter(f"sequence = {sequence}")
                    )
                )
                self._note(f"{sequence:010d}")

    def _note(self, marker_name: str) -> None:
        self._notes.create_text(marker_name, "")
        if self._own_note:
            self._notes.remove(self._own_note)
        self._own_note = marker_name
