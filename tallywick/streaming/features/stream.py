"""Run the two stateful feature streams and publish their output."""

from __future__ import annotations

import logging
import time
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallywick.functions.expressions import with_columns, union_all
from tallywick.functions.money import conform_to_schema
from tallywick.plans.changes.decode import decode_messages
from tallywick.plans.facts import (
    EVENT_KEY,
    select_app_activity,
    build_transaction_facts,
)
from tallywick.plans.features.engagement import SESSION_DROP_EXPR
from tallywick.schemas import APP_EVENTS, ENTITY_CHANGES, ENTITY_TABLES, TRANSACTIONS
from tallywick.sources.dataset import Dataset, create_file_stream_reader
from tallywick.sources.folder import Folder
from tallywick.sources.log import Sink
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.shipping import ship_package
from tallywick.sources.table import Batch, Table
from tallywick.streaming.counts import MessageCounts, listening
from tallywick.streaming.features import marks, timelines
from tallywick.streaming.features.marks import CLEARED, MARK_SCHEMA, UNSET, Kind
from tallywick.streaming.features.slices import SliceReports, Slicing
from tallywick.streaming.features.timelines import APP_REACH, MONTH, PASSING, WEEK
from tallywick.streaming.history import Scope
from tallywick.streaming.revisions import (
    BY_EVENT_MONTH,
    CORRECTED,
    NEW,
    WITHDRAWN,
    RevisedRows,
)
from tallywick.streaming.runner import run_streams, stream_settings

log = logging.getLogger(__name__)

_COLUMNS = """event_kind string, event_id string, customer_id string, event_time timestamp, balance decimal(20,2),
    spend_7d decimal(20,2), count_30d bigint, amount_30d decimal(20,2), last_app_at timestamp, wires_30d bigint,
    app_wires_30d bigint, streak int, narrowing boolean, session_drop double, mortgage_signals bigint,
    investment_signals bigint, card_used decimal(20,2), change string"""

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeatureStream:
    """Emits features for each event on arrival, and corrections when later input changes them.

    State is never evicted, so late rows are never dropped. A long-running stream buffers corrections for
    ``correction_delay``; a one-off run emits them immediately.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, sink: Sink | None = None
    ) -> None:
        self._spark = spark
        self._folder = output_dir
        self._results = RevisedRows(
            spark, f"{output_dir}/feature_updates", EVENT_KEY, sink
        )

    def run(
        self, data_dir: str, every: timedelta | None, correction_delay: timedelta
    ) -> None:
        """Consume the transactions, app events and entity changes in ``data_dir``."""
        dataset = Dataset(self._spark, data_dir)
        active_generation = self._live()
        active_generation.run(
            dataset,
            Slicing.kept_in(active_generation.state, partial(Slicing.choose, dataset)),
            every,
            correction_delay,
        )

    def reslice(self, data_dir: str) -> None:
        """Rebuild the state if new hot keys have appeared, splitting those keys into slices.

        All input is replayed into the next state generation, which publishes nothing while it catches up. A single
        commit then appends the differences to the update log and activates that generation. Until then the old
        generation can keep running, and an interrupted rebuild can resume. Raises ``ValueError`` if the input is
        missing previously published events.
        """
        if not self._results.updates.exists():
            return
        dataset = Dataset(self._spark, data_dir)
        active_generation = self._live()
        target_slicing = Slicing.choose(dataset)
        if Slicing.kept_in(active_generation.state, lambda: target_slicing).covers(
            target_slicing, dataset
        ):
            return
        next_generation = _StateGeneration(
            self._spark, self._folder, active_generation.number + 1
        )
        next_generation.run(
            dataset, Slicing.kept_in(next_generation.state, lambda: target_slicing)
        )
        with temporary_folder(self._spark) as temp_dir:
            diff_df = materialize(
                self._results.differences(
                    next_generation.results.current(), lambda df: df
                ),
                temp_dir,
            )
            if not diff_df.where(f"change = {WITHDRAWN}").isEmpty():
                raise ValueError(
                    f"{data_dir} no longer holds every published event, so the state cannot be rebuilt"
                )
            self._results.publish(
                diff_df, progress={"generation": next_generation.number}
            )
        log.info(
            "%s and its checkpoints are no longer used", active_generation.state.path
        )

    def read(self, final: bool) -> DataFrame:
        """Return the features of all events so far. If ``final``, append them to the feature table first."""
        table = Table(self._spark, f"{self._folder}/event_features", BY_EVENT_MONTH)
        return self._results.read(table if final else None)

    def _live(self) -> _StateGeneration:
        number = self._results.updates.progress().get("generation", 0)
        return _StateGeneration(self._spark, self._folder, number, self._results)


class _StateGeneration:
    """State of both streams for one slicing scheme. Writes to its own update log if ``results`` is not given."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        number: int,
        results: RevisedRows | None = None,
    ) -> None:
        self._spark = spark
        self._folder = output_dir
        self._suffix = f"-{number}" if number else ""
        self.number = number
        self.state = Folder(spark, f"{output_dir}/state{self._suffix}")
        self.results = results or RevisedRows(
            spark, f"{self.state.path}/catching_up", EVENT_KEY
        )
        self._slices = SliceReports(spark, f"{self.state.path}/slices")

    def run(
        self,
        dataset: Dataset,
        slicing: Slicing,
        every: timedelta | None = None,
        delay: timedelta = timedelta(0),
    ) -> None:
        partitions_key = "spark.sql.shuffle.partitions"
        settings = _STATE_STORE_CONFIG | {
            partitions_key: self._spark.conf.get(partitions_key, None)
            or str(self._spark.sparkContext.defaultParallelism),
            # Timers trigger no-data micro-batches, which would prevent a one-off run from terminating.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(bool(every)),
        }
        ship_package(self._spark.sparkContext)
        counts = MessageCounts(dataset.spark, self._folder, ENTITY_CHANGES.name)
        delay_ms = delay // timedelta(milliseconds=1) if every else 0
        self._wake_timers(delay_ms)
        with listening(f"products{self._suffix}", [counts]) as query_name:
            streams = {
                f"products{self._suffix}": lambda: self._by_product(
                    dataset, slicing, counts
                ).queryName(query_name),
                f"customers{self._suffix}": lambda: self._by_customer(
                    dataset, slicing, delay_ms
                ),
            }
            run_streams(
                streams,
                self._folder,
                every,
                starting=partial(stream_settings, self._spark, settings),
            )

    def _wake_timers(self, delay_ms: int) -> None:
        """Wait for the previous run's timers to expire, and record this run's delay in a new file.

        Timers only fire during a micro-batch, and after a restart Spark runs none until a source has a new file.
        """
        if start_files := self.state.names("starts"):
            time.sleep(
                max(
                    int(self.state.read_text(f"starts/{start_files[-1]}")) - delay_ms, 0
                )
                / 1000
            )
        self.state.create_text(f"starts/{len(start_files):010d}", str(delay_ms))

    def _by_product(
        self, dataset: Dataset, slicing: Slicing, counts: MessageCounts
    ) -> DataStreamWriter:
        decoded_df = counts.observed(
            decode_messages(dataset.stream(ENTITY_CHANGES), ENTITY_TABLES)
        )
        input_dfs = [
            marks.transaction_marks(
                build_transaction_facts(dataset.stream(TRANSACTIONS))
            ),
            marks.entity_marks(
                {table: dataset.stream(table) for table in marks.MARKED_TABLES},
                decoded_df,
            ),
        ]
        is_account_event = f"kind IN ({Kind.BALANCE}, {Kind.TRANSACTION})"
        passthrough_key = f"'{PASSING}' || pmod(xxhash64(customer_id, id), {self._spark.sparkContext.defaultParallelism})"
        group_key = f"if({is_account_event}, 'account/' || account_id, coalesce('card/' || card_id, {passthrough_key}))"
        grouped = slicing.keyed(
            union_all(input_dfs),
            group_key,
            f"{is_account_event} AND {slicing.accounts}",
        )
        marks_df = grouped.applyInPandasWithState(
            timelines.follow_product,
            MARK_SCHEMA,
            timelines.PRODUCT_STATE,
            "append",
            "NoTimeout",
        )
        return marks_df.writeStream.format("parquet").option(
            "path", f"{self.state.path}/marks"
        )

    def _by_customer(
        self, dataset: Dataset, slicing: Slicing, delay_ms: int
    ) -> DataStreamWriter:
        input_dfs = [
            create_file_stream_reader(dataset.spark, MARK_SCHEMA).parquet(
                f"{self.state.path}/marks"
            ),
            marks.app_marks(select_app_activity(dataset.stream(APP_EVENTS))),
            dataset.spark.readStream.text(f"{self.state.path}/starts")
            .where("false")
            .select(),
        ]
        # Also route events to the slices where they exit a window, and app events to those of subsequent wires.
        time_offsets = f"""CASE kind WHEN {Kind.TRANSACTION} THEN array(0, {WEEK}, {MONTH})
            WHEN {Kind.APP_EVENT} THEN array(0, {APP_REACH}, {MONTH}, {MONTH + APP_REACH}) ELSE array(0) END"""
        is_account_closing = f"kind = {Kind.ACCOUNT_CLOSING}"
        group_key = f"if({is_account_closing}, 'account/' || account_id, 'customer/' || customer_id)"
        grouped = slicing.keyed(
            union_all(input_dfs),
            group_key,
            f"{is_account_closing} OR {slicing.customers}",
            time_offsets,
        )
        features_df = grouped.applyInPandasWithState(
            lambda key, pdf_iter, state: timelines.follow_customer(
                delay_ms, key, pdf_iter, state
            ),
            timelines.FEATURE_SCHEMA,
            timelines.CUSTOMER_STATE,
            "append",
            "ProcessingTimeTimeout",
        )
        return features_df.writeStream.foreachBatch(partial(self._publish, slicing))

    def _publish(self, slicing: Slicing, batch_df: DataFrame, number: int) -> None:
        """Publish a micro-batch. Replays are diffed against the log, as they may emit more if the delay changed."""
        update_log = self.results.updates
        batch_id = Batch(f"customers{self._suffix}", number)
        nullable_df = with_columns(
            batch_df,
            **{name: f"nullif({name}, {UNSET})" for name in timelines.FEATURES},
        )
        with temporary_folder(self._spark) as temp_dir:
            features_df = materialize(nullable_df, temp_dir)
            if update_log.exists() and features_df.isEmpty():
                return
            is_replay = update_log.has(batch_id)
            complete_df = _to_log_entries(
                features_df.where(f"NOT {slicing.is_partial}")
            )
            entry_dfs = [
                self._against_log(complete_df, temp_dir) if is_replay else complete_df
            ]
            if slicing.is_used:
                merged_df = self._slices.complete(
                    features_df.where(slicing.is_partial), slicing
                )
                entry_dfs.append(
                    self._against_log(_to_log_entries(merged_df), temp_dir)
                )
            self.results.publish(union_all(entry_dfs), None if is_replay else batch_id)

    def _against_log(self, entries_df: DataFrame, temp_dir: str) -> DataFrame:
        """Return the entries that differ from the published rows, with their change type in ``change``."""
        if not self.results.updates.exists():
            return with_columns(entries_df, change=NEW)
        incoming_df = materialize(entries_df.drop("change"), temp_dir)
        return self.results.differences(
            incoming_df, Scope(incoming_df, temp_dir).within
        ).where(f"change != {WITHDRAWN}")


def _to_log_entries(features_df: DataFrame) -> DataFrame:
    is_app_event = f"kind = {Kind.APP_EVENT}"
    avg_duration_expr = f"if({is_app_event}, nullif(usual_seconds, {CLEARED}), NULL)"
    entries_df = with_columns(
        with_columns(
            features_df,
            avg_session_duration_30d=avg_duration_expr,
            session_duration_s="value",
        ),
        event_kind=f"if({is_app_event}, 'app', 'txn')",
        event_id="id",
        event_time="timestamp_micros(at)",
        balance_cents="if(has_base = 1, balance, NULL)",
        last_app_at="timestamp_micros(last_app_at)",
        streak=f"if({is_app_event}, nullif(streak, {CLEARED}), NULL)",
        narrowing=f"if({is_app_event}, feature_use = 1, NULL)",
        session_drop=SESSION_DROP_EXPR,
        change=f"if(is_new, {NEW}, {CORRECTED})",
    )
    return conform_to_schema(entries_df.drop("balance"), _COLUMNS)
