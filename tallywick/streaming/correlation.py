"""Correlate streaming transactions with app events, including arbitrarily late or out-of-order data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions import dates
from tallywick.functions.expressions import with_columns, aliased_columns, record
from tallywick.operators.interval_join import build_hot_bucket_predicate
from tallywick.operators.skew import KeyFilter
from tallywick.plans.facts import CUSTOMER_KEY, EVENT_KEY
from tallywick.plans.features.context import match_transactions_to_app_events
from tallywick.sources.log import Sink
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import Batch, Table
from tallywick.streaming.revisions import BY_EVENT_MONTH, NEW, WITHDRAWN, RevisedRows

EVENT_COLUMNS = [*EVENT_KEY, *CUSTOMER_KEY, "event_time"]

_UNSEEN, _SINGLE, _PAIRED = range(3)


class Correlation:
    """Publishes each event's outcome immediately and retracts an unmatched outcome when a match arrives.

    Each micro-batch runs through the batch interval join along with earlier events for the same customers
    and time ranges. Those events are read back from the published outcomes, so no separate state is needed,
    each micro-batch is a single commit, and late rows can always be matched.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta,
        sink: Sink | None = None,
    ) -> None:
        self._results = RevisedRows(
            spark, f"{folder}/outcome_updates", ["transaction_id", "event_id"], sink
        )
        self._final = Table(spark, f"{folder}/outcomes", BY_EVENT_MONTH)
        self._tolerance = tolerance

    def process(self, events_df: DataFrame, batch: Batch) -> None:
        """Join one micro-batch of events with ``EVENT_COLUMNS`` and publish the outcomes."""
        update_log = self._results.updates
        new_events_df = with_columns(events_df, standing=str(_UNSEEN))
        if not update_log.exists():
            self._results.publish(_format_outcomes(self._match(new_events_df)), batch)
        elif not update_log.has(batch):
            with temporary_folder(update_log.spark) as temp_folder:
                prior_events_df = materialize(
                    _extract_outcome_events(
                        self._published_near(events_df, temp_folder)
                    ),
                    temp_folder,
                )
                matches_df = materialize(
                    self._match(new_events_df.unionByName(prior_events_df)), temp_folder
                )
                self._results.publish(
                    _format_outcomes(matches_df).unionByName(
                        _build_retractions(matches_df)
                    ),
                    batch,
                )

    def outcomes(self, final: bool) -> DataFrame:
        """Return the current outcomes. If ``final`` is set, first append them to the outcomes table."""
        outcomes_df = self._results.read(self._final if final else None)
        return outcomes_df.select(
            "transaction_id", "event_id", "customer_id", "match_kind", "gap_us"
        )

    def _published_near(self, events_df: DataFrame, temp_folder: str) -> DataFrame:
        """Return the published outcomes for the batch's customers and time ranges.

        A matched pair is stored under its transaction's time, so each range is padded by twice the tolerance.
        """
        bounds = aliased_columns(
            first="unix_micros(min(event_time))", last="unix_micros(max(event_time))"
        )
        padding = 2 * self._tolerance
        time_filters = ["false"]
        month_filters = ["false"]
        for time_range in (
            events_df.groupBy(*aliased_columns(month=BY_EVENT_MONTH.expression))
            .agg(*bounds)
            .collect()
        ):
            start = dates.from_micros(time_range.first) - padding
            end = dates.from_micros(time_range.last) + padding
            time_filters.append(
                f"event_time BETWEEN {dates.timestamp_literal(start)} AND {dates.timestamp_literal(end)}"
            )
            month_filters.append(
                f"month BETWEEN {dates.to_month_key(start)} AND {dates.to_month_key(end)}"
            )
        customer_filter = KeyFilter(
            materialize(events_df.select(*CUSTOMER_KEY).distinct(), temp_folder)
        )
        in_range = f"({' OR '.join(month_filters)}) AND ({' OR '.join(time_filters)})"
        return self._results.current(
            lambda df: customer_filter.keep(df.filter(in_range), spread_by="event_time")
        )

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Return the outcomes involving a new event, with the transaction as ``t`` and the app event as ``a``."""
        deduped_df = events_df.groupBy(*EVENT_COLUMNS).agg(
            *aliased_columns(standing="max(standing)")
        )
        is_hot_bucket = build_hot_bucket_predicate(
            _filter_events_by_kind(events_df, "txn"), self._tolerance
        )
        matches_df = match_transactions_to_app_events(
            _filter_events_by_kind(deduped_df, "txn"),
            _filter_events_by_kind(deduped_df, "app"),
            self._tolerance,
            is_hot_bucket,
        )
        matches_df = matches_df.withColumnsRenamed(
            {"transaction_id": "t", "event_id": "a"}
        )
        return matches_df.filter(f"least(t.standing, a.standing) = {_UNSEEN}")


def _format_outcomes(matches_df: DataFrame, change_type: str = NEW) -> DataFrame:
    event_cols = aliased_columns(
        transaction_id="t.event_id",
        event_id="a.event_id",
        event_time="coalesce(t.event_time, a.event_time)",
    )
    return matches_df.select(
        *event_cols,
        "customer_id",
        "match_kind",
        "gap_us",
        *aliased_columns(change=change_type),
    )


def _build_retractions(matches_df: DataFrame) -> DataFrame:
    retracted_df = with_columns(
        matches_df.filter(f"greatest(t.standing, a.standing) = {_SINGLE}"),
        **{side: f"if({side}.standing = {_SINGLE}, {side}, NULL)" for side in "ta"},
        gap_us="bigint(NULL)",
    )
    return _format_outcomes(
        with_columns(retracted_df, match_kind="if(t IS NULL, 'appOnly', 'txnOnly')"),
        WITHDRAWN,
    ).distinct()


def _filter_events_by_kind(events_df: DataFrame, kind: str) -> DataFrame:
    columns = aliased_columns(
        key="customer_id",
        id="struct(event_id, event_time, standing)",
        time="event_time",
    )
    return events_df.filter(f"event_kind = '{kind}'").select(*columns)


def _extract_outcome_events(outcomes_df: DataFrame) -> DataFrame:
    app_time = "timestamp_micros(unix_micros(event_time) + coalesce(gap_us, 0))"
    transaction = record(
        event_kind="'txn'", event_id="transaction_id", event_time="event_time"
    )
    app_event = record(event_kind="'app'", event_id="event_id", event_time=app_time)
    match_status = f"if(gap_us IS NULL, {_SINGLE}, {_PAIRED}) AS standing"
    events_df = outcomes_df.selectExpr(
        *CUSTOMER_KEY, match_status, f"inline(array({transaction}, {app_event}))"
    )
    return events_df.filter("event_id IS NOT NULL")
