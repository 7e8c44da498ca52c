"""Bitemporal baselines, tracked by effective date and publication time.

A backdated fact changes the metrics of an earlier day, but not the records already published. Decisions
therefore look up baselines by publication time and are unaffected by late-arriving data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallywick.config import COLD_START_TRANSACTIONS, ROLLUP_RETENTION_MONTHS
from tallywick.functions.dates import (
    floor_div,
    from_micros,
    local_date_sql,
    start_of_day_sql,
    timestamp_literal,
    to_micros,
)
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    union_all,
)
from tallywick.operators.windows import asof_join
from tallywick.plans.baselines.records import (
    extract_published_metrics,
    build_short_messages,
)
from tallywick.plans.facts import CUSTOMER_KEY
from tallywick.plans.rollups.metrics import DAILY_KEY, to_partial_aggregates
from tallywick.sources.log import LogTable
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import Batch

SHORT_BASELINE_METRICS = (
    "is_cold_start",
    "w365_count",
    "w30_sum_cents",
    "income_cents",
    "w90_count",
    "w90_min_cents",
)

_W90_DAYS = 91

# Maps each window's expiry date (the first day it excludes a fact) to its metrics and their source columns.
_METRICS_BY_WINDOW_EXPIRY = {
    "date_add(day, 31)": {
        "w30_sum_cents": "amount_sum_cents",
        "income_cents": "income_cents",
    },
    f"date_add(day, {_W90_DAYS})": {"w90_count": "txn_count"},
    f"add_months(day, {ROLLUP_RETENTION_MONTHS})": {"w365_count": "txn_count"},
}
_SUM_SOURCE_COLUMNS = {
    metric: column
    for source_columns in _METRICS_BY_WINDOW_EXPIRY.values()
    for metric, column in source_columns.items()
}


@dataclass(frozen=True)
class RefreshSchedule:
    """A schedule of refreshes every ``interval`` from ``start``, each as of its local date in ``zone``."""

    start: datetime
    interval: timedelta
    zone: str

    def first_after(self, timestamp_expr: str) -> str:
        """Return SQL for the first refresh strictly after ``timestamp_expr``, or ``start`` if it is null."""
        start_micros = to_micros(self.start)
        interval_micros = self.interval // timedelta(microseconds=1)
        elapsed_intervals = floor_div(
            f"unix_micros({timestamp_expr}) - {start_micros}", interval_micros
        )
        return f"timestamp_micros({start_micros} + {interval_micros} * greatest({elapsed_intervals} + 1, 0))"

    def last_by(self, timestamp: datetime) -> datetime:
        """Return the last refresh at or before ``timestamp``, or ``start`` if there is none."""
        start_micros = to_micros(self.start)
        interval_micros = self.interval // timedelta(microseconds=1)
        return from_micros(
            start_micros
            + max(to_micros(timestamp) - start_micros, 0)
            // interval_micros
            * interval_micros
        )


def publish_refreshes(
    log: LogTable,
    facts_df: DataFrame,
    schedule: RefreshSchedule,
    until: datetime,
    cold_start: int = COLD_START_TRANSACTIONS,
) -> None:
    """Append the records of all unpublished refreshes through ``until`` in a single query plan.

    A refresh includes facts whose ``received_at`` is null or strictly before the refresh time, and publishes
    only for customers with new facts since the previous refresh. Published refreshes are never recomputed.
    """
    last_refresh = schedule.last_by(until)
    batch = Batch("scheduled-refreshes", to_micros(last_refresh))
    if log.has(batch):
        return
    high_water_mark = log.writers().get(batch.writer, to_micros(schedule.start) - 1)
    partials_df = with_columns(
        to_partial_aggregates(facts_df), known_at=schedule.first_after("received_at")
    )
    agg_exprs = aliased_columns(
        **{column: f"sum({column})" for column in _SUM_SOURCE_COLUMNS.values()},
        least="min(amount_cents)",
    )
    daily_df = (
        partials_df.filter(f"known_at <= {timestamp_literal(last_refresh)}")
        .groupBy(*DAILY_KEY, "known_at")
        .agg(*agg_exprs)
    )
    with temporary_folder(log.spark) as temp_dir:
        metrics_df = _compute_refresh_metrics(
            materialize(daily_df, temp_dir),
            f"known_at > timestamp_micros({high_water_mark})",
            schedule.zone,
        )
        metadata_exprs = {
            "computed_at": "string(unix_millis(at))",
            "is_cold_start": f"int(w365_count < {cold_start})",
        }
        baselines_df = with_columns(metrics_df, **metadata_exprs)
        log.append(
            build_short_messages(
                baselines_df.filter("w365_count > 0"), SHORT_BASELINE_METRICS
            ),
            batch,
        )


def with_published_baseline(
    events_df: DataFrame, messages_df: DataFrame, time_col: str = "received_at"
) -> DataFrame:
    """Join each event to its customer's latest baseline published at or before ``time_col``.

    Adds ``computed_at``, ``as_of`` and the ``SHORT_BASELINE_METRICS``. Ties on publication time are broken by the
    latest ``as_of``. Unmatched events are flagged as cold start, with nulls in the other added columns.
    """
    baselines_df = with_columns(
        extract_published_metrics(messages_df),
        computed_at="timestamp_millis(bigint(computed_at))",
    )
    columns = ["computed_at", "as_of", *SHORT_BASELINE_METRICS]
    value_exprs = {"_record": f"struct({', '.join(columns)})"}
    joined_df = asof_join(
        events_df,
        baselines_df,
        CUSTOMER_KEY,
        value_exprs,
        time=time_col,
        effective_at="computed_at",
    )
    metric_exprs = {name: f"_record.{name}" for name in columns} | {
        "is_cold_start": "coalesce(_record.is_cold_start, 1)"
    }
    return with_columns(joined_df, **metric_exprs).drop("_record")


def _compute_refresh_metrics(
    daily_df: DataFrame, is_new: str, time_zone: str
) -> DataFrame:
    """Compute each customer's metrics at every refresh that has new daily aggregates for them.

    An aggregate enters the windows at the later of ``known_at`` and the start of its day, and is retracted as it
    expires from each, so the sums are running totals. A customer's timeline has at most one row per refresh and per day.
    """
    refreshes_df = (
        daily_df.filter(is_new).selectExpr(*CUSTOMER_KEY, "known_at AS at").distinct()
    )
    contributions_df = with_columns(
        daily_df, at=f"greatest(known_at, {start_of_day_sql('day', time_zone)})"
    )
    contributions_df = with_columns(
        contributions_df, as_of=local_date_sql("at", time_zone)
    )
    delta_exprs = [
        record(
            at="at",
            **_SUM_SOURCE_COLUMNS,
            least=f"if(datediff(as_of, day) < {_W90_DAYS}, least, NULL)",
        )
    ]
    for expiry_date, source_columns in _METRICS_BY_WINDOW_EXPIRY.items():
        retraction_exprs = {
            metric: f"-{source_columns.get(metric, '0L')}"
            for metric in _SUM_SOURCE_COLUMNS
        }
        expires_at = f"greatest(known_at, {start_of_day_sql(expiry_date, time_zone)})"
        delta_exprs.append(
            record(at=expires_at, **retraction_exprs, least="bigint(NULL)")
        )
    event_dfs = [
        contributions_df.selectExpr(
            *CUSTOMER_KEY, f"inline(array({', '.join(delta_exprs)}))"
        ),
        with_columns(refreshes_df, is_refresh="true"),
        _compute_day_start_minimums(contributions_df, refreshes_df, time_zone),
    ]
    agg_exprs = aliased_columns(
        **{name: f"sum({name})" for name in _SUM_SOURCE_COLUMNS},
        least="min(least)",
        is_refresh="max(is_refresh)",
    )
    timeline_df = with_columns(
        union_all(event_dfs).groupBy(*CUSTOMER_KEY, "at").agg(*agg_exprs),
        as_of=local_date_sql("at", time_zone),
    )
    running_sums = {
        name: f"sum({name}) OVER (PARTITION BY customer_id ORDER BY at)"
        for name in _SUM_SOURCE_COLUMNS
    }
    running_min = (
        "coalesce(min(least) OVER (PARTITION BY customer_id, as_of ORDER BY at), 0)"
    )
    return with_columns(
        with_columns(timeline_df, **running_sums), w90_min_cents=running_min
    ).filter("is_refresh")


def _compute_day_start_minimums(
    contributions_df: DataFrame, refreshes_df: DataFrame, time_zone: str
) -> DataFrame:
    """Recompute the window minimum at the start of each refresh day, since a minimum cannot be retracted.

    The range join groups days into window-sized bins, so each daily aggregate joins only the two bins it can affect.
    """

    def build_bin_expr(date_expr: str) -> str:
        return floor_div(f"unix_date({date_expr})", _W90_DAYS)

    refresh_days_df = refreshes_df.select(
        *CUSTOMER_KEY,
        *aliased_columns(
            today=local_date_sql("at", time_zone), block=build_bin_expr("today")
        ),
    ).distinct()
    daily_min_df = contributions_df.groupBy(*DAILY_KEY, "as_of").agg(
        *aliased_columns(least="min(least)")
    )
    daily_min_df = with_columns(
        daily_min_df,
        block=f"explode(array({build_bin_expr('day')}, {build_bin_expr('day')} + 1))",
    )
    joined_df = daily_min_df.join(refresh_days_df, [*CUSTOMER_KEY, "block"]).filter(
        f"as_of < today AND datediff(today, day) < {_W90_DAYS}"
    )
    return joined_df.groupBy(
        *CUSTOMER_KEY, *aliased_columns(at=start_of_day_sql("today", time_zone))
    ).agg(*aliased_columns(least="min(least)"))
