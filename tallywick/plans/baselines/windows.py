"""Compute per-customer statistics, trends and category metrics over trailing windows ending on ``as_of``.

A row's *age* is the number of days from its ``day`` to ``as_of``. Window ``w30`` covers ages 0 to 30, and
so on, except that ``w365`` covers the full rollup retention period of 15 months.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallywick.config import COLD_START_TRANSACTIONS
from tallywick.functions.dates import date_literal
from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.functions.money import divide_half_even
from tallywick.functions.statistics import slope, with_mean_and_stddev
from tallywick.plans.facts import filter_date_range, filter_retention_window
from tallywick.plans.rollups.metrics import merge_daily

# Inclusive age range of each trend bucket, oldest bucket first.
_WEEK_AGE_RANGES = ((22, 30), (15, 21), (8, 14), (0, 7))
MONTH_AGE_RANGES = ((151, 180), (121, 150), (91, 120), (61, 90), (31, 60), (0, 30))
WEEK_COLUMNS = [f"week_{number}_cents" for number in range(1, 5)]
MONTH_COLUMNS = [f"month_{number}_cents" for number in range(1, 7)]

# Lower bound of each *age band*. All days in a band belong to the same windows and trend buckets.
AGE_BOUNDARIES = sorted(
    {0, *(max_age + 1 for _, max_age in _WEEK_AGE_RANGES + MONTH_AGE_RANGES)}
)

_WINDOW_PREDICATES = {
    "w30": "age <= 30",
    "w90": "age <= 90",
    "w180": "age <= 180",
    "w365": "true",
}
DETAILED_WINDOWS = ("w30", "w90", "w365")


def compute_window_stats(
    partials_df: DataFrame,
    as_of: date,
    cold_start_threshold: int = COLD_START_TRANSACTIONS,
) -> DataFrame:
    """Compute window metrics per customer with retained data, from partial aggregates at daily or finer grain."""
    return compute_snapshot_stats(
        with_columns(
            filter_retention_window(partials_df, as_of), as_of=date_literal(as_of)
        ),
        cold_start_threshold,
    )


def compute_snapshot_stats(
    partials_df: DataFrame, cold_start_threshold: int = COLD_START_TRANSACTIONS
) -> DataFrame:
    """Compute window metrics per customer and ``as_of`` column value in a single aggregation.

    Empty windows and buckets yield 0, except for the mean and standard deviation, which are null.
    """

    def conditional_agg(agg_function: str, column: str, predicate: str) -> str:
        return f"coalesce({agg_function}(if({predicate}, {column}, NULL)), 0)"

    agg_exprs = {
        "income_cents": conditional_agg(
            "sum", "income_cents", _WINDOW_PREDICATES["w30"]
        )
    }
    for window, predicate in _WINDOW_PREDICATES.items():
        agg_exprs[f"{window}_count"] = conditional_agg("sum", "txn_count", predicate)
        agg_exprs[f"{window}_sum_cents"] = conditional_agg(
            "sum", "amount_sum_cents", predicate
        )
        if window in DETAILED_WINDOWS:
            agg_exprs[f"{window}_min_cents"] = conditional_agg(
                "min", "amount_min_cents", predicate
            )
            agg_exprs[f"{window}_max_cents"] = conditional_agg(
                "max", "amount_max_cents", predicate
            )
            agg_exprs[f"{window}_squares"] = conditional_agg(
                "sum", "amount_squares", predicate
            )
    for bucket, (min_age, max_age) in zip(
        WEEK_COLUMNS + MONTH_COLUMNS, _WEEK_AGE_RANGES + MONTH_AGE_RANGES
    ):
        agg_exprs[bucket] = conditional_agg(
            "sum", "amount_sum_cents", f"age BETWEEN {min_age} AND {max_age}"
        )

    with_age_df = with_columns(partials_df, age="datediff(as_of, day)")
    stats_df = with_age_df.groupBy("customer_id", "as_of").agg(
        *aliased_columns(**agg_exprs)
    )
    return with_columns(
        stats_df,
        weekly_slope_cents=f"{WEEK_COLUMNS[-1]} - {WEEK_COLUMNS[0]}",
        **monthly_trend_exprs(cold_start_threshold),
    )


def monthly_trend_exprs(cold_start_threshold: int) -> dict[str, str]:
    """Return SQL expressions for the monthly slopes and the cold-start flag, which marks insufficient history."""
    return {
        "is_cold_start": f"int(w365_count < {cold_start_threshold})",
        "w90_slope_cents": slope(MONTH_COLUMNS[3:]),
        "w180_slope_cents": slope(MONTH_COLUMNS),
    }


def condense_daily(daily: DataFrame, as_of: date) -> DataFrame:
    """Aggregate daily rows to one per customer and age band without changing the baseline for ``as_of``."""
    as_of_literal = date_literal(as_of)
    age_band_expr = f"greatest({', '.join(f'if(datediff({as_of_literal}, day) >= {age}, {age}, 0)' for age in AGE_BOUNDARIES)})"
    return merge_daily(
        with_columns(
            filter_retention_window(daily, as_of),
            day=f"date_sub({as_of_literal}, {age_band_expr})",
        )
    )


def with_window_moments(stats_df: DataFrame) -> DataFrame:
    """Add the mean and standard deviation of each detailed window to the output of ``compute_window_stats``."""
    for window in DETAILED_WINDOWS:
        stats_df = with_mean_and_stddev(stats_df, window, f"{window}_count")
    return stats_df


def compute_window_breakdown(breakdown_df: DataFrame, as_of: date) -> DataFrame:
    """Compute 30- and 90-day counts and absolute amounts per customer and category or channel."""
    entries_df = filter_date_range(breakdown_df, as_of - timedelta(days=90), as_of)
    return compute_snapshot_breakdown(
        with_columns(entries_df, as_of=date_literal(as_of))
    ).drop("as_of")


def compute_snapshot_breakdown(entries_df: DataFrame) -> DataFrame:
    """Compute the window breakdown per ``as_of`` column value, from entries already filtered to its 90-day window.

    ``avg_90d_cents`` is the mean per transaction, not per month.
    """
    recent_predicate = "day >= date_sub(as_of, 30)"
    totals_df = entries_df.groupBy("customer_id", "as_of", "dimension", "entry").agg(
        *aliased_columns(
            count_30d=f"sum(if({recent_predicate}, txn_count, 0))",
            amount_30d_cents=f"sum(if({recent_predicate}, abs_amount_cents, 0))",
            count_90d="sum(txn_count)",
            amount_90d_cents="sum(abs_amount_cents)",
        )
    )
    return with_columns(
        totals_df, avg_90d_cents=divide_half_even("amount_90d_cents", "count_90d")
    )
