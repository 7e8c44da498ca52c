"""Full outer join on a key within a time tolerance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.dates import floor_div
from tallywick.functions.expressions import aliased_columns, union_all
from tallywick.operators.skew import NO_HOT_KEYS, busy_keys, lookup_join

# Wider buckets replicate fewer rows across boundaries; narrower ones compare fewer out-of-range pairs.
_TOLERANCES_PER_BUCKET = 12
_JOIN_KEYS = ["key", "bucket"]


def build_hot_bucket_predicate(left_df: DataFrame, tolerance: timedelta) -> str:
    """Build the hot-key predicate for ``interval_join``: (key, bucket) pairs with too many left rows for one task."""
    return busy_keys(_assign_time_buckets(left_df, "left", tolerance), _JOIN_KEYS)


def interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    tolerance: timedelta,
    busy: str | None = None,
) -> DataFrame:
    """Join rows with the same ``key`` whose ``time`` differs by at most ``tolerance``.

    Both inputs have the columns ``key``, a unique ``id``, and ``time``. The result has ``key``, ``left_id``,
    ``right_id`` and ``gap_us`` (right minus left). An unmatched row appears once, with a null id
    for the other side.

    Joining on key and time bucket distributes a hot key across tasks and compares only rows that are
    close in time. Rows near a boundary are replicated to the adjacent bucket, so every row finds all
    its matches in its primary bucket. Only results from that bucket are kept.
    """
    busy = busy or build_hot_bucket_predicate(left_df, tolerance)
    within_tolerance = (
        f"abs(right_at - left_at) <= {tolerance // timedelta(microseconds=1)}"
    )
    left_df = _assign_time_buckets(left_df, "left", tolerance)
    right_df = _assign_time_buckets(right_df, "right", tolerance)
    if busy == NO_HOT_KEYS:
        keys_match = " AND ".join(f"l.{name} = r.{name}" for name in _JOIN_KEYS)
        joined_df = left_df.alias("l").join(
            right_df.alias("r"),
            F.expr(f"{keys_match} AND {within_tolerance}"),
            "full_outer",
        )
        result_df = joined_df.filter("coalesce(left_is_home, right_is_home)")
        key_expr = "coalesce(l.key, r.key)"
    else:
        # A salted join cannot identify unmatched rows, so find them afterwards with anti-joins.
        pairs_df = lookup_join(
            left_df.filter("left_is_home"),
            right_df,
            _JOIN_KEYS,
            spread_by="left_id",
            how="inner",
            busy=busy,
        )
        pairs_df, dfs_by_side = pairs_df.filter(within_tolerance), {
            "left": left_df,
            "right": right_df,
        }
        unmatched_dfs = (
            df.filter(f"{side}_is_home").join(pairs_df, f"{side}_id", "left_anti")
            for side, df in dfs_by_side.items()
        )
        result_df = union_all([pairs_df, *unmatched_dfs])
        key_expr = "key"
    return result_df.selectExpr(
        f"{key_expr} AS key", "left_id", "right_id", "right_at - left_at AS gap_us"
    )


def _assign_time_buckets(df: DataFrame, side: str, tolerance: timedelta) -> DataFrame:
    tolerance_us = tolerance // timedelta(microseconds=1)
    time_us = "unix_micros(time)"
    first, primary, last = (
        floor_div(
            f"{time_us} + {sign * tolerance_us}",
            max(tolerance_us, 1) * _TOLERANCES_PER_BUCKET,
        )
        for sign in (-1, 0, 1)
    )
    bucketed_df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS bucket")
    side_columns = {"id": "id", "at": time_us, "is_home": f"bucket = {primary}"}
    return bucketed_df.select(
        *_JOIN_KEYS,
        *aliased_columns(
            **{f"{side}_{name}": sql for name, sql in side_columns.items()}
        ),
    )
