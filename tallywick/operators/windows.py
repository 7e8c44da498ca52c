"""Running totals, trailing sums and as-of joins over per-key time series.

A standard window sends all rows of a key to one task. To avoid skew, hot keys are split into slices
at their timestamp quantiles, which keeps slices balanced even when traffic is bursty. Each slice is
pre-aggregated, and a *carry* row inserted just before it holds the aggregate of all earlier slices.
Other keys keep a single slice and need exactly one shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallywick.functions.dates import MICROS_PER_HOUR
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.operators.skew import (
    NO_HOT_KEYS,
    busy_keys,
    compute_quantile_boundaries,
    range_index_expr,
    sorted_range_index_expr,
)

_SLICE_COLUMN_DEFAULTS = {"_slice": "0", "_salt": "0"}


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    trailing: Mapping[int, Mapping[str, str]] | None = None,
    time: str = "event_time",
    tiebreak: Sequence[str] = (),
    include_current: bool = True,
    busy: str | None = None,
) -> DataFrame:
    """Add cumulative sums, cumulative maxima and trailing sums per key in a single time-ordered pass.

    ``sums`` and ``maxima`` map each output column to the SQL expression to aggregate. ``trailing`` holds
    one such mapping per window length in hours (see ``trailing_sums``). Rows with equal timestamps are
    ordered by the ``tiebreak`` columns if given; otherwise they are peers and get the same result.
    ``include_current=False`` excludes the current row and its peers.
    """
    busy = busy or busy_keys(rows, keys)
    trailing_exprs = {
        name: expr
        for exprs in (trailing or {}).values()
        for name, expr in exprs.items()
    }
    expiry_offsets = {
        name: hours * MICROS_PER_HOUR + 1
        for hours, exprs in (trailing or {}).items()
        for name in exprs
    }
    agg_funcs = dict.fromkeys([*(sums or ()), *trailing_exprs], "sum") | dict.fromkeys(
        maxima or (), "max"
    )
    prepared_df = with_columns(
        rows,
        **sums or {},
        **maxima or {},
        **trailing_exprs,
        _at=f"unix_micros({time})",
        _is_own="true",
    )
    if busy == NO_HOT_KEYS:
        sliced_df = with_columns(prepared_df, **_SLICE_COLUMN_DEFAULTS)
    else:
        prepared_df = (
            _add_expiry_rows(prepared_df, agg_funcs, expiry_offsets, busy)
            if expiry_offsets
            else prepared_df
        )
        sliced_df = _slice_skewed_keys(
            prepared_df, keys, agg_funcs, busy, tiebreak, include_current
        )

    def build_window_expr(
        name: str, frame_end: str, order_by: Sequence[str] = ()
    ) -> str:
        return (
            f"{agg_funcs[name]}({name}) OVER (PARTITION BY {', '.join([*keys, *_SLICE_COLUMN_DEFAULTS])} ORDER BY "
            f"{', '.join(['_at', *order_by])} {'ROWS' if order_by else 'RANGE'} BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )

    result_exprs = {
        name: build_window_expr(
            name, "CURRENT ROW" if include_current else "1 PRECEDING", tiebreak
        )
        for name in agg_funcs
    }
    for name, offset in expiry_offsets.items():
        expired_sum = (
            f"if({busy}, NULL, {build_window_expr(name, f'{offset} PRECEDING')})"
        )
        result_exprs[name] = (
            f"coalesce({result_exprs[name]}, 0) - coalesce({expired_sum}, 0)"
        )
    return (
        with_columns(sliced_df, **result_exprs)
        .filter("_is_own")
        .drop("_at", "_is_own", *_SLICE_COLUMN_DEFAULTS)
    )


def trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    hours: int,
    sums: Mapping[str, str],
    *,
    time: str = "event_time",
    busy: str | None = None,
) -> DataFrame:
    """Add integer sums over a trailing window of ``hours``, including both bounds and timestamp ties.

    Each sum is the difference of two running totals, so its cost does not grow with the window length.
    """
    return with_running_aggregates(
        rows, keys, trailing={hours: sums}, time=time, busy=busy
    )


def asof_join(
    rows: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, str],
    *,
    time: str = "event_time",
    effective_at: str | None = None,
    busy: str | None = None,
) -> DataFrame:
    """Join each row to the maximum value among the ``history_df`` rows in effect at its timestamp.

    ``value_exprs`` maps each output column to an expression over ``history_df``. A struct that starts with
    the history row's timestamp selects the latest row; one that starts with a log position selects the
    highest position. A history row is in effect from ``effective_at``, which defaults to its ``time``.
    """
    lookup_df = history_df.select(
        *keys,
        *aliased_columns(**{time: effective_at or time}, **value_exprs, _mark="true"),
    )
    busy = busy or busy_keys(union_all([rows, lookup_df]), keys)
    if busy != NO_HOT_KEYS:
        # Time slicing cannot split rows with the same timestamp, such as duplicates, so pre-aggregate them.
        grouped = lookup_df.filter(busy).groupBy(*keys, time, "_mark")
        max_values_df = grouped.agg(
            *aliased_columns(**{name: f"max({name})" for name in value_exprs})
        )
        lookup_df = max_values_df.unionByName(lookup_df.filter(f"NOT ({busy})"))
    maxima = {name: name for name in value_exprs}
    merged_df = with_running_aggregates(
        union_all([rows, lookup_df]), keys, maxima=maxima, time=time, busy=busy
    )
    return merged_df.filter("_mark IS NULL").drop("_mark")


def _add_expiry_rows(
    rows: DataFrame,
    agg_funcs: Mapping[str, str],
    expiry_offsets: Mapping[str, int],
    busy: str,
) -> DataFrame:
    """Add retraction rows that cancel each hot-key row's contribution when it expires from a window.

    This lets the start and end of a window be processed by different tasks.
    """
    offsets_sql = ", ".join(
        f"{offset}L" for offset in sorted({0, *expiry_offsets.values()})
    )
    exploded_df = with_columns(
        rows, _delay=f"explode(if({busy}, array({offsets_sql}), array(0L)))"
    )
    retraction_clauses = {
        name: f"WHEN {offset} THEN -{name}" for name, offset in expiry_offsets.items()
    }
    delta_exprs = {
        name: f"CASE _delay WHEN 0 THEN {name} {retraction_clauses.get(name, '')} END"
        for name in agg_funcs
    }
    return with_columns(
        exploded_df, **delta_exprs, _at="_at + _delay", _is_own="_delay = 0"
    ).drop("_delay")


def _slice_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    busy: str,
    tiebreak: Sequence[str],
    include_current: bool,
) -> DataFrame:
    """Assign slice indexes to hot-key rows and insert a carry row before each slice.

    One timestamp may span several quantiles, for example in a bulk payment run. With a ``tiebreak`` it is split
    like any other range. Otherwise it gets its own slice, whose rows all take their result from the
    carry row, so they can be salted across one task per quantile spanned.
    """
    if tiebreak:
        slice_expr, is_hot_slice, num_salts = (
            sorted_range_index_expr(rows.filter(busy), ["_at", *tiebreak]),
            "false",
            1,
        )
    else:
        boundary_counts = Counter(compute_quantile_boundaries(rows.filter(busy), "_at"))
        hot_timestamps = [ts for ts, count in boundary_counts.items() if count > 1]
        slice_starts = sorted({*boundary_counts, *(ts + 1 for ts in hot_timestamps)})
        is_hot_slice = (
            f"_slice IN ({', '.join(str(slice_starts.index(ts) + 1) for ts in hot_timestamps)})"
            if hot_timestamps
            else "false"
        )
        slice_expr = range_index_expr("_at", slice_starts)
        num_salts = max(boundary_counts.values(), default=1)

    sliced_df = with_columns(rows, _slice=f"if({busy}, {slice_expr}, 0)")
    agg_exprs = {name: f"{func}({name})" for name, func in agg_funcs.items()}
    slice_totals_df = (
        sliced_df.filter(busy)
        .groupBy(*keys, "_slice")
        .agg(*aliased_columns(**agg_exprs, _at="min(_at) - 1", _is_own="false"))
    )
    window_prefix = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    carry_exprs = {
        name: f"if({is_hot_slice} AND {include_current}, {expr} {window_prefix} CURRENT ROW), {expr} {window_prefix} 1 PRECEDING))"
        for name, expr in agg_exprs.items()
    }
    carry_df = with_columns(
        with_columns(slice_totals_df, **carry_exprs),
        _salt=f"explode(sequence(0, if({is_hot_slice}, {num_salts - 1}, 0)))",
    )
    contribution_exprs = {
        name: f"if({is_hot_slice}, NULL, {name})" for name in agg_funcs
    }
    hash_columns = ", ".join(
        f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
    )
    salt_expr = (
        f"if({is_hot_slice}, int(pmod(xxhash64({hash_columns}), {num_salts})), 0)"
    )
    return union_all(
        [with_columns(sliced_df, **contribution_exprs, _salt=salt_expr), carry_df]
    )
