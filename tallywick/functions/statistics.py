"""Statistics computed from additive aggregates: count, sum and sum of squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.expressions import let, aliased_columns, record
from tallywick.functions.money import divide_half_even


def _to_decimal(value: str) -> str:
    return f"CAST({value} AS DECIMAL(19, 0))"


def square(value: str) -> str:
    """Return SQL for the exact square of a 64-bit integer."""
    return f"({_to_decimal(value)} * {_to_decimal(value)})"


def with_mean_and_stddev(totals_df: DataFrame, prefix: str, count: str) -> DataFrame:
    """Add the mean and population standard deviation from ``<prefix>_sum_cents`` and ``<prefix>_squares``.

    ``<prefix>_avg_cents`` and ``<prefix>_std_cents`` are the exact values rounded half to even.
    ``<prefix>_mean`` and ``<prefix>_deviation`` are unrounded, in currency units. All four are null
    where ``count`` is 0.

    The sum of squares is first centred on the integer part of the mean, in integer arithmetic, to avoid
    catastrophic cancellation when amounts are nearly equal. The rounding direction of the standard
    deviation is also determined in integer arithmetic, by comparing the variance with the squared midpoint.
    """
    n = f"nullif({count}, 0)"
    total = f"{prefix}_sum_cents"
    temp_columns = {
        "_rest": f"{total} % {n}",
        "_centred": f"{prefix}_squares - {_to_decimal(f'{total} div {n}')} * ({_to_decimal(total)} + _rest)",
        "_std": f"sqrt(greatest(double(_centred) / {n} - pow(_rest / {n}, 2), 0)) * sign({n})",
        "_floor": "floor(_std)",
        "_excess": f"(4 * _centred - {n} * {square('2 * _floor + 1')}) * {n}"
        f" - 4 * {square('_rest')}",
    }
    stat_columns = {
        f"{prefix}_mean": f"{total} / {n} / 100",
        f"{prefix}_deviation": "_std / 100",
        f"{prefix}_avg_cents": divide_half_even(total, count),
        f"{prefix}_std_cents": "_floor + if(_excess = 0, _floor % 2, int(_excess > 0))",
    }
    return totals_df.select("*", *aliased_columns(**temp_columns, **stat_columns)).drop(
        *temp_columns
    )


def slope(values: Sequence[str]) -> str:
    """Return SQL for the least-squares slope per step of an equally spaced integer series, rounded half to even."""
    if len(values) < 2:
        return "0L"
    # Double each position's offset from the centre so that the weights are integers.
    weights = range(1 - len(values), len(values), 2)
    weighted_sum = " + ".join(
        f"{weight} * {value}" for weight, value in zip(weights, values)
    )
    return divide_half_even(
        weighted_sum, sum(weight * weight for weight in weights) // 2
    )


def sum_by_key(entries: str, key: str, value: str) -> str:
    """Return SQL that sums ``value`` by ``key`` over an array of structs, producing a map sorted by key.

    Entries are sorted and each run of equal keys is summed, which avoids rescanning the array for every key.
    """
    group_slice = (
        "slice(pairs, first + 1, coalesce(get(firsts, n + 1), size(pairs)) - first)"
    )
    group_total = f"struct(pairs[first].key, aggregate({group_slice}, 0L, (total, pair) -> total + pair.value))"
    totals_map = let(
        f"map_from_entries(transform(firsts, (first, n) -> {group_total}))",
        pairs=f"sort_array(transform({entries}, entry -> {record(key=f'entry.{key}', value=f'entry.{value}')}))",
        firsts="filter(transform(pairs, (pair, n) -> n), n -> n = 0 OR pairs[n].key != pairs[n - 1].key)",
    )
    return f"if(cardinality({entries}) = 1, map_from_arrays({entries}.{key}, {entries}.{value}), {totals_map})"


def sum_maps(column: str) -> str:
    """Return an aggregate expression that sums ``map<string, bigint>`` values by key. Intended for small groups."""
    return sum_by_key(f"flatten(collect_list(map_entries({column})))", "key", "value")
