"""Skew-aware lookup of the next version of each key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    union_all,
)
from tallywick.operators.skew import (
    NO_HOT_KEYS,
    busy_keys,
    compute_quantile_boundaries,
    range_index_expr,
)


def with_next_version(
    df: DataFrame, keys: Sequence[str], version: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add ``value_exprs`` evaluated on the same key's row with the next higher integer ``version``.

    Versions must be unique within a key. Hot keys are range-partitioned by version quantiles, and each
    range gets a copy of the next range's first row, so no task processes an entire hot key.
    """
    df = with_columns(df, _own=record(version=version, **value_exprs), _range="0")
    is_hot_key = busy_keys(df, keys)
    if is_hot_key != NO_HOT_KEYS:
        boundaries = compute_quantile_boundaries(df.filter(is_hot_key), version)
        df = with_columns(
            df, _range=f"if({is_hot_key}, {range_index_expr(version, boundaries)}, 0)"
        )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    first_rows_df = (
        df.filter(is_hot_key)
        .groupBy(*keys, "_range")
        .agg(*aliased_columns(_own="min(_own)"))
    )
    lookahead_df = with_columns(
        first_rows_df,
        _own=f"lead(_own) OVER ({partition_clause} ORDER BY _range)",
        _copy="true",
    )
    linked_df = with_columns(
        union_all([df, lookahead_df.filter("_own IS NOT NULL")]),
        **{
            name: f"lead(_own.{name}) OVER ({partition_clause}, _range ORDER BY _own.version)"
            for name in value_exprs
        },
    )
    return linked_df.filter("_copy IS NULL").drop("_own", "_range", "_copy")
