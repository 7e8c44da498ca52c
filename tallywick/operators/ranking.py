"""Select the top N rows overall or the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.sieve import merge_duplicates


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position`` column.

    Each task keeps only its local top rows, so the ranking window processes at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def latest_per_key(df: DataFrame, keys: Sequence[str], version_expr: str) -> DataFrame:
    """Return the row with the highest ``version_expr`` for each key. Nulls sort lowest.

    ``version_expr`` may contain several comma-separated expressions. Partial aggregation reduces
    a key with many versions to one row per task before the shuffle.
    """
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest_record = F.expr(
        f"max_by(struct({value_cols}), struct({version_expr})) AS _newest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_newest.*")
        .select(*df.columns)
    )


def latest_per_key_prefiltered(
    df: DataFrame, keys: Sequence[str], version_expr: str
) -> DataFrame:
    """Apply ``latest_per_key``, letting single-version keys skip the shuffle. The input should be cheap to rescan."""
    return merge_duplicates(
        df,
        keys,
        lambda candidates_df: latest_per_key(candidates_df, keys, version_expr),
    )
