"""Hot-key detection and joins that adapt to data skew and input size.

A hot-key predicate (the ``busy`` argument) is a SQL expression over key columns. It only affects
partitioning: operators return the same result for any predicate. A job can therefore detect its hot
customers once and pass the predicate to every step whose key includes the customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.expressions import with_columns, is_in, text

NO_HOT_KEYS = "false"

# Keys with fewer rows than this setting are not worth splitting and are never treated as hot.
MIN_ROWS_CONF = "spark.tallywick.busyKey.minRows"
_DEFAULT_MIN_ROWS = 10_000
_KEYS_PER_PARTITION = 4
_MAX_SPLITS = 1024
_SAMPLES_PER_SPLIT = 32

# At this limit, keys of a few ids each produce a broadcast hash table of tens of megabytes.
MAX_BROADCAST_KEYS = 200_000
# Up to this many keys are inlined as IN lists, so Parquet Bloom filters and page indexes can skip non-matching data.
_MAX_IN_LIST_KEYS = 5000
# Each key reads about one page per column, so a long IN list skips nothing in a table with fewer bytes per key.
_BYTES_PER_IN_LIST_KEY = 16 << 10
# Parquet checks IN values individually only up to this threshold, and recursion depth grows with list length.
_KEYS_PER_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_LIST = 250


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_num_splits(rows: DataFrame) -> int:
    """Return the number of salts or ranges to split hot-key rows into."""
    return min(_KEYS_PER_PARTITION * _get_shuffle_partitions(rows), _MAX_SPLITS)


def busy_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = _DEFAULT_MIN_ROWS
) -> str:
    """Build a predicate matching hot keys: those that each exceed a quarter of an average shuffle partition.

    Runs one count job over the key columns. By construction, fewer than four keys per shuffle
    partition can qualify, so the predicate's size is bounded regardless of the data.
    Keys with at most ``min_rows`` rows never qualify; ``MIN_ROWS_CONF`` overrides that threshold.
    """
    min_rows = int(rows.sparkSession.conf.get(MIN_ROWS_CONF, str(min_rows)))
    key_hash = f"xxhash64({', '.join(keys)})"
    counts_df = rows.selectExpr(f"{key_hash} AS key").groupBy("key").count()
    hot_key_limit = _KEYS_PER_PARTITION * _get_shuffle_partitions(rows)
    threshold = counts_df.selectExpr(
        f"greatest(sum(count) div {hot_key_limit}, {min_rows})"
    ).scalar()
    hot_hashes = sorted(
        row.key for row in counts_df.filter(F.col("count") > threshold).collect()
    )
    if not hot_hashes:
        return NO_HOT_KEYS
    return f"({key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)}))"


def compute_quantile_boundaries(rows: DataFrame, value_expr: str) -> list[int]:
    """Return integer boundaries that split the rows into roughly equal-sized ranges. Frequent values may repeat."""
    num_splits = _get_num_splits(rows)
    quantiles_sql = ", ".join(f"{i / num_splits}D" for i in range(1, num_splits))
    return (
        rows.selectExpr(
            f"percentile_approx({value_expr}, array({quantiles_sql}))"
        ).first()[0]
        or []
    )


def range_index_expr(value_expr: str, boundaries: Sequence[int]) -> str:
    """Build a binary search expression that counts the ascending ``boundaries`` at or below ``value_expr``."""
    return _binary_search_expr(
        value_expr,
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})",
        len(boundaries),
    )


def sorted_range_index_expr(rows: DataFrame, order_by: Sequence[str]) -> str:
    """Build an expression for a row's range index, with roughly equal-sized ranges over sort columns of any type.

    Boundaries come from a fixed-size sample and are inlined as literals, so every use of the expression is consistent.
    """
    sort_key = f"struct({', '.join(order_by)})"
    sample_df = (
        rows.selectExpr(f"{sort_key} AS place")
        .orderBy(F.xxhash64("place"))
        .limit(_SAMPLES_PER_SPLIT * _get_num_splits(rows))
    )
    boundaries_expr = f"filter(sort_array(collect_list(place)), (cut, n) -> n % {_SAMPLES_PER_SPLIT} = 0)"
    strings_expr = f"transform({boundaries_expr}, cut -> array({', '.join(f'string(cut.{name})' for name in order_by)}))"
    boundaries = [
        f"struct({', '.join('NULL' if value is None else text(value) for value in boundary)})"
        for boundary in sample_df.selectExpr(strings_expr).first()[0]
    ]
    return _binary_search_expr(
        sort_key,
        f"CAST(array({', '.join(boundaries)}) AS array<{sample_df.dtypes[0][1]}>)",
        len(boundaries),
    )


def _binary_search_expr(
    value_expr: str, boundaries_expr: str, num_boundaries: int
) -> str:
    if not num_boundaries:
        return "0"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(num_boundaries.bit_length()))
    )
    probe = f"get({boundaries_expr}, passed + step - 1)"
    return f"aggregate(array({steps}), 0, (passed, step) -> if({probe} <= {value_expr}, passed + step, passed))"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    busy: str | None = None,
    min_rows: int = _DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Equi-join ``rows`` to a lookup table with few rows per key, salting hot keys.

    Rows with a hot key are distributed across tasks by a hash of ``spread_by``, and only hot-key
    lookup rows are replicated for each salt. The salt is deterministic, so task retries produce the
    same output. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    busy = busy or busy_keys(rows, keys, min_rows)
    if busy == NO_HOT_KEYS:
        return rows.join(lookup, list(keys), how)
    num_salts = _get_num_splits(rows)
    salted_df = with_columns(
        rows, _salt=f"if({busy}, int(pmod(xxhash64({spread_by}), {num_salts})), 0)"
    )
    replicated_df = with_columns(
        lookup, _salt=f"explode(sequence(0, if({busy}, {num_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


class KeyFilter:
    """Keeps or drops rows that have a match in ``keys`` on all of its columns.

    The keys are counted once up front, so they should be cheap to read. Small key sets use an IN list
    or a broadcast join; large ones use a join that salts hot keys.
    """

    def __init__(
        self, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
    ) -> None:
        self.size = keys.count()
        self.keys = keys
        self.is_small = self.size <= max_broadcast

    def keep(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return the rows that match a key."""
        prefer_in_list = (
            self.size <= _KEYS_PER_LIST
            or _estimate_size_bytes(rows) > _BYTES_PER_IN_LIST_KEY * self.size
        )
        if not (prefer_in_list and self._listed):
            return self._join(rows, spread_by, "left_semi")
        for session in (rows.sparkSession, self.keys.sparkSession):
            if session.conf.get(_KEYS_PER_LIST_SETTING, None) is None:
                session.conf.set(_KEYS_PER_LIST_SETTING, _KEYS_PER_LIST)
        return rows.filter(self._listed)

    def drop(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return the rows that do not match any key."""
        return self._join(rows, spread_by, "left_anti")

    @cached_property
    def _listed(self) -> str | None:
        (key_col, data_type), *other_cols = self.keys.dtypes
        if (
            other_cols
            or data_type != "string"
            or not self.is_small
            or self.size > _MAX_IN_LIST_KEYS
        ):
            return None
        values = sorted({row[0] for row in self.keys.dropna().collect()})
        return (
            " OR ".join(
                is_in(key_col, batch) for batch in batched(values, _KEYS_PER_LIST)
            )
            or "false"
        )

    def _join(self, rows: DataFrame, spread_by: str, how: str) -> DataFrame:
        if self.is_small:
            joined_df = rows.join(F.broadcast(self.keys), self.keys.columns, how)
        else:
            joined_df = lookup_join(
                rows, self.keys, self.keys.columns, spread_by=spread_by, how=how
            )
        return joined_df.select(
            *(f"`{name.replace('`', '``')}`" for name in rows.columns)
        )


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose unique key is not in ``existing_df``.

    An anti-join can only broadcast its right side, so it would shuffle a large table even for a small batch.
    To avoid that, a small batch is first used to filter the table scan on the first key column.
    """
    key_filter = KeyFilter(rows.select(keys[0]))
    existing_keys_df = existing_df.select(*keys)
    if key_filter.is_small:
        existing_keys_df = key_filter.keep(existing_keys_df, spread_by=keys[0])
    return rows.join(existing_keys_df, list(keys), "left_anti")
