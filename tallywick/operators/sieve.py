"""Prefilter with a Bloom filter to avoid shuffling rows that a join or merge would not change.

The relevant keys are aggregated into a Bloom filter, which is broadcast as a table of bounded size. Rows that miss
the filter skip the shuffle. The rest go through the exact operation, so a false positive only adds shuffle cost.
The input is scanned more than once, so it should be materialized. Small inputs are not prefiltered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.sources.volume import has_bulk_source

# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 16.
_WORDS = 1 << 20
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against all columns of ``keys``."""
    # Key types must match, because equal values of different types hash differently.
    if not (set(keys.dtypes) <= set(df.dtypes) and has_bulk_source(df)):
        return df, df.filter("false")
    return _split_by_hashes(
        df, keys.columns, keys.select(*aliased_columns(_hash=_hash_keys(keys.columns)))
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys``."""
    return split_by_bloom_filter(df, keys)[0].join(keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys``."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys)
    return candidates_df.join(keys, keys.columns, "left_anti").unionByName(unmatched_df)


def split_by_key_frequency(
    df: DataFrame, keys: Sequence[str], more_than: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key count may exceed ``more_than`` and the rest. Only hashes are shuffled."""
    counts_df = df.groupBy(*aliased_columns(_hash=_hash_keys(keys))).count()
    return _split_by_hashes(df, keys, counts_df.filter(f"count > {more_than}"))


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``merge_fn(df)``, letting rows with unique keys bypass the merge on large inputs.

    ``merge_fn`` must merge by key and leave rows with unique keys unchanged.
    """
    if not has_bulk_source(df):
        return merge_fn(df)
    candidates_df, unique_df = split_by_key_frequency(df, keys, more_than=1)
    merged_df = merge_fn(candidates_df)
    return merged_df.union(unique_df.select(merged_df.columns))


def _split_by_hashes(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = f"_hash & {_WORDS - 1}"
    bloom_df = hashes_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({_BLOOM_MASK})")
    )
    joined_df = with_columns(
        with_columns(df, _hash=_hash_keys(keys)), _word=word_index
    ).join(F.broadcast(bloom_df), "_word", "left")
    is_hit = f"(({_BLOOM_MASK}) & ~coalesce(_bits, 0L)) = 0"
    return joined_df.filter(is_hit).select(df.columns), joined_df.filter(
        f"NOT {is_hit}"
    ).select(df.columns)


def _hash_keys(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
