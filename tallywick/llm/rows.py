"""Row keys for a corpus, and skew-aware joins on keys shared by many duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallywick.llm.tasks import NORMALIZED_TEXT_SQL
from tallywick.operators import skew

# doc_id alone may be null or duplicated. Struct comparison treats null fields as equal.
ROW_KEY = (
    f"named_struct('doc_id', doc_id, 'version', xxhash64({NORMALIZED_TEXT_SQL})) AS row"
)

# Rows that carry text or fan out in a join are expensive, so a key with a few hundred is worth splitting.
_HOT_KEY_MIN_ROWS = 200
find_hot_keys = partial(skew.busy_keys, min_rows=_HOT_KEY_MIN_ROWS)
lookup_join = partial(skew.lookup_join, min_rows=_HOT_KEY_MIN_ROWS)


def drop_rows(
    docs: DataFrame, drop_keys: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Remove rows matching ``drop_keys`` and deduplicate those matching ``duplicate_keys``, keeping all columns.

    Both are materialized tables of ``ROW_KEY``. Small key sets are broadcast to avoid shuffling the texts.
    """
    keyed_df = docs.selectExpr(ROW_KEY, "struct(*) AS whole")
    if duplicate_keys is None or duplicate_keys.isEmpty():
        return (
            skew.KeyFilter(drop_keys).drop(keyed_df, spread_by="row").select("whole.*")
        )
    deduplicated_df = (
        skew.KeyFilter(duplicate_keys)
        .keep(keyed_df, spread_by="row")
        .dropDuplicates(["row"])
    )
    return drop_rows(docs, drop_keys.union(duplicate_keys)).union(
        deduplicated_df.select("whole.*")
    )
