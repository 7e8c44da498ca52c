"""Cache a DataFrame for reuse across multiple actions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk for the duration of a ``with`` block.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
