"""Helpers for inspecting a job's physical query plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution or exchange reuse is applied."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the scan's output row count for an already collected DataFrame with one scan and no shuffles."""
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside a ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans
