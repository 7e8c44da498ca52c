"""Helpers for comparing Spark results against DuckDB and inspecting output files."""

from __future__ import annotations

import gzip
import json
import shutil
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallywick.plans.plain_sql import load_plain_sql
from tests.support.bank import ALL_TABLES


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return conn.sql(statement).to_arrow_table()


def sorted_rows(data: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as epoch microseconds."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, ignoring engine-specific numeric widths and time zones."""

    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
            return f"exact to {getattr(data_type, 'scale', 0)} places"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_same_rows(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert that normalized schemas and rows match, ignoring row order. Only floats use a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert get_normalized_schema(actual) == get_normalized_schema(expected)
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_counts_reconcile(counts_df: DataFrame, data_dir: str) -> None:
    """Assert that each batch's counts reconcile and the totals cover each reported feed's messages exactly once."""
    batches = counts_df.collect()
    assert all(row.read == row.good + row.rejected + row.suppressed for row in batches)
    validation_sql = load_plain_sql("judged_messages")
    totals_sql = f"SELECT input_table, count(*), count_if(status <> 'ok') FROM ({validation_sql}) GROUP BY ALL"
    expected = {
        feed: counts for feed, *counts in sorted_rows(run_sql(data_dir, totals_sql))
    }
    for feed in {row.feed for row in batches}:
        feed_batches = [row for row in batches if row.feed == feed]
        assert [
            sum(row[name] for row in feed_batches) for name in ("read", "rejected")
        ] == expected[feed]


def list_data_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet and JSON part files under a folder."""
    return set(folder.rglob("part-*"))


def delete_reported_folders(folders: Iterable[str], within: Path) -> None:
    """Delete the folders reported by a job, asserting that each is under the test directory ``within``."""
    for folder in (Path(uri.removeprefix("file:")) for uri in folders):
        assert folder.is_relative_to(within)
        shutil.rmtree(folder)


def read_json_lines(folder: Path) -> list[dict]:
    """Read all JSON part files under a folder, preserving record order within each file."""
    files = (
        path
        for path in sorted(list_data_files(folder))
        if path.suffix in (".json", ".gz")
    )
    contents = (
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in files
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def read_stored_text(folder: Path) -> str:
    """Return the contents of all part files under a folder as a single searchable string."""
    tables = (
        pq.ParquetFile(path).read()
        for path in list_data_files(folder)
        if path.suffix == ".parquet"
    )
    return str([read_json_lines(folder), *(table.to_pylist() for table in tables)])
