"""Small test corpora and helpers. All texts, names and numbers in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Same words in the same order.",
    "Same words in the same order.",
    "  leading, trailing  and odd spaces \r\n\n",
    "It's we've I'LL don't 'tis ''s 'r 'll!'s",
    "日本語のテキスト 🙂👍🏽 İstanbul ΣΟΦΟΣ é \x00\x1c",
    "before<|endoftext|> after <|endoftext|><|startoftext|>",
    "a" * 5000 + "=" * 700 + " " * 300,
    " ".join(f"word{n % 977}" for n in range(40_000)),
]

# Generates texts biased toward token boundaries that depend on lookahead.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [*"' \n\tastrevlmd1.é=語🙂▁ ", "  ", "the", "ing", "<|endoftext|>"]
    )
    | strategies.sampled_from(
        ["<|ENDOFTEXT|>", "<|StartOfText|>", "The", "J", "\u030c"]
    )
    | strategies.characters(exclude_categories=["Cs"]),
    max_size=60,
).map("".join)

# Names the operators use for their internal and output columns.
_CONFLICTING_COLUMNS = (
    "score n_tokens N_BYTES ids node row version host line lines words label kept component_id n_words found "
    "size key tag parts matches n _0 _salt a.b"
).split()


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema).coalesce(2)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own. They must not affect any result."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts as rows, plus a duplicate row, a duplicate ID with different text, and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "another text"),
        (None, "no id"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows`` with conflicting columns added."""
    return with_conflicting_columns(create_df(spark, make_edge_case_rows()))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "sta", "ve", "do", "pi", "an"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def run_corpus_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the documents, labels and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            path = data_dir / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()
