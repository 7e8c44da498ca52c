"""Helpers for composing DataFrames from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text(value: str) -> str:
    """Quote a SQL string literal, escaping ``${name}`` to prevent Spark's variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Return a SQL predicate that checks whether ``value`` is one of the given strings."""
    literals = ", ".join(map(text, choices))
    return f"({value} IN ({literals}))" if literals else "false"


def record(**fields: str) -> str:
    """Return a ``named_struct`` expression with the given fields, in order."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in variable bindings that are each evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so they are not recomputed.

    Catalyst inlines a projected expression into every filter that references it. It cannot push such a
    filter through a generator, so emitting the columns from one evaluates them only once per row.
    """
    return rows.selectExpr("*", f"inline(array({record(**expressions)}))")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
