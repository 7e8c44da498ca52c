"""Exact money arithmetic.

Amounts are stored internally as integer cents in columns named ``*_cents``, which makes sums exact,
independent of row order and cheap. ``conform_to_schema`` converts them back to decimals.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def to_cents(amount: str) -> str:
    """Return SQL that converts a decimal with scale 2 to integer cents."""
    return f"bigint({amount} * 100)"


def to_money(cents: str) -> str:
    """Return SQL that converts integer cents to a decimal with scale 2."""
    return f"CAST(CAST({cents} AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(20, 2))"


def divide_half_even(dividend: str, divisor: str | int) -> str:
    """Return SQL for the exact quotient of two integers rounded half to even, or null for a zero divisor."""
    quotient = f"try_divide(CAST({dividend} AS DECIMAL(19, 0)), CAST({divisor} AS DECIMAL(19, 0)))"
    return f"bigint(bround({quotient}))"


def compare(left: str, operator: str, ratio: float, right: str) -> str:
    """Return SQL for ``left <operator> ratio * right`` in integer arithmetic, so boundary values compare exactly."""
    fraction = Fraction(str(ratio))
    return f"(({left}) * {fraction.denominator}L {operator} ({right}) * {fraction.numerator}L)"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema. A missing column ``x`` is converted from ``x_cents``."""
    existing_columns = set(df.columns)

    def get_source_expr(name: str) -> str:
        return f"`{name}`" if name in existing_columns else to_money(f"{name}_cents")

    return df.selectExpr(
        *(
            f"CAST({get_source_expr(field.name)} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(schema)
        )
    )
