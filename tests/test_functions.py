"""Tests comparing scalar expressions with exact arithmetic in Python."""

from __future__ import annotations

import hmac
import random
import statistics
from datetime import date, timedelta
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest

from tallywick.functions import dates
from tallywick.functions.expressions import aliased_columns, text
from tallywick.functions.masking import hmac_token
from tallywick.functions.money import compare, divide_half_even
from tallywick.functions.statistics import slope, square, with_mean_and_stddev


def evaluate_expressions(spark, expressions):
    return spark.sql(f"SELECT array({', '.join(expressions)})").first()[0]


# The keys are dummy test values; the last one exceeds the SHA-256 block size.
@pytest.mark.parametrize("key", ["k", "chiave è", "x" * 64, "y" * 65])
def test_tokens_are_hmac_sha256(spark, key):
    values = ["IT00X0000", " ", "caffè 🎁", "it's a \\ path"]
    expected = [
        hmac.new(key.encode(), value.encode(), "sha256").hexdigest() for value in values
    ]
    assert (
        evaluate_expressions(spark, (hmac_token(text(value), key) for value in values))
        == expected
    )
    assert evaluate_expressions(
        spark, [hmac_token("''", key), hmac_token("string(NULL)", key)]
    ) == ["", None]


def test_query_plans_do_not_leak_masking_key(spark, capsys):
    spark.range(1).selectExpr(f"{hmac_token('string(id)', 'k')} AS masked").explain(
        extended=True
    )
    plan = capsys.readouterr().out
    assert "sha2" in plan and "363636" not in plan and "5C5C5C" not in plan.upper()


def test_division_rounds_half_to_even(spark):
    pairs = [
        (5, 2),
        (7, 2),
        (-5, 2),
        (-7, 2),
        (1, 3),
        (2, 3),
        (10**18 + 1, 2),
        (10**17 + 1, 2 * 10**17),
    ]
    quotients = evaluate_expressions(
        spark, (divide_half_even(str(a), b) for a, b in [*pairs, (1, 0)])
    )
    assert quotients == [*(round(Fraction(a, b)) for a, b in pairs), None]


def test_comparison_is_exact_at_threshold(spark):
    predicates = [
        compare("115", operator, 1.15, "100") for operator in ("<", "<=", ">=", ">")
    ]
    assert evaluate_expressions(spark, predicates) == [False, True, True, False]


def test_slope_is_least_squares(spark):
    series = [
        [25000, 32000, 30000, 120000, 180000, 209990],
        [80000, 230000, 309990],
        [3, 10],
        [0, 0, 1],
    ]
    expected = [
        round(statistics.linear_regression(range(len(ys)), ys).slope) for ys in series
    ]
    assert evaluate_expressions(
        spark, (slope([str(y) for y in ys]) for ys in [*series, [5]])
    ) == [*expected, 0]


def test_mean_and_stddev_are_exact_for_rounding_ties_and_large_amounts(spark):
    rng, max_cents = random.Random(1), 10**15 - 1
    groups = [
        [0, 1],
        [0, 3],
        [-2, 3],
        [7],
        [max_cents] * 3,
        [max_cents, max_cents - 1],
        [-max_cents, max_cents - 1],
    ]
    groups += [
        [rng.randint(-9, 9) for _ in range(rng.randint(1, 5))] for _ in range(200)
    ]
    values_sql = ", ".join(
        f"({group_id}, {x}L)" for group_id, group in enumerate(groups) for x in group
    )
    grouped = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS amounts(number, x)"
    ).groupBy("number")
    totals_df = grouped.agg(
        *aliased_columns(
            n="count(*)", x_sum_cents="sum(x)", x_squares=f"sum({square('x')})"
        )
    )

    for row in with_mean_and_stddev(totals_df, "x", "n").collect():
        group = [Fraction(x) for x in groups[row.number]]
        variance = statistics.pvariance(group)
        with localcontext(prec=80):
            stddev = (Decimal(variance.numerator) / variance.denominator).sqrt()
        assert (row.x_avg_cents, row.x_std_cents) == (
            round(statistics.mean(group)),
            round(stddev),
        )
        assert row.x_deviation == pytest.approx(float(stddev) / 100, rel=1e-12)


def test_utc_day_before_and_after_epoch(spark):
    timestamps = (
        f"timestamp_micros({micros})"
        for micros in (-1, 0, 86_399_999_999, 86_400_000_000)
    )
    days = evaluate_expressions(spark, map(dates.utc_day, timestamps))
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_retention_starts_on_first_unexpired_day():
    assert dates.first_retained_day(date(2025, 6, 30), 15) == date(2024, 4, 1)
    for as_of in (date(2024, 1, 1) + timedelta(days=offset) for offset in range(800)):
        first_day = dates.first_retained_day(as_of, 15)
        assert (
            dates.add_months(first_day - dates.ONE_DAY, 15)
            <= as_of
            < dates.add_months(first_day, 15)
        )
