"""Mergeable daily metrics per customer and per customer and counterpart.

A rollup row holds only mergeable aggregates: counts, sums, sums of squares, minima and maxima,
maps of sums and a distinct-count sketch. The merged rollup is therefore the same however the facts
are batched, and a single fact is itself a valid partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.config import INCOME_CHANNELS
from tallywick.functions.dates import truncate_to_seconds
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    is_in,
    record,
    union_all,
)
from tallywick.functions.statistics import (
    square,
    sum_maps,
    sum_by_key,
    with_mean_and_stddev,
)
from tallywick.operators.sieve import merge_duplicates, split_by_key_frequency
from tallywick.plans.facts import CUSTOMER_KEY, filter_has_counterpart
from tallywick.sources.volume import has_bulk_source

DAILY_KEY = ("customer_id", "day")
COUNTERPART_KEY = ("customer_id", "counterpart", "day")

# 2^14 registers: a standard error of 0.8% and at most 16 KB; small sets take a few bytes each.
_SKETCH_LOG_SIZE = 14
_MAX_GATHERED_FACTS = 10_000

AMOUNT_AGGREGATES = {
    "txn_count": "sum(txn_count)",
    "amount_sum_cents": "sum(amount_sum_cents)",
    "amount_min_cents": "min(amount_min_cents)",
    "amount_max_cents": "max(amount_max_cents)",
    "amount_squares": "sum(amount_squares)",
}
COUNTERPART_AGGREGATES = {**AMOUNT_AGGREGATES, "latest": "max(latest)"}
_DAILY_AGGREGATES = {**AMOUNT_AGGREGATES, "income_cents": "sum(income_cents)"}


def to_partial_aggregates(facts: DataFrame) -> DataFrame:
    """Convert each fact to a single-row partial aggregate that can be merged with others."""
    is_income = f"amount_cents > 0 AND {is_in('channel', INCOME_CHANNELS)}"
    return with_columns(
        facts,
        txn_count="1L",
        amount_sum_cents="amount_cents",
        amount_min_cents="amount_cents",
        amount_max_cents="amount_cents",
        amount_squares=square("amount_cents"),
        income_cents=f"if({is_income}, amount_cents, 0)",
        latest=record(
            second="unix_seconds(event_time)",
            transaction_id="transaction_id",
            lsn="lsn",
            merchant_category="merchant_category",
            channel="channel",
        ),
    )


def aggregate_daily_totals(partials: DataFrame) -> DataFrame:
    """Aggregate scalar totals per customer and day, without the maps or the sketch."""
    return partials.groupBy(*DAILY_KEY).agg(*aliased_columns(**_DAILY_AGGREGATES))


def daily_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate facts into one mergeable row per customer and day.

    Facts are pre-aggregated by category and channel, so the collected list is about as large as the maps,
    regardless of daily volume. In a bulk load only hot customer keys incur that extra shuffle. The sketch
    counts a missing counterpart as one value; the prefix is needed because it skips empty strings.
    """

    def aggregate_by_day(df: DataFrame, counterpart_sketch: str) -> DataFrame:
        collect_expr = (
            "collect_list(struct(merchant_category, channel, txn_count, turnover))"
        )
        aggregates = aliased_columns(
            **_DAILY_AGGREGATES,
            counterpart_sketch=counterpart_sketch,
            cells=collect_expr,
        )
        return df.groupBy(*DAILY_KEY).agg(*aggregates)

    sketch_expr = f"hll_sketch_agg(':' || counterpart, {_SKETCH_LOG_SIZE})"
    partials = with_columns(to_partial_aggregates(facts), turnover="abs(amount_cents)")
    hot_df, *cold_dfs = (
        split_by_key_frequency(partials, CUSTOMER_KEY, more_than=_MAX_GATHERED_FACTS)
        if has_bulk_source(facts)
        else [partials]
    )
    grouped = hot_df.groupBy(*DAILY_KEY, "merchant_category", "channel")
    pre_aggregated = grouped.agg(
        *aliased_columns(
            **_DAILY_AGGREGATES, turnover="sum(turnover)", sketch=sketch_expr
        )
    )
    daily = union_all(
        [
            aggregate_by_day(pre_aggregated, "hll_union_agg(sketch)"),
            *(aggregate_by_day(df, sketch_expr) for df in cold_dfs),
        ]
    )
    return with_columns(
        daily,
        category_cents=sum_by_key("cells", "merchant_category", "turnover"),
        category_counts=sum_by_key("cells", "merchant_category", "txn_count"),
        channel_counts=sum_by_key("cells", "channel", "txn_count"),
    ).drop("cells")


def merge_daily(partials: DataFrame) -> DataFrame:
    """Merge daily rows that share a customer and day."""
    return partials.groupBy(*DAILY_KEY).agg(
        *aliased_columns(
            **_DAILY_AGGREGATES,
            category_cents=sum_maps("category_cents"),
            category_counts=sum_maps("category_counts"),
            channel_counts=sum_maps("channel_counts"),
            counterpart_sketch="hll_union_agg(counterpart_sketch)",
        )
    )


def counterpart_rollup(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate facts into one mergeable row per customer, counterpart, day and any ``extra_keys``."""
    keys = [*COUNTERPART_KEY, *extra_keys]
    partials = to_partial_aggregates(filter_has_counterpart(facts))
    merged = merge_duplicates(
        partials,
        keys,
        lambda df: df.groupBy(*keys).agg(*aliased_columns(**COUNTERPART_AGGREGATES)),
    )
    return with_columns(merged, partial_count="1L")


def merge_counterparts(partials: DataFrame) -> DataFrame:
    """Merge counterpart rows that share a key; ``partial_count`` is the number of batches merged."""
    grouped = partials.groupBy(*COUNTERPART_KEY)
    return grouped.agg(
        *aliased_columns(**COUNTERPART_AGGREGATES, partial_count="sum(partial_count)")
    )


def ledger_rows(facts: DataFrame) -> DataFrame:
    """Project facts to the raw ledger schema, truncating timestamps to whole seconds."""
    return facts.select(
        "message_id",
        "customer_id",
        "transaction_id",
        "amount_cents",
        "channel",
        *aliased_columns(
            merchant_cat="merchant_category",
            counterpart_token="counterpart",
            transaction_date=truncate_to_seconds("event_time"),
            ingested_at=truncate_to_seconds("received_at"),
        ),
    )


def with_exact_moments(rollup: DataFrame) -> DataFrame:
    """Add the unrounded ``amount_avg`` and population ``amount_std`` to merged rollup rows."""
    moments = with_mean_and_stddev(rollup, "amount", "txn_count")
    return with_columns(
        moments, amount_avg="amount_mean", amount_std="amount_deviation"
    )


def format_counterpart_rollup(rollup: DataFrame) -> DataFrame:
    """Add the mean, standard deviation, token and latest category and channel to merged counterpart rows."""
    return with_columns(
        with_exact_moments(rollup),
        counterpart_token="counterpart",
        merchant_category="latest.merchant_category",
        channel="latest.channel",
    )


def fact_breakdown(facts: DataFrame) -> DataFrame:
    """Unpivot each fact into one row per ``dimension`` (category and channel), with its value in ``entry``."""
    return facts.selectExpr(
        *DAILY_KEY,
        "stack(2, 'category', merchant_category, abs(amount_cents), 'channel', channel, NULL) "
        "AS (dimension, entry, abs_amount_cents)",
        "1L AS txn_count",
    )


def rollup_breakdown(daily: DataFrame) -> DataFrame:
    """Explode the daily rollup's maps into one row per entry, matching the ``fact_breakdown`` schema."""

    def entries_expr(dimension: str, counts_col: str, amounts_expr: str) -> str:
        entry = record(
            dimension=f"'{dimension}'",
            entry="e.key",
            abs_amount_cents="cents",
            txn_count="e.value",
        )
        return f"zip_with(map_entries({counts_col}), {amounts_expr}, (e, cents) -> {entry})"

    # Both category maps have the same key order, so zip by position. A key lookup would scan the whole map.
    categories = entries_expr(
        "category", "category_counts", "map_values(category_cents)"
    )
    channels = entries_expr(
        "channel", "channel_counts", "CAST(array() AS array<bigint>)"
    )
    return daily.selectExpr(*DAILY_KEY, f"inline(concat({categories}, {channels}))")
