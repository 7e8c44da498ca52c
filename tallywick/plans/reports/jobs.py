"""Reports on customers, their activity and the completeness of their history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.config import EXPORT_DAY
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    text,
    union_all,
)
from tallywick.functions.money import conform_to_schema
from tallywick.functions.statistics import with_mean_and_stddev
from tallywick.operators.components import symmetrize_edges, connected_components
from tallywick.operators.ranking import top_n_rows
from tallywick.operators.skew import busy_keys, lookup_join
from tallywick.operators.windows import with_running_aggregates
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import (
    CUSTOMER_KEY,
    filter_customers,
    filter_date_range,
    read_activity,
    read_facts,
    build_transaction_facts,
)
from tallywick.plans.rollups.metrics import (
    AMOUNT_AGGREGATES,
    DAILY_KEY,
    to_partial_aggregates,
)
from tallywick.schemas import (
    ACCOUNTS,
    CARDS,
    CRM_PROFILES,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
)
from tallywick.sources.dataset import Dataset
from tallywick.sources.scratch import materialize

# The entity label and the two attribute expressions shown for each table in the entity summary.
_SUMMARY_FIELDS = {
    CUSTOMERS: ("CUSTOMER", "segment", "active_pattern"),
    ACCOUNTS: ("ACCOUNT", "'balance'", "current_balance"),
    CRM_PROFILES: ("CRM", "'has_mortgage'", "has_mortgage"),
    LOANS: ("LOAN", "loan_type", "days_past_due"),
}


def customer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to the totals of their accounts, cards and loans, and their CRM profile."""
    dataset = Dataset(spark, data_dir)
    holdings_df = union_all(
        [
            dataset.read(ACCOUNTS).select(
                *CUSTOMER_KEY, "account_id", "current_balance"
            ),
            dataset.read(CARDS).select(*CUSTOMER_KEY, "card_id"),
            dataset.read(LOANS),
        ]
    )
    total_exprs = {
        "account_count": "count(account_id)",
        "card_count": "count(card_id)",
        "loan_count": "count(loan_id)",
        "total_balance": "sum(current_balance)",
        "total_outstanding": "sum(outstanding_balance)",
    }
    max_exprs = {
        "max_usage_pct": "max(credit_line_usage_pct)",
        "max_days_past_due": "max(days_past_due)",
    }
    overview_df = (
        dataset.read(CUSTOMERS)
        .select(*CUSTOMER_KEY, "segment")
        .join(
            holdings_df.groupBy(*CUSTOMER_KEY).agg(
                *aliased_columns(**total_exprs, **max_exprs)
            ),
            "customer_id",
            "left",
        )
        .join(dataset.read(CRM_PROFILES).drop("segment"), "customer_id", "left")
    )
    return conform_to_schema(
        with_columns(
            overview_df, **{name: f"coalesce({name}, 0)" for name in total_exprs}
        ),
        "customer_id string, segment string, account_count bigint, card_count bigint, "
        "loan_count bigint, total_balance decimal(20,2), total_outstanding decimal(20,2), "
        "max_usage_pct decimal(5,2), max_days_past_due int, push_ignore_streak int, "
        "avg_session_duration_30d int, days_since_last_contact int",
    )


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main attributes of customers, accounts, CRM profiles and loans into one text report."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        dataset.read(table).select(
            *aliased_columns(entity=text(label), entity_id=table.key),
            "customer_id",
            *aliased_columns(fact_a=fact_a_expr, fact_b=f"string({fact_b_expr})"),
        )
        for table, (label, fact_a_expr, fact_b_expr) in _SUMMARY_FIELDS.items()
    )


def customer_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_ids: Sequence[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """List the transactions of all or selected customers, numbered chronologically from ``since``."""
    transactions_df = with_columns(
        Dataset(spark, data_dir).read(TRANSACTIONS), as_booked="counterpart"
    )
    facts_df = build_transaction_facts(
        filter_customers(transactions_df, customer_ids), keep=["as_booked"]
    )
    numbered_df = with_running_aggregates(
        filter_date_range(facts_df, since),
        CUSTOMER_KEY,
        sums={"line_no": "1L"},
        tiebreak=["transaction_id"],
    )
    return conform_to_schema(
        with_columns(
            numbered_df, transaction_date="event_time", counterpart="as_booked"
        ),
        "customer_id string, line_no bigint, transaction_id string, transaction_date timestamp, "
        "amount decimal(15,2), merchant_category string, channel string, counterpart string",
    )


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's net flow and transaction count per calendar month."""
    by_month = read_facts(spark, data_dir).groupBy(
        *CUSTOMER_KEY, *aliased_columns(month="trunc(day, 'MM')")
    )
    return conform_to_schema(
        by_month.agg(
            *aliased_columns(net_flow_cents="sum(amount_cents)", txn_count="count(*)")
        ),
        "customer_id string, month date, net_flow decimal(20,2), txn_count bigint",
    )


def app_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's app event count, mean session duration and last use per feature category."""
    events_df = (
        read_activity(spark, data_dir).drop("screen_name", "is_push_opened").distinct()
    )
    mean_expr = "CAST(sum(session_duration_s) AS DECIMAL(19, 0)) / count(*)"
    return events_df.groupBy(*CUSTOMER_KEY, "feature_category").agg(
        *aliased_columns(
            event_count="count(*)",
            avg_duration_s=f"int(round({mean_expr}))",
            last_at="max(event_time)",
        )
    )


def top_customers_30d(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY, count: int = 10
) -> DataFrame:
    """Rank the customers with the highest net inflow over the last 30 days."""
    customers_df = BaselineSnapshot.of_facts(
        read_facts(spark, data_dir), as_of
    ).customers
    return conform_to_schema(
        top_n_rows(customers_df, [F.desc("w30_sum_cents"), "customer_id"], count),
        "position int, customer_id string, w30_sum decimal(20,2), w30_count bigint",
    )


def daily_report_preview(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """Preview the first rows of the daily rollup in readable form, ordered by customer, newest day first."""
    facts_df = read_facts(spark, data_dir)
    keys = list(DAILY_KEY)
    preview_keys_df = materialize(
        top_n_rows(
            _read_active_days(spark, data_dir), ["customer_id", F.desc("day")], count
        )
    )
    metrics_df = (
        to_partial_aggregates(facts_df.join(preview_keys_df, keys))
        .groupBy("position", *keys)
        .agg(
            *aliased_columns(
                **AMOUNT_AGGREGATES,
                distinct_counterparts="count(DISTINCT counterpart)",
                category_count="count(DISTINCT merchant_category)",
            )
        )
    )
    return conform_to_schema(
        with_mean_and_stddev(metrics_df, "amount", "txn_count").orderBy("position"),
        "position int, customer_id string, day date, txn_count bigint, amount_sum decimal(20,2), "
        "amount_avg decimal(15,2), amount_max decimal(15,2), amount_std decimal(15,2), "
        "distinct_counterparts bigint, category_count bigint",
    )


def rollup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the daily rollup: row count, approximate customer count and date range."""
    return _read_active_days(spark, data_dir).agg(
        *aliased_columns(
            row_count="count(*)",
            customer_count="hll_sketch_estimate(hll_sketch_agg(customer_id, 14))",
            oldest_day="min(day)",
            newest_day="max(day)",
        )
    )


def spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit amount percentiles per category and channel, to calibrate thresholds.

    Each estimate is an observed amount, with a rank error of at most 0.1%.
    """
    grouped_debits = (
        read_facts(spark, data_dir)
        .filter("amount_cents < 0")
        .groupBy("merchant_category", "channel")
    )
    quantiles_df = grouped_debits.agg(
        *aliased_columns(
            debit_count="count(*)",
            quantiles="percentile_approx(-amount_cents, array(0.5, 0.9, 0.99), 1000)",
            max_size_cents="max(-amount_cents)",
        )
    )
    return conform_to_schema(
        with_columns(
            quantiles_df,
            p50_cents="quantiles[0]",
            p90_cents="quantiles[1]",
            p99_cents="quantiles[2]",
        ),
        "merchant_category string, channel string, debit_count bigint, p50 decimal(15,2), "
        "p90 decimal(15,2), p99 decimal(15,2), max_size decimal(15,2)",
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of days with activity between each customer's first and last transaction."""
    by_customer = _read_active_days(spark, data_dir).groupBy(*CUSTOMER_KEY)
    return by_customer.agg(
        *aliased_columns(
            days_present="count(*)",
            first_day="min(day)",
            last_day="max(day)",
            days_expected="datediff(last_day, first_day) + 1L",
            coverage="days_present / days_expected",
        )
    )


def worst_coverage(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """List the customers with the lowest daily history coverage."""
    coverage_df = history_coverage(spark, data_dir)
    return top_n_rows(coverage_df, ["coverage", "customer_id"], count).select(
        "position", *coverage_df.columns
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days missing from each customer's history, with the start and length of their gap."""
    gaps_df = _read_active_days(spark, data_dir).selectExpr(
        "customer_id",
        "date_add(day, 1) AS gap_start",
        "datediff(lead(day) OVER (PARTITION BY customer_id ORDER BY day), day) - 1 AS gap_days",
    )
    missing_days_df = with_columns(
        gaps_df.filter("gap_days > 0"), step="explode(sequence(0, gap_days - 1))"
    )
    return missing_days_df.selectExpr(
        "customer_id", "date_add(gap_start, step) AS day", "gap_start", "gap_days"
    )


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of customers linked by transfers between the bank's accounts."""
    dataset = Dataset(spark, data_dir)
    transactions_df = dataset.read(TRANSACTIONS)
    accounts_df = dataset.read(ACCOUNTS)
    payees_df = transactions_df.selectExpr(
        "customer_id AS node", "counterpart AS iban"
    ).dropna()
    owners_df = accounts_df.selectExpr("iban", "customer_id AS neighbour")
    hot_ibans = busy_keys(payees_df, ["iban"])
    transfers_df = lookup_join(
        payees_df.distinct(),
        owners_df,
        ["iban"],
        spread_by="node",
        how="inner",
        busy=hot_ibans,
    )
    edges_df = materialize(symmetrize_edges(transfers_df))
    degrees_df = edges_df.groupBy("node").agg(*aliased_columns(link_count="count(*)"))
    nodes_df = union_all(
        df.selectExpr("customer_id AS node") for df in (transactions_df, accounts_df)
    )
    return (
        nodes_df.distinct()
        .join(connected_components(edges_df), "node", "left")
        .join(degrees_df, "node", "left")
        .select(
            *aliased_columns(
                customer_id="node",
                group_id="coalesce(component, node)",
                group_size="coalesce(component_size, 1)",
                link_count="coalesce(link_count, 0)",
            )
        )
    )


def _read_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_facts(spark, data_dir).select(*DAILY_KEY).distinct()
