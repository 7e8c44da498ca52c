"""Jobs that validate, load, count and erase source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.expressions import aliased_columns, text, union_all
from tallywick.functions.money import conform_to_schema
from tallywick.plans.quality import lateness
from tallywick.plans.quality.constraints import (
    find_domain_violations,
    find_orphans,
    find_duplicate_keys,
)
from tallywick.plans.quality.erasure import erase
from tallywick.plans.quality.uploads import UploadStore, find_upload_violations
from tallywick.schemas import (
    APP_DELIVERIES,
    CUSTOMERS,
    FEED_TABLES,
    MARKET_DATA,
    PARENT_TABLES,
    SOURCE_TABLES,
    TRANSACTIONS,
    TXN_UPLOADS,
)
from tallywick.sources.dataset import Dataset
from tallywick.sources.scratch import materialize, resolve_working_folder
from tallywick.sources.table import create_bucketed_table

_CUSTOMER_TABLES = tuple(
    table for table in SOURCE_TABLES if "customer_id" in table.columns
)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every not-null, format, enum, length and precision violation in the uploaded rows."""
    return find_upload_violations(Dataset(spark, data_dir).read(TXN_UPLOADS))


def check_source_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domain constraint violations for each column of the source tables."""
    dataset = Dataset(spark, data_dir)
    violations_df = union_all(
        find_domain_violations(dataset.read(table), table).selectExpr(
            f"'{table.name}' AS table_name", "column_name", "rule"
        )
        for table in SOURCE_TABLES
    )
    values_sql = ", ".join(
        f"('{t.name}', '{column}')" for t in SOURCE_TABLES for column in t.columns
    )
    columns_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS declared(table_name, column_name)"
    )
    count_exprs = {
        f"{r}_count": f"count_if(rule = '{r}')"
        for r in ("not_null", "enum", "length", "format")
    }
    return (
        union_all([violations_df, columns_df])
        .groupBy(*columns_df.columns)
        .agg(*aliased_columns(**count_exprs))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that reference a missing customer, account or card."""
    dataset = Dataset(spark, data_dir)
    children = {
        table: dataset.read(table)
        for table in _CUSTOMER_TABLES
        if table is not CUSTOMERS
    }
    return find_orphans(
        children, {table: dataset.read(table) for table in PARENT_TABLES}
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys, tax codes, IBANs, card numbers, profile ids and uploaded transaction ids."""
    dataset = Dataset(spark, data_dir)
    unique_checks = {
        table.name: (
            dataset.read(table),
            [table.key, *(f.name for f in table.fields if f.unique)],
        )
        for table in SOURCE_TABLES
    }
    unique_checks[TXN_UPLOADS.name] = (
        dataset.read(TXN_UPLOADS).drop("upload_id"),
        ["transaction_id"],
    )
    return find_duplicate_keys(unique_checks)


def load_transaction_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the uploaded rows that satisfy every constraint, and quarantine the ids of the rest.

    Returns each row's outcome and, if it was accepted, its stored values. The load is idempotent:
    rerunning it with the same output adds no duplicates.
    """
    dataset = Dataset(spark, data_dir)
    store = UploadStore(spark, resolve_working_folder(spark, output))
    parents = {table: dataset.read(table) for table in PARENT_TABLES}
    store.load(dataset.read(TXN_UPLOADS), parents, dataset.read(TRANSACTIONS))
    return conform_to_schema(
        store.outcomes(),
        "upload_id bigint, outcome string, customer_id string, amount decimal(15,2), currency string, "
        "transaction_date timestamp, value_date date, is_recurring boolean",
    )


def table_census(
    spark: SparkSession, data_dir: str, *, segment: str = "pmi"
) -> DataFrame:
    """Count the rows of every source table, overall and for the customers of one segment."""
    dataset = Dataset(spark, data_dir)
    segment_df = dataset.read(CUSTOMERS).filter(f"segment = {text(segment)}")
    source_dfs = {table.name: dataset.read(table) for table in _CUSTOMER_TABLES}
    source_dfs[MARKET_DATA.name] = dataset.read(MARKET_DATA).selectExpr(
        "string(NULL) AS customer_id"
    )
    counts_df = _count_rows_per_customer(spark, source_dfs, "rows").join(
        segment_df.selectExpr("customer_id", "true AS is_chosen"), "customer_id", "left"
    )
    segment_count_expr = (
        f"if(table_name = '{MARKET_DATA.name}', NULL, sum(if(is_chosen, rows, 0)))"
    )
    return counts_df.groupBy("table_name").agg(
        *aliased_columns(row_count="sum(rows)", chosen_rows=segment_count_expr)
    )


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    customer_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Erase the given customers, by default the inactive ones, from copies of all customer tables.

    Returns the row counts of each table before and after. Raises ``RemovalIncomplete`` if erased
    rows remain in files from an earlier run.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_working_folder(spark, output)
    if customer_ids is None:
        erase_ids_df = (
            dataset.read(CUSTOMERS).filter("NOT is_active").select("customer_id")
        )
    else:
        erase_ids_df = spark.createDataFrame(
            [(cid,) for cid in set(customer_ids)], "customer_id string"
        )
    source_dfs = {table.name: dataset.read(table) for table in _CUSTOMER_TABLES}
    targets = {
        t.name: create_bucketed_table(spark, f"{folder}/{t.name}", t.key)
        for t in _CUSTOMER_TABLES
    }
    before_dfs = {
        name: target.read() if target.exists() else source_dfs[name]
        for name, target in targets.items()
    }
    erase(targets, erase_ids_df, source_dfs)
    after_dfs = {name: target.read() for name, target in targets.items()}

    counts_df = union_all(
        [
            _count_rows_per_customer(spark, before_dfs, "before"),
            _count_rows_per_customer(spark, after_dfs, "after"),
        ]
    )
    return counts_df.groupBy("table_name").agg(
        *aliased_columns(
            rows_before="sum(before)",
            rows_erased="sum(before) - sum(after)",
            rows_after="sum(after)",
            customers_after="count_if(after > 0)",
        )
    )


def feed_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    delays: Sequence[int] = (10, 30, 300, 3600, 86_400, 604_800),
) -> DataFrame:
    """Count each feed's late and out-of-order events that each allowed delay, in seconds, would drop."""
    dataset = Dataset(spark, data_dir)
    deliveries_df = union_all(
        lateness.normalize_deliveries(feed, dataset.read(feed))
        for feed in (APP_DELIVERIES, *FEED_TABLES)
    )
    return lateness.compute_daily_lateness(
        materialize(lateness.get_first_deliveries(deliveries_df)), delays
    )


def _count_rows_per_customer(
    spark: SparkSession, tables: dict[str, DataFrame], name: str
) -> DataFrame:
    """Count rows per table and customer, adding a zero-count row per table so that empty tables appear."""
    customer_rows_df = union_all(
        df.selectExpr(f"'{table_name}' AS table_name", "customer_id")
        for table_name, df in tables.items()
    )
    counts_df = customer_rows_df.groupBy("table_name", "customer_id").agg(
        *aliased_columns(**{name: "count(*)"})
    )
    table_names_sql = ", ".join(map(text, tables))
    zero_counts_df = spark.sql(
        f"SELECT explode(array({table_names_sql})) AS table_name, 0L AS {name}"
    )
    return union_all([counts_df, zero_counts_df])
