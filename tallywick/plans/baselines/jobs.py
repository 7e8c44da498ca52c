"""Jobs that compute, publish, refresh and look up baselines and counterpart profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywick import config
from tallywick.functions.dates import (
    ONE_DAY,
    UTC_ZONE,
    day_of,
    floor_div,
    from_micros,
    start_of_day,
    to_micros,
)
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    text,
    union_all,
)
from tallywick.functions.masking import hmac_token
from tallywick.functions.money import divide_half_even, conform_to_schema
from tallywick.operators.parallel import run_concurrently
from tallywick.plans.baselines import history
from tallywick.plans.baselines.ageing import BaselineAgeing
from tallywick.plans.baselines.as_published import (
    RefreshSchedule,
    publish_refreshes,
    with_published_baseline,
)
from tallywick.plans.baselines.counterparts import (
    summarize_commitments,
    build_counterpart_profiles,
)
from tallywick.plans.baselines.publishing import (
    BaselineCache,
    BaselinePublisher,
    open_baseline_log,
)
from tallywick.plans.baselines.records import (
    BASELINE_MAPS,
    create_empty_messages,
    extract_published_metrics,
)
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.changes.decode import extract_append_only_facts
from tallywick.plans.facts import read_facts
from tallywick.plans.rollups.metrics import (
    to_partial_aggregates,
    aggregate_daily_totals,
)
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    EXPORT_BATCH,
    ROLLUPS,
    FactExport,
    Warehouse,
)
from tallywick.plans.rules.rulebook import build_rulebook
from tallywick.schemas import TXN_MESSAGES
from tallywick.sources.dataset import Dataset
from tallywick.sources.log import Sink
from tallywick.sources.scratch import materialize, resolve_working_folder
from tallywick.sources.table import Batch, TableLayout, Table, create_bucketed_table


def _window_columns_ddl(window: str) -> str:
    stats_ddl = ", ".join(
        f"{window}_{name} decimal(15,2)" for name in ("avg", "min", "max", "std")
    )
    return f"{window}_count bigint, {window}_sum decimal(20,2), {stats_ddl}"


def _bucket_columns_ddl(name: str, count: int) -> str:
    return ", ".join(f"{name}_{index} decimal(20,2)" for index in range(1, count + 1))


def customer_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = config.EXPORT_DAY,
    day_tz: str = UTC_ZONE,
    cold_start: int = config.COLD_START_TRANSACTIONS,
    computed_at: datetime | None = None,
    masking_key: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Compute every customer's full baseline from the rollups and publish it as keyed JSON.

    Returns the metrics of the records stamped with ``computed_at``, which defaults to the current time.
    """
    computed_at = computed_at or datetime.now(UTC)
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), ROLLUPS, day_tz)
    warehouse.load(FactExport.read(spark, data_dir, masking_key))
    computed_at_millis = to_micros(computed_at) // 1000
    publisher = BaselinePublisher(warehouse, cold_start=cold_start, sink=sink)
    publisher.publish(
        as_of, computed_at, Batch(f"all-customers-{as_of}", computed_at_millis)
    )

    messages_df = publisher.log.read().filter(
        f"as_of = '{as_of}' AND value.computedAt = '{computed_at_millis}'"
    )
    return conform_to_schema(
        extract_published_metrics(messages_df),
        f"""customer_id string, is_cold_start int, {_window_columns_ddl("w30")}, {_window_columns_ddl("w90")},
        w180_count bigint, w180_sum decimal(20,2), {_window_columns_ddl("w365")},
        {_bucket_columns_ddl("week", 4)}, weekly_slope decimal(20,2), {_bucket_columns_ddl("month", 6)},
        w90_slope decimal(20,2), w180_slope decimal(20,2), income decimal(20,2),
        distinct_counterparts bigint, profile_count bigint""",
    )


def baseline_ageing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_times: Sequence[datetime] = config.AGING_TIMES,
    time_zone: str = config.BANK_TIME_ZONE,
    export_day: date = config.EXPORT_DAY,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Keep inactive customers' baselines current, republishing only those with activity crossing a window boundary.

    The first run against an output seeds the baselines for ``export_day``. Each of the ``run_times`` then advances them
    to its date in ``time_zone``; dates already processed publish nothing. Transactions are assigned to days
    in ``day_tz``. Returns the main metrics of every republished record.
    """
    output_dir = resolve_working_folder(spark, output)
    warehouse = Warehouse(spark, output_dir, ROLLUPS, day_tz)
    warehouse.load(FactExport.read(spark, data_dir, masking_key))
    publisher = BaselinePublisher(
        warehouse, BaselineCache(spark, output_dir), sink=sink
    )
    ageing = BaselineAgeing(warehouse, publisher)
    exported_at = start_of_day(export_day + ONE_DAY, time_zone)
    seed_cache = partial(publisher.seed_cache, export_day, exported_at, EXPORT_BATCH)
    run_concurrently(spark, [seed_cache, partial(ageing.start, export_day)])
    for run_time in sorted(run_times):
        ageing.advance(day_of(run_time, time_zone), run_time)

    republished_df = (
        publisher.log.read() if publisher.log.exists() else create_empty_messages(spark)
    )
    return conform_to_schema(
        with_columns(
            extract_published_metrics(republished_df),
            computed_at="timestamp_millis(bigint(computed_at))",
        ),
        """as_of date, customer_id string, computed_at timestamp, is_cold_start int, w30_count bigint,
        w30_sum decimal(20,2), w90_min decimal(15,2), w180_sum decimal(20,2), w365_count bigint,
        w365_sum decimal(20,2), weekly_slope decimal(20,2), w90_slope decimal(20,2), w180_slope decimal(20,2),
        income decimal(20,2), profile_count bigint""",
    )


def published_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    published: str | None = None,
    start: datetime = config.EXPORT_TIME,
    until: datetime | None = None,
    interval: timedelta = timedelta(minutes=config.REFRESH_MINUTES),
    time_zone: str = config.BANK_TIME_ZONE,
    thresholds: config.Thresholds = config.DEFAULT_THRESHOLDS,
    sink: Sink | None = None,
) -> DataFrame:
    """Score each live transaction against the latest baseline published as of its arrival.

    ``published`` is the output directory of any job that publishes baselines. If omitted, this job first publishes
    a refresh every ``interval`` from ``start`` through ``until``, which defaults to the last arrival time.
    Scores always come from the persisted log, so later messages do not change them. If given, ``sink`` receives
    the log's committed records.
    """
    log = open_baseline_log(
        spark, published or resolve_working_folder(spark, output), sink
    )
    live_df = materialize(
        extract_append_only_facts(Dataset(spark, data_dir).read(TXN_MESSAGES)).drop(
            "counterpart"
        )
    )
    if not published:
        until = until or from_micros(
            live_df.selectExpr("unix_micros(max(received_at))").first()[0] or 0
        )
        facts_df = union_all([read_facts(spark, data_dir), live_df])
        schedule = RefreshSchedule(start, interval, time_zone)
        publish_refreshes(
            log, facts_df, schedule, until, thresholds.cold_start_transactions
        )
    events_df = live_df.select(
        "message_id", "transaction_id", "customer_id", "received_at", "amount_cents"
    )
    return conform_to_schema(
        with_columns(
            with_published_baseline(events_df, log.read()),
            label=build_rulebook(thresholds)["I-18"].label,
        ),
        """message_id bigint, transaction_id string, customer_id string, computed_at timestamp, as_of date,
        is_cold_start int, w365_count bigint, w30_sum decimal(20,2), income decimal(20,2), w90_count bigint,
        w90_min decimal(15,2), label string""",
    )


def counterpart_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = config.EXPORT_DAY,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Build and write each customer's twelve-month counterpart profiles from the daily counterpart rollup."""
    output_dir = resolve_working_folder(spark, output)
    warehouse = Warehouse(spark, output_dir, [COUNTERPART_DAILY], day_tz)
    warehouse.load(FactExport.read(spark, data_dir, masking_key))
    profiles_df = build_counterpart_profiles(
        warehouse.partials(COUNTERPART_DAILY), as_of
    )
    table = create_bucketed_table(
        spark, f"{output_dir}/counterpart_profiles", "customer_id"
    )
    table.overwrite(
        conform_to_schema(
            with_columns(profiles_df, counterpart_token="counterpart"),
            """customer_id string, counterpart_token string, direction string, payment_count bigint,
            amount_sum decimal(20,2), amount_avg decimal(15,2), amount_std decimal(15,2),
            amount_min decimal(15,2), amount_max decimal(15,2), last_amount decimal(15,2),
            first_seen date, last_seen date, months_active int, merchant_category string,
            channel string, interval_days decimal(4,1), is_recurring boolean,
            is_subscription boolean, expected_next date""",
        )
    )
    return table.read().drop(table.layout.column)


def recurring_commitments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = config.EXPORT_DAY,
    masking_key: str | None = None,
) -> DataFrame:
    """Summarise each customer's recurring payments and subscriptions, including the next payment due."""
    hmac_key = config.resolve_masking_key(spark, masking_key)
    profiles_df = BaselineSnapshot.of_facts(read_facts(spark, data_dir), as_of).profiles
    return conform_to_schema(
        summarize_commitments(
            with_columns(profiles_df, counterpart=hmac_token("counterpart", hmac_key)),
            as_of,
        ),
        "customer_id string, inbound_count bigint, outbound_count bigint, "
        "subscription_count bigint, subscription_cost decimal(20,2), overdue_count bigint, "
        "next_due date, next_token string",
    )


def baseline_category_maps(
    spark: SparkSession, data_dir: str, *, as_of: date = config.EXPORT_DAY
) -> DataFrame:
    """List the category and channel maps of each customer's baseline, one row per entry."""
    breakdown_df = BaselineSnapshot.of_facts(
        read_facts(spark, data_dir), as_of
    ).breakdown
    entries_sql = ", ".join(
        record(
            map_name=text(name),
            entry_value=f"if({condition}, CAST({value} AS DEC(20, 2)), NULL)",
        )
        for name, (condition, value) in BASELINE_MAPS.items()
    )
    entries_df = breakdown_df.selectExpr(
        "customer_id", "entry", f"inline(array({entries_sql}))"
    )
    non_null_df = entries_df.filter("entry_value IS NOT NULL")
    return non_null_df.select("customer_id", "map_name", "entry", "entry_value")


def baseline_overview(
    spark: SparkSession, data_dir: str, *, as_of: date = config.EXPORT_DAY
) -> DataFrame:
    """Summarise every customer's baseline, computing trends as the newest bucket minus the oldest."""
    return conform_to_schema(
        with_columns(
            BaselineSnapshot.of_facts(read_facts(spark, data_dir), as_of).customers,
            w30_avg_cents=divide_half_even("w30_sum_cents", "w30_count"),
            weekly_change_cents="weekly_slope_cents",
            monthly_change_cents="month_6_cents - month_4_cents",
        ),
        "customer_id string, is_cold_start int, w30_count bigint, w30_sum decimal(20,2), "
        "w30_avg decimal(15,2), weekly_change decimal(20,2), w90_count bigint, "
        "w90_sum decimal(20,2), monthly_change decimal(20,2), w365_count bigint, "
        "w365_sum decimal(20,2)",
    )


def baseline_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first: date = config.FIRST_MONTH_END,
    last: date = config.EXPORT_DAY,
) -> DataFrame:
    """Backfill month-end baseline snapshots for every customer, partitioned by ``as_of``."""
    daily_df = aggregate_daily_totals(
        to_partial_aggregates(read_facts(spark, data_dir))
    )
    layout = TableLayout("as_of", "as_of", ["customer_id"])
    table = Table(
        spark, f"{resolve_working_folder(spark, output)}/baseline_history", layout
    )
    table.replace(
        conform_to_schema(
            history.month_end_stats(daily_df, first, last),
            "customer_id string, as_of date, is_cold_start int, w365_count bigint, "
            "w30_sum decimal(20,2), w90_sum decimal(20,2), w180_sum decimal(20,2), "
            "income decimal(20,2), w90_slope decimal(20,2), w180_slope decimal(20,2)",
        )
    )
    return table.read()


def baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its customer's baseline from the previous night."""
    return conform_to_schema(
        history.with_nightly_baseline(read_facts(spark, data_dir)),
        "transaction_id string, customer_id string, as_of date, is_cold_start int, "
        "w365_count bigint, w30_sum decimal(20,2), income decimal(20,2), w90_count bigint, "
        "w90_min decimal(15,2)",
    )


def counterpart_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its counterpart's profile from the previous month end."""
    return conform_to_schema(
        history.with_month_end_profile(read_facts(spark, data_dir)),
        "transaction_id string, as_of date, payment_count bigint, amount_avg decimal(15,2), "
        "direction string, months_active int, first_seen date, last_seen date",
    )


def dirty_customers(
    spark: SparkSession, data_dir: str, *, minutes: int = config.REFRESH_MINUTES
) -> DataFrame:
    """List, for each refresh interval, the customers with newly ingested transactions."""
    facts_df = extract_append_only_facts(Dataset(spark, data_dir).read(TXN_MESSAGES))
    interval_seconds = minutes * 60
    interval_start = f"timestamp_seconds({floor_div('unix_seconds(received_at)', interval_seconds)} * {interval_seconds})"
    return facts_df.groupBy(
        *aliased_columns(round_start=interval_start), "customer_id"
    ).agg(
        *aliased_columns(
            fact_count="count(*)", oldest_day="min(day)", newest_day="max(day)"
        )
    )
