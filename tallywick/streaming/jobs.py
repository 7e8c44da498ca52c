"""Entry points for the streaming jobs.

By default a job processes the available input, stops, and returns its result for all input so far.
With ``every`` it keeps running at that trigger interval. Jobs whose rows can be revised by late data publish them
to an update log, and also accept ``final``: no more input is expected, so each row is appended to a plain table.
A run without an ``output`` directory cannot be resumed, so its input is always final.

Streams that maintain replicas, ledgers, rollups or baselines apply requests from ``request_erasure``. They raise
``RemovalIncomplete`` on completion if erased rows remain in files from an earlier run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywick import config
from tallywick.config import resolve_masking_key
from tallywick.functions.dates import (
    ONE_DAY,
    UTC_ZONE,
    day_of,
    local_date_sql,
    start_of_day,
    to_micros,
)
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.functions.money import conform_to_schema
from tallywick.plans.baselines.ageing import BaselineAgeing
from tallywick.plans.baselines.publishing import (
    BaselineCache,
    BaselinePublisher,
    open_baseline_log,
    filter_recently_ingested,
)
from tallywick.plans.baselines.records import (
    get_latest_metrics,
    extract_published_metrics,
)
from tallywick.plans.changes.capture import (
    UNPUBLISHED_TOPIC,
    describe_published,
    snapshot_topics,
)
from tallywick.plans.changes.jobs import capture_snapshot
from tallywick.plans.changes.resync import ChunkedSnapshots
from tallywick.plans.facts import (
    select_app_activity,
    union_events,
    build_transaction_facts,
)
from tallywick.plans.features.context import APP_MATCH_TOLERANCE
from tallywick.plans.quality.erasure import departed_customers
from tallywick.plans.rollups import metrics
from tallywick.plans.rollups.jobs import COUNTERPART_DAY_COLUMNS_DDL, MOMENT_COLUMNS_DDL
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    DAILY,
    EXPORT_BATCH,
    LEDGER,
    ROLLUPS,
    FactExport,
    Warehouse,
)
from tallywick.plans.rules.entities import SCORING_COLUMNS
from tallywick.plans.rules.scoring import DEFAULT_SCORING_CONFIG, Scoring
from tallywick.schemas import (
    ACCOUNTS,
    APP_EVENTS,
    CARDS,
    CRM_PROFILES,
    CUSTOMERS,
    ENTITY_CHANGES,
    ENTITY_TABLES,
    FEED_TABLES,
    TRANSACTIONS,
    TXN_MESSAGES,
    SourceTable,
)
from tallywick.sources.dataset import Dataset
from tallywick.sources.log import LogRelay, Sink
from tallywick.sources.scratch import resolve_working_folder
from tallywick.sources.table import Batch
from tallywick.streaming.change_log import ChangeLog
from tallywick.streaming.correlation import EVENT_COLUMNS, Correlation
from tallywick.streaming.counts import read_counts
from tallywick.streaming.downstream import DownstreamStores, union_tagged_feeds
from tallywick.streaming.enrichment import CardAlerts, Enricher
from tallywick.streaming.features.stream import FeatureStream
from tallywick.streaming.holdings import LiveHoldings, build_holdings_input
from tallywick.streaming.ingest import ExpiringIngest, RestatedDays, TransactionIngest
from tallywick.streaming.loop import EnrichmentLoop, loop_input
from tallywick.streaming.profiles import LiveProfiles
from tallywick.streaming.runner import BatchHandler, run_batches
from tallywick.streaming.suppression import Erasable, Erasures, SuppressionSet, erasable
from tallywick.streaming.topics import LIVE_MESSAGE, TopicConsumer, publish_changes

log = logging.getLogger(__name__)

# Maximum delay between a message's timestamp and its commit becoming visible in a live source.
_COMMIT_LAG = timedelta(minutes=1)


def capture_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    masking_key: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Mask live change messages and write them as keyed JSON, with one directory per table topic.

    Returns a summary of the data each published message exposes, and logs unpublished message counts by reason.
    """
    output_dir = resolve_working_folder(spark, output)
    resolved_key = resolve_masking_key(spark, masking_key)
    publish_changes(
        _read_feed_streams(spark, data_dir),
        output_dir,
        resolved_key,
        every,
        sink,
        compress=Dataset(spark, data_dir).has_backlog(),
    )

    messages_df = spark.read.schema(LIVE_MESSAGE).json(f"{output_dir}/topics")
    is_unpublished = f"topic = '{UNPUBLISHED_TOPIC}'"
    log.info(
        "unpublished messages: %s",
        dict(messages_df.filter(is_unpublished).groupBy("key").count().collect()),
    )
    return describe_published(messages_df.filter(f"NOT {is_unpublished}")).select(
        "topic",
        "message_id",
        "domain",
        "record_key",
        "op",
        "lsn",
        "token",
        "after_fields",
    )


def consume_masked_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Rebuild all eight tables, the ledger and the rollups from the masked topics alone.

    ``data_dir`` is the output directory of ``capture_snapshot`` and ``capture_changes``; neither the
    source nor the masking key is needed. Returns the token and primary metric of every non-deleted row.
    """
    consumer = TopicConsumer(spark, data_dir, resolve_working_folder(spark, output))
    consumer.run(every)
    return consumer.booked_headlines()


def masked_topic_replica(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    masking_key: str | None = None,
) -> DataFrame:
    """Publish the masked snapshot (first run only) and all new changes, then run ``consume_masked_topics`` on them."""
    output_dir = resolve_working_folder(spark, output)
    topics_dir = f"{output_dir}/published"
    resolved_key = resolve_masking_key(spark, masking_key)
    if not snapshot_topics(spark, topics_dir).exists():
        capture_snapshot(spark, data_dir, output=topics_dir, masking_key=resolved_key)
    publish_changes(
        _read_feed_streams(spark, data_dir),
        topics_dir,
        resolved_key,
        compress=Dataset(spark, data_dir).has_backlog(),
    )
    return consume_masked_topics(spark, topics_dir, output=f"{output_dir}/replica")


def replica_resync(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    taken_at: datetime | None = None,
    chunks: int = 16,
    masking_key: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Repair the replica in the ``output`` of ``masked_topic_replica`` with a new snapshot of the source.

    ``data_dir`` holds the source tables as of ``taken_at``. If that is omitted, the source is treated as a live
    database and each of the ``chunks`` is stamped with its own read time. Snapshots are resumable and
    idempotent. Returns for every key whether the replica was ``newer`` or the ``same``, or had its row
    ``inserted``, ``replaced`` or ``deleted``.
    """
    dataset = Dataset(spark, data_dir)
    topics_dir = f"{output}/published"
    snapshots = ChunkedSnapshots(spark, topics_dir, sink)
    resolved_key = resolve_masking_key(spark, masking_key)
    snapshot_id = (
        to_micros(taken_at)
        if taken_at
        else snapshots.unfinished() or to_micros(datetime.now(UTC))
    )
    source_dfs = {
        table: dataset.read(table) for table in (*ENTITY_TABLES, TRANSACTIONS)
    }
    snapshots.publish(
        snapshot_id,
        source_dfs,
        lambda _: taken_at or datetime.now(UTC) - _COMMIT_LAG,
        resolved_key,
        chunks,
    )
    consumer = TopicConsumer(spark, topics_dir, f"{output}/replica")
    consumer.run()
    return consumer.repair_report(snapshot_id)


def downstream_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    customer_ids: Sequence[str] | None = None,
    as_of: date = config.LAST_MESSAGE_DAY,
    masking_key: str | None = None,
) -> DataFrame:
    """Maintain replicas, ledger, rollups and baselines, permanently erasing selected customers from all of them.

    By default, erases customers who were ever marked inactive or deleted. Their IDs are stored so that later or
    redelivered messages cannot restore them, and ``request_erasure`` can add more while the stream runs. Raises
    ``RemovalIncomplete`` on completion if erased rows remain in files from an earlier run. Returns a summary
    of the data stored for each remaining customer.
    """
    dataset = Dataset(spark, data_dir)
    stores = DownstreamStores(
        spark,
        resolve_working_folder(spark, output),
        resolve_masking_key(spark, masking_key),
        as_of,
    )
    stores.load(
        {
            table: dataset.read(table)
            for table in (*ENTITY_TABLES, TRANSACTIONS, APP_EVENTS)
        }
    )
    if customer_ids is None:
        stores.erase(
            departed_customers(dataset.read(CUSTOMERS), dataset.read(ENTITY_CHANGES))
        )
    else:
        stores.erase(_listed(spark, customer_ids))
    stores.follow(union_tagged_feeds(_read_feed_streams(spark, data_dir)), every=every)
    stores.confirm()
    return stores.census()


def request_erasure(
    spark: SparkSession, data_dir: str, *, customer_ids: Sequence[str]
) -> DataFrame:
    """Queue customers for permanent erasure before a stream's next batch or on its next run. Returns all erased IDs.

    ``data_dir`` is the output directory of a stream that maintains replicas, a ledger, rollups or baselines.
    Directories holding topics or live events are rejected. A ``stream_baseline_cache`` that consumes the
    directory also erases these customers.
    """
    suppression_set = SuppressionSet(spark, data_dir)
    suppression_set.add(_listed(spark, customer_ids))
    return suppression_set.ids()


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of messages read, accepted, rejected and suppressed per micro-batch.

    ``data_dir`` is the output directory of any stream that reads messages.
    """
    return read_counts(spark, data_dir)


def stream_ingest_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    sweep_every: timedelta = timedelta(hours=1),
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Ingest into the ledger (14-day retention) and both rollups (15 months), expiring rows as the stream runs.

    Retention is relative to the latest message time. Returns the remaining row count, fact count and total amount
    per table and day.
    """
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), day_tz=day_tz)
    _load_export(warehouse, data_dir, masking_key)
    ingest = ExpiringIngest(
        warehouse, resolve_masking_key(spark, masking_key), sweep_every
    )
    erasures = Erasures(ingest.erased, erasable(warehouse))
    erasures.follow(
        Dataset(spark, data_dir).stream(TXN_MESSAGES), "expiring", ingest.process, every
    )
    ingest.sweep()
    erasures.confirm()
    aggregations = aliased_columns(
        row_count="count(*)",
        fact_count="sum(txn_count)",
        amount_sum_cents="sum(amount_sum_cents)",
    )
    return conform_to_schema(
        _union_daily_totals(warehouse).groupBy("table_name", "day").agg(*aggregations),
        "table_name string, day date, row_count bigint, fact_count bigint, amount_sum decimal(20,2)",
    )


def ingest_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Fan out one stream to the ledger and both rollups, and reconcile them per customer and month."""
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), day_tz=day_tz)
    _run_ingestion("fanout", warehouse, data_dir, masking_key, every)
    aggregations = {
        f"{prefix}_{metric}": f"sum(if(table_name = '{store.name}', {value_expr}, 0))"
        for prefix, store in (
            ("ledger", LEDGER),
            ("daily", DAILY),
            ("counterpart", COUNTERPART_DAILY),
        )
        for metric, value_expr in (
            ("rows", "1L"),
            ("count", "txn_count"),
            ("sum_cents", "amount_sum_cents"),
        )
    }
    return conform_to_schema(
        _union_daily_totals(warehouse)
        .groupBy("customer_id", *aliased_columns(month="trunc(day, 'MM')"))
        .agg(*aliased_columns(**aggregations)),
        "customer_id string, month date, ledger_rows bigint, ledger_sum decimal(20,2), "
        "daily_rows bigint, daily_count bigint, daily_sum decimal(20,2), "
        "counterpart_rows bigint, counterpart_count bigint, counterpart_sum decimal(20,2)",
    )


def raw_ledger_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    masking_key: str | None = None,
) -> DataFrame:
    """Append every transaction fact to the raw ledger, partitioned by month and sorted by customer and time."""
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), [LEDGER])
    _run_ingestion("ledger", warehouse, data_dir, masking_key, every)
    return conform_to_schema(
        warehouse.partials(LEDGER),
        "message_id bigint, customer_id string, transaction_id string, amount decimal(15,2), "
        "merchant_cat string, channel string, counterpart_token string, transaction_date timestamp, "
        "ingested_at timestamp, month int",
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Update each customer's mergeable daily metrics as transaction messages arrive."""
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), [DAILY], day_tz)
    _run_ingestion("daily", warehouse, data_dir, masking_key, every)
    return conform_to_schema(
        with_columns(
            metrics.with_exact_moments(warehouse.merged(DAILY)),
            category_count="cardinality(category_counts)",
            channel_count="cardinality(channel_counts)",
            category_total_cents="aggregate(map_values(category_cents), 0L, (total, part) -> total + part)",
        ),
        f"customer_id string, day date, {MOMENT_COLUMNS_DDL}, income decimal(20,2), category_count int, "
        "channel_count int, category_total decimal(20,2)",
    )


def stream_counterpart_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
) -> DataFrame:
    """Maintain daily metrics per customer and counterpart, with the latest category and channel."""
    warehouse = Warehouse(
        spark, resolve_working_folder(spark, output), [COUNTERPART_DAILY], day_tz
    )
    _run_ingestion("counterparts", warehouse, data_dir, masking_key, every)
    rollup_df = metrics.format_counterpart_rollup(warehouse.merged(COUNTERPART_DAILY))
    return conform_to_schema(rollup_df, COUNTERPART_DAY_COLUMNS_DDL)


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    masking_key: str | None = None,
) -> DataFrame:
    """Merge backdated transactions into the export's daily rollup, and return the restated days."""
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), [DAILY])
    _load_export(warehouse, data_dir, masking_key)
    restated_days = RestatedDays(warehouse)
    _run_ingestion(
        "late-data",
        warehouse,
        data_dir,
        masking_key,
        every,
        restated_days.record,
        derived=erasable(restated_days.table),
    )
    return conform_to_schema(
        restated_days.read(),
        "customer_id string, day date, txn_count bigint, amount_sum decimal(20,2), late_count bigint, "
        "late_sum decimal(20,2), max_days_late int",
    )


def stream_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Store each transaction change exactly once, despite redelivered messages, replays and restarts."""
    change_log = ChangeLog(spark, resolve_working_folder(spark, output))
    erasures = Erasures(change_log.erased, erasable(change_log.table))
    erasures.follow(
        Dataset(spark, data_dir).stream(TXN_MESSAGES),
        "changes",
        change_log.process,
        every,
    )
    erasures.confirm()
    return change_log.read()


def stream_baseline_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    as_of: date | None = config.LAST_MESSAGE_DAY,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Load the export, then republish baselines for the customers in each micro-batch.

    Changed customers are taken from the batch itself, so a late or slow refresh does not miss any.
    If ``as_of`` is None, each refresh uses the current date in the bank's time zone, and baselines of idle
    customers roll forward daily. Returns the main metrics from each customer's latest record.
    """
    warehouse = Warehouse(spark, resolve_working_folder(spark, output), ROLLUPS, day_tz)
    _load_export(warehouse, data_dir, masking_key)
    publisher = BaselinePublisher(warehouse, sink=sink)
    ageing = BaselineAgeing(warehouse, publisher)
    started_at = datetime.now(UTC)
    if not as_of:
        ageing.start(day_of(started_at, config.BANK_TIME_ZONE))
    publisher.publish(as_of or ageing.as_of, started_at, EXPORT_BATCH)

    def refresh_baselines(
        facts_df: DataFrame | None = None, batch: Batch | None = None
    ) -> None:
        now = datetime.now(UTC)
        refresh_date = as_of or day_of(now, config.BANK_TIME_ZONE)
        if batch:
            publisher.totals.add(facts_df, batch, refresh_date)
        if not as_of:
            ageing.advance(refresh_date, now, facts_df, batch)
        elif batch:
            publisher.refresh(facts_df, refresh_date, now, batch)

    derived = erasable(publisher, ageing.index)
    _run_ingestion(
        "baseline-refresh",
        warehouse,
        data_dir,
        masking_key,
        every,
        refresh_baselines,
        when_idle=refresh_baselines,
        derived=derived,
    )
    metric_names = (
        "is_cold_start",
        "w30_count",
        "w30_sum_cents",
        "w365_count",
        "w365_sum_cents",
        "profile_count",
    )
    return conform_to_schema(
        get_latest_metrics(publisher.log.read(), metric_names),
        "customer_id string, is_cold_start int, w30_count bigint, w30_sum decimal(20,2), "
        "w365_count bigint, w365_sum decimal(20,2), profile_count bigint, top_token string",
    )


def incremental_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = config.REFRESH_TIME,
    lookback_minutes: int = config.REFRESH_MINUTES,
    export_day: date = config.EXPORT_DAY,
    day_tz: str = UTC_ZONE,
    masking_key: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Run one scheduled refresh: republish and upsert baselines only for customers with new transactions.

    The first run for an output directory also loads the export and stores its baselines. Every run then
    ingests unprocessed messages and refreshes as of the day that ends at or after ``now``.
    Returns the stored baselines. Reruns are idempotent.
    """
    output_dir = resolve_working_folder(spark, output)
    rollups = Warehouse(spark, output_dir, ROLLUPS, day_tz)
    cache = BaselineCache(spark, output_dir)
    publisher = BaselinePublisher(rollups, cache, sink=sink)
    _load_export(rollups, data_dir, masking_key)
    publisher.seed_cache(export_day, start_of_day(export_day + ONE_DAY), EXPORT_BATCH)

    warehouse = Warehouse(spark, output_dir, day_tz=day_tz)
    as_of = day_of(now - timedelta(microseconds=1), day_tz)

    def refresh_baselines() -> None:
        changes_df = filter_recently_ingested(
            warehouse.partials(LEDGER), now, lookback_minutes
        )
        publisher.refresh(
            changes_df,
            as_of,
            now,
            Batch(f"last-{lookback_minutes}-minutes", to_micros(now)),
        )

    update_totals = partial(publisher.totals.add, as_of=as_of)
    derived = erasable(publisher, cache)
    _run_ingestion(
        "scheduled-refresh",
        warehouse,
        data_dir,
        masking_key,
        None,
        update_totals,
        when_idle=refresh_baselines,
        derived=derived,
    )
    return conform_to_schema(
        extract_published_metrics(cache.messages()),
        "customer_id string, as_of date, is_cold_start int, w30_count bigint, w30_sum decimal(20,2), "
        "w90_count bigint, w90_sum decimal(20,2), w365_count bigint, w365_sum decimal(20,2), "
        "income decimal(20,2)",
    )


def stream_baseline_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Consume a baseline log and cache each customer's latest record, with no expiry.

    ``data_dir`` is the output directory of a job that publishes baselines. The stream reads the log's
    commits, so uncommitted records from a failed publisher are never served. Customers erased from
    that directory are also excluded.
    """
    output_dir = resolve_working_folder(spark, output)
    cache = BaselineCache(spark, output_dir)
    baseline_log = open_baseline_log(spark, data_dir)
    suppression_set = SuppressionSet(spark, data_dir)
    erasures = Erasures(suppression_set, erasable(cache), output_dir)
    drop_erased = partial(suppression_set.drop, column="key")
    erasures.follow(
        baseline_log.commits(),
        "cache",
        lambda *_: cache.catch_up(baseline_log, drop_erased),
        every,
    )
    erasures.confirm()
    return extract_published_metrics(cache.messages())


def relay_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    sink: Sink,
    every: timedelta | None = None,
) -> DataFrame:
    """Send a baseline log's committed records to a sink, independently of the job that publishes them.

    ``data_dir`` is that job's output directory, and ``output`` stores this relay's offset. Returns the
    number of records sent per commit.
    """
    baseline_log = open_baseline_log(spark, data_dir)
    relay = LogRelay(baseline_log, f"{output}/sent", sink)
    run_batches(
        baseline_log.commits(), output, "relay", lambda *_: relay.drain(), every
    )
    return (
        baseline_log.read()
        .filter(f"sequence <= {relay.position()}")
        .groupBy("sequence")
        .count()
    )


def stream_interval_join(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    final: bool = False,
    tolerance: timedelta = APP_MATCH_TOLERANCE,
    sink: Sink | None = None,
) -> DataFrame:
    """Interval-join the transaction and app streams on customer and time, keeping unmatched rows."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_working_folder(spark, output)
    events_df = union_events(
        build_transaction_facts(dataset.stream(TRANSACTIONS)),
        select_app_activity(dataset.stream(APP_EVENTS)),
    )
    correlation = Correlation(spark, output_dir, tolerance, sink)
    run_batches(
        events_df.select(EVENT_COLUMNS),
        output_dir,
        "correlation",
        correlation.process,
        every,
    )
    return correlation.outcomes(final or not output)


def stream_event_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    correction_delay: timedelta = timedelta(seconds=10),
    reslice: bool = False,
    final: bool = False,
    sink: Sink | None = None,
) -> DataFrame:
    """Emit every transaction and app event with balance, spend, wire, engagement, intent and card usage features.

    Computes the same features as the batch jobs while tracking changes to accounts, cards and CRM profiles. A
    long-running stream buffers corrections from late data for ``correction_delay``. With ``reslice``, the state is
    first rebuilt from the full input if a customer or account has become a hot key too large for one task.
    """
    feature_stream = FeatureStream(spark, resolve_working_folder(spark, output), sink)
    if reslice:
        feature_stream.reslice(data_dir)
    feature_stream.run(data_dir, every, correction_delay)
    return feature_stream.read(final or not output)


def stream_customer_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Maintain a live profile per customer: balance, recent spend, wire transfer activity and engagement.

    Accounts and CRM profiles are read from the static tables; ``stream_customer_holdings`` tracks their changes.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_working_folder(spark, output)
    events_df = union_events(
        build_transaction_facts(dataset.stream(TRANSACTIONS)),
        select_app_activity(dataset.stream(APP_EVENTS)),
    )
    profiles = LiveProfiles(
        spark, output_dir, dataset.read(ACCOUNTS), dataset.read(CRM_PROFILES), sink
    )
    run_batches(events_df, output_dir, "profiles", profiles.process, every)
    return profiles.current()


def stream_customer_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Update each customer's balance, card credit and loan stress as their products change."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_working_folder(spark, output)
    holdings = LiveHoldings(
        spark, output_dir, {table: dataset.read(table) for table in ENTITY_TABLES}, sink
    )
    input_df = build_holdings_input(
        build_transaction_facts(dataset.stream(TRANSACTIONS)),
        dataset.stream(ENTITY_CHANGES),
    )
    run_batches(input_df, output_dir, "holdings", holdings.process, every)
    return holdings.current()


def stream_card_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    final: bool = False,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    sink: Sink | None = None,
) -> DataFrame:
    """Emit alerts for credit cards that were near their limit at the time of a live transaction."""
    dataset = Dataset(spark, data_dir)
    facts_df = build_transaction_facts(dataset.stream(TRANSACTIONS))
    events_df = union_events(
        facts_df.select("transaction_id", "customer_id", "event_time")
    )
    alerts = CardAlerts(
        spark, resolve_working_folder(spark, output), dataset.read(CARDS), scoring, sink
    )
    alerts.run(events_df, dataset.stream(ENTITY_CHANGES), every)
    return alerts.read(final or not output)


def stream_enriched_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    final: bool = False,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    sink: Sink | None = None,
) -> DataFrame:
    """Enrich live events with card, loan, CRM profile and customer data as of the event time."""
    dataset = Dataset(spark, data_dir)
    resolved_key = resolve_masking_key(spark, scoring.masking_key)
    events_df = union_events(
        build_transaction_facts(dataset.stream(TRANSACTIONS), resolved_key),
        select_app_activity(dataset.stream(APP_EVENTS)),
    )
    entity_dfs = {table: dataset.read(table) for table in SCORING_COLUMNS}
    enricher = Enricher(
        spark, resolve_working_folder(spark, output), entity_dfs, scoring, sink
    )
    enricher.run(events_df, dataset.stream(ENTITY_CHANGES), every)
    return enricher.read(final or not output).drop("baseline_date")


def live_enrichment_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: timedelta | None = None,
    final: bool = False,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    day_tz: str = UTC_ZONE,
    sink: Sink | None = None,
) -> DataFrame:
    """Run capture, rollups, baseline refresh, the baseline cache and enrichment together.

    Enriches every live insert regardless of its date, and every event after the scoring config's baseline
    day. Returns the enriched events with the ``baseline_date`` used for each: the cached record's date
    for a current event, otherwise the day before the event.
    """
    dataset = Dataset(spark, data_dir)
    export = FactExport.read(spark, data_dir, scoring.masking_key)
    entity_dfs = {table: dataset.read(table) for table in SCORING_COLUMNS}
    loop = EnrichmentLoop(
        spark,
        resolve_working_folder(spark, output),
        export,
        entity_dfs,
        scoring,
        day_tz,
        sink,
    )
    activity_df = select_app_activity(dataset.stream(APP_EVENTS))
    loop.run(
        loop_input(
            dataset.stream(TXN_MESSAGES), dataset.stream(ENTITY_CHANGES), activity_df
        ),
        every,
    )
    return loop.enricher.read(final or not output)


def _run_ingestion(
    name: str,
    warehouse: Warehouse,
    data_dir: str,
    masking_key: str | None,
    every: timedelta | None,
    afterwards: BatchHandler | None = None,
    when_idle: Callable[[], None] = lambda: None,
    derived: Sequence[Erasable] = (),
) -> None:
    """Ingest into a warehouse, applying erasures to it and ``derived`` tables. ``when_idle`` also runs at the end."""
    ingest = TransactionIngest(
        warehouse, resolve_masking_key(warehouse.spark, masking_key)
    )
    erasures = Erasures(ingest.erased, [*erasable(warehouse), *derived])
    messages_df = Dataset(warehouse.spark, data_dir).stream(TXN_MESSAGES)
    erasures.follow(
        messages_df,
        name,
        partial(ingest.process, afterwards=afterwards),
        every,
        when_idle,
    )
    erasures.confirm()


def _load_export(warehouse: Warehouse, data_dir: str, masking_key: str | None) -> None:
    export = FactExport.read(warehouse.spark, data_dir, masking_key)
    warehouse.load(
        replace(
            export,
            facts=SuppressionSet(warehouse.spark, warehouse.folder).drop(export.facts),
        )
    )


def _union_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Union the merged rows of all three tables, treating each ledger row as a single-fact aggregate."""
    day_expr = local_date_sql("transaction_date", warehouse.day_tz)
    ledger_df = with_columns(
        warehouse.merged(LEDGER),
        day=day_expr,
        txn_count="1L",
        amount_sum_cents="amount_cents",
    )
    dfs_by_store = {LEDGER: ledger_df} | {
        store: warehouse.merged(store) for store in ROLLUPS
    }
    return union_all(
        with_columns(df, table_name=f"'{store.name}'")
        for store, df in dfs_by_store.items()
    )


def _read_feed_streams(
    spark: SparkSession, data_dir: str
) -> dict[SourceTable, DataFrame]:
    return {feed: Dataset(spark, data_dir).stream(feed) for feed in FEED_TABLES}


def _listed(spark: SparkSession, customer_ids: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        [(customer_id,) for customer_id in set(customer_ids)], "customer_id string"
    )
