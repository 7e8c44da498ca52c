"""Tests for table storage, scratch space and the Kafka and JDBC connectors."""

from __future__ import annotations

import json
import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallywick.operators.skew import KeyFilter
from tallywick.operators.upsert import SoftDeleteTable, UpsertTable
from tallywick.schemas import CRM_PROFILES, TRANSACTIONS, TXN_MESSAGES
from tallywick.sources import jdbc, kafka
from tallywick.sources.dataset import Dataset
from tallywick.sources.log import LogTable
from tallywick.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    temporary_folder,
    resolve_working_folder,
)
from tallywick.sources.table import (
    BUCKETS_SETTING,
    Batch,
    TableLayout,
    Table,
    create_bucketed_table,
)
from tests.support.deliveries import FakeBroker
from tests.support.failures import crash_before_commit
from tests.support.plans import count_scanned_rows
from tests.support.results import list_data_files, sorted_rows

TENS_LAYOUT = TableLayout("tens", "id div 10", ["id"])


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/numbers", TENS_LAYOUT)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_skips_duplicate_batches(spark, table):
    for batch_number in (0, 1, 1, 0):
        table.append(
            spark.range(batch_number, batch_number + 1), Batch("feed", batch_number)
        )
    table.append(spark.range(5, 6), Batch("other feed", 0))
    assert ids(table.read()) == [0, 1, 5]


def test_replace_overwrites_matching_or_specified_partitions(spark, table):
    table.append(spark.range(0, 30, 5))
    snapshot_df = table.read()
    table.replace(spark.range(11, 12))
    assert ids(table.read()) == [0, 5, 11, 20, 25]
    table.replace(spark.range(0), ["2"])
    assert ids(table.read()) == [0, 5, 11]
    assert ids(snapshot_df) == [0, 5, 10, 15, 20, 25]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(0))
    assert table.read().dtypes == [("id", "bigint"), ("tens", "bigint")]


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    table.append(spark.range(3))
    with crash_before_commit("numbers"):
        table.overwrite(spark.range(5, 7))
    assert ids(table.read()) == [0, 1, 2]


def test_compaction_skips_compacted_files_until_threshold_is_reached(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tallywick.sources.table.COMPACT_AFTER_WRITES", 3)
    snapshots = []
    for number in range(9):
        table.append(spark.range(number // 2, number // 2 + 1))
        for _ in range(2):
            table.compact(lambda df: df.distinct())
        snapshots.append(list_data_files(Path(table.path)))
    assert [len(files) for files in snapshots] == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert snapshots[2] < snapshots[7]
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_purge_deletes_only_files_written_by_current_run(spark, table):
    table.append(spark.range(1))
    previous_run_files = list_data_files(Path(table.path))
    reopened_table = Table(spark, table.path, TENS_LAYOUT)
    reopened_table.overwrite(spark.range(1, 2))
    reopened_table.overwrite(spark.range(2, 3))
    unpurged_folders = reopened_table.purge()
    assert len(list_data_files(Path(table.path))) == 2
    assert all(
        path.exists() and str(path.parents[1]) in unpurged_folders
        for path in previous_run_files
    )


def test_table_preserves_original_partitioning(spark, table):
    table.append(spark.range(1))
    Table(spark, table.path, TableLayout("tens", "id div 2")).append(spark.range(9, 10))
    assert table.partitions() == {"0": 2}


def test_rows_move_between_partitions_and_older_versions_are_ignored(spark, table):
    target = SoftDeleteTable(table, ["key"])
    for values in (
        "('a', NULL, 5), ('b', 1, 15)",
        "('a', 3, 25), ('a', 2, 35)",
        "('a', 2, 5), ('c', 1, 16)",
    ):
        target.move(
            spark.sql(
                f"SELECT *, false AS is_deleted FROM VALUES {values} AS t(key, last_lsn, id)"
            )
        )
    assert sorted_rows(target.live()) == [("a", 3, 25), ("b", 1, 15), ("c", 1, 16)]


def test_row_reassigned_within_partition_is_not_returned_for_previous_owner(
    spark, tmp_path
):
    target = SoftDeleteTable(
        Table(spark, str(tmp_path), TableLayout("part", "0")), ["key"]
    )
    for values in (
        "('a', 1, 'first'), ('b', 1, 'first'), ('c', 1, 'first')",
        "('a', 2, 'second'), ('b', 2, NULL)",
    ):
        target.move(
            spark.sql(
                f"SELECT *, owner IS NULL AS is_deleted FROM VALUES {values} AS t(key, last_lsn, owner)"
            )
        )
    assert sorted_rows(
        target.live(KeyFilter(spark.sql("SELECT 'first' AS owner")))
    ) == [("c", 1, "first")]


@pytest.mark.parametrize("size", [200, 20_000])
def test_small_upsert_writes_only_updated_rows_and_lookup_prunes_files(
    spark, tmp_path, size
):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "40")
    target = UpsertTable(
        create_bucketed_table(session, str(tmp_path), "key"), ["key"], "version"
    )
    target.put(session.range(size).selectExpr("string(id) AS key", "0 AS version"))
    old_files = list_data_files(tmp_path)
    updates_df = session.range(10).selectExpr("string(id) AS key", "1 AS version")
    target.put(updates_df)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - old_files
        )
        == 10
    )

    matched_df = target.read(KeyFilter(updates_df.select("key")))
    assert (
        sorted_rows(matched_df) == sorted_rows(updates_df)
        and len(matched_df.inputFiles()) <= 20
    )
    assert target.read().selectExpr("count(*)", "sum(version)").first() == (size, 10)


def test_log_delivers_only_committed_rows_at_least_once(spark, tmp_path, compact_early):
    broker = FakeBroker()
    log = LogTable(spark, f"{tmp_path}/log", TENS_LAYOUT, broker)
    with crash_before_commit("log"):
        log.append(spark.range(99, 100), Batch("feed", 0))
    for batch_number in (0, 1, 1):
        log.append(
            spark.range(batch_number, batch_number + 1), Batch("feed", batch_number)
        )
    broker.is_down = True
    with pytest.raises(ConnectionError):
        log.append(spark.range(2, 3), Batch("feed", 2))

    log_without_sink = LogTable(spark, log.path, TENS_LAYOUT)
    for batch_number in (3, 4):
        log_without_sink.append(
            spark.range(batch_number, batch_number + 1), Batch("feed", batch_number)
        )
    broker.is_down = False
    for _ in range(2):
        LogTable(spark, log.path, TENS_LAYOUT, broker)
    assert [record.id for record in broker.records] == [0, 1, 2, 2, 3, 4]
    assert (
        len({record.record_id for record in broker.records}) == 5
        and len(log.folders()) < 5
    )


def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    row_count = 3_000_000
    table = create_bucketed_table(spark, str(tmp_path), "key")
    key_expr = "overlay(left(md5(string(id)), 17) PLACING '-' FROM 9) AS key"
    table.append(spark.range(row_count).selectExpr(key_expr))
    matched_df = KeyFilter(spark.range(1000).selectExpr(key_expr)).keep(
        table.read(), "key"
    )
    assert (
        len(matched_df.collect()) == 1000
        and count_scanned_rows(matched_df) < row_count / 5
    )

    no_match_df = KeyFilter(spark.range(-3, 0).selectExpr(key_expr)).keep(
        table.read(), "key"
    )
    assert no_match_df.collect() == [] and count_scanned_rows(no_match_df) == 0


def test_scratch_space_is_created_in_shared_folder(spark):
    with temporary_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get(SHARED_FOLDER_SETTING))
        assert ids(materialize(spark.range(2), scratch_dir)) == [0, 1]
    assert not Path(scratch_dir).exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        resolve_working_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records = spark.sql(
        "SELECT *, binary('k') AS key, binary('è') AS value, now() AS timestamp FROM VALUES "
        "('a', 0, 1L), ('b', 0, 1L), ('a', 1, 1L), ('a', 0, 2L) AS t(topic, `partition`, `offset`)"
    )
    messages = kafka.from_kafka_records(records, ["a", "b"])
    assert messages.columns == TXN_MESSAGES.columns
    assert (
        messages.filter("raw_json = 'è'").select("message_id").distinct().count() == 4
    )


def test_nested_kafka_values_serialize_to_json_preserving_nulls(spark):
    df = spark.sql(
        "SELECT 'c1' AS key, named_struct('w30AvgAmt', double(NULL)) AS value"
    )
    topic, key, value = kafka.to_kafka_records(df, "baselines").first()
    assert (topic, key, json.loads(value)) == ("baselines", "c1", {"w30AvgAmt": None})


def test_kafka_options_are_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.tallywick.kafka.bootstrap.servers", "broker.invalid:9092")
    session.conf.set("spark.tallywick.topics.txn_messages", "first, second")
    assert kafka.get_client_options(session) == {
        "kafka.bootstrap.servers": "broker.invalid:9092"
    }
    assert kafka.get_feed_topics(session, TXN_MESSAGES) == ["first", "second"]
    assert kafka.get_feed_topics(session, TRANSACTIONS) == []
    assert int(kafka.get_reader_options(session, ["first"])["maxOffsetsPerTrigger"]) > 0


@pytest.mark.parametrize("count", [1, 2, 5])
def test_each_key_matches_exactly_one_jdbc_range_predicate(spark, count):
    keys = ", ".join(
        f"('{uuid.UUID(int=value)}')" for value in (0, 2**127 - 1, 2**127, 2**128 - 1)
    )
    match_count_expr = " + ".join(
        f"int({predicate})"
        for predicate in jdbc.build_key_range_predicates("id", count)
    )
    assert spark.sql(
        f"SELECT DISTINCT {match_count_expr} FROM VALUES {keys} AS t(id)"
    ).collect() == [(1,)]


def test_jdbc_rows_are_cast_to_declared_types(spark, awkward_dir):
    profiles = Dataset(spark, awkward_dir).read(CRM_PROFILES)
    jdbc_df = profiles.selectExpr(
        "* EXCEPT (products_held)", "to_json(products_held) AS products_held"
    )
    assert sorted_rows(
        jdbc.cast_to_declared_types(jdbc_df, CRM_PROFILES)
    ) == sorted_rows(profiles)
