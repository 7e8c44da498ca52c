"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and crashes."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywick.plans.baselines.publishing import open_baseline_log
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.schemas import ACCOUNTS, ENTITY_CHANGES, TRANSACTIONS
from tallywick.sources.dataset import FILES_PER_BATCH_SETTING
from tallywick.streaming import jobs
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import (
    EVENT_TABLES,
    MESSAGE_TABLES,
    FakeBroker,
    write_input_half,
    running,
)
from tests.support.failures import crash_before_commit
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    run_sql,
    sorted_rows,
)

pytestmark = pytest.mark.usefixtures("compact_early")


@pytest.mark.parametrize(
    "job", [jobs.stream_interval_join, jobs.stream_card_limit_alerts]
)
def test_bounded_input_result_is_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path, job
):
    for half in (0, 1):
        input_dir = write_input_half(tmp_path, (*EVENT_TABLES, *MESSAGE_TABLES), half)
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    assert_same_rows(
        job(session, input_dir), run_sql(awkward_dir, load_plain_sql(job.__name__))
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    input_dir = write_input_half(tmp_path / "in", MESSAGE_TABLES, 0)
    interval = timedelta(seconds=0.2)
    with running(
        spark,
        partial(
            jobs.raw_ledger_sink,
            spark,
            input_dir,
            output=f"{tmp_path}/out",
            every=interval,
        ),
    ) as stream:
        query, job = stream
        query.processAllAvailable()
        write_input_half(tmp_path / "in", MESSAGE_TABLES, 1)
        query.processAllAvailable()
    assert_same_rows(
        job.result(), run_sql(awkward_dir, load_plain_sql("raw_ledger_sink"))
    )
    for path in list_data_files(tmp_path / "out/ledger"):
        sort_keys = [
            (row["customer_id"], row["transaction_date"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_second_stream_writing_to_same_warehouse_is_rejected(
    spark, awkward_dir, tmp_path
):
    jobs.raw_ledger_sink(spark, awkward_dir, output=str(tmp_path))
    with pytest.raises(StreamingQueryException, match="count twice"):
        jobs.ingest_fanout(spark, awkward_dir, output=str(tmp_path))


def test_cdc_messages_are_redelivered_with_same_ids_after_sink_outage(
    spark, awkward_dir, tmp_path
):
    broker = FakeBroker()
    run_capture = partial(
        jobs.capture_changes, spark, awkward_dir, output=str(tmp_path), sink=broker
    )
    broker.is_down = True
    with pytest.raises(StreamingQueryException, match="simulated"):
        run_capture()
    first_attempt, broker.records, broker.is_down = broker.records, [], False
    assert run_capture().count() == sum(
        record.value is not None for record in broker.records
    )
    assert len({record.record_id for record in first_attempt}) == len(
        first_attempt
    ) and set(first_attempt) == set(broker.records)


def test_holdings_update_when_account_owner_changes(spark, tmp_path):
    bank, sent_batches = Bank(), []
    account = bank.add(ACCOUNTS, customer_id=uid("seller"), current_balance=10)
    bank.add(ACCOUNTS, customer_id=uid("bystander"))
    bank.pay("seller", parse_utc("2025-06-10"), 5, account_id=account["account_id"])
    options = {
        "output": f"{tmp_path}/out",
        "sink": lambda df: sent_batches.append(df.select("key", "value").collect()),
    }
    jobs.stream_customer_holdings(spark, bank.write(tmp_path), **options)

    owner_change = bank.change(
        ACCOUNTS,
        "u",
        account | {"customer_id": uid("buyer")},
        1,
        parse_utc("2025-06-05"),
    )
    holdings = jobs.stream_customer_holdings(
        spark, bank.write(tmp_path, lambda _, row: row is owner_change), **options
    )
    assert dict(holdings.select("customer_id", "balance").collect()) == {
        uid("buyer"): 15,
        uid("bystander"): 0,
    }
    assert {key: value and value.balance for key, value in sent_batches[1]} == {
        uid("seller"): None,
        uid("buyer"): 15,
    }


def test_cache_retains_latest_committed_baseline_across_restarts(spark, tmp_path):
    def publish(values_sql):
        value_expr = (
            "named_struct('customerId', key, 'computedAt', '1', 'w30Count', n) AS value"
        )
        records = spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(key, day, n)")
        open_baseline_log(spark, str(tmp_path)).append(
            records.selectExpr("key", "date(day) AS as_of", value_expr)
        )

    for values_sql in (
        "('a', '2025-06-02', 2), ('b', '2020-01-01', 1)",
        "('a', '2025-06-01', 9), ('c', '2025-06-03', 3)",
    ):
        publish(values_sql)
        with crash_before_commit("baselines"):
            publish("('a', '2025-06-30', 99)")
        cached_baselines = jobs.stream_baseline_cache(
            spark, str(tmp_path), output=f"{tmp_path}/out"
        )
    assert sorted_rows(cached_baselines.select("customer_id", "w30_count")) == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]
    broker = FakeBroker()
    jobs.relay_baselines(spark, str(tmp_path), output=f"{tmp_path}/relay", sink=broker)
    assert sorted(record.value.w30Count for record in broker.records) == [1, 2, 3, 9]
