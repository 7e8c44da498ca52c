"""Tests for customer erasure in streaming jobs that maintain ledgers, rollups, baselines and replicas."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest

from tallywick.plans.rollups.warehouse import DAILY, Warehouse
from tallywick.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from tallywick.sources.removal import RemovalIncomplete
from tallywick.sources.table import BUCKETS_SETTING
from tallywick.streaming import jobs
from tallywick.streaming.runner import stream_settings
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import FakeBroker, write_input_rows, running
from tests.support.results import delete_reported_folders, read_stored_text


def add_payment_change(bank, name, amount=-1):
    payment = Bank().pay(
        name,
        parse_utc("2025-07-02"),
        amount,
        counterpart="shop",
        transaction_id=uid((name, amount)),
    )
    return bank.change(TRANSACTIONS, "c", payment, 1, parse_utc("2025-07-02"))


def find_outputs_containing_customer(name, output):
    return {
        path.name for path in output.iterdir() if uid(name) in read_stored_text(path)
    }


def rerun_after_manual_cleanup(job, output):
    """Expect the job to fail on erased rows in an earlier run's files, then delete the reported folders and rerun."""
    with pytest.raises(RemovalIncomplete) as exc_info:
        job()
    delete_reported_folders(exc_info.value.folders, output)
    return job()


def test_erasure_request_without_consuming_stream_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no stream"):
        jobs.request_erasure(spark, str(tmp_path), customer_ids=[uid("leaver")])
    assert not list(tmp_path.iterdir())


def test_incomplete_erasure_does_not_block_later_requests_and_remaining_rows_stay_merged(
    spark, tmp_path
):
    bank, output = Bank(), tmp_path / "out"
    for name in ("first", "second", "stayer"):
        add_payment_change(bank, name)
    run_ingest = partial(
        jobs.stream_daily_metrics, spark, bank.write(tmp_path), output=str(output)
    )
    run_ingest()
    write_input_rows(bank, tmp_path, add_payment_change(bank, "stayer", -2))
    run_ingest()

    for name in ("first", "second"):
        jobs.request_erasure(spark, str(output), customer_ids=[uid(name)])
    with pytest.raises(RemovalIncomplete):
        run_ingest()
    daily_df = Warehouse(spark, str(output), [DAILY]).merged(DAILY)
    assert daily_df.select(
        "customer_id", "txn_count", "amount_sum_cents"
    ).collect() == [(uid("stayer"), 2, -300)]


def test_erasure_propagates_from_running_baseline_refresh_to_downstream_cache(
    spark, tmp_path
):
    bank = Bank()
    broker = FakeBroker()
    output = tmp_path / "out"
    cache_dir = tmp_path / "cache"
    for name in ("leaver", "stayer"):
        add_payment_change(bank, name)
    options = {
        "output": str(output),
        "every": timedelta(seconds=0.2),
        "as_of": date(2025, 7, 3),
        "sink": broker,
    }
    update_cache = partial(
        jobs.stream_baseline_cache, spark, str(output), output=str(cache_dir)
    )

    with running(
        spark,
        partial(jobs.stream_baseline_refresh, spark, bank.write(tmp_path), **options),
    ) as (query, job):
        query.processAllAvailable()
        update_cache()
        write_input_rows(
            bank,
            tmp_path,
            add_payment_change(bank, "leaver", -2),
            add_payment_change(bank, "stayer", -2),
        )
        query.processAllAvailable()
        assert find_outputs_containing_customer("leaver", output) == {
            "daily",
            "counterpart_daily",
            "window_totals",
            "baselines",
        }
        jobs.request_erasure(spark, str(output), customer_ids=[uid("leaver")])
        broker.records.clear()
        write_input_rows(
            bank,
            tmp_path,
            add_payment_change(bank, "leaver", -2),
            add_payment_change(bank, "stayer", -4),
        )
        query.processAllAvailable()
    assert job.result().select("customer_id", "w30_count", "w30_sum").collect() == [
        (uid("stayer"), 3, -7)
    ]
    assert find_outputs_containing_customer("leaver", output) == {"erased_customers"}
    assert [record.key for record in broker.records] == [uid("stayer")]
    counts = jobs.message_counts(spark, str(output))
    assert counts.selectExpr(
        "sum(good)", "sum(rejected)", "sum(suppressed)"
    ).first() == (5, 0, 1)

    assert rerun_after_manual_cleanup(update_cache, cache_dir).select(
        "customer_id", "w30_count"
    ).collect() == [(uid("stayer"), 3)]
    assert not find_outputs_containing_customer("leaver", cache_dir)


def test_scheduled_refresh_applies_erasure_and_caches_one_record_per_remaining_customer(
    spark, tmp_path
):
    bank = Bank()
    output = tmp_path / "out"
    now = parse_utc("2025-07-02T00:01")
    for name in ("leaver", "stayer"):
        bank.pay(name, parse_utc("2025-06-20"), -5)
        add_payment_change(bank, name)
    run_refresh = partial(
        jobs.incremental_baseline,
        spark,
        bank.write(tmp_path),
        output=str(output),
        now=now,
    )
    with stream_settings(spark, {BUCKETS_SETTING: "1"}):
        run_refresh()
    jobs.request_erasure(spark, str(output), customer_ids=[uid("leaver")])
    assert rerun_after_manual_cleanup(run_refresh, output).select(
        "customer_id", "w30_count"
    ).collect() == [(uid("stayer"), 2)]
    assert find_outputs_containing_customer("leaver", output) == {"erased_customers"}


def test_change_log_suppresses_redelivered_messages_for_erased_customer(
    spark, tmp_path
):
    bank, output = Bank(), tmp_path / "out"
    for name in ("leaver", "stayer"):
        add_payment_change(bank, name)
    run_ingest = partial(
        jobs.stream_change_log, spark, bank.write(tmp_path), output=str(output)
    )
    run_ingest()
    jobs.request_erasure(spark, str(output), customer_ids=[uid("leaver")])
    write_input_rows(bank, tmp_path, add_payment_change(bank, "leaver"))
    assert rerun_after_manual_cleanup(run_ingest, output).select(
        "customer_id"
    ).collect() == [(uid("stayer"),)]
    assert find_outputs_containing_customer("leaver", output) == {"erased_customers"}


def test_cdc_messages_and_resync_do_not_restore_erased_customer_to_replica(
    spark, tmp_path
):
    bank, output = Bank(), tmp_path / "out"
    for name in ("leaver", "stayer"):
        bank.add(CUSTOMERS, customer_id=uid(name))
        bank.pay(name, parse_utc("2025-06-20"), -5)
    card = bank.add(CARDS, customer_id=uid("stayer"))
    input_dir = bank.write(tmp_path / "in")
    run_replication = partial(
        jobs.masked_topic_replica, spark, input_dir, output=str(output)
    )
    run_replication()

    jobs.request_erasure(spark, str(output / "replica"), customer_ids=[uid("leaver")])
    owner_change = bank.change(
        CARDS, "u", card | {"customer_id": uid("leaver")}, 5, parse_utc("2025-07-02")
    )
    write_input_rows(
        bank, tmp_path / "in", owner_change, add_payment_change(bank, "leaver")
    )
    with pytest.raises(RemovalIncomplete) as exc_info:
        run_replication()
    delete_reported_folders(exc_info.value.folders, output)
    report = jobs.replica_resync(
        spark, input_dir, output=str(output), taken_at=parse_utc("2025-07-01"), chunks=1
    )
    assert sorted(
        report.select("source_table", "outcome", "customer_id").collect()
    ) == [
        ("bank_transactions", "same", uid("stayer")),
        ("cards", "newer", None),
        ("customers", "same", uid("stayer")),
    ]
    assert find_outputs_containing_customer("leaver", output / "replica") == {
        "erased_customers"
    }
    assert jobs.message_counts(spark, str(output / "replica")).selectExpr(
        "sum(suppressed)"
    ).first() == (2,)
