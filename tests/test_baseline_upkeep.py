"""Tests for baseline maintenance: ageing, rollups, local day boundaries and point-in-time scoring."""

from __future__ import annotations
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest

from tallywick.functions.dates import add_months
from tallywick.operators.skew import KeyFilter
from tallywick.plans.baselines import jobs
from tallywick.plans.baselines.publishing import BaselineCache
from tallywick.plans.baselines.records import build_baseline_messages
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.rollups.jobs import daily_metrics_backfill
from tallywick.plans.rollups.warehouse import ROLLUPS, Warehouse
from tallywick.schemas import TRANSACTIONS
from tallywick.streaming import jobs as streams
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import FakeBroker, write_input_rows
from tests.support.failures import crash_before_commit
from tests.support.results import list_data_files

NOW = datetime(2025, 7, 1, tzinfo=UTC)


def records(messages_df):
    """Collect baseline records keyed by customer, with computation and update timestamps set to None."""
    by_customer = {
        row.key: row.value.asDict(recursive=True) | {"computedAt": None}
        for row in messages_df.collect()
    }
    for profile in (
        profile
        for record in by_customer.values()
        for profile in record["counterparts"].values()
    ):
        profile["lastUpdateTs"] = None
    return by_customer


def test_ageing_republishes_only_due_baselines_and_cache_matches_full_rebuild(
    spark, tmp_path
):
    bank = Bank()
    output = tmp_path / "out"
    broker = FakeBroker()
    txn_dates = {
        "week": "2025-06-23",
        "quarter": "2025-04-01",
        "coming": "2025-07-01",
        "profile": "2024-06-30",
    }
    txn_dates |= {"gone": "2024-04-01", "idle": "2025-06-25", "far ahead": "2025-07-03"}
    for customer, txn_date in txn_dates.items():
        bank.pay(customer, parse_utc(txn_date), -10, counterpart="shop")
    run_ageing = partial(
        jobs.baseline_ageing,
        spark,
        bank.write(tmp_path),
        output=str(output),
        sink=broker,
    )
    run_times = [parse_utc("2025-06-30T22:30")]
    assert run_ageing(run_times=run_times, time_zone="UTC").isEmpty()
    with crash_before_commit("due_days"):
        run_ageing(run_times=run_times)
    assert run_ageing(run_times=run_times).count() == 5
    assert sorted(r.key for r in broker.records) == sorted(
        map(uid, ["week", "quarter", "coming", "profile", "gone"])
    )

    warehouse = Warehouse(spark, str(output), ROLLUPS)
    cached = records(BaselineCache(spark, str(output)).messages())
    expired = cached.pop(uid("gone"))
    assert (
        expired["w365Count"],
        expired["w30SumAmt"],
        expired["isColdStart"],
        expired["counterparts"],
    ) == (0, 0, 1, {})
    assert cached == records(
        build_baseline_messages(
            BaselineSnapshot(*map(warehouse.partials, ROLLUPS), NOW.date()), NOW
        )
    )
    files_before = list_data_files(output)
    run_ageing(run_times=run_times)
    assert list_data_files(output) == files_before and len(broker.records) == 5


def test_daily_metrics_handle_dst_and_warehouse_rejects_time_zone_mismatch(
    spark, tmp_path
):
    bank = Bank()
    options = {"output": f"{tmp_path}/out", "day_tz": "Europe/Rome"}
    for start_time in ("2025-03-28T23:00", "2025-10-24T22:00"):
        for hour in range(73):
            bank.pay("hourly", parse_utc(start_time) + timedelta(hours=hour), -1)
    daily_df = daily_metrics_backfill(
        spark, bank.write(tmp_path), **options
    ).selectExpr("string(day)", "txn_count")
    spring_counts = {
        "2025-03-29": 24,
        "2025-03-30": 23,
        "2025-03-31": 24,
        "2025-04-01": 2,
    }
    assert dict(daily_df.collect()) == spring_counts | {
        "2025-10-25": 24,
        "2025-10-26": 25,
        "2025-10-27": 24,
    }
    assert {path.parent.name for path in list_data_files(tmp_path / "out")} == {
        f"month=2025{m}" for m in ("03", "04", "10")
    }

    baseline_df = jobs.customer_baseline(
        spark, str(tmp_path), as_of=date(2025, 10, 26), **options
    )
    assert baseline_df.select("w30_count", "w365_count").collect() == [(49, 73 + 49)]
    with pytest.raises(ValueError, match="Europe/Rome"):
        jobs.customer_baseline(spark, str(tmp_path), output=options["output"])


def test_backdated_transaction_preserves_earlier_scores_and_publishing_resumes_after_failure(
    spark, tmp_path
):
    bank, broker = Bank(), FakeBroker()
    for _ in range(5):
        bank.pay("payer", parse_utc("2025-06-20"), -100)

    def add_insert_event(received_at, amount, event_time=None):
        row = Bank().pay(
            "payer",
            parse_utc(event_time or received_at),
            amount,
            transaction_id=uid(received_at),
        )
        return bank.change(TRANSACTIONS, "c", row, 1, parse_utc(received_at))

    def collect_scores(scores_df):
        return [
            (row.w90_min, row.label)
            for row in scores_df.orderBy("message_id").collect()
        ]

    for received_at in ("2025-07-02T10:01", "2025-07-02T10:04:59", "2025-07-02T10:05"):
        add_insert_event(received_at, -200)
    options = {"output": f"{tmp_path}/out", "sink": broker}
    run_scoring = partial(
        jobs.published_baseline_scoring, spark, bank.write(tmp_path), **options
    )
    with crash_before_commit("baselines"):
        run_scoring()
    assert broker.records == []
    broker.is_down = True
    with pytest.raises(ConnectionError):
        run_scoring()
    broker.is_down = False

    write_input_rows(
        bank,
        tmp_path,
        add_insert_event("2025-07-03", -5000, event_time="2025-06-01"),
        add_insert_event("2025-07-04", -400),
    )
    assert collect_scores(run_scoring()) == [
        (-100, "I-18"),
        (-100, "I-18"),
        (-200, None),
        (-200, "I-18"),
        (-5000, None),
    ]
    assert sorted(
        {r.record_id: r.value.w365Count for r in broker.records}.values()
    ) == [5, 7, 8, 9]

    jobs.customer_baseline(
        spark,
        str(tmp_path),
        output=f"{tmp_path}/other",
        computed_at=parse_utc("2025-07-03"),
    )
    scores_df = jobs.published_baseline_scoring(
        spark, str(tmp_path), published=f"{tmp_path}/other"
    )
    assert collect_scores(scores_df) == [(None, None)] * 3 + [(-100, "I-18")] * 2


def test_wall_clock_refresh_ages_inactive_customers_without_new_messages(
    spark, tmp_path
):
    bank, broker = Bank(), FakeBroker()
    bank.pay("idle", parse_utc("2025-06-01"), -10)
    bank.pay("unchanged", parse_utc("2025-06-29"), -10)
    for today in (date(2025, 7, 1), date(2025, 7, 2)):
        with patch.object(streams, "day_of", return_value=today):
            input_path = str(tmp_path) if broker.records else bank.write(tmp_path)
            streams.stream_baseline_refresh(
                spark, input_path, output=f"{tmp_path}/out", as_of=None, sink=broker
            )
    assert [(r.key, r.as_of, r.value.w30Count) for r in broker.records[2:]] == [
        (uid("idle"), date(2025, 7, 2), 0)
    ]
