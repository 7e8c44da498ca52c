"""Streams converge to their single-run result regardless of late or out-of-order input."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest
from tallywick.plans.rules.scoring import Scoring
from tallywick.schemas import CARDS
from tallywick.streaming import jobs
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import FakeBroker, write_input_rows

pytestmark = pytest.mark.usefixtures("compact_early")


def test_alerts_handle_future_timestamp_out_of_order_change_and_six_month_delay(
    spark, tmp_path
):
    bank = Bank()
    card = bank.add(
        CARDS, customer_id=uid("holder"), plafond_limit=100, plafond_used=10
    )
    on_time_payment, *_ = (
        bank.pay("holder", parse_utc(time), -1)
        for time in ("2025-06-02T00:01", "2025-12-20", "2999-01-01")
    )
    bank.change(CARDS, "u", card, 2, parse_utc("2025-06-20"))
    run_alerts = partial(
        jobs.stream_card_limit_alerts,
        spark,
        bank.write(tmp_path),
        output=f"{tmp_path}/out",
    )
    assert run_alerts().isEmpty()

    late_payment = bank.pay("holder", parse_utc("2025-06-05"), -1)
    write_input_rows(
        bank,
        tmp_path,
        late_payment,
        bank.change(
            CARDS, "u", card | {"plafond_used": 95}, 1, parse_utc("2025-06-02")
        ),
    )
    alerts = run_alerts(final=True).select("transaction_id", "state_lsn").collect()
    assert sorted(alerts) == sorted(
        (row["transaction_id"], 1) for row in (on_time_payment, late_payment)
    )


def test_late_match_after_final_run_retracts_unmatched_outcome(spark, tmp_path):
    bank, broker = Bank(), FakeBroker()
    first, second = (
        bank.pay("someone", parse_utc("2025-01-31T23:59:59") + timedelta(days=n), -1)
        for n in (0, 300)
    )
    options = {"output": f"{tmp_path}/out", "final": True, "sink": broker}
    run_join = partial(
        jobs.stream_interval_join, spark, bank.write(tmp_path), **options
    )
    assert [row.match_kind for row in run_join().collect()] == ["txnOnly"] * 2

    late_event = bank.visit("someone", parse_utc("2025-02-01T00:00:04"))
    for _ in range(2):
        write_input_rows(bank, tmp_path, late_event)
        outcomes = run_join().select("transaction_id", "gap_us").collect()
        assert sorted(outcomes) == sorted(
            [(first["transaction_id"], 5_000_000), (second["transaction_id"], None)]
        )
    updates = sorted(
        (update.value.match_kind, update.value.change) for update in broker.records[2:]
    )
    assert updates == [("joined", "new"), ("txnOnly", "withdrawn")]


def test_wire_transfer_arriving_years_late_matches_app_event(spark, tmp_path):
    bank = Bank()
    for day in ("2021-03-01", "2025-06-01"):
        bank.visit("someone", parse_utc(day))
    run_profile = partial(
        jobs.stream_customer_profile,
        spark,
        bank.write(tmp_path),
        output=f"{tmp_path}/out",
    )
    run_profile()
    write_input_rows(
        bank,
        tmp_path,
        bank.pay("someone", parse_utc("2021-03-01T00:00:10"), -1, channel="wire"),
    )
    assert run_profile().select("wires_30d", "app_wires_30d").collect() == [(1, 1)]


def test_restart_with_different_baseline_day_rescores_all_events(spark, tmp_path):
    bank = Bank()
    for day in range(1, 8):
        bank.pay("newcomer", parse_utc(f"2025-06-0{day}"), -1)
    run_enrichment = partial(
        jobs.stream_enriched_events,
        spark,
        bank.write(tmp_path),
        output=f"{tmp_path}/out",
    )
    assert [row.is_cold_start for row in run_enrichment().collect()] == [1] * 7
    assert [
        row.is_cold_start
        for row in run_enrichment(
            final=True, scoring=Scoring(date(2025, 6, 6))
        ).collect()
    ] == [0]
