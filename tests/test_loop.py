"""The live loop enriches every event once, against a baseline that excludes that event."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from tallywick.schemas import TRANSACTIONS, TXN_MESSAGES
from tallywick.streaming import jobs
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import write_input_rows

pytestmark = pytest.mark.usefixtures("compact_early")


def test_backlog_uses_previous_day_baseline_and_current_payment_uses_cache(
    spark, tmp_path
):
    bank, txn_ids = Bank(), []

    def insert_payment(event_time, amount, payer="payer"):
        txn_ids.append(uid(len(txn_ids)))
        row = Bank().pay(
            payer,
            parse_utc(event_time),
            amount,
            "rent",
            counterpart="landlord",
            transaction_id=txn_ids[-1],
        )
        return bank.change(
            TRANSACTIONS,
            "c",
            row,
            len(txn_ids),
            max(parse_utc(event_time), parse_utc("2025-07-10")),
        )

    for day, amount in [
        *[("2025-07-10", -100)] * 6,
        ("2025-07-11", -150),
        ("2024-01-01", -1),
    ]:
        insert_payment(day, amount)
    for _ in range(6):
        insert_payment("2025-07-11T08:00", -100, "early bird")
    run_loop = partial(
        jobs.live_enrichment_loop, spark, bank.write(tmp_path), output=f"{tmp_path}/out"
    )
    backlog = run_loop().collect()
    assert sorted(row.event_id for row in backlog) == sorted(txn_ids)
    assert [row.event_id for row in backlog if "I-01" in row.detected_patterns] == [
        txn_ids[6]
    ]

    write_input_rows(
        bank, tmp_path, insert_payment("2025-07-11T09:00", -150, "early bird")
    )
    (current_event,) = set(run_loop(final=True).collect()) - set(backlog)
    assert (current_event.event_id, current_event.baseline_date) == (
        txn_ids[-1],
        date(2025, 7, 11),
    )
    assert "I-01" in current_event.detected_patterns
