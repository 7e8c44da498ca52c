"""Tests for feature jobs using hand-built event timelines."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from tallywick.plans.facts import read_facts
from tallywick.plans.features import jobs
from tallywick.plans.features.context import with_market_readings
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.schemas import ACCOUNTS, MARKET_DATA
from tallywick.sources.dataset import Dataset
from tests.support.bank import Bank, parse_utc, uid
from tests.support.results import assert_same_rows, run_sql

NOON = parse_utc("2025-06-15T12:00:00")


def test_transactions_join_app_events_within_five_seconds(spark, tmp_path):
    bank = Bank()
    unmatched_kinds = ["appOnly", "txnOnly"]
    expected = {
        2: ["joined"],
        3: ["joined"],
        -5: ["joined"],
        5.000001: unmatched_kinds,
        6: unmatched_kinds,
        10: unmatched_kinds,
    }
    for gap in expected:
        bank.pay(str(gap), NOON, -1)
        bank.visit(str(gap), NOON + timedelta(seconds=gap))
    bank.pay("never in the app", NOON, -1)
    bank.visit("never pays", NOON)
    expected |= {"never in the app": ["txnOnly"], "never pays": ["appOnly"]}

    outcomes = jobs.txn_app_outcomes(spark, bank.write(tmp_path)).collect()
    for name, match_kinds in expected.items():
        assert (
            sorted(row.match_kind for row in outcomes if row.customer_id == uid(name))
            == match_kinds
        )


def test_running_balance_resets_strictly_after_each_snapshot(spark, tmp_path):
    bank, hour = Bank(), timedelta(hours=1)
    account = bank.add(ACCOUNTS, current_balance=100, updated_at=NOON)
    bank.change(
        ACCOUNTS, "u", account | {"current_balance": Decimal(500)}, 1, NOON + 2 * hour
    )
    payments = [
        bank.pay("owner", NOON + n * hour, -10, account_id=account["account_id"])
        for n in range(4)
    ]
    balances_df = jobs.running_balance(spark, bank.write(tmp_path)).select(
        "transaction_id", "balance"
    )
    balances = dict(balances_df.collect())
    assert [balances[payment["transaction_id"]] for payment in payments] == [
        None,
        90,
        80,
        490,
    ]


def test_market_context_matches_sql_above_broadcast_threshold(spark, awkward_dir):
    market_df = Dataset(spark, awkward_dir).read(MARKET_DATA)
    expected = run_sql(awkward_dir, load_plain_sql("market_context"))
    result_df = with_market_readings(
        read_facts(spark, awkward_dir), market_df, max_broadcast=0
    )
    assert_same_rows(result_df.select(expected.column_names), expected)
