"""Tests for erasure, repair and retention of tables maintained by streaming jobs."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest

from tallywick.plans.changes.merge import Replica
from tallywick.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from tallywick.sources.removal import RemovalIncomplete
from tallywick.streaming import jobs
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import FakeBroker, write_input_rows, running
from tests.support.failures import crash_before_commit
from tests.support.results import (
    list_data_files,
    delete_reported_folders,
    read_stored_text,
)

SHORT_TRIGGER_INTERVAL = timedelta(seconds=0.2)


def test_erasure_is_enforced_in_running_stream_and_after_restart(spark, tmp_path):
    bank, output = Bank(), tmp_path / "out"
    customers = {
        name: bank.add(CUSTOMERS, customer_id=uid(name))
        for name in ("leaver", "stayer", "second")
    }
    payments = {
        name: bank.pay(name, parse_utc("2025-06-10"), -5, counterpart="shop")
        for name in customers
    }
    early_reassigned_card, late_reassigned_card = (
        bank.add(CARDS, customer_id=uid("stayer")) for _ in range(2)
    )
    bank.change(
        CARDS,
        "u",
        early_reassigned_card | {"customer_id": uid("leaver")},
        5,
        parse_utc("2025-06-05"),
    )
    run_erasure = partial(
        jobs.downstream_erasure, spark, bank.write(tmp_path), output=str(output)
    )

    with running(
        spark, partial(run_erasure, customer_ids=[], every=SHORT_TRIGGER_INTERVAL)
    ) as (query, job):
        query.processAllAvailable()
        assert uid("leaver") in read_stored_text(output / "baseline_cache")
        jobs.request_erasure(spark, str(output), customer_ids=[uid("leaver")])
        write_input_rows(
            bank,
            tmp_path,
            bank.change(
                CUSTOMERS, "r", customers["leaver"], 9, parse_utc("2025-06-20")
            ),
            bank.change(
                TRANSACTIONS, "u", payments["leaver"], 9, parse_utc("2025-07-20")
            ),
            bank.change(CARDS, "u", early_reassigned_card, 4, parse_utc("2025-06-04")),
            bank.change(
                CARDS,
                "u",
                late_reassigned_card | {"customer_id": uid("leaver")},
                6,
                parse_utc("2025-06-21"),
            ),
        )
        query.processAllAvailable()
    assert dict(job.result().select("customer_id", "replica_rows").collect()) == {
        uid("stayer"): 2,
        uid("second"): 2,
    }
    assert [
        path.name
        for path in output.iterdir()
        if uid("leaver") in read_stored_text(path)
    ] == ["erased_customers"]
    assert jobs.message_counts(spark, str(output)).selectExpr(
        "sum(good)", "sum(suppressed)"
    ).first() == (2, 3)

    write_input_rows(
        bank,
        tmp_path,
        bank.change(TRANSACTIONS, "c", payments["leaver"], 10, parse_utc("2025-07-21")),
    )
    with crash_before_commit("daily"):
        run_erasure(customer_ids=[uid("second")])
    with pytest.raises(RemovalIncomplete) as exc_info:
        run_erasure(customer_ids=[])
    delete_reported_folders(exc_info.value.folders, output)
    assert run_erasure(customer_ids=[]).collect() == [
        (uid("stayer"), 2, 1, -5, 1, 1, True, 1)
    ]
    assert [
        path.name
        for path in output.iterdir()
        if uid("second") in read_stored_text(path)
    ] == ["erased_customers"]


def test_resumed_snapshot_repairs_replica_and_stale_changes_are_ignored(
    spark, tmp_path
):
    bank = Bank()
    source = Bank()
    output = tmp_path / "out"
    snapshot_time = parse_utc("2025-08-01")
    rows = {
        name: bank.make(
            TRANSACTIONS, transaction_id=uid(name), amount=1, counterpart="IBAN made up"
        )
        for name in (
            "same",
            "replaced",
            "deleted",
            "inserted",
            "newer",
            "fleeting",
            "meanwhile",
        )
    }
    bank.rows[TRANSACTIONS] += [
        rows[name] for name in ("same", "replaced", "deleted", "newer", "meanwhile")
    ]
    source.rows[TRANSACTIONS] += [
        rows[name] for name in ("same", "inserted", "newer", "meanwhile")
    ]
    source.add(
        TRANSACTIONS,
        **rows["replaced"] | {"amount": 2, "transaction_date": parse_utc("2025-07-07")},
    )
    bank.change(TRANSACTIONS, "u", rows["newer"] | {"amount": 3}, 8, snapshot_time)
    run_replication = partial(
        jobs.masked_topic_replica,
        spark,
        bank.write(tmp_path / "in"),
        output=str(output),
    )
    options = {
        "output": str(output),
        "taken_at": snapshot_time,
        "chunks": 2,
        "sink": (broker := FakeBroker()),
    }
    run_resync = partial(
        jobs.replica_resync, spark, source.write(tmp_path / "source"), **options
    )
    run_replication()

    broker.is_down = True
    with pytest.raises(ConnectionError):
        run_resync()
    broker.is_down, first_chunk_files = False, list_data_files(
        output / "published/resync"
    )
    write_input_rows(
        bank,
        tmp_path / "in",
        bank.change(TRANSACTIONS, "d", rows["meanwhile"], 9, parse_utc("2025-08-02")),
    )
    with patch.object(
        Replica, "repair", side_effect=OSError("simulated")
    ), pytest.raises(OSError):
        run_replication()
    expected = {"same": 1, "replaced": 2, "deleted": None, "inserted": 1, "newer": 3}
    expected = {uid(name): (name, amount) for name, amount in expected.items()} | {
        uid("meanwhile"): ("newer", None)
    }
    assert {
        row.record_key: (row.outcome, row.measure) for row in run_resync().collect()
    } == expected
    assert first_chunk_files < (
        files := list_data_files(output)
    ) and "IBAN " not in read_stored_text(output)
    assert run_resync().count() == len(expected) and list_data_files(output) == files

    stale_changes = [
        bank.change(TRANSACTIONS, "u", rows[n], 7, parse_utc("2025-07-31"))
        for n in ("replaced", "deleted", "fleeting")
    ]
    write_input_rows(
        bank,
        tmp_path / "in",
        *stale_changes,
        bank.change(
            TRANSACTIONS, "u", rows["inserted"] | {"amount": 4}, 10, snapshot_time
        ),
    )
    amounts = {"same": 1, "replaced": 2, "inserted": 4, "newer": 3}
    assert dict(run_replication().select("record_key", "measure").collect()) == {
        uid(name): n for name, n in amounts.items()
    }


def test_running_ingest_deletes_expired_rows_and_later_run_reports_folders_for_cleanup(
    spark, tmp_path
):
    bank, output = Bank(), tmp_path / "out"
    for name, day in {"ancient": "2024-04-10", "recent": "2025-06-30"}.items():
        bank.pay(name, parse_utc(day), -1)

    def add_insert(name, txn_date, received_at):
        return bank.change(
            TRANSACTIONS,
            "c",
            Bank().pay(name, parse_utc(txn_date), -1),
            1,
            parse_utc(received_at),
        )

    def find_tables_containing(name):
        return {
            table
            for table in ("ledger", "daily")
            if uid(name) in read_stored_text(output / table)
        }

    run_ingest = partial(
        jobs.stream_ingest_expiry, spark, bank.write(tmp_path), output=str(output)
    )
    with running(spark, partial(run_ingest, every=SHORT_TRIGGER_INTERVAL)) as (
        query,
        _,
    ):
        assert find_tables_containing("ancient") == {"ledger", "daily"}
        retained_files = {
            path
            for path in list_data_files(output / "daily")
            if path.parent.name == "month=202506"
        }
        write_input_rows(bank, tmp_path, add_insert("live", "2025-07-14", "2025-07-14"))
        query.processAllAvailable()
        late_events = [
            add_insert("ancient", "2024-04-10", "2025-07-02"),
            add_insert("late", "2025-06-01", "2025-07-02"),
        ]
        write_input_rows(bank, tmp_path, *late_events)
        query.processAllAvailable()
        assert not find_tables_containing("ancient") and find_tables_containing(
            "live"
        ) == {"ledger", "daily"}
        assert (
            find_tables_containing("recent")
            == find_tables_containing("late")
            == {"daily"}
        )
        assert (
            retained_files < list_data_files(output)
            and not (output / "awaiting_removal").exists()
        )

    write_input_rows(bank, tmp_path, add_insert("next", "2025-08-01", "2025-08-01"))
    assert [
        str(row.day) for row in run_ingest().filter("table_name = 'ledger'").collect()
    ] == ["2025-08-01"]
    (report_path,) = (output / "awaiting_removal").glob("*.txt")
    delete_reported_folders(report_path.read_text().split(), output)
    assert find_tables_containing("live") == {"daily"}
