"""Tests for rollup merging, repair and retention, and for approximate aggregates."""

from __future__ import annotations

import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallywick.config import SWEEP_TIME
from tallywick.functions.expressions import with_columns
from tallywick.plans.changes.decode import extract_change_facts
from tallywick.plans.facts import read_facts, filter_has_counterpart
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.plans.reports.jobs import rollup_summary, spend_percentiles
from tallywick.plans.rollups import jobs
from tallywick.plans.rollups.corrections import repair_daily_rollup
from tallywick.plans.rollups.metrics import (
    COUNTERPART_KEY,
    daily_rollup,
    merge_daily,
    rollup_breakdown,
)
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    DAILY,
    EXPORT_BATCH,
    LEDGER,
    ROLLUPS,
    Warehouse,
)
from tallywick.schemas import TRANSACTIONS, TXN_MESSAGES
from tallywick.sources.dataset import Dataset
from tallywick.sources.removal import RemovalIncomplete
from tallywick.sources.table import Batch
from tests.support.bank import DEMO_MASKING_KEY, Bank, parse_utc
from tests.support.failures import crash_before_commit
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    delete_reported_folders,
    run_sql,
    sorted_rows,
    read_stored_text,
)


def normalize_rollup(rollup):
    """Return sorted rollup rows with maps ordered by key and HLL sketches replaced by their estimates."""
    dtypes = dict(rollup.dtypes)
    exprs = {
        name: f"to_json(sort_array(map_entries({name})))"
        for name in dtypes
        if "map" in dtypes[name]
    }
    exprs |= {
        name: f"hll_sketch_estimate({name})"
        for name in dtypes
        if dtypes[name] == "binary"
    }
    exprs |= {name: f"to_json({name})" for name in dtypes if "struct" in dtypes[name]}
    return sorted_rows(
        with_columns(rollup, **exprs).select(
            sorted(dtypes.keys() - {"partial_count", "month"})
        )
    )


def test_merged_rollups_are_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallywick.sources.table.COMPACT_AFTER_WRITES", 2)
    facts = read_facts(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), ROLLUPS)
    batches = [
        facts.filter(f"pmod(hash(transaction_id), 3) = {number}") for number in range(3)
    ]
    warehouse.add(batches[0], Batch("split", 0))
    warehouse.add(batches[1], Batch("split", 1))
    with crash_before_commit("counterpart_daily"):
        warehouse.consolidate()
    warehouse.compact()
    warehouse.add(batches[2], Batch("split", 2))
    for store in ROLLUPS:
        assert normalize_rollup(warehouse.merged(store)) == normalize_rollup(
            store.build(facts)
        )

    grouped = with_columns(
        filter_has_counterpart(facts), part="pmod(hash(transaction_id), 3)"
    ).groupBy(*COUNTERPART_KEY)
    compacted = jobs.compact_counterpart_rollup(spark, str(tmp_path))
    assert sorted_rows(compacted.select(compacted.columns[:4])) == sorted_rows(
        grouped.agg(F.count_distinct("part"))
    )
    assert set(warehouse.tables[COUNTERPART_DAILY].partitions().values()) == {1}


def test_daily_rollup_merge_and_breakdown_scale_to_20000_categories(spark, tmp_path):
    bank = Bank()
    for number in range(20_000):
        bank.pay("someone", parse_utc("2025-06-20"), -number, f"category {number}")
    facts = read_facts(spark, bank.write(tmp_path))
    start_time = time.monotonic()
    atm_facts = with_columns(facts.filter("amount_cents % 200 = 0"), channel="'atm'")
    entries = rollup_breakdown(
        merge_daily(daily_rollup(facts).union(daily_rollup(atm_facts)))
    ).collect()
    categories = {
        f"category {n}": (100 * n * (2 - n % 2), 2 - n % 2) for n in range(20_000)
    }
    channels = {"pos": (None, 20_000), "atm": (None, 10_000)}
    assert {
        row.entry: (row.abs_amount_cents, row.txn_count) for row in entries
    } == categories | channels
    assert time.monotonic() - start_time < 30


def test_backfill_and_repair_are_idempotent(spark, awkward_dir, tmp_path):
    for job in (jobs.daily_metrics_backfill, jobs.corrected_daily_metrics):
        job(spark, awkward_dir, output=str(tmp_path))
        result = job(spark, awkward_dir, output=str(tmp_path))
        assert_same_rows(result, run_sql(awkward_dir, load_plain_sql(job.__name__)))


def test_retention_sweep_deletes_only_expired_rows_from_storage(spark, tmp_path):
    bank = Bank()
    cutoff = SWEEP_TIME - timedelta(days=14)
    output = tmp_path / "out"
    expired_times = [
        parse_utc("2024-03-31"),
        parse_utc("2024-04-10T23:59:59"),
        parse_utc("2024-04-11"),
        cutoff + timedelta(seconds=0.9),
    ]
    expired_ids = [
        bank.pay("someone", event_time, -1)["transaction_id"]
        for event_time in expired_times
    ]
    retained_ids = [
        bank.pay("someone", t, -1)["transaction_id"]
        for t in (cutoff + timedelta(seconds=1), SWEEP_TIME)
    ]
    warehouse = Warehouse(spark, str(output), [LEDGER, DAILY])
    warehouse.add(
        read_facts(spark, bank.write(tmp_path / "in"), DEMO_MASKING_KEY), EXPORT_BATCH
    )
    latest_month_files = {
        path for path in list_data_files(output) if "month=202507" in str(path)
    }

    with crash_before_commit("ledger"):
        warehouse.sweep(SWEEP_TIME)
    assert warehouse.merged(LEDGER).count() == 6
    warehouse.sweep(SWEEP_TIME)
    files_after_sweep = list_data_files(output)
    warehouse.sweep(SWEEP_TIME)

    assert latest_month_files < files_after_sweep == list_data_files(output)
    assert [
        txn_id
        for txn_id in expired_ids + retained_ids
        if txn_id in read_stored_text(output)
    ] == retained_ids
    assert (
        str(warehouse.merged(DAILY).selectExpr("min(day)").first()[0]) == "2024-04-11"
    )


def test_later_retention_sweep_reports_folders_for_manual_cleanup(spark, tmp_path):
    bank, output = Bank(), tmp_path / "out"
    expired_id, retained_id = (
        bank.pay("someone", parse_utc(day), -1)["transaction_id"]
        for day in ("2025-07-01", "2025-07-20")
    )
    run_sweep = partial(
        jobs.retention_sweep, spark, bank.write(tmp_path / "in"), output=str(output)
    )
    run_sweep()
    with pytest.raises(RemovalIncomplete) as exc_info:
        run_sweep(now=parse_utc("2025-07-25"))
    assert expired_id in read_stored_text(output)

    delete_reported_folders(exc_info.value.folders, within=output)
    assert (
        run_sweep(now=parse_utc("2025-07-25"))
        .filter("table_name = 'ledger'")
        .first()
        .rows_after
        == 1
    )
    assert expired_id not in read_stored_text(
        output
    ) and retained_id in read_stored_text(output)


@pytest.mark.parametrize("upkeep", ["sweep", "repair"])
def test_partial_rows_are_merged_after_partition_maintenance(spark, tmp_path, upkeep):
    bank = Bank()
    deleted_txn = bank.pay("someone", parse_utc("2024-04-01"), -1)
    bank.pay("someone", parse_utc("2024-04-20"), -1)
    bank.change(TRANSACTIONS, "d", deleted_txn, 1, parse_utc("2025-07-01"))
    data_dir = bank.write(tmp_path)
    facts = read_facts(spark, data_dir)
    warehouse = Warehouse(spark, f"{tmp_path}/out", [DAILY])
    for batch_number in range(2):
        warehouse.add(facts, Batch("twice", batch_number))
    if upkeep == "sweep":
        warehouse.sweep(SWEEP_TIME)
    else:
        repair_daily_rollup(
            warehouse,
            facts,
            extract_change_facts(Dataset(spark, data_dir).read(TXN_MESSAGES)),
        )
    assert [
        (row.day.day, row.txn_count) for row in warehouse.merged(DAILY).collect()
    ] == [(20, 2)]


def test_sketches_estimate_distinct_counterparts(spark, samples):
    exact_counts = run_sql(
        samples / "sf0.1",
        "SELECT customer_id, count(DISTINCT day), count(DISTINCT party) FILTER (age <= 30), "
        "count(DISTINCT party) FILTER (age <= 90), count(DISTINCT party) "
        f"FROM ({load_plain_sql('aged')}) GROUP BY customer_id",
    )
    estimates = jobs.distinct_counterparts_sketch(spark, str(samples / "sf0.1"))
    for estimate, expected in zip(
        sorted_rows(estimates), sorted_rows(exact_counts), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.02)


def test_rollup_summary(spark, samples, tmp_path):
    statement = (
        "SELECT count(*), count(DISTINCT customer_id), min(day), max(day) FROM ({})"
    )
    (expected,) = sorted_rows(
        run_sql(
            samples / "sf0.1",
            statement.format(load_plain_sql("daily_metrics_backfill")),
        )
    )
    summary = rollup_summary(spark, str(samples / "sf0.1")).first()
    assert summary == (expected[0], pytest.approx(expected[1], rel=0.02), *expected[2:])
    assert rollup_summary(spark, Bank().write(tmp_path)).first() == (0, 0, None, None)


def test_spend_percentiles_are_observed_values_within_rank_tolerance(spark, samples):
    statement = "SELECT merchant_category, channel, list(-amount) FROM bank_transactions WHERE amount < 0"
    groups = {
        row[:2]: row[2]
        for row in sorted_rows(run_sql(samples / "sf0.1", f"{statement} GROUP BY ALL"))
    }
    report = spend_percentiles(spark, str(samples / "sf0.1")).collect()
    assert {row[:2] for row in report} == groups.keys()
    for row in report:
        amounts = groups[row[:2]]
        assert (row.debit_count, row.max_size) == (len(amounts), max(amounts))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / len(amounts)
                <= quantile + 0.002
            )
            assert (
                sum(amount <= estimate for amount in amounts) / len(amounts)
                >= quantile - 0.002
            )
