"""Tests for publishing and refreshing baseline records."""

from __future__ import annotations

import hmac
import json
from datetime import date, timedelta

import pytest

from tallywick.config import EXPORT_DAY, REFRESH_TIME
from tallywick.plans.baselines import jobs
from tallywick.plans.baselines.publishing import (
    BaselineCache,
    BaselinePublisher,
    RefreshCounts,
)
from tallywick.plans.baselines.records import (
    build_baseline_messages,
    extract_published_profiles,
)
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import read_facts
from tallywick.plans.rollups.warehouse import (
    COUNTERPART_DAILY,
    EXPORT_BATCH,
    ROLLUPS,
    FactExport,
    Warehouse,
)
from tallywick.plans.rules.scorer import PROFILE_FEATURES
from tallywick.sources import kafka
from tallywick.sources.table import Batch
from tallywick.streaming.jobs import incremental_baseline
from tests.support.bank import DEMO_MASKING_KEY, Bank, parse_utc, uid
from tests.support.results import list_data_files, read_json_lines, sorted_rows
from tests.support.scenarios import NOW, add_home_saver


def test_published_record_has_expected_metrics_for_regular_saver(spark, tmp_path):
    bank, output = Bank(), tmp_path / "out"
    add_home_saver(bank, "saver")
    bank.pay("newcomer", NOW - timedelta(days=200), -5)
    jobs.customer_baseline(
        spark,
        bank.write(tmp_path),
        output=str(output),
        as_of=NOW.date(),
        computed_at=NOW,
    )
    records = {
        message["key"]: message["value"]
        for message in read_json_lines(output / "baselines")
    }

    saver = records[uid("saver")]
    expected = {
        "customerId": uid("saver"),
        "computedAt": "1718452800000",
        "isColdStart": 0,
        **dict(
            w30Count=4,
            w30SumAmt=2099.90,
            w30AvgAmt=524.98,
            w30StdDev=1468.21,
            w30MinAmt=-850,
        ),
        **dict(
            w90Count=11,
            w90SumAmt=5099.90,
            w90AvgAmt=463.63,
            w90StdDev=1577.70,
            w90MaxAmt=3000,
        ),
        **dict(w365Count=26, w365SumAmt=5969.90, w365AvgAmt=229.61, w365StdDev=1534.58),
        **dict(w30WeeklySums=[0, 3000, -850, -50.10], w30WeeklySlope=-50.10),
        **dict(
            w180MonthlySums=[250, 320, 300, 1200, 1800, 2099.90],
            w180MonthlySlope=416.84,
        ),
        **dict(w90MonthlySums=[1200, 1800, 2099.90], w90MonthlySlope=449.95),
        "merchantCatAmounts30d": {
            "salary_income": 3000,
            "utilities": 850,
            "grocery": 50.10,
        },
        "merchantCatCounts30d": {"salary_income": 1, "utilities": 1, "grocery": 2},
        "channelCounts30d": {"wire": 1, "sepa_dd": 1, "pos": 2},
        "estimatedMonthlyIncome": 3000,
        "distinctCounterparts30d": 3,
    }
    assert len(saver) == 36 and {name: saver[name] for name in expected} == expected
    assert saver["merchantCatAvgAmounts90d"]["grocery"] == 225.02

    utility_profile = saver["counterparts"][
        hmac.new(DEMO_MASKING_KEY.encode(), b"utility", "sha256").hexdigest()
    ]
    assert len(utility_profile) == 19
    assert (
        utility_profile["direction"] == "OUTBOUND" and utility_profile["isSubscription"]
    )
    assert utility_profile["avgIntervalDays"] == 30
    assert (
        utility_profile["expectedNextDate"]
        == parse_utc("2024-07-02").timestamp() * 1000
    )

    new_customer = records[uid("newcomer")]
    assert (
        new_customer["isColdStart"],
        new_customer["w30MinAmt"],
        new_customer["w30AvgAmt"],
    ) == (1, 0, None)
    assert new_customer["counterparts"] == new_customer["channelCounts30d"] == {}


def test_profiles_round_trip_through_cache(spark, awkward_dir, tmp_path):
    snapshot = BaselineSnapshot.of_facts(read_facts(spark, awkward_dir), EXPORT_DAY)
    columns = ["customer_id", "counterpart", "expected_next", *PROFILE_FEATURES]
    expected = sorted_rows(snapshot.profiles.select(columns))
    cache = BaselineCache(spark, str(tmp_path))
    for day in ("2025-07-01", "2025-07-02"):
        cache.put(build_baseline_messages(snapshot, parse_utc(day)))
        assert (
            sorted_rows(extract_published_profiles(cache.messages()).select(columns))
            == expected
        )


def test_single_record_includes_all_25000_counterparts(spark, tmp_path):
    bank, sent_records = Bank(), []
    for index in range(25_000):
        bank.pay(
            "wholesaler", parse_utc("2025-06-20"), -1, counterpart=f"supplier {index}"
        )

    def sink(df):
        sent_records.extend(kafka.to_kafka_records(df, "baselines").collect())

    result_df = jobs.customer_baseline(
        spark, bank.write(tmp_path), output=f"{tmp_path}/out", sink=sink
    )
    (log_record,), (kafka_record,) = (
        read_json_lines(tmp_path / "out/baselines"),
        sent_records,
    )
    assert (
        len(log_record["value"]["counterparts"])
        == result_df.first().profile_count
        == 25_000
    )
    assert (kafka_record.key, json.loads(kafka_record.value)) == (
        uid("wholesaler"),
        log_record["value"],
    )


def test_rerun_includes_new_input(spark, tmp_path):
    bank = Bank()
    new_data = Bank()
    output = f"{tmp_path}/out"
    bank.pay("known", parse_utc("2025-06-20"), -1)
    jobs.customer_baseline(spark, bank.write(tmp_path), output=output)
    for name in ("known", "new"):
        new_data.pay(name, parse_utc("2025-07-02"), -1)
    result_df = jobs.customer_baseline(
        spark, new_data.write(tmp_path), output=output, as_of=date(2025, 7, 2)
    )
    assert dict(result_df.select("customer_id", "w30_count").collect()) == {
        uid("known"): 2,
        uid("new"): 1,
    }


def test_rollups_with_streamed_data_reject_different_export_or_masking_key(
    spark, awkward_dir, tmp_path
):
    export = FactExport.read(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), [COUNTERPART_DAILY])
    warehouse.load(export)
    warehouse.add(export.facts.limit(1), Batch("stream", 0))
    warehouse.load(FactExport.read(spark, awkward_dir))
    with pytest.raises(ValueError, match="another export"):
        warehouse.load(FactExport.read(spark, awkward_dir, "another made-up key"))


def test_customer_with_inconsistent_rollups_is_counted_as_failed_and_not_published(
    spark, tmp_path
):
    bank = Bank()
    for name in ("sound", "torn"):
        bank.pay(name, parse_utc("2025-06-20"), -5, counterpart="shop")
    facts_df = read_facts(spark, bank.write(tmp_path))
    output = f"{tmp_path}/out"
    warehouse = Warehouse(spark, output, ROLLUPS)
    warehouse.add(facts_df, EXPORT_BATCH)
    partial_write_df = facts_df.filter(f"customer_id = '{uid('torn')}'")
    Warehouse(spark, output, [COUNTERPART_DAILY]).add(
        partial_write_df, Batch("ingest", 0)
    )

    publisher = BaselinePublisher(warehouse)
    assert publisher.publish(EXPORT_DAY, parse_utc("2025-07-01")) == RefreshCounts(
        published=1, failed=1
    )
    assert [row.key for row in publisher.log.read().collect()] == [uid("sound")]


def test_repeated_or_idle_refresh_is_noop(spark, awkward_dir, tmp_path):
    initial_rows = sorted_rows(
        incremental_baseline(spark, awkward_dir, output=str(tmp_path))
    )
    refreshed_ids = {row[0] for row in initial_rows if row[1] == date(2025, 9, 30)}
    assert 0 < len(refreshed_ids) < len(initial_rows)
    assert {
        message["key"] for message in read_json_lines(tmp_path / "baselines")
    } == refreshed_ids

    files_before = list_data_files(tmp_path)
    for now in (REFRESH_TIME, REFRESH_TIME + timedelta(days=30)):
        rerun_df = incremental_baseline(
            spark, awkward_dir, output=str(tmp_path), now=now
        )
        assert sorted_rows(rerun_df) == initial_rows
    assert list_data_files(tmp_path) == files_before
