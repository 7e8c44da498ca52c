"""Tests for the feature stream's keyed state: the state store, state slices and timers."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from tallywick.streaming import jobs
from tallywick.streaming.features import stream
from tests.support.bank import Bank, parse_utc, uid
from tests.support.deliveries import FakeBroker, write_input_rows


class FakeGroupState(SimpleNamespace):
    """Minimal fake of Spark's ``GroupState`` with a test-controlled clock."""

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.getOption, self.timeout = value, None

    def setTimeoutDuration(self, duration_ms):
        self.timeout = duration_ms


def get_published_spend_updates(broker, payment):
    updates = (record.value for record in broker.records)
    return [
        (update.change, update.spend_7d)
        for update in updates
        if update.event_id == payment["transaction_id"]
    ]


def test_state_rebuild_rejects_input_with_missing_events(spark, tmp_path):
    full_bank = Bank()
    truncated_bank = Bank()
    feature_stream = stream.FeatureStream(spark, f"{tmp_path}/out")
    full_bank.pay("quiet", parse_utc("2025-06-02"), -10, transaction_id=uid("lost"))
    feature_stream.run(full_bank.write(tmp_path / "whole"), None, timedelta(0))
    for day in range(30):
        truncated_bank.pay("grown", parse_utc("2025-01-01") + timedelta(days=day), -1)
    with pytest.raises(ValueError, match="no longer holds"):
        feature_stream.reslice(truncated_bank.write(tmp_path / "trimmed"))
    assert feature_stream.read(final=False).select("event_id").collect() == [
        (uid("lost"),)
    ]


def test_running_stream_emits_immediately_and_corrects_on_timeout(spark, tmp_path):
    bank = Bank()
    broker = FakeBroker()
    one_second = timedelta(seconds=1)
    later_payment = bank.pay("someone", parse_utc("2025-06-02"), -10)
    options = {
        "output": f"{tmp_path}/out",
        "every": one_second,
        "correction_delay": one_second,
        "sink": broker,
    }

    def await_records(count):
        deadline = time.monotonic() + 300
        while (
            len(broker.records) < count
            and not job.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        job = pool.submit(
            jobs.stream_event_features, spark, bank.write(tmp_path), **options
        )
        try:
            await_records(1)
            write_input_rows(
                bank, tmp_path, bank.pay("someone", parse_utc("2025-06-01"), -5)
            )
            await_records(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert get_published_spend_updates(broker, later_payment) == [
        ("new", 10),
        ("corrected", 15),
    ]
    first_seq, late_seq, correction_seq = (
        record.value.sequence for record in broker.records
    )
    assert first_seq < late_seq < correction_seq
