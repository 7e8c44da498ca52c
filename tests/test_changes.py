"""Tests for decoding, capturing and merging CDC messages."""

from __future__ import annotations

import json
from collections import Counter
from itertools import pairwise

import pytest

from tallywick.config import MASKING_KEY_CONF, MASKING_KEY_ENV_VAR
from tallywick.plans.changes.decode import decode_messages
from tallywick.plans.rollups.warehouse import ALL_STORES, Warehouse
from tallywick.schemas import (
    APP_EVENTS,
    CRM_PROFILES,
    LOANS,
    MARKET_DATA,
    SOURCE_TABLES,
    TRANSACTIONS,
    TXN_MESSAGES,
)
from tallywick.sources.dataset import Dataset
from tallywick.streaming.jobs import (
    capture_changes,
    consume_masked_topics,
    ingest_fanout,
)
from tests.support.bank import Bank, parse_utc, make_cdc_envelope
from tests.support.results import read_json_lines, sorted_rows, read_stored_text

# The key is a dummy test value; the rest are the PII values in the edge-case dataset (``awkward_dir``).
MASKING_KEY = "made-up masking key"
SENSITIVE_VALUES = (
    "Testina",
    "TAX customer",
    "IBAN ",
    "CARD customer",
    "private note",
    "hidden tag",
    MASKING_KEY,
)


def test_decode_assigns_first_matching_status(spark, tmp_path):
    bank = Bank()
    envelope = make_cdc_envelope(
        TRANSACTIONS,
        "c",
        bank.make(TRANSACTIONS, amount=-1.5),
        1,
        parse_utc("2025-07-01"),
    )
    payload = json.dumps(envelope)

    def with_fields(**fields):
        return json.dumps(envelope | fields)

    def with_values(**values):
        return with_fields(after=envelope["after"] | values)

    # The corrupt messages are synthetic test data.
    cases = {
        "tombstone": [None],
        "malformed": [
            *(
                "",
                " ",
                "null",
                "12",
                '"text"',
                f"[{payload}]",
                payload[:-1],
                payload[:40],
            ),
            *(
                payload + "x",
                payload + payload,
                f"{payload},{payload}",
                payload + "]",
                payload.replace('"', "'"),
            ),
            *(
                payload.replace("-1.5", "NaN"),
                payload.replace("-1.5", "1.5.5"),
                payload.replace("false", "no"),
            ),
        ],
        "bad_envelope": [
            *("{}", with_fields(op="C"), with_fields(op=None), with_fields(op=["c"])),
            *(
                with_fields(ts_ms="1"),
                with_fields(ts_ms=1.5),
                with_fields(source="log"),
            ),
            *(
                with_fields(source={"table": "other", "lsn": lsn})
                for lsn in (None, "1", 1.0, 2**63)
            ),
        ],
        "unlisted_table": [
            with_fields(source={"table": "cards", "lsn": 1}),
            with_fields(source={"lsn": 1}),
        ],
        "bad_row": [
            *(with_fields(after=None), with_fields(after=[1]), with_fields(op="d")),
            *(
                with_values(transaction_id=None),
                with_values(channel=None),
                with_values(is_recurring=1),
            ),
            *(
                with_values(amount=value)
                for value in ("12.5", "n/a", None, 1e13, {"value": 1})
            ),
            *(
                with_values(value_date=value)
                for value in ("2025-07-01", 1.5, 10**9, 10**12)
            ),
            *(
                with_values(transaction_date=v)
                for v in ("", "2025-02-30T00:00:00Z", "2025-07-01", 17513)
            ),
        ],
        "ok": [
            *(
                payload,
                f" {payload}\n",
                with_fields(extra={"a": [1]}),
                with_fields(ts_ms=2**62),
            ),
            *(
                with_values(new_column=1),
                with_values(amount=9999999999999.99),
                with_values(amount=3),
            ),
            with_fields(op="d", before={"transaction_id": "t"}, after=None),
        ],
    }
    expected = {
        raw_json: status for status, payloads in cases.items() for raw_json in payloads
    }
    for raw_json in expected:
        bank.add(TXN_MESSAGES, raw_json=raw_json)
    decoded_df = decode_messages(
        Dataset(spark, bank.write(tmp_path)).read(TXN_MESSAGES), [TRANSACTIONS]
    )
    assert dict(decoded_df.select("raw_json", "status").collect()) == expected


def test_masked_topics_reproduce_raw_feed_ledger_and_rollups(
    spark, awkward_dir, tmp_path, monkeypatch
):
    capture_changes(spark, awkward_dir, output=f"{tmp_path}/topics")
    ingest_fanout(spark, awkward_dir, output=f"{tmp_path}/direct")

    session_without_key = spark.newSession()
    session_without_key.conf.set(MASKING_KEY_CONF, "")
    monkeypatch.delenv(MASKING_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="needs a key"):
        capture_changes(session_without_key, awkward_dir)
    consume_masked_topics(
        session_without_key, f"{tmp_path}/topics", output=f"{tmp_path}/downstream"
    )
    for store in ALL_STORES:
        direct_df, downstream_df = (
            Warehouse(spark, f"{tmp_path}/{name}").merged(store)
            for name in ("direct", "downstream")
        )
        assert sorted_rows(direct_df.drop("counterpart_sketch")) == sorted_rows(
            downstream_df.drop("counterpart_sketch")
        )


def test_live_capture_masks_pii_and_emits_tombstone_after_each_delete(
    spark, awkward_dir, tmp_path
):
    published = []
    capture_changes(
        spark,
        awkward_dir,
        output=str(tmp_path),
        masking_key=MASKING_KEY,
        sink=lambda df: published.extend(df.collect()),
    )
    logged = (
        line
        for topic in tmp_path.rglob("topic=bank.main.*")
        for line in read_json_lines(topic)
    )
    assert Counter((row.key, row.value) for row in published) == Counter(
        (line["key"], line["value"]) for line in logged
    )
    stored_text = read_stored_text(tmp_path)
    assert not [value for value in SENSITIVE_VALUES if value in stored_text]
    delete_pairs = [
        (a, b)
        for a, b in pairwise(read_json_lines(tmp_path / "topics"))
        if '"op":"d"' in (a["value"] or "")
    ]
    assert delete_pairs and all(
        (tombstone["key"], tombstone["value"]) == (delete["key"], None)
        for delete, tombstone in delete_pairs
    )
