"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallywick import cli
from tallywick.config import Thresholds
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.plans.rules.scoring import Scoring
from tests.support.bank import uid
from tests.support.results import run_sql, sorted_rows


def test_options_are_parsed_to_job_parameter_types():
    arguments = (
        "stream_enriched_events tables --every 30s --final --baseline-day 2025-01-31"
    )
    _, options = cli.parse(
        [*arguments.split(), "--thresholds", '{"usual_payments": 4}']
    )
    assert options == {
        "every": timedelta(seconds=30),
        "final": True,
        "scoring": Scoring(date(2025, 1, 31), Thresholds(usual_payments=4)),
    }
    assert cli.parse("stream_baseline_refresh tables --as-of none".split())[1] == {
        "as_of": None
    }
    assert cli.parse("customer_baseline tables --sink kafka:normal".split())[1][
        "sink"
    ].keywords == {"topic": "normal"}


@pytest.mark.parametrize(
    "options",
    ["--every soon", "--masking-key k", "--sink fax", '--thresholds {"unknown":1}'],
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit):
        cli.parse(f"stream_enriched_events tables {options}".split())


def test_saves_statement_for_single_customer(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    customer_id = uid("customer 1")
    output_path = f"{tmp_path}/statement"
    options = [
        "--customer-ids",
        customer_id,
        "--since",
        "2025-06-01",
        "--save",
        output_path,
    ]
    cli.main(["customer_statement", awkward_dir, *options])
    expected = run_sql(
        awkward_dir,
        f"""SELECT row_number() OVER (ORDER BY line_no), transaction_id
        FROM ({load_plain_sql("customer_statement")})
        WHERE customer_id = '{customer_id}' AND transaction_date >= '2025-06-01'""",
    )
    assert sorted_rows(
        spark.read.parquet(output_path).select("line_no", "transaction_id")
    ) == sorted_rows(expected)
