"""Tests for column defaults, domain checks, validated loads and customer erasure."""

from __future__ import annotations

from functools import partial

import pytest

from tallywick.plans.quality import jobs
from tallywick.plans.quality.constraints import apply_defaults
from tallywick.schemas import ACCOUNTS, CRM_PROFILES, CUSTOMERS, TXN_UPLOADS
from tallywick.sources.dataset import Dataset
from tallywick.sources.removal import RemovalIncomplete
from tests.support.bank import Bank, uid
from tests.support.failures import crash_before_commit
from tests.support.results import delete_reported_folders, read_stored_text


def test_defaults_fill_only_missing_values(spark, tmp_path):
    bank = Bank()
    bank.add(
        CRM_PROFILES,
        products_held=None,
        preferred_channel=None,
        push_opt_in=False,
        clv_score=None,
    )
    row = apply_defaults(
        Dataset(spark, bank.write(tmp_path)).read(CRM_PROFILES), CRM_PROFILES
    ).first()
    assert (
        row.products_held,
        row.preferred_channel,
        row.push_opt_in,
        row.clv_score,
    ) == ([], "app", False, 0)


def test_source_domain_violations_are_counted_per_column(spark, tmp_path):
    bank = Bank()
    bank.add(ACCOUNTS, status="frozen", currency="EURO", iban=None, customer_id="42")
    bank.add(ACCOUNTS, status="Active")
    report = jobs.check_source_domains(spark, bank.write(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in report if any(row[2:])} == {
        ("accounts", "iban"): (1, 0, 0, 0),
        ("accounts", "status"): (0, 2, 0, 0),
        ("accounts", "currency"): (0, 0, 1, 0),
        ("accounts", "customer_id"): (0, 0, 0, 1),
    }


def test_incremental_load_is_idempotent_and_rejects_previously_loaded_ids(
    spark, tmp_path
):
    bank, output_dir = Bank(), tmp_path / "out"
    upload_fields = {
        "customer_id": bank.add(CUSTOMERS)["customer_id"],
        "account_id": bank.add(ACCOUNTS)["account_id"],
        "amount": "-1",
        "merchant_category": "grocery",
        "channel": "pos",
        "transaction_date": "2025-07-01T10:00:00Z",
        "value_date": "2025-07-01",
    }
    bank.add(TXN_UPLOADS, upload_id=1, **upload_fields)
    bank.add(TXN_UPLOADS, upload_id=2, transaction_id=uid("taken"), **upload_fields)
    jobs.load_transaction_uploads(
        spark, bank.write(tmp_path / "first"), output=str(output_dir)
    )
    bank.add(TXN_UPLOADS, upload_id=3, transaction_id=uid("taken"), **upload_fields)
    bank.add(TXN_UPLOADS, upload_id=4, **upload_fields)
    result_df = jobs.load_transaction_uploads(
        spark, bank.write(tmp_path / "second"), output=str(output_dir)
    )

    outcomes = [row.outcome for row in sorted(result_df.collect())]
    assert outcomes == ["accepted", "accepted", "duplicate", "accepted"]
    stored_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{output_dir}/uploaded_transactions"
    )
    assert (
        stored_df.count() == stored_df.select("transaction_id").distinct().count() == 3
    )


def test_interrupted_erasure_leaves_customers_table_untouched_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    erased_ids = [uid("customer 0"), uid("customer 5")]
    options = {"output": str(tmp_path), "customer_ids": erased_ids}
    with crash_before_commit("loans"):
        jobs.erase_customers(spark, awkward_dir, **options)
    assert not (tmp_path / "customers").exists()

    retry_df = jobs.erase_customers(spark, awkward_dir, **options)
    report = dict(retry_df.select("table_name", "rows_erased").collect())
    assert (report["customers"], report["loans"], report["cards"]) == (2, 4, 0)
    stored_text = read_stored_text(tmp_path)
    assert uid("customer 1") in stored_text and not [
        erased_id for erased_id in erased_ids if erased_id in stored_text
    ]


def test_subsequent_erasure_is_incomplete_until_reported_folders_are_deleted(
    spark, awkward_dir, tmp_path
):
    run_erasure = partial(
        jobs.erase_customers, spark, awkward_dir, output=str(tmp_path)
    )
    customer_id = uid("customer 7")
    run_erasure(customer_ids=[uid("customer 0")])
    with pytest.raises(RemovalIncomplete) as exc_info:
        run_erasure(customer_ids=[customer_id])
    assert customer_id in read_stored_text(tmp_path)

    delete_reported_folders(exc_info.value.folders, within=tmp_path)
    assert run_erasure(customer_ids=[customer_id]).filter(
        "table_name = 'customers'"
    ).first()[1:4] == (8, 0, 8)
    assert customer_id not in read_stored_text(tmp_path)
