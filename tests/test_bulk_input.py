"""Bulk input gives the same rows as a small batch, with fewer bytes shuffled and written."""

from __future__ import annotations

import io
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywick.config import EXPORT_TIME
from tallywick.operators.ranking import latest_per_key_prefiltered, latest_per_key
from tallywick.operators.sieve import (
    anti_join,
    semi_join,
    split_by_bloom_filter,
    split_by_key_frequency,
)
from tallywick.operators.upsert import SoftDeleteTable
from tallywick.plans.baselines.jobs import baseline_ageing
from tallywick.plans.facts import read_facts
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.plans.rollups.jobs import corrected_daily_metrics
from tallywick.plans.rollups.metrics import daily_rollup
from tallywick.schemas import TRANSACTIONS
from tallywick.sources.table import TableLayout, Table
from tallywick.streaming import jobs
from tests.support.plans import get_physical_plan, written_plans
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    run_sql,
    sorted_rows,
    read_stored_text,
)

SHUFFLE_BY_MONTH = "hashpartitioning(month"


@pytest.fixture(autouse=True)
def everything_is_bulk(monkeypatch):
    monkeypatch.setattr("tallywick.sources.volume.BULK_BYTES", 0)


def get_shuffle_keys(plan: str) -> set[str]:
    """Return the partitioning keys of each hash exchange in a physical plan."""
    return {
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    }


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_prefiltered_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tallywick.operators.sieve._WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id % 950, 7) AS key", "id AS version")
    expected = sorted_rows(latest_per_key(df, ["key"], "version"))
    assert sorted_rows(latest_per_key_prefiltered(df, ["key"], "version")) == expected


def test_prefilters_select_only_candidate_rows(spark):
    df = spark.range(1000).selectExpr("id % 950 AS id")
    assert [
        split_df.count() for split_df in split_by_key_frequency(df, ["id"], more_than=1)
    ] == [100, 900]
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, spark.range(900, 2000))
    ] == [50, 950]
    assert split_by_bloom_filter(
        df, spark.range(900, 2000).selectExpr("int(id) AS id")
    )[1].isEmpty()


def test_upsert_moves_existing_keys_across_partitions_and_inserts_new_keys(
    spark, tmp_path
):
    table = SoftDeleteTable(
        Table(
            spark, str(tmp_path), TableLayout("tens", "id div 10", few_partitions=True)
        ),
        ["key"],
    )
    for versions in (
        "('a', 1, 5), ('b', 2, 15)",
        "('a', 3, 25), ('a', 2, 35), ('b', 1, 45), ('c', 1, 16)",
    ):
        table.move(
            spark.sql(
                f"SELECT *, false AS is_deleted FROM VALUES {versions} AS t(key, last_lsn, id)"
            )
        )
    assert sorted_rows(table.live()) == [("a", 3, 25), ("b", 2, 15), ("c", 1, 16)]


def test_replica_is_rebuilt_from_compressed_topics(spark, awkward_dir, tmp_path):
    replica_df = jobs.masked_topic_replica(spark, awkward_dir, output=str(tmp_path))
    assert_same_rows(
        replica_df, run_sql(awkward_dir, load_plain_sql("masked_topic_replica"))
    )
    for topic_dir in ("snapshot", "topics"):
        assert {
            path.suffix for path in list_data_files(tmp_path / "published" / topic_dir)
        } == {".gz"}
    assert "IBAN " not in read_stored_text(tmp_path)


def test_aged_baselines_are_compressed_and_cached_without_extra_shuffle(
    spark, awkward_dir, tmp_path
):
    with written_plans() as plans:
        aged_df = baseline_ageing(spark, awkward_dir, output=str(tmp_path))
    assert_same_rows(aged_df, run_sql(awkward_dir, load_plain_sql("baseline_ageing")))
    assert not [plan for plan in plans if "key, bucket" in get_shuffle_keys(plan)]
    assert {path.suffix for path in list_data_files(tmp_path / "baselines")} == {".gz"}


def test_baseline_refresh_scans_log_once(spark, awkward_dir):
    latest_df = jobs.stream_baseline_refresh(spark, awkward_dir)
    assert get_physical_plan(latest_df).count("FileScan json") == 1
    assert_same_rows(
        latest_df, run_sql(awkward_dir, load_plain_sql("stream_baseline_refresh"))
    )


def test_prefiltered_joins_match_native_joins_on_null_and_duplicate_keys(spark):
    df = spark.range(60).selectExpr("nullif(id % 40, 3) AS key", "id")
    keys_df = spark.range(20).selectExpr("nullif(id % 10, 3) AS key")
    assert sorted_rows(semi_join(df, keys_df)) == sorted_rows(
        df.join(keys_df, "key", "left_semi")
    )
    assert sorted_rows(anti_join(df, keys_df)) == sorted_rows(
        df.join(keys_df, "key", "left_anti")
    )


def test_correction_prefilters_affected_days(spark, awkward_dir):
    with written_plans() as plans:
        corrected_df = corrected_daily_metrics(spark, awkward_dir)
    assert_same_rows(
        corrected_df, run_sql(awkward_dir, load_plain_sql("corrected_daily_metrics"))
    )
    assert "bit_or" in plans[-1] and SHUFFLE_BY_MONTH not in plans[-1]


def test_single_shuffle_daily_rollup_matches_two_shuffle_rollup(
    spark, awkward_dir, monkeypatch
):
    def build_rollup_json():
        rollup_df = daily_rollup(read_facts(spark, awkward_dir))
        estimated_df = rollup_df.selectExpr(
            "* EXCEPT (counterpart_sketch)",
            "hll_sketch_estimate(counterpart_sketch) AS n",
        )
        return estimated_df.selectExpr("to_json(struct(*))")

    monkeypatch.setattr("tallywick.plans.rollups.metrics._MAX_GATHERED_FACTS", 100)
    bulk_df = build_rollup_json()
    monkeypatch.setattr("tallywick.sources.volume.BULK_BYTES", 1 << 40)
    assert get_physical_plan(bulk_df).count("partial_hll_sketch_agg") == 2
    assert sorted_rows(bulk_df) == sorted_rows(build_rollup_json())


def test_small_file_has_small_bloom_filter(spark, tmp_path):
    Table(spark, str(tmp_path), TableLayout("part", "0", lookup_by=["id"])).append(
        spark.range(100)
    )
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 16 << 10


def test_ingest_expiry_merges_only_days_with_multiple_rows(spark, awkward_dir):
    daily_df = jobs.stream_ingest_expiry(spark, awkward_dir)
    assert "bit_or" in get_physical_plan(daily_df)
    assert_same_rows(
        daily_df, run_sql(awkward_dir, load_plain_sql("stream_ingest_expiry"))
    )
