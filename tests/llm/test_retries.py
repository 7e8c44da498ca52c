"""Tests that results are unchanged when the first attempt of every Python task crashes midway."""

from __future__ import annotations

import os
import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tallywick.llm.inputs import resolve_tokenizer_path
from tallywick.llm.near_duplicates import find_near_duplicate_groups
from tallywick.llm.token_records import (
    TextEncoder,
    read_index,
    read_records,
    write_records,
)
from tallywick.session import build_session
from tallywick.sources.scratch import SHARED_FOLDER_SETTING
from tests.llm.support import create_df, to_sorted_tuples, generate_words


def compute_records_and_groups(spark, folder: Path) -> tuple[list[tuple], list[tuple]]:
    """Return token records and near-duplicate groups for three chains of 20 texts, each text overlapping the next."""
    chains = [generate_words(random.Random(seed), 200) for seed in range(3)]
    docs = create_df(
        spark,
        enumerate(
            " ".join(words[start : start + 100])
            for words in chains
            for start in range(0, 100, 5)
        ),
    )
    write_records(
        docs,
        str(folder),
        TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=2),
    )
    records = read_records(read_index(spark, str(folder)), str(folder))
    return to_sorted_tuples(records), to_sorted_tuples(find_near_duplicate_groups(docs))


def with_dying_workers(folder: Path) -> tuple[list[tuple], list[tuple]]:
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def crash_on_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    settings = {
        SHARED_FOLDER_SETTING: str(folder / "shared"),
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("local[2,2]", settings) as spark, patch.object(
        DataFrame, "mapInArrow", flaky_map_in_arrow
    ):
        spark.sparkContext.setLogLevel("OFF")
        return compute_records_and_groups(spark, folder)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    # Use a subprocess: the shared session does not retry tasks, and a process can have only one SparkContext.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(with_dying_workers, tmp_path / "retried")
        records, groups = compute_records_and_groups(spark, tmp_path / "undisturbed")
        assert retry_future.result() == (records, groups)
    assert len(records) == 60 and {component for _, _, component, _ in groups} == {
        0,
        20,
        40,
    }
    uncommitted_files, shards = (
        list((tmp_path / "retried/records").glob(pattern))
        for pattern in ("_draft-*", "part-*")
    )
    assert len(uncommitted_files) == len(shards) > 0
