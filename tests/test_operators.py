"""Tests comparing skew-safe operators with brute-force results, treating no, one or all keys as hot."""

from __future__ import annotations

import random
from collections import Counter, namedtuple
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
import pytest

from tallywick.functions.dates import MICROS_PER_HOUR
from tallywick.functions.expressions import with_columns
from tallywick.operators.components import symmetrize_edges, connected_components
from tallywick.operators.interval_join import interval_join
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.skew import NO_HOT_KEYS, KeyFilter, busy_keys, lookup_join
from tallywick.operators.versions import with_next_version
from tallywick.operators.windows import (
    asof_join,
    with_running_aggregates,
    trailing_sums,
)

Point = namedtuple("Point", "id key micros value")
parametrize_hot_keys = pytest.mark.parametrize(
    "busy", [NO_HOT_KEYS, "key = 'hot'", "true"]
)


def generate_points(seed: int, step: int = MICROS_PER_HOUR) -> list[Point]:
    """Generate points at and near multiples of ``step`` around the epoch, skewed to one key and timestamp 0."""
    choice = random.Random(seed).choice
    return [
        Point(
            point_id,
            choice(["hot", "hot", "hot", "mild", ""]),
            choice([*range(-15, 15), *[0] * 12]) * step
            + choice([-1, 0, 0, 1, step // 2]),
            choice([None, -5, 0, 1, 7]),
        )
        for point_id in range(250)
    ]


def create_points_df(spark, rows):
    table = pa.Table.from_pylist([row._asdict() for row in rows])
    return with_columns(
        spark.createDataFrame(table), event_time="timestamp_micros(micros)"
    )


def collect_by_id(df, column):
    return {row.id: row[column] for row in df.select("id", column).collect()}


@parametrize_hot_keys
@pytest.mark.parametrize("hours", [2, 7])
def test_trailing_sums(spark, busy, hours):
    rows = generate_points(1)
    result_df = trailing_sums(
        create_points_df(spark, rows), ["key"], hours, {"total": "value"}, busy=busy
    )
    window_micros = hours * MICROS_PER_HOUR
    assert collect_by_id(result_df, "total") == {
        row.id: sum(
            o.value or 0
            for o in rows
            if o.key == row.key and 0 <= row.micros - o.micros <= window_micros
        )
        for row in rows
    }


@pytest.mark.parametrize("busy", ["true", "owner = 'absent'"])
def test_equal_timestamps_are_ordered_by_string_and_null_tiebreakers(spark, busy):
    keys = [None, "", "it's", "back\\slash", "${setting}", "é", "10", "9"]
    rows = [
        Point(i, keys[i % len(keys)], 0, [None, -1, 9, 10, 2][i % 5])
        for i in range(600)
    ]
    tiebreak_cols = ["key", "value", "id"]
    single_owner_df = with_columns(create_points_df(spark, rows), owner="'one'")
    result_df = with_running_aggregates(
        single_owner_df,
        ["owner"],
        sums={"line": "1"},
        tiebreak=tiebreak_cols,
        busy=busy,
    )
    rows.sort(
        key=lambda row: [
            (value is not None, value) for value in (row.key, row.value, row.id)
        ]
    )
    assert collect_by_id(result_df, "line") == {
        row.id: row_number for row_number, row in enumerate(rows, start=1)
    }


@parametrize_hot_keys
@pytest.mark.parametrize("tiebreak", [(), ("id",)])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, busy, tiebreak, include_current):
    rows = generate_points(2)
    options = {"tiebreak": tiebreak, "include_current": include_current, "busy": busy}
    result_df = with_running_aggregates(
        create_points_df(spark, rows),
        ["key"],
        sums={"seen": "1"},
        maxima={"top": "id"},
        **options,
    )

    def sort_key(row):
        return (row.micros, row.id if tiebreak else 0)

    def compute_expected(row):
        window_rows = [
            other
            for other in rows
            if other.key == row.key and sort_key(other) <= sort_key(row)
        ]
        ids = [
            other.id
            for other in window_rows
            if include_current or sort_key(other) < sort_key(row)
        ]
        return (len(ids) or None, max(ids, default=None))

    actual = {
        row.id: (row.seen, row.top) for row in result_df.drop("event_time").collect()
    }
    assert actual == {row.id: compute_expected(row) for row in rows}


@parametrize_hot_keys
def test_asof_join(spark, busy):
    rows = generate_points(3)
    history = generate_points(4)[:40]
    match_exprs = {"found": "struct(micros, id)"}
    result_df = asof_join(
        create_points_df(spark, rows),
        create_points_df(spark, history),
        ["key"],
        match_exprs,
        busy=busy,
    )

    def find_candidates(row):
        return [
            (other.micros, other.id)
            for other in history
            if other.key == row.key and other.micros <= row.micros
        ]

    assert collect_by_id(result_df, "found") == {
        row.id: max(find_candidates(row), default=None) for row in rows
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_points_df(spark, generate_points(5)).drop("event_time")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), ('', 3), ('none', 4) AS l(key, tag)"
    )
    salted_df = lookup_join(
        df, lookup_df, ["key"], spread_by="id", how=how, busy="key != ''"
    )
    assert Counter(salted_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("keep", [True, False])
@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_key_filter_is_consistent_above_and_below_broadcast_threshold(
    spark, keep, max_broadcast
):
    rows = generate_points(9)
    keys_df = spark.sql("SELECT explode(array('hot', 'none')) AS key")
    key_filter = KeyFilter(keys_df, max_broadcast)
    result_df = (key_filter.keep if keep else key_filter.drop)(
        create_points_df(spark, rows), spread_by="id"
    )
    actual_ids = sorted(row.id for row in result_df.select("id").collect())
    assert actual_ids == [row.id for row in rows if (row.key == "hot") == keep]


def test_key_filter_handles_special_characters(spark):
    keys_df = spark.createDataFrame(
        pa.table({"key": ["it's", "back\\slash", "${spark.master}", "", None]})
    )
    assert KeyFilter(keys_df).keep(keys_df, spread_by="key").count() == 4


@parametrize_hot_keys
def test_interval_join(spark, busy):
    left = generate_points(6, step=5_000_000)[:60]
    right = generate_points(7, step=5_000_000)[:30]
    input_dfs = (
        create_points_df(spark, rows).selectExpr("key", "id", "event_time AS time")
        for rows in (left, right)
    )
    pairs = [
        (a, b)
        for a in left
        for b in right
        if a.key == b.key and abs(a.micros - b.micros) <= 5_000_000
    ]
    expected = [(a.key, a.id, b.id, b.micros - a.micros) for a, b in pairs]
    expected += [(a.key, a.id, None, None) for a in set(left) - {a for a, _ in pairs}]
    expected += [(b.key, None, b.id, None) for b in set(right) - {b for _, b in pairs}]
    assert Counter(
        map(tuple, interval_join(*input_dfs, timedelta(seconds=5), busy).collect())
    ) == Counter(expected)


def test_next_version(spark):
    rows = generate_points(8)
    result_df = with_next_version(
        create_points_df(spark, rows), ["key"], "id", {"following": "value"}
    )
    assert collect_by_id(result_df, "following") == {
        row.id: next(
            (later.value for later in rows[row.id + 1 :] if later.key == row.key), None
        )
        for row in rows
    }


def test_latest_per_key_treats_null_version_as_oldest(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', NULL), ('a', -1), ('b', NULL) AS t(key, version)"
    )
    assert dict(latest_per_key(df, ["key"], "version").collect()) == {
        "a": -1,
        "b": None,
    }


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    edges = [
        *pairwise(range(200)),
        *((300, leaf) for leaf in range(250, 299)),
        (401, 400),
        (500, 500),
    ]
    table = pa.table(list(zip(*edges)), names=["node", "neighbour"])
    labels = connected_components(
        symmetrize_edges(spark.createDataFrame(table))
    ).collect()
    node_counts = Counter((row.component, row.component_size) for row in labels)
    assert node_counts == {(0, 200): 200, (250, 50): 50, (400, 2): 2}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a year of rows, a third under one key, with AQE disabled so partitions are not coalesced or split."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(60_000)
    return with_columns(
        df,
        key="if(id % 3 = 0, -1, id % 5000)",
        event_time="timestamp_seconds(id * 500)",
    )


def test_only_skewed_key_is_detected_as_hot(skewed):
    assert skewed.filter(busy_keys(skewed, ["key"])).select(
        "key"
    ).distinct().collect() == [(-1,)]
    assert busy_keys(skewed, ["id"]) == NO_HOT_KEYS


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_running_aggregates(df, ["key"], sums={"result": "1"}),
        lambda df: with_running_aggregates(
            df, ["key"], sums={"result": "1"}, tiebreak=["id"]
        ),
        lambda df: trailing_sums(df, ["key"], 720, {"result": "1"}),
        lambda df: lookup_join(
            df, df.selectExpr("id - 1 AS key", "id AS result"), ["key"], spread_by="id"
        ),
    ],
    ids=["running", "running with a tiebreak", "trailing_sums", "lookup_join"],
)
@pytest.mark.parametrize(
    "micros_apart", [500_000_000, 50_000, 0], ids=["in a year", "in an hour", "at once"]
)
def test_hot_key_is_split_across_partitions(skewed, operator, micros_apart):
    df = with_columns(
        skewed,
        event_time=f"if(key = -1, timestamp_micros(id * {micros_apart}), event_time)",
    )
    by_partition = with_columns(operator(df), task="spark_partition_id()").groupBy(
        "task"
    )
    partition_sizes = [
        row["count(id)"]
        for row in by_partition.agg({"result": "sum", "id": "count"}).collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert len(partition_sizes) == 32 and max(partition_sizes) < 2.5 * 60_000 / 32
