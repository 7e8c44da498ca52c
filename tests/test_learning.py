"""Tests for model quality on holdout customers, reproducibility and label leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywick.plans.facts import union_events, read_activity, read_facts
from tallywick.plans.learning import jobs
from tallywick.plans.learning.event_scores import with_follow_up_label
from tests.support.bank import ALL_TABLES, Bank, parse_utc
from tests.support.results import run_sql, sorted_rows

HOLDOUT_PREDICATE = "customer_id < '4'"


@pytest.fixture(scope="module")
def sample(samples):
    return samples / "sf0.1"


def with_replaced_columns(sample_dir, output_dir, table_name, replacement_sql):
    """Create a variant of the sample with one table's columns replaced by SQL expressions; return its path."""
    for table in ALL_TABLES:
        if table.name != table_name:
            (output_dir / f"{table.name}.parquet").symlink_to(
                sample_dir / f"{table.name}.parquet"
            )
    modified_table = run_sql(
        sample_dir, f"SELECT * REPLACE ({replacement_sql}) FROM {table_name}"
    )
    pq.write_table(modified_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def test_segments_are_compact_converged_and_reproducible(spark, sample, tmp_path):
    rows = sorted_rows(
        jobs.behaviour_segments(spark, str(sample), output=str(tmp_path))
    )
    features = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert distances[np.arange(len(points)), segments].sum() <= (points**2).sum() / 2
    assert len(list(tmp_path.rglob("cluster=*"))) == 5
    assert sorted_rows(jobs.behaviour_segments(spark, str(sample))) == rows


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_each_get_own_segment(spark, tmp_path, kinds):
    bank = Bank()
    for i in range(40):
        bank.pay(f"customer {i}", parse_utc("2025-01-01"), -(10 ** min(i, kinds - 1)))
    segments = jobs.behaviour_segments(spark, bank.write(tmp_path)).collect()
    assert {row.segment_id for row in segments} == set(range(kinds))


def test_pattern_classifier_meets_recall_target_without_label_leakage(
    spark, sample, tmp_path
):
    rows = sorted_rows(
        jobs.pattern_classifier(spark, str(sample), output=f"{tmp_path}/out")
    )
    true_labels = dict(
        sorted_rows(run_sql(sample, "SELECT customer_id, pattern_type FROM customers"))
    )
    holdout_pairs = [
        (true_labels[customer_id], predicted)
        for customer_id, is_holdout, predicted, _ in rows
        if is_holdout
    ]
    recalls = [
        np.mean([p == label for t, p in holdout_pairs if t == label])
        for label in set(true_labels.values())
    ]
    assert len(rows) == len(true_labels) and np.mean(recalls) >= 0.65

    relabel_sql = f"if({HOLDOUT_PREDICATE}, 'ordinary', pattern_type) AS pattern_type, 'ordinary' AS active_pattern"
    relabelled_dir = with_replaced_columns(sample, tmp_path, "customers", relabel_sql)
    assert sorted_rows(jobs.pattern_classifier(spark, relabelled_dir)) == rows

    (model_path,) = (tmp_path / "out/models/patterns").iterdir()
    assert (
        sorted_rows(
            jobs.pattern_classifier(spark, str(sample), model_path=str(model_path))
        )
        == rows
    )


def test_recurring_classifier_meets_f1_target_without_label_leakage(
    spark, samples, tmp_path
):
    sample_dir = samples / "sf0.01"
    rows = sorted_rows(jobs.recurring_classifier(spark, str(sample_dir)))
    true_labels = dict(
        sorted_rows(
            run_sql(
                sample_dir, "SELECT transaction_id, is_recurring FROM bank_transactions"
            )
        )
    )
    holdout_pairs = [
        (true_labels[key], predicted)
        for key, is_holdout, _, predicted in rows
        if is_holdout
    ]
    assert len(rows) == len(true_labels)
    assert (
        2
        * sum(t and p for t, p in holdout_pairs)
        / sum(t + p for t, p in holdout_pairs)
        >= 0.85
    )

    relabel_sql = f"is_recurring != ({HOLDOUT_PREDICATE}) AS is_recurring"
    relabelled_dir = with_replaced_columns(
        sample_dir, tmp_path, "bank_transactions", relabel_sql
    )
    assert sorted_rows(jobs.recurring_classifier(spark, relabelled_dir)) == rows


def test_follow_up_label_looks_exactly_seven_days_ahead(spark, tmp_path):
    bank = Bank()
    visit_time = parse_utc("2025-06-10")
    microsecond = timedelta(microseconds=1)
    bank.visit("someone", visit_time, feature_category="commercial")
    bank.visit("someone", parse_utc("2025-06-20"), feature_category="essential")
    week_before = visit_time - timedelta(days=7)
    cases = {
        week_before - microsecond: False,
        week_before: True,
        visit_time - microsecond: True,
        visit_time: False,
    }
    cases |= {parse_utc("2025-06-19"): False, parse_utc("2025-06-29"): None}
    expected = {
        bank.pay("someone", event_time, -1)["transaction_id"]: label
        for event_time, label in cases.items()
    }
    data_dir = bank.write(tmp_path)
    facts_df = read_facts(spark, data_dir)
    activity_df = read_activity(spark, data_dir)
    events_df = with_follow_up_label(
        union_events(facts_df), activity_df, parse_utc("2025-07-01")
    )
    assert dict(events_df.select("event_id", "explored").collect()) == expected


def test_event_scores_rank_outliers_and_follow_ups_for_holdout_customers(
    spark, sample, tmp_path
):
    scores_table = jobs.learned_event_scores(
        spark, str(sample), output=str(tmp_path)
    ).toArrow()
    (model_path,) = (tmp_path / "models/event_scores").iterdir()
    assert sorted_rows(
        jobs.learned_event_scores(spark, str(sample), model_path=str(model_path))
    ) == sorted_rows(scores_table)

    scores = scores_table.to_pandas()
    assert not scores.duplicated(["event_kind", "event_id"]).any()
    assert (
        scores.anomaly_score.between(0, 1).all()
        and scores.relevance_score.between(0, 1).all()
    )

    def compute_auc(values, is_positive):
        return (
            values[is_positive].to_numpy()[:, None] > values[~is_positive].to_numpy()
        ).mean()

    holdout = scores[scores.held_out]
    labelled = holdout[holdout.explored.notna()]
    is_outlier = holdout.detected_patterns.str.contains("I-18")
    assert compute_auc(holdout.anomaly_score, is_outlier) > 0.8
    assert compute_auc(labelled.relevance_score, labelled.explored.astype(bool)) > 0.65
