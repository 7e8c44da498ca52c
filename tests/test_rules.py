"""Tests that each rule fires on its matching scenario and does not fire on near misses."""

from __future__ import annotations

import pytest

from tallywick.config import DEFAULT_THRESHOLDS, Thresholds
from tallywick.functions.dates import timestamp_literal
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import read_activity, read_facts
from tallywick.plans.plain_sql import load_plain_sql
from tallywick.plans.rules import jobs
from tallywick.plans.rules.entities import SCORING_COLUMNS, StaticEntitySource
from tallywick.plans.rules.rulebook import build_rulebook
from tallywick.plans.rules.scorer import Scorer
from tallywick.plans.rules.scoring import Scoring
from tallywick.sources.dataset import Dataset
from tests.support.bank import parse_utc, uid
from tests.support.plans import written_plans
from tests.support.results import assert_same_rows, run_sql
from tests.support.scenarios import NOW, TRIGGER_TIME, build_scenario_bank

EXPECTED_LABELS = {
    "home saver": ["P-01"],
    "home owner": [],
    "two weak months": [],
    "stretched newcomer": ["P-02-PHASE1"],
    "overdue": ["P-02-PHASE2"],
    "overdue newcomer": [],
    "within limit": [],
    "drifting": ["P-03-PHASE1"],
    "won back": [],
    "idle cash": ["P-04"],
    "four app wires": ["P-05"],
    "three app wires": [],
    "pays more": ["I-01:supplier", "I-14:supplier"],
    "pays less": ["I-02:supplier"],
    "pays a fifth less": [],
    "earns more": ["I-03:employer", "I-14:employer"],
    "earns less": ["I-04:employer"],
    "earns a fifth more": ["I-14:employer"],
    "more groceries": ["I-07:grocery", "I-18"],
    "diner": ["I-07:dining", "I-12:dining:35pct"],
    "new subscriber": ["I-13:streaming"],
    "dearer subscription": ["I-01:streaming", "I-14:streaming"],
    "near limit": ["I-16:card"],
    "running out": ["I-16:card", "I-17:card:3d"],
    "at four fifths": [],
    "splurge": ["I-18"],
    "half as much again": [],
}


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    data_dir = build_scenario_bank().write(tmp_path_factory.mktemp("scenarios"))
    facts = read_facts(spark, data_dir)
    baselines = BaselineSnapshot.of_facts(
        facts.filter(f"event_time <= {timestamp_literal(NOW)}"), NOW.date()
    )
    entities = StaticEntitySource(
        {table: Dataset(spark, data_dir).read(table) for table in SCORING_COLUMNS}
    )
    scorer = Scorer(
        facts, read_activity(spark, data_dir), TRIGGER_TIME, baselines, entities
    )
    return dict(
        scorer.enrich(f"{data_dir}/scratch").select("customer_id", "labels").collect()
    )


@pytest.mark.parametrize("customer", EXPECTED_LABELS)
def test_scenario_produces_expected_labels(labels, customer):
    assert labels[uid(customer)] == EXPECTED_LABELS[customer]


def test_scenarios_cover_every_rule():
    rule_codes = {
        label.partition(":")[0]
        for expected in EXPECTED_LABELS.values()
        for label in expected
    }
    assert rule_codes == build_rulebook(DEFAULT_THRESHOLDS).keys()


def test_thresholds_are_configurable(spark, awkward_dir):
    strict_config = Scoring(thresholds=Thresholds(card_usage_ratio=1.05))
    statement = (
        f"SELECT * FROM ({load_plain_sql('card_limit_usage')}) WHERE usage_ratio > 1.05"
    )
    expected = run_sql(awkward_dir, statement)
    assert expected.num_rows > 0
    assert_same_rows(
        jobs.card_limit_usage(spark, awkward_dir, scoring=strict_config), expected
    )


def test_enrichment_scans_app_events_twice_and_limits_shuffles(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with written_plans() as plans:
        jobs.enriched_events(session, awkward_dir)
    plan_lines = "".join(plans).splitlines()
    assert (
        sum("FileScan" in line and "event_timestamp" in line for line in plan_lines)
        == 2
    )
    assert sum("Exchange " in line for line in plan_lines) <= 29
