"""Scoring run configuration, used to build a scorer for a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywick.config import (
    DEFAULT_THRESHOLDS,
    SCORING_BASELINE_DAY,
    Thresholds,
    resolve_masking_key,
)
from tallywick.functions.dates import ONE_DAY, start_of_day
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import read_activity, read_facts
from tallywick.plans.rules.entities import StaticEntitySource
from tallywick.plans.rules.scorer import Scorer
from tallywick.schemas import APP_EVENTS, SourceTable
from tallywick.sources.dataset import Dataset


@dataclass(frozen=True)
class Scoring:
    """Settings for scoring events after ``baseline_day`` against that day's baselines."""

    baseline_day: date = SCORING_BASELINE_DAY
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    masking_key: str | None = field(default=None, repr=False)

    @property
    def since(self) -> datetime:
        """The inclusive start of the scoring period."""
        return start_of_day(self.baseline_day + ONE_DAY)

    def baselines(self, facts: DataFrame) -> BaselineSnapshot:
        """Compute the baseline snapshot from ``facts`` as of ``baseline_day``."""
        return BaselineSnapshot.of_facts(
            facts, self.baseline_day, self.thresholds.cold_start_transactions
        )

    def scorer(
        self, spark: SparkSession, data_dir: str, *tables: SourceTable
    ) -> Scorer:
        """Build a scorer over the exported transactions and any additional ``tables``."""
        dataset = Dataset(spark, data_dir)
        facts = read_facts(spark, data_dir)
        entities = {
            table: dataset.read(table) for table in tables if table is not APP_EVENTS
        }
        return Scorer(
            facts=facts,
            activity=read_activity(spark, data_dir) if APP_EVENTS in tables else None,
            since=self.since,
            baselines=self.baselines(facts),
            entities=StaticEntitySource(entities, self.thresholds),
            limits=self.thresholds,
            masking_key=resolve_masking_key(spark, self.masking_key),
        )


DEFAULT_SCORING_CONFIG = Scoring()
