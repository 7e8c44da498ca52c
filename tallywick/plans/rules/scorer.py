"""Build each event's feature row and apply the detection rules to it.

Shared by the batch job, the single-rule reports and the streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from tallywick.config import DEFAULT_THRESHOLDS, Thresholds
from tallywick.functions.dates import timestamp_literal
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.functions.masking import hmac_token
from tallywick.operators.skew import busy_keys, lookup_join
from tallywick.operators.windows import with_running_aggregates, trailing_sums
from tallywick.plans.baselines.counterparts import PROFILE_KEY
from tallywick.plans.baselines.snapshot import Baselines
from tallywick.plans.baselines.windows import MONTH_COLUMNS
from tallywick.plans.facts import CUSTOMER_KEY, EVENT_KEY, union_events
from tallywick.plans.features import engagement, spending
from tallywick.plans.rules.entities import EntitySource
from tallywick.plans.rules.rulebook import (
    CARD_RULE_CODES,
    HAS_HISTORY,
    Rule,
    churn_signals,
    fired_labels_expr,
    build_rulebook,
)
from tallywick.sources.scratch import materialize

PROFILE_FEATURES = (
    "payment_count",
    "amount_avg_cents",
    "first_seen",
    "is_recurring",
    "is_subscription",
)

# All baseline columns used by the rules and the published snapshot.
BASELINE_FEATURES = (
    *(
        "as_of",
        "is_cold_start",
        "income_cents",
        "w90_min_cents",
        "w90_slope_cents",
        "w180_slope_cents",
        *MONTH_COLUMNS,
    ),
    *("avg_90d_cents", "counterpart_token", *PROFILE_FEATURES),
)


def get_lookback(thresholds: Thresholds) -> timedelta:
    """Return the lookback period needed to compute an event's trailing features."""
    return timedelta(hours=spending.MONTH_HOURS, seconds=thresholds.app_wire_seconds)


@dataclass(frozen=True)
class Scorer:
    """Scores events at or after ``since``. Earlier facts and activity only supply history.

    Baselines must predate the scored events, or an outlier would distort its own baseline.
    ``activity`` may be None if no app-related rule is evaluated. Unmasked facts require a
    ``masking_key``; only the counterparts that appear in labels are hashed.
    ``baselines`` may also be a DataFrame of ``BASELINE_FEATURES`` already resolved per event.
    """

    facts: DataFrame
    activity: DataFrame | None
    since: datetime
    baselines: Baselines | DataFrame
    entities: EntitySource
    limits: Thresholds = DEFAULT_THRESHOLDS
    masking_key: str | None = field(default=None, repr=False)

    @cached_property
    def rules(self) -> dict[str, Rule]:
        """The rules built from this scorer's thresholds, keyed by code."""
        return build_rulebook(self.limits)

    @cached_property
    def busy(self) -> str:
        """The hot customer keys, whose rows are distributed across tasks to mitigate skew."""
        events = self._recent(union_events(self.facts, self.activity)).select(
            *CUSTOMER_KEY
        )
        return busy_keys(union_all([events, *self.entities.owners()]), CUSTOMER_KEY)

    def transactions(self) -> DataFrame:
        """Return the transactions to score."""
        return self._scored(union_events(self.facts))

    def events(self) -> DataFrame:
        """Return the transactions and deduplicated app events to score."""
        deliveries = self.activity.select("event_id", "customer_id", "event_time")
        return self._scored(union_events(self.facts, deliveries.distinct()))

    def weekly_spend(self) -> DataFrame:
        """Return the transactions to score, with the customer's trailing seven-day spend."""
        return self._scored(
            union_events(spending.with_spend_7d(self._recent(self.facts), self.busy))
        )

    def category_turnover(self) -> DataFrame:
        """Return the transactions to score, with the 30-day aggregates for their category."""
        return self._scored(
            union_events(
                spending.with_category_30d(self._recent(self.facts), self.busy)
            )
        )

    def wires(self) -> DataFrame:
        """Return the outbound wires to score, with the customer's trailing wire counts."""
        facts = self._recent(self.facts)
        activity = self._recent(self.activity)
        wires = spending.compute_wire_counts(
            facts, activity, self.limits.app_wire_seconds, self.busy
        )
        return self._scored(union_events(wires))

    def interest(self) -> DataFrame:
        """Return the events to score, with the customer's product interest signals."""
        facts = self._recent(self.facts)
        activity = self._recent(self.activity)
        return self._scored(
            engagement.compute_product_interest(facts, activity, self.busy)
        )

    def app_use(self) -> DataFrame:
        """Return the app events to score, with the customer's feature usage and last opened push."""
        history = self.activity.filter(f"event_time < {timestamp_literal(self.since)}")
        activity = union_all(
            [self._scored(self.activity), engagement.compact_activity(history)]
        )
        return self._scored(
            union_events(activity=engagement.with_feature_usage(activity, self.busy))
        )

    def with_baselines(self, events: DataFrame) -> DataFrame:
        """Add all ``BASELINE_FEATURES``. Events with an ``as_of`` date are joined to that date's baselines."""
        if isinstance(self.baselines, DataFrame):
            return events.join(
                self.baselines.select(*EVENT_KEY, *BASELINE_FEATURES), list(EVENT_KEY)
            )
        return self.with_profile(self.with_category_average(self.with_baseline(events)))

    def with_baseline(self, events: DataFrame) -> DataFrame:
        """Add the customer's window aggregates. Customers without a baseline are flagged as cold start."""
        customer_baselines = self.baselines.customers
        joined = self._look_up(
            events,
            customer_baselines,
            CUSTOMER_KEY,
            customer_baselines.columns,
            self.busy,
        )
        return with_columns(joined, is_cold_start="coalesce(is_cold_start, 1)")

    def with_category_average(self, events: DataFrame) -> DataFrame:
        """Add the baseline 90-day average for the event's category."""
        categories = with_columns(
            self.baselines.breakdown.filter("dimension = 'category'"),
            merchant_category="entry",
        )
        return self._look_up(
            events,
            categories,
            (*CUSTOMER_KEY, "merchant_category"),
            ["avg_90d_cents"],
            self.busy,
        )

    def with_profile(self, events: DataFrame) -> DataFrame:
        """Add the profile of the event's counterpart."""
        hot_profile_keys = busy_keys(
            self._scored(union_events(self.facts, self.activity)), PROFILE_KEY
        )
        token_expr = (
            hmac_token("counterpart", self.masking_key)
            if self.masking_key
            else "counterpart"
        )
        joined = self._look_up(
            events,
            self.baselines.profiles,
            PROFILE_KEY,
            PROFILE_FEATURES,
            hot_profile_keys,
        )
        return with_columns(joined, counterpart_token=token_expr)

    def with_state(self, events: DataFrame) -> DataFrame:
        """Add the customer's entity state."""
        return self.entities.with_state(events, self.busy)

    def with_churn_signals(self, events: DataFrame) -> DataFrame:
        """Add churn signals to events that already have ``app_use`` features and entity state."""
        return events.select("*", *aliased_columns(**churn_signals(self.limits)))

    def hits(self, features: DataFrame, *codes: str) -> DataFrame:
        """Return the rows that match one of the given mutually exclusive rules, with its ``label``."""
        rules = [self.rules[code] for code in codes]
        matches = features.filter(" OR ".join(rule.condition for rule in rules))
        return with_columns(
            matches, label=f"coalesce({', '.join(rule.label for rule in rules)})"
        )

    def enrich(self, scratch_dir: str, event_filter: str | None = None) -> DataFrame:
        """Return the events matching ``event_filter``, with all features and their sorted ``labels``.

        The filter defaults to all events to score. The sources are read once, and only the rows that the
        windows need are materialized in ``scratch_dir``, which must outlive the result.
        """
        history = engagement.compact_activity(
            self.activity.filter(f"NOT {self._is_recent}")
        )
        activity = union_all([self._recent(self.activity).distinct(), history])
        timeline = materialize(
            union_events(self._recent(self.facts), activity), scratch_dir
        )
        facts, activity = (
            timeline.filter(f"event_kind = '{kind}'") for kind in ("txn", "app")
        )
        return replace(self, facts=facts, activity=activity)._label(
            scratch_dir, event_filter or self._is_scored
        )

    def _label(self, scratch_dir: str, event_filter: str) -> DataFrame:
        windowed = materialize(
            self._with_windows().filter(f"({event_filter}) OR from_app IS NOT NULL"),
            scratch_dir,
        )
        df = trailing_sums(
            windowed,
            CUSTOMER_KEY,
            spending.MONTH_HOURS,
            spending.WIRE_COUNT_EXPRS,
            busy=self.busy,
        )
        df = self.with_baselines(self.with_state(df.filter(event_filter)))
        df = df.join(
            self._card_findings(windowed.filter(event_filter)), list(EVENT_KEY), "left"
        )
        event_labels = fired_labels_expr(
            rule for code, rule in self.rules.items() if code not in CARD_RULE_CODES
        )
        card_labels = (
            f"if({HAS_HISTORY} AND card_labels IS NOT NULL, card_labels, array())"
        )
        return with_columns(
            self.with_churn_signals(df),
            labels=f"sort_array(concat({event_labels}, {card_labels}))",
        )

    def _with_windows(self) -> DataFrame:
        """Return the full timeline with category aggregates, plus all per-customer windows computed in one pass."""
        windowed = with_running_aggregates(
            union_events(
                spending.with_category_30d(self.facts, self.busy), self.activity
            ),
            CUSTOMER_KEY,
            sums=engagement.FEATURE_COUNT_EXPRS,
            maxima={
                **engagement.LAST_OPENED_EXPRS,
                "last_app_at": "if(event_kind = 'app', event_time, NULL)",
            },
            trailing={
                spending.WEEK_HOURS: spending.SPEND_EXPRS,
                spending.MONTH_HOURS: engagement.PRODUCT_SIGNAL_EXPRS,
            },
            busy=self.busy,
        )
        return with_columns(
            windowed,
            narrowing=f"if(event_kind = 'app', {engagement.IS_NARROWING}, NULL)",
            from_app=spending.follows_app_use_expr(
                "last_app_at", self.limits.app_wire_seconds
            ),
        )

    def _card_findings(self, events: DataFrame) -> DataFrame:
        """Return the card labels for each transaction, before the cold-start check is applied."""
        txns = events.filter("event_kind = 'txn'").select(
            *EVENT_KEY, *CUSTOMER_KEY, "event_time", *spending.SPEND_EXPRS
        )
        cards = self.entities.with_cards(txns, self.busy)
        labels = fired_labels_expr(
            replace(self.rules[code], needs_history=False) for code in CARD_RULE_CODES
        )
        return cards.groupBy(*EVENT_KEY).agg(
            *aliased_columns(
                card_labels=f"flatten(collect_list({labels}))",
                card_usage="max(plafond_used_cents / plafond_limit_cents)",
            )
        )

    def _look_up(
        self,
        events: DataFrame,
        baselines: DataFrame,
        keys: Sequence[str],
        feature_cols: Sequence[str],
        busy: str,
    ) -> DataFrame:
        if "as_of" in events.columns and "as_of" in baselines.columns:
            keys = [*keys, "as_of"]
        lookup = baselines.select(*dict.fromkeys([*keys, *feature_cols]))
        return lookup_join(events, lookup, keys, spread_by="event_id", busy=busy)

    @property
    def _is_recent(self) -> str:
        return (
            f"event_time >= {timestamp_literal(self.since - get_lookback(self.limits))}"
        )

    @property
    def _is_scored(self) -> str:
        return f"event_time >= {timestamp_literal(self.since)}"

    def _recent(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_recent)

    def _scored(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_scored)
