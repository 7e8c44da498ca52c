"""The 17 detection rules, each a SQL predicate over an event's feature row.

Codes that start with ``P`` are behavioural patterns and those with ``I`` are spending insights. A
predicate over a missing feature evaluates to null, so the rule does not fire.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from tallywick.config import Thresholds
from tallywick.functions.dates import floor_div
from tallywick.functions.expressions import is_in
from tallywick.functions.money import compare
from tallywick.plans.baselines.windows import MONTH_COLUMNS

HAS_HISTORY = "is_cold_start = 0"
INCOME_SHARE_PCT = "100 * amount_30d_cents div nullif(income_cents, 0)"
_CARD_HEADROOM_TIMES_7 = "(plafond_limit_cents - plafond_used_cents) * 7"
CARD_DAYS_LEFT = floor_div(_CARD_HEADROOM_TIMES_7, "nullif(spend_7d_cents, 0)")

# These rules are evaluated once for each of the customer's credit cards.
CARD_RULE_CODES = ("I-16", "I-17")


@dataclass(frozen=True)
class Rule:
    """A detection rule: its code, predicates that must all hold, and colon-separated label details."""

    code: str
    tests: Sequence[str]
    details: Sequence[str] = ()
    needs_history: bool = True

    @property
    def condition(self) -> str:
        """SQL predicate for the rule. Excludes cold-start customers if ``needs_history`` is set."""
        predicates = [HAS_HISTORY, *self.tests] if self.needs_history else self.tests
        return " AND ".join(f"({predicate})" for predicate in predicates)

    @property
    def label(self) -> str:
        """SQL expression that yields the label if the rule fires, otherwise null."""
        parts = ", ".join([f"'{self.code}'", *self.details])
        return f"if({self.condition}, concat_ws(':', {parts}), NULL)"


@dataclass(frozen=True)
class AccumulationPattern:
    """A pattern of saving towards a product that the customer shows interest in but does not hold."""

    code: str
    buckets: Sequence[str]
    slope: str
    income_share: float
    weak_ratio: float
    max_weak_months: int
    holds_product: str
    signals: str
    min_signals: int

    @property
    def weak_months(self) -> str:
        """SQL expression counting the monthly buckets below ``weak_ratio`` times the slope."""
        return " + ".join(f"int({is_weak})" for is_weak in self._weak)

    @property
    def trend(self) -> str:
        """SQL predicate: net flow rises by a share of income per month, with few weak months, none consecutive."""
        has_consecutive_weak = " OR ".join(
            f"{first} AND {second}" for first, second in pairwise(self._weak)
        )
        return (
            f"income_cents > 0 AND {compare(self.slope, '>=', self.income_share, 'income_cents')} "
            f"AND {self.weak_months} <= {self.max_weak_months} AND NOT ({has_consecutive_weak})"
        )

    @property
    def interest(self) -> str:
        """SQL predicate: the customer has at least ``min_signals`` recent interest signals."""
        return f"{self.signals} >= {self.min_signals}"

    @property
    def rule(self) -> Rule:
        """The rule combining the trend, interest and product ownership predicates."""
        return Rule(
            self.code, [self.trend, self.interest, f"{self.holds_product} IS NOT TRUE"]
        )

    @property
    def _weak(self) -> list[str]:
        return [
            compare(bucket, "<", self.weak_ratio, self.slope) for bucket in self.buckets
        ]


def build_home_saving_pattern(thresholds: Thresholds) -> AccumulationPattern:
    """Build the six-month accumulation pattern for customers who browse mortgages but hold none."""
    return AccumulationPattern(
        code="P-01",
        buckets=MONTH_COLUMNS,
        slope="w180_slope_cents",
        income_share=thresholds.home_income_share,
        weak_ratio=thresholds.weak_month_ratio,
        max_weak_months=thresholds.home_max_weak_months,
        holds_product="has_mortgage",
        signals="mortgage_signals",
        min_signals=thresholds.intent_signals,
    )


def build_idle_cash_pattern(thresholds: Thresholds) -> AccumulationPattern:
    """Build the three-month accumulation pattern for customers who browse investments but hold none."""
    return AccumulationPattern(
        code="P-04",
        buckets=MONTH_COLUMNS[3:],
        slope="w90_slope_cents",
        income_share=thresholds.investment_income_share,
        weak_ratio=thresholds.weak_month_ratio,
        max_weak_months=thresholds.investment_max_weak_months,
        holds_product="has_investments",
        signals="investment_signals",
        min_signals=thresholds.intent_signals,
    )


def churn_signals(thresholds: Thresholds) -> dict[str, str]:
    """Return expressions for two churn signals and a signal count that also includes ``narrowing``."""
    avg_duration = "avg_session_duration_30d"
    is_short = compare(
        "session_duration_s", "<", thresholds.short_session_ratio, avg_duration
    )
    return {
        "ignores_push": f"(push_ignore_streak >= {thresholds.ignored_pushes}) IS TRUE "
        "AND (last_opened_at > profile_updated_at) IS NOT TRUE",
        "short_session": f"({avg_duration} > 0 AND {is_short}) IS TRUE",
        "churn_signals": "int(narrowing) + int(ignores_push) + int(short_session)",
    }


def loan_stress_exprs(thresholds: Thresholds) -> dict[str, str]:
    """Return 0/1 flag expressions for high-utilisation loans that are paid on time or overdue."""
    is_high_usage = f"credit_line_usage_pct >= {thresholds.credit_line_usage_pct}"
    return {
        "silent_stress_loans": f"if({is_high_usage} AND days_past_due = 0, 1L, 0L)",
        "overdue_stress_loans": f"if({is_high_usage} AND days_past_due > 0, 1L, 0L)",
    }


def near_card_limit_expr(thresholds: Thresholds) -> str:
    """Return a predicate for cards whose utilisation exceeds the warning threshold."""
    return compare(
        "plafond_used_cents", ">", thresholds.card_usage_ratio, "plafond_limit_cents"
    )


def is_spending_category_expr(category: str, thresholds: Thresholds) -> str:
    """Return a predicate for spending categories, which exclude income, transfers and investments."""
    return f"NOT {is_in(category, thresholds.non_spending_categories)}"


def compare_to_average_expr(operator: str, ratio: float) -> str:
    """Return a predicate comparing the amount with ``ratio`` times the counterpart's average, ignoring signs."""
    return compare("abs(amount_cents)", operator, ratio, "abs(amount_avg_cents)")


def established_flow_exprs(thresholds: Thresholds) -> tuple[str, str]:
    """Return predicates for a payment and a credit that match an established counterpart's usual direction."""
    is_established = f"payment_count >= {thresholds.usual_payments}"
    return (
        f"{is_established} AND amount_cents < 0 AND amount_avg_cents <= 0",
        f"{is_established} AND amount_cents > 0 AND amount_avg_cents > 0",
    )


def build_rulebook(thresholds: Thresholds) -> dict[str, Rule]:
    """Return all rules, keyed by code."""
    return {
        rule.code: rule
        for rule in (
            *_build_pattern_rules(thresholds),
            *_build_insight_rules(thresholds),
        )
    }


def fired_labels_expr(rules: Iterable[Rule]) -> str:
    """Return an array expression with the labels of the rules that fire on a row."""
    return f"array_compact(array({', '.join(rule.label for rule in rules)}))"


def _build_pattern_rules(thresholds: Thresholds) -> list[Rule]:
    mostly_from_app = compare(
        "app_wires_30d", ">=", thresholds.habit_app_share, "wires_30d"
    )
    return [
        build_home_saving_pattern(thresholds).rule,
        Rule("P-02-PHASE1", ["silent_stress_loans > 0"], needs_history=False),
        Rule("P-02-PHASE2", ["overdue_stress_loans > 0"]),
        Rule("P-03-PHASE1", [f"churn_signals >= {thresholds.churn_signals}"]),
        build_idle_cash_pattern(thresholds).rule,
        Rule(
            "P-05",
            ["NOT from_app", f"wires_30d >= {thresholds.habit_wires}", mostly_from_app],
        ),
    ]


def _build_insight_rules(thresholds: Thresholds) -> list[Rule]:
    is_payment, is_credit = established_flow_exprs(thresholds)
    is_high = compare_to_average_expr(">", thresholds.high_amount_ratio)
    is_low = compare_to_average_expr("<", thresholds.low_amount_ratio)
    is_spending = is_spending_category_expr("merchant_category", thresholds)
    is_frequent = f"count_30d >= {thresholds.category_transactions}"
    has_spend_increase = compare(
        "amount_30d_cents", ">", thresholds.category_increase_ratio, "avg_90d_cents"
    )
    exceeds_income_share = compare(
        "amount_30d_cents", ">", thresholds.category_income_share, "income_cents"
    )
    is_new_counterpart = (
        f"datediff(day, first_seen) <= {thresholds.new_subscription_days}"
    )
    has_price_increase = compare_to_average_expr(
        ">", thresholds.subscription_increase_ratio
    )
    hits_limit_soon = compare(
        _CARD_HEADROOM_TIMES_7, "<=", thresholds.card_runway_days, "spend_7d_cents"
    )
    is_large_expense = compare(
        "-amount_cents", ">", thresholds.single_expense_ratio, "abs(w90_min_cents)"
    )
    return [
        Rule("I-01", [is_payment, is_high], ["counterpart_token"]),
        Rule("I-02", [is_payment, is_low], ["counterpart_token"]),
        Rule("I-03", [is_credit, is_high], ["counterpart_token"]),
        Rule("I-04", [is_credit, is_low], ["counterpart_token"]),
        Rule(
            "I-07",
            [is_spending, is_frequent, has_spend_increase],
            ["merchant_category"],
        ),
        Rule(
            "I-12",
            [is_spending, "income_cents > 0", exceeds_income_share],
            ["merchant_category", f"concat({INCOME_SHARE_PCT}, 'pct')"],
        ),
        Rule("I-13", ["is_recurring", is_new_counterpart], ["counterpart_token"]),
        Rule("I-14", ["is_subscription", has_price_increase], ["counterpart_token"]),
        Rule("I-16", [near_card_limit_expr(thresholds)], ["card_id"]),
        Rule(
            "I-17",
            ["spend_7d_cents > 0", hits_limit_soon],
            ["card_id", f"concat({CARD_DAYS_LEFT}, 'd')"],
        ),
        Rule("I-18", ["amount_cents < 0", "w90_min_cents != 0", is_large_expense]),
    ]
