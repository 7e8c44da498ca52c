"""Jobs that tag events with all rules, report on a single rule, or backtest the rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywick import config
from tallywick.config import DEFAULT_THRESHOLDS, Thresholds
from tallywick.functions.dates import (
    date_literal,
    first_retained_day,
    timestamp_literal,
)
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    record,
    text,
    union_all,
)
from tallywick.functions.money import compare, conform_to_schema
from tallywick.operators.skew import NO_HOT_KEYS, lookup_join
from tallywick.plans.baselines.snapshot import BaselineSnapshot
from tallywick.plans.facts import CUSTOMER_KEY, read_activity, read_facts
from tallywick.plans.features.engagement import SESSION_DROP_EXPR
from tallywick.plans.rules import backtests, rulebook
from tallywick.plans.rules.records import (
    enriched_log,
    enriched_messages,
    flatten_enriched,
)
from tallywick.plans.rules.scorer import Scorer
from tallywick.plans.rules.scoring import DEFAULT_SCORING_CONFIG, Scoring
from tallywick.schemas import APP_EVENTS, CARDS, CRM_PROFILES, CUSTOMERS, LOANS
from tallywick.sources.dataset import Dataset
from tallywick.sources.log import Sink
from tallywick.sources.scratch import temporary_folder, resolve_working_folder

_PROFILE_COMPARISON_DDL = (
    "transaction_id string, customer_id string, amount decimal(15,2), payment_count bigint, "
    "amount_avg decimal(15,2), label string"
)


def enriched_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    sink: Sink | None = None,
) -> DataFrame:
    """Tag every new transaction and app event with all rules that fire, and publish it as JSON."""
    scorer = scoring.scorer(
        spark, data_dir, APP_EVENTS, CUSTOMERS, CRM_PROFILES, LOANS, CARDS
    )
    log = enriched_log(spark, resolve_working_folder(spark, output), sink)
    with temporary_folder(spark) as scratch_dir:
        log.overwrite(enriched_messages(scorer.enrich(scratch_dir)))
    return flatten_enriched(log.read()).drop("baseline_date")


def pattern_real_estate(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Find customers with a six-month saving trend, and count events that signal home-buying intent."""
    scorer = scoring.scorer(spark, data_dir, APP_EVENTS, CRM_PROFILES)
    return _find_accumulating_customers(
        scorer, rulebook.build_home_saving_pattern(scoring.thresholds)
    )


def pattern_investment(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Find customers accumulating cash for three months, and count events that signal investment intent."""
    scorer = scoring.scorer(spark, data_dir, APP_EVENTS, CRM_PROFILES)
    return _find_accumulating_customers(
        scorer, rulebook.build_idle_cash_pattern(scoring.thresholds)
    )


def pattern_business_stress(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag credit lines with high utilisation: phase 1 while they are paid on time, phase 2 once overdue."""
    dataset = Dataset(spark, data_dir)
    scorer = scoring.scorer(spark, data_dir)
    stress_exprs = rulebook.loan_stress_exprs(scoring.thresholds)
    loans = with_columns(
        dataset.read(LOANS), usage_pct="credit_line_usage_pct", **stress_exprs
    )
    segments = dataset.read(CUSTOMERS).select(*CUSTOMER_KEY, "segment")
    customers = scorer.baselines.customers.join(segments, "customer_id", "full")
    stressed_loans = lookup_join(
        loans.filter(f"{' + '.join(stress_exprs)} > 0"),
        customers,
        CUSTOMER_KEY,
        spread_by="loan_id",
    )
    return scorer.hits(stressed_loans, "P-02-PHASE1", "P-02-PHASE2").select(
        "loan_id", "customer_id", "segment", "usage_pct", "days_past_due", "label"
    )


def pattern_pre_churn(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag app events that show two of: narrow feature use, ignored push notifications, a short session."""
    scorer = scoring.scorer(spark, data_dir, APP_EVENTS, CRM_PROFILES)
    events = scorer.with_churn_signals(
        scorer.with_state(scorer.with_baseline(scorer.app_use()))
    )
    return scorer.hits(events, "P-03-PHASE1").select(
        "event_id", "customer_id", "narrowing", "ignores_push", "short_session", "label"
    )


def pattern_anomalous_wire(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag wire transfers sent with no app activity by customers who nearly always send them from the app."""
    scorer = scoring.scorer(spark, data_dir, APP_EVENTS)
    return conform_to_schema(
        scorer.hits(scorer.with_baseline(scorer.wires()), "P-05"),
        "transaction_id string, customer_id string, amount decimal(15,2), wires_30d bigint, "
        "app_wires_30d bigint, label string",
    )


def unusual_payments(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag payments well above (I-01) or below (I-02) the customer's average for that counterpart."""
    return conform_to_schema(
        _find_profile_hits(scoring.scorer(spark, data_dir), "I-01", "I-02"),
        _PROFILE_COMPARISON_DDL,
    )


def unusual_credits(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag credits well above (I-03) or below (I-04) the customer's average for that counterpart."""
    return conform_to_schema(
        _find_profile_hits(scoring.scorer(spark, data_dir), "I-03", "I-04"),
        _PROFILE_COMPARISON_DDL,
    )


def new_subscriptions(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag transactions with a recurring counterpart that was first seen recently (I-13)."""
    return _find_profile_hits(scoring.scorer(spark, data_dir), "I-13").select(
        "transaction_id", "customer_id", "payment_count", "first_seen", "label"
    )


def subscription_increases(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag subscription charges well above their usual amount (I-14)."""
    return conform_to_schema(
        _find_profile_hits(scoring.scorer(spark, data_dir), "I-14"),
        _PROFILE_COMPARISON_DDL,
    )


def category_increases(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag transactions whose category's 30-day total exceeds its published average (I-07)."""
    scorer = scoring.scorer(spark, data_dir)
    features = scorer.with_category_average(
        scorer.with_baseline(scorer.category_turnover())
    )
    return conform_to_schema(
        scorer.hits(features, "I-07"),
        "transaction_id string, customer_id string, count_30d bigint, amount_30d decimal(20,2), "
        "avg_90d decimal(15,2), label string",
    )


def monthly_category_increases(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = config.EXPORT_DAY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """List categories whose 30-day total exceeds the monthly average of the preceding 60 days (I-07).

    This is the stricter interpretation of the rule: the published average is per transaction, so the
    total of almost any three purchases exceeds it.
    """
    snapshot = BaselineSnapshot.of_facts(
        read_facts(spark, data_dir), as_of, thresholds.cold_start_transactions
    )
    categories = with_columns(
        snapshot.breakdown.filter("dimension = 'category'"),
        merchant_category="entry",
        prior_amount_cents="amount_90d_cents - amount_30d_cents",
        label="'I-07:' || entry",
    )
    ratio = thresholds.category_increase_ratio
    increased_categories = categories.filter(
        f"{rulebook.is_spending_category_expr('entry', thresholds)} "
        f"AND count_30d >= {thresholds.category_transactions} AND prior_amount_cents > 0 "
        f"AND {compare('2 * amount_30d_cents', '>', ratio, 'prior_amount_cents')}"
    )
    return conform_to_schema(
        increased_categories.join(
            snapshot.customers.filter(rulebook.HAS_HISTORY), "customer_id", "left_semi"
        ),
        "customer_id string, merchant_category string, count_30d bigint, "
        "amount_30d decimal(20,2), prior_amount decimal(20,2), label string",
    )


def income_shares(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag transactions whose category accounts for a large share of the customer's income (I-12)."""
    scorer = scoring.scorer(spark, data_dir)
    hits = scorer.hits(scorer.with_baseline(scorer.category_turnover()), "I-12")
    return conform_to_schema(
        with_columns(hits, share_pct=rulebook.INCOME_SHARE_PCT),
        "transaction_id string, customer_id string, amount_30d decimal(20,2), "
        "income decimal(20,2), share_pct bigint, label string",
    )


def card_limit_usage(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """For every transaction, flag each of the customer's credit cards that is near its limit (I-16)."""
    scorer = scoring.scorer(spark, data_dir, CARDS)
    cards = scorer.with_baseline(
        scorer.entities.with_cards(scorer.transactions(), scorer.busy)
    )
    hits = with_columns(
        scorer.hits(cards, "I-16"),
        usage_ratio="plafond_used_cents / plafond_limit_cents",
    )
    return hits.select(
        "transaction_id", "card_id", "customer_id", "usage_ratio", "label"
    )


def card_runway(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag cards whose available credit would run out within days at the current spending rate (I-17)."""
    scorer = scoring.scorer(spark, data_dir, CARDS)
    cards = scorer.with_baseline(
        scorer.entities.with_cards(scorer.weekly_spend(), scorer.busy)
    )
    return conform_to_schema(
        with_columns(scorer.hits(cards, "I-17"), days_left=rulebook.CARD_DAYS_LEFT),
        "transaction_id string, card_id string, customer_id string, spend_7d decimal(20,2), "
        "days_left bigint, label string",
    )


def outsized_expenses(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Flag a single expense far above the customer's largest of the last 90 days (I-18)."""
    scorer = scoring.scorer(spark, data_dir)
    return conform_to_schema(
        scorer.hits(scorer.with_baseline(scorer.transactions()), "I-18"),
        "transaction_id string, customer_id string, amount decimal(15,2), w90_min decimal(15,2), "
        "label string",
    )


def cold_start_gate(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Report which customers have too little history to be scored, and how many new events are gated."""
    min_transactions = scoring.thresholds.cold_start_transactions
    as_of = date_literal(scoring.baseline_day)
    retention_start = date_literal(
        first_retained_day(scoring.baseline_day, config.ROLLUP_RETENTION_MONTHS)
    )
    daily = read_facts(spark, data_dir).groupBy(*CUSTOMER_KEY, "day")
    daily = with_columns(
        daily.agg(*aliased_columns(transactions=f"count_if(day >= {retention_start})")),
        so_far="sum(transactions) OVER (PARTITION BY customer_id ORDER BY day)",
    )
    new_event_id_expr = f"if(event_time >= {timestamp_literal(scoring.since)}, event_id, NULL) AS new_app_event"
    app_events = (
        read_activity(spark, data_dir)
        .selectExpr(*CUSTOMER_KEY, new_event_id_expr)
        .distinct()
    )
    customer_ids = Dataset(spark, data_dir).read(CUSTOMERS).select(*CUSTOMER_KEY)
    by_customer = union_all([daily, app_events, customer_ids]).groupBy(*CUSTOMER_KEY)
    return by_customer.agg(
        *aliased_columns(
            history_count=f"sum(if(day <= {as_of}, transactions, 0))",
            is_cold_start=f"int(history_count < {min_transactions})",
            new_events=f"sum(if(day > {as_of}, transactions, 0)) + count(new_app_event)",
            gated_events="new_events * is_cold_start",
            fifth_txn_day=f"min(if(so_far >= {min_transactions}, day, NULL))",
        )
    )


def churn_signal_report(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the current status and value of each churn signal for every customer with a CRM profile."""
    usage = read_activity(spark, data_dir).groupBy(*CUSTOMER_KEY)
    usage = usage.agg(
        *aliased_columns(
            categories="cardinality(collect_set(feature_category))",
            session_duration_s="max_by(session_duration_s, struct(event_time, event_id))",
        )
    )
    signals = {
        "feature_narrowing": ("categories <=> 1", "coalesce(categories, 0)"),
        "push_ignore_streak": (
            f"push_ignore_streak >= {thresholds.ignored_pushes}",
            "push_ignore_streak",
        ),
        "session_drop": (
            rulebook.churn_signals(thresholds)["short_session"],
            SESSION_DROP_EXPR,
        ),
    }
    signal_structs = ", ".join(
        record(signal=text(name), is_active=is_active, signal_value=f"double({value})")
        for name, (is_active, value) in signals.items()
    )
    profiles = (
        Dataset(spark, data_dir).read(CRM_PROFILES).join(usage, "customer_id", "left")
    )
    return profiles.selectExpr(*CUSTOMER_KEY, f"inline(array({signal_structs}))")


def pattern_evaluation(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Evaluate the four behavioural patterns against the customers' ground-truth labels."""
    scorer = scoring.scorer(spark, data_dir, APP_EVENTS, CRM_PROFILES, LOANS)
    return backtests.compute_confusion_counts(
        scorer, Dataset(spark, data_dir).read(CUSTOMERS)
    )


def insight_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 20, 30, 50),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replay all history to count the unusual payments and credits that each threshold flags."""
    return backtests.count_alerts_by_threshold(
        read_facts(spark, data_dir), percents, thresholds
    )


def next_payment_backtest(
    spark: SparkSession, data_dir: str, *, as_of: date = config.SCORING_BASELINE_DAY
) -> DataFrame:
    """Compare the predicted next date of each recurring payment with the actual date."""
    return backtests.compute_next_payment_errors(read_facts(spark, data_dir), as_of)


def _find_profile_hits(scorer: Scorer, *rule_codes: str) -> DataFrame:
    return scorer.hits(
        scorer.with_baseline(scorer.with_profile(scorer.transactions())), *rule_codes
    )


def _find_accumulating_customers(
    scorer: Scorer, pattern: rulebook.AccumulationPattern
) -> DataFrame:
    """Find customers matching the pattern's trend, and count the events on which the full pattern fires."""
    interest_by_customer = (
        scorer.interest().filter(pattern.interest).groupBy(*CUSTOMER_KEY)
    )
    hit_stats = interest_by_customer.agg(
        *aliased_columns(fired_events="count(*)", first_fired_at="min(event_time)")
    )
    hit_stats = scorer.entities.with_state(hit_stats, NO_HOT_KEYS).filter(
        f"{pattern.holds_product} IS NOT TRUE"
    )
    accumulating_customers = scorer.baselines.customers.filter(
        f"{rulebook.HAS_HISTORY} AND {pattern.trend}"
    )
    return conform_to_schema(
        with_columns(
            accumulating_customers.join(hit_stats, "customer_id", "left"),
            slope_cents=pattern.slope,
            deviations=pattern.weak_months,
            fired_events="coalesce(fired_events, 0)",
        ),
        "customer_id string, slope decimal(20,2), income decimal(20,2), deviations int, "
        "fired_events bigint, first_fired_at timestamp",
    )
