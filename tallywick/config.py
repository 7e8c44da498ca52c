"""Business constants, rule thresholds and default job dates."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

# Jobs always take dates and times as parameters. These defaults describe an export taken at the end
# of June 2025, followed by three months of CDC messages.
FIRST_MONTH_END = date(2024, 2, 29)
SCORING_BASELINE_DAY = date(2025, 5, 31)
EXPORT_DAY = date(2025, 6, 30)
EXPORT_TIME = datetime(2025, 7, 1, tzinfo=UTC)
SWEEP_TIME = datetime(2025, 7, 10, 12, tzinfo=UTC)
LAST_MESSAGE_DAY = date(2025, 9, 30)
REFRESH_TIME = datetime(2025, 10, 1, tzinfo=UTC)
# Two consecutive nights, plus the next two daylight saving time (DST) transitions in Europe/Rome.
AGING_TIMES = tuple(
    datetime.fromisoformat(f"{day}T22:30Z")
    for day in ("2025-06-30", "2025-07-01", "2025-10-26", "2026-03-29")
)

# The bank's local time zone, which determines the current date for scheduled jobs.
BANK_TIME_ZONE = "Europe/Rome"

LEDGER_RETENTION_DAYS = 14
ROLLUP_RETENTION_MONTHS = 15
PROFILE_MONTHS = 12
REFRESH_MINUTES = 5
COLD_START_TRANSACTIONS = 5

# Channels on which a credit counts as income, and on which a stable recurring payment counts as a subscription.
INCOME_CHANNELS = ("wire", "instant")
SUBSCRIPTION_CHANNELS = ("sepa_dd", "wire", "instant")
CARD_CHANNELS = ("pos", "atm", "online")

# Prefixes of app screens that signal interest in a product.
MORTGAGE_SCREEN_PREFIX = "mutui/"
INVESTMENT_SCREEN_PREFIX = "investimenti/"

MASKING_KEY_CONF = "spark.tallywick.masking.secret"
MASKING_KEY_ENV_VAR = "TALLYWICK_MASKING_SECRET"


def get_configured_masking_key(spark: SparkSession) -> str | None:
    """Return the masking key from the Spark config, falling back to the environment variable, if set."""
    return spark.conf.get(MASKING_KEY_CONF, None) or os.environ.get(MASKING_KEY_ENV_VAR)


def resolve_masking_key(spark: SparkSession, explicit_key: str | None = None) -> str:
    """Return ``explicit_key`` or the configured key. There is no default: it would let anyone recompute tokens."""
    if key := explicit_key or get_configured_masking_key(spark):
        return key
    raise ValueError(
        f"masking needs a key: set {MASKING_KEY_CONF} or {MASKING_KEY_ENV_VAR}"
    )


@dataclass(frozen=True)
class Thresholds:
    """Tunable thresholds for the detection rules. Ratios are applied as exact decimal fractions."""

    cold_start_transactions: int = COLD_START_TRANSACTIONS

    weak_month_ratio: float = 0.70
    home_income_share: float = 0.10
    home_max_weak_months: int = 3
    investment_income_share: float = 0.08
    investment_max_weak_months: int = 1
    intent_signals: int = 2

    credit_line_usage_pct: float = 70

    churn_signals: int = 2
    ignored_pushes: int = 3
    short_session_ratio: float = 0.70

    app_wire_seconds: int = 30
    habit_wires: int = 3
    habit_app_share: float = 0.80

    usual_payments: int = 6
    high_amount_ratio: float = 1.20
    low_amount_ratio: float = 0.80

    non_spending_categories: tuple[str, ...] = (
        "internal_transfer",
        "salary_income",
        "b2b_transfer",
        "investment",
    )
    category_transactions: int = 3
    category_increase_ratio: float = 1.20
    category_income_share: float = 0.30

    new_subscription_days: int = 180
    subscription_increase_ratio: float = 1.15

    card_usage_ratio: float = 0.80
    card_runway_days: float = 4

    single_expense_ratio: float = 1.5


DEFAULT_THRESHOLDS = Thresholds()
