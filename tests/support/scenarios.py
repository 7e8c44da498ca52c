"""Synthetic customers that each trigger, or narrowly miss, one pattern or insight.

Transaction histories map days before ``NOW`` to amounts. The events to be scored occur after ``NOW``.
"""

from __future__ import annotations

from datetime import timedelta

from tallywick.schemas import CARDS, CRM_PROFILES, LOANS
from tests.support.bank import Bank, parse_utc, uid

NOW = parse_utc("2024-06-15T12:00:00")
TRIGGER_TIME = NOW + timedelta(minutes=10)

_SALARY = ("salary_income", "wire", "employer")
_SUPPLIER = ("b2b_transfer", "wire", "supplier")
_STREAMING = ("subscriptions", "sepa_dd", "streaming")
_SALARY_DAYS_AGO = (165, 135, 105, 75, 45, 15)
_HALF_YEAR_DAYS_AGO = (240, 210, 180, 150, 120, 90)


def build_scenario_bank() -> Bank:
    """Build a fixture with all scenarios. Each customer has exactly one event at ``TRIGGER_TIME``."""
    bank = Bank()
    for add_scenarios in (
        _add_saver_scenarios,
        _add_borrower_scenarios,
        _add_churn_scenarios,
        _add_wire_transfer_scenarios,
        _add_recurring_payment_scenarios,
        _add_spending_scenarios,
        _add_cardholder_scenarios,
    ):
        add_scenarios(bank)
    return bank


def add_home_saver(bank: Bank, name: str) -> None:
    """Add monthly net flows of 250, 320, 300, 1200, 1800 and 2099.90, plus two mortgage screen views."""
    _add_transaction_history(
        bank, name, dict.fromkeys(_SALARY_DAYS_AGO, 3000), *_SALARY
    )
    _add_transaction_history(
        bank,
        name,
        {days_ago - 2: -850 for days_ago in _SALARY_DAYS_AGO},
        "utilities",
        "sepa_dd",
        "utility",
    )
    _add_transaction_history(
        bank,
        name,
        {160: -680, 130: -600, 100: -650, 70: -500, 38: -350, 5: -50, 0: -0.10},
    )
    _add_transaction_history(bank, name, {157: -420, 96: -400}, "restaurant_cafe")
    _add_transaction_history(
        bank, name, {153: -800, 122: -800, 92: -800, 65: -450}, "transport"
    )
    _add_transaction_history(bank, name, {126: -430}, "ecommerce", "online")
    for days_ago in (5, 2):
        bank.visit(
            name, NOW - timedelta(days=days_ago), screen_name="mutui/simulazione"
        )


def _add_transaction_history(
    bank: Bank, name: str, amounts: dict[int, float], *txn_args: str
) -> None:
    for days_ago, amount in amounts.items():
        bank.pay(name, NOW - timedelta(days=days_ago), amount, *txn_args)


def _add_warmup_history(bank: Bank, name: str) -> None:
    _add_transaction_history(bank, name, dict.fromkeys(range(300, 305), -1), "cash")


def _add_saver_scenarios(bank: Bank) -> None:
    for name in ("home saver", "home owner", "two weak months"):
        add_home_saver(bank, name)
        bank.visit(name, TRIGGER_TIME)
    bank.add(CRM_PROFILES, customer_id=uid("home owner"), has_mortgage=True)
    _add_transaction_history(bank, "two weak months", {125: -170})

    _add_transaction_history(
        bank, "idle cash", dict.fromkeys(_SALARY_DAYS_AGO, 5500), *_SALARY
    )
    _add_transaction_history(
        bank,
        "idle cash",
        {163: -5200, 133: -5150, 103: -5100, 73: -4700, 43: -3200, 13: -2400.10},
    )
    for days_ago in (4, 3, 1):
        bank.visit(
            "idle cash",
            NOW - timedelta(days=days_ago),
            screen_name="investimenti/fondi",
        )
    bank.visit("idle cash", TRIGGER_TIME)


def _add_borrower_scenarios(bank: Bank) -> None:
    loans = {
        "stretched newcomer": (70, 0),
        "overdue": (82, 3),
        "overdue newcomer": (82, 3),
        "within limit": (69.99, 0),
    }
    for name, (usage_pct, days_past_due) in loans.items():
        bank.add(
            LOANS,
            customer_id=uid(name),
            credit_line_usage_pct=usage_pct,
            days_past_due=days_past_due,
        )
        bank.pay(name, TRIGGER_TIME, -900, *_SUPPLIER)
    _add_warmup_history(bank, "overdue")


def _add_churn_scenarios(bank: Bank) -> None:
    for name, duration in (("drifting", 175), ("won back", 224)):
        _add_warmup_history(bank, name)
        bank.add(
            CRM_PROFILES,
            customer_id=uid(name),
            avg_session_duration_30d=320,
            push_ignore_streak=4,
        )
        bank.visit(name, NOW - timedelta(days=3), is_push_opened=name == "won back")
        bank.visit(
            name,
            TRIGGER_TIME,
            session_duration_s=duration,
            feature_category="essential",
        )


def _add_wire_transfer_scenarios(bank: Bank) -> None:
    for name, app_wire_count in (("four app wires", 4), ("three app wires", 3)):
        _add_warmup_history(bank, name)
        for days_ago in range(app_wire_count):
            bank.visit(name, NOW - timedelta(days=days_ago, seconds=5))
            _add_transaction_history(bank, name, {days_ago: -800}, *_SUPPLIER)
        bank.pay(name, TRIGGER_TIME, -1200, *_SUPPLIER)


def _add_recurring_payment_scenarios(bank: Bank) -> None:
    for name, amount in {
        "pays more": -650,
        "pays less": -350,
        "pays a fifth less": -400,
    }.items():
        _add_transaction_history(
            bank,
            name,
            dict(zip(_HALF_YEAR_DAYS_AGO, (-490, -505, -495, -510, -498, -502))),
            *_SUPPLIER,
        )
        bank.pay(name, TRIGGER_TIME, amount, *_SUPPLIER)
    for name, amount in {
        "earns more": 2600,
        "earns less": 1400,
        "earns a fifth more": 2400,
    }.items():
        _add_transaction_history(
            bank,
            name,
            dict(zip(_HALF_YEAR_DAYS_AGO, (1980, 2020, 1995, 2010, 1990, 2005))),
            *_SALARY,
        )
        bank.pay(name, TRIGGER_TIME, amount, *_SALARY)

    _add_warmup_history(bank, "new subscriber")
    _add_transaction_history(
        bank, "new subscriber", dict.fromkeys((60, 30, 2), -14.99), *_STREAMING
    )
    bank.pay("new subscriber", TRIGGER_TIME, -14.99, *_STREAMING)
    _add_transaction_history(
        bank,
        "dearer subscription",
        dict.fromkeys(_HALF_YEAR_DAYS_AGO, -9.99),
        *_STREAMING,
    )
    bank.pay("dearer subscription", TRIGGER_TIME, -12.99, *_STREAMING)


def _add_spending_scenarios(bank: Bank) -> None:
    _add_transaction_history(
        bank, "more groceries", {80: -65, 72: -70, 65: -60, 55: -68, 45: -72, 35: -60}
    )
    _add_transaction_history(bank, "more groceries", {20: -95, 10: -100})
    bank.pay("more groceries", TRIGGER_TIME, -195)

    _add_transaction_history(bank, "diner", {25: 2000}, *_SALARY)
    _add_transaction_history(
        bank, "diner", {20: -200, 12: -150, 11: -50, 10: -50}, "dining"
    )
    bank.pay("diner", TRIGGER_TIME, -250, "dining")

    for name, amount in (("splurge", -350), ("half as much again", -300)):
        _add_transaction_history(
            bank,
            name,
            {
                75: -80,
                68: -120,
                60: -50,
                50: -90,
                40: -150,
                35: -200,
                20: -75,
                10: -100,
            },
        )
        bank.pay(name, TRIGGER_TIME, amount, "electronics")


def _add_cardholder_scenarios(bank: Bank) -> None:
    for name, credit_used in (
        ("near limit", 1700),
        ("running out", 1700),
        ("at four fifths", 1600),
    ):
        bank.add(
            CARDS,
            card_id="card",
            customer_id=uid(name),
            plafond_limit=2000,
            plafond_used=credit_used,
        )
        _add_warmup_history(bank, name)
        bank.pay(name, TRIGGER_TIME, -20)
    _add_transaction_history(
        bank, "running out", {6: -140, 4: -130, 2: -150, 1: -140}, "shopping"
    )
