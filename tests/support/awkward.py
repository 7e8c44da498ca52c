"""Generate a small random bank dataset dense in edge cases that real samples rarely cover.

Timestamps are drawn from a coarse grid, so ties and exact window boundaries are common. Amounts come
from a short list, so values fall exactly on thresholds. The data is skewed: one customer has over a
third of the rows. CDC events are duplicated, commit out of LSN order, delete and reinsert keys, and
reassign cards, loans and transactions between customers. All text, including the malformed messages,
is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallywick import schemas
from tallywick.schemas import SourceTable
from tests.support.bank import Bank, Record, parse_utc, uid

_CUSTOMER_NAMES = [f"customer {index}" for index in range(12)]
_CUSTOMER_WEIGHTS = [24, 6, 6, 5, 5, 4, 4, 2, 1, 0.3, 0.1, 0.1]
_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, 5, 5.000001, 30, 30.000001, 58, 3600, 86399.999999)
]
_AMOUNTS = [
    -100,
    -100,
    -120,
    -80,
    -150,
    -0.01,
    -0.02,
    0,
    0.01,
    100,
    120,
    80,
    -33.33,
    -25000,
]
_CATEGORIES = [
    "grocery",
    "grocery",
    "Grocery ",
    "",
    "investment",
    "salary_income",
    "caffè|'\"\n🎁",
]
_COUNTERPARTS = [
    None,
    "",
    " ",
    "shop",
    "Shop",
    "caffè",
    "caffè",
    "IBAN 1",
    "IBAN 3",
    "IBAN 20",
]
_SCREENS = [
    None,
    "mutui/rata",
    "investimenti/fondi",
    "Mutui/rata",
    "help/mutui/faq",
    "home",
]
_MALFORMED_MESSAGES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"op": "c", "ts_ms": 1',
    '{"ts_ms": 1751328000000}',
]
_UPLOAD_FIELD_VALUES = {
    "amount": [
        "-1.005",
        "2.344",
        "9999999999999.994",
        "9999999999999.995",
        "1e3",
        "+1",
        " 1",
        "",
        None,
    ],
    "transaction_date": [
        "2025-07-01T00:30:00+02:00",
        "2025-02-30T09:00:00Z",
        "2025-07-01T10:00:00Z\n",
    ],
    "value_date": ["2025-13-01", "2025-7-1"],
    "channel": ["POS", None],
    "currency": [None, "", "EURO", "🎁🎁🎁"],
    "is_recurring": [None, "true", "TRUE"],
    "transaction_id": [None, uid("twice"), uid("twice"), uid("twice").upper()],
    "customer_id": [uid("nobody")],
    "card_id": [uid("no card"), ""],
}


def make_edge_case_bank(seed: int = 7) -> Bank:
    """Build the edge-case dataset deterministically from a seed."""
    return _EdgeCaseBankBuilder(seed).build()


class _EdgeCaseBankBuilder:
    def __init__(self, seed: int) -> None:
        self.bank = Bank()
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> Bank:
        for name in _CUSTOMER_NAMES[:-2]:
            self.add_entities(name)
        for _ in range(1200):
            self.bank.rows[schemas.TRANSACTIONS].append(
                self.transaction("2024-02-26", "2025-07-03")
            )
        for _ in range(500):
            self.add_app_event()
        self.add_habits()
        for table in schemas.ENTITY_TABLES:
            self.add_entity_changes(table)
        self.add_transaction_changes()
        self.add_market_data()
        self.add_uploads()
        for feed in schemas.FEED_TABLES:
            for raw_json in _MALFORMED_MESSAGES:
                self.bank.add(
                    feed, raw_json=raw_json, received_at=parse_utc("2025-06-15")
                )
        self.add_deliveries()
        return self.bank

    def someone(self) -> str:
        return self.random.choices(_CUSTOMER_NAMES, _CUSTOMER_WEIGHTS)[0]

    def moment(self, start_date: str, end_date: str) -> datetime:
        """Return a random timestamp, restricting half of the draws to the last 70 days of the range."""
        span_days = (parse_utc(end_date) - parse_utc(start_date)).days
        days_back = self.random.randint(0, self.pick([span_days, min(span_days, 70)]))
        return parse_utc(end_date) - timedelta(days=days_back) + self.pick(_OFFSETS)

    def variable_part(self, table: SourceTable) -> Record:
        choices = {
            "segment": ["retail", "pmi"],
            "active_pattern": schemas.PATTERNS,
            "pattern_type": schemas.PATTERNS,
            "is_active": [True, True, False],
            "current_balance": [0, -0.5, 1234.56, 9999999999999.99],
            "card_type": ["credit", "credit", "credit", "debit"],
            "plafond_limit": [1000, 1000, 1000, 0, None],
            "plafond_used": [0, 800, 800.01, 1000, 1100],
            "credit_line_usage_pct": [None, 69.99, 70, 120],
            "days_past_due": [0, 0, 3],
            "products_held": [[], ["card", 'a "b"']],
            "has_mortgage": [False, False, True],
            "has_investments": [False, False, True],
            "avg_session_duration_30d": [0, 100, 100],
            "push_ignore_streak": [0, 2, 3, 7],
            "updated_at": [self.moment("2025-04-01", "2025-05-31")],
        }
        return {
            name: self.pick(values)
            for name, values in choices.items()
            if name in table.columns
        }

    def add_entities(self, name: str) -> None:
        def add_entity(table: SourceTable, **values: object) -> None:
            self.bank.add(
                table, customer_id=uid(name), **self.variable_part(table), **values
            )

        add_entity(schemas.CUSTOMERS, first_name="Testina", tax_code=f"TAX {name}")
        if name != _CUSTOMER_NAMES[4]:
            add_entity(schemas.CRM_PROFILES)
        for index in range(2):
            account_id = uid((name, index))
            add_entity(
                schemas.ACCOUNTS,
                account_id=account_id,
                iban=f"IBAN {len(self.bank.rows[schemas.ACCOUNTS])}",
            )
            add_entity(
                schemas.CARDS, account_id=account_id, card_number=f"CARD {name} {index}"
            )
            add_entity(schemas.LOANS)

    def transaction(self, start_date: str, end_date: str) -> Record:
        name = self.someone()
        return self.bank.make(
            schemas.TRANSACTIONS,
            customer_id=uid(name),
            account_id=uid(
                (self.pick([name] * 9 + [_CUSTOMER_NAMES[1]]), self.pick([0, 0, 1, 2]))
            ),
            transaction_date=self.moment(start_date, end_date),
            amount=self.pick(_AMOUNTS),
            merchant_category=self.pick(_CATEGORIES),
            channel=self.pick(schemas.CHANNELS),
            counterpart=self.pick(_COUNTERPARTS),
            description="private note",
            pattern_phase="hidden tag",
        )

    def add_app_event(self) -> None:
        name = self.someone()
        features = (
            ["essential", None]
            if name in _CUSTOMER_NAMES[1:3]
            else ["essential", "commercial", None]
        )
        event = self.bank.visit(
            name,
            self.moment("2024-02-26", "2025-06-30"),
            screen_name=self.pick(_SCREENS),
            session_duration_s=self.pick([0, 69, 70, 101, 7200]),
            feature_category=self.pick(features),
            is_push_opened=self.pick([None] * 8 + [False] * 4 + [True]),
        )
        self.bank.rows[schemas.APP_EVENTS] += [event] * self.pick([0, 0, 0, 2])

    def add_deliveries(self) -> None:
        """Add deliveries with delays at the latency thresholds, clock skew and a post-outage burst."""
        for event in self.bank.rows[schemas.APP_EVENTS]:
            delay = timedelta(
                seconds=self.pick([-60, 0, 10, 10.000001, 30, 3600, 86400, 8 * 86400])
            )
            received_at = event["event_timestamp"] + delay
            if parse_utc("2025-06-01") <= received_at < parse_utc("2025-06-20"):
                received_at = parse_utc("2025-06-20")
            self.bank.add(schemas.APP_DELIVERIES, **event, received_at=received_at)

    def add_habits(self) -> None:
        """Add patterns that random data would miss: rising savings, subscriptions, app wires and a large expense."""
        for month in range(7):
            payday = parse_utc("2024-12-20") + timedelta(days=30 * month)
            self.bank.pay(
                _CUSTOMER_NAMES[3],
                payday,
                500000 * (month + 1),
                "salary_income",
                "wire",
                "employer",
            )
            self.bank.pay(
                _CUSTOMER_NAMES[2],
                payday,
                -11.51 if month == 6 else -10,
                "media",
                "sepa_dd",
                "films",
            )
            if month > 2:
                self.bank.pay(
                    _CUSTOMER_NAMES[2], payday, -5, "media", "sepa_dd", "music"
                )
        for amount in (-60, -60.01):
            self.bank.pay("app user", parse_utc("2025-06-20"), amount)
        for day in range(12):
            sent_at = parse_utc("2025-05-26") + timedelta(days=day)
            self.bank.pay("app user", sent_at, -40, "rent", "wire", "landlord")
            self.bank.visit(
                "app user",
                sent_at - timedelta(seconds=30.000001 if day in (8, 9, 10) else 30),
            )

    def send(
        self, table: SourceTable, rows: list[Record], start_date: str, end_date: str
    ) -> None:
        for lsn, row in enumerate(rows, start=1):
            op = self.pick("rcuuud")
            committed_at = self.moment(start_date, end_date)
            for _ in range(self.pick([1, 1, 2])):
                self.bank.change(
                    table, op, row, lsn, committed_at, delay_days=self.pick([0, 0, 3])
                )

    def add_entity_changes(self, table: SourceTable) -> None:
        versions = []
        for _ in range(50):
            row = self.pick(self.bank.rows[table][:8]) | self.variable_part(table)
            if table.key != "customer_id" and self.random.random() < 0.3:
                row["customer_id"] = uid(self.someone())
            versions.append(self.bank.make(table, **row))
        hot_key_versions = [
            self.bank.make(table, **versions[0] | self.variable_part(table))
            for _ in range(25)
        ]
        self.send(table, versions + hot_key_versions, "2025-06-01", "2025-06-30")

    def add_transaction_changes(self) -> None:
        existing_ids = [
            row["transaction_id"] for row in self.bank.rows[schemas.TRANSACTIONS][:60]
        ]
        ids = existing_ids + [uid(("live", index)) for index in range(120)]
        rows = [
            self.transaction("2024-06-25", "2025-10-02")
            | {"transaction_id": self.pick(ids)}
            for _ in range(300)
        ]
        self.send(schemas.TRANSACTIONS, rows, "2025-07-01", "2025-09-30")

    def add_market_data(self) -> None:
        for _ in range(40):
            metric = self.pick(["rate", "Rate", "index"])
            recorded_at = self.moment("2024-09-01", "2025-06-20")
            for _ in range(self.pick([1, 2])):
                values = {
                    "value": self.pick([-0.5, 1.25, 3]),
                    "previous_value": self.pick([None, 1]),
                }
                self.bank.add(
                    schemas.MARKET_DATA,
                    metric_name=metric,
                    recorded_at=recorded_at,
                    **values,
                )

    def add_uploads(self) -> None:
        valid_row = {
            "customer_id": uid(_CUSTOMER_NAMES[0]),
            "account_id": uid((_CUSTOMER_NAMES[0], 0)),
            "amount": "-12.50",
            "merchant_category": "grocery",
            "channel": "pos",
            "transaction_date": "2025-07-01T10:00:00.000001Z",
            "value_date": "2025-07-01",
        }
        existing_id = self.bank.rows[schemas.TRANSACTIONS][0]["transaction_id"]
        self.bank.add(schemas.TXN_UPLOADS, **valid_row, transaction_id=existing_id)
        self.bank.add(
            schemas.TXN_UPLOADS,
            **valid_row | {"channel": "fax"},
            transaction_id=uid("twice"),
        )
        for column, values in _UPLOAD_FIELD_VALUES.items():
            for value in values:
                self.bank.add(schemas.TXN_UPLOADS, **valid_row | {column: value})
