"""Declared schemas and constraints of the bank's source tables.

Readers, the CDC decoder, the masking step and the data quality checks are all driven by these
declarations, so a new column only needs to be defined once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition. ``kind`` is a Spark SQL type or ``uuid``; ``default`` is a SQL expression.

    For a foreign key, ``parent`` is the referenced table, whose primary key has the same column name.
    """

    name: str
    kind: str = "string"
    nullable: bool = False
    length: int | None = None
    values: tuple[str, ...] = ()
    default: str | None = None
    unique: bool = False
    parent: str | None = None

    @property
    def sql_type(self) -> str:
        """The Spark SQL type used to store the column."""
        return "string" if self.kind == "uuid" else self.kind


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. The first field is the primary key; ``domain`` is the owning system."""

    name: str
    domain: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """Name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """Column names in declared order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


# Identifiers that are replaced by an HMAC token, and fields that are dropped at the source.
MASKED_FIELDS = ("iban", "tax_code", "counterpart", "card_number")
REMOVED_FIELDS = (
    "first_name",
    "last_name",
    "birth_date",
    "birth_place",
    "description",
    "pattern_phase",
)

CHANNELS = ("wire", "pos", "atm", "online", "sepa_dd", "instant")
PATTERNS = (
    "ordinary",
    "real_estate",
    "pmi_deterioration",
    "investment_opportunity",
    "pre_churn",
)

_CUSTOMER_ID_FIELD = Field("customer_id", "uuid", parent="customers")
_UPDATED_AT_FIELD = Field("updated_at", "timestamp", default="current_timestamp()")

CUSTOMERS = SourceTable(
    "customers",
    "core",
    (
        Field("customer_id", "uuid"),
        Field("first_name", length=50),
        Field("last_name", length=50),
        Field("birth_date", "date"),
        Field("birth_place", length=100),
        Field("tax_code", length=16, unique=True),
        Field("segment", values=("retail", "affluent", "pmi")),
        Field("pattern_type", values=PATTERNS),
        Field("pattern_trigger_date", "date", nullable=True),
        Field("active_pattern", values=PATTERNS, default="'ordinary'"),
        Field("risk_class", values=("low", "medium", "high"), default="'low'"),
        Field("clv_score", "decimal(5,2)", default="0"),
        Field("relationship_mgr", "uuid", nullable=True),
        Field("onboarding_date", "date"),
        Field("is_active", "boolean", default="true"),
        Field("created_at", "timestamp", default="current_timestamp()"),
    ),
)

ACCOUNTS = SourceTable(
    "accounts",
    "core",
    (
        Field("account_id", "uuid"),
        _CUSTOMER_ID_FIELD,
        Field("account_type", values=("checking", "savings", "business")),
        Field("iban", length=34, unique=True),
        Field("currency", length=3, default="'EUR'"),
        Field("current_balance", "decimal(15,2)", default="0"),
        Field("opened_date", "date"),
        Field("status", values=("active", "dormant", "closed"), default="'active'"),
        Field("overdraft_limit", "decimal(10,2)", default="0"),
        _UPDATED_AT_FIELD,
    ),
)

CARDS = SourceTable(
    "cards",
    "core",
    (
        Field("card_id", "uuid"),
        _CUSTOMER_ID_FIELD,
        Field("account_id", "uuid", parent="accounts"),
        Field("card_type", values=("credit", "debit", "prepaid")),
        Field("card_number", length=19, unique=True),
        Field("plafond_limit", "decimal(10,2)", nullable=True),
        Field("plafond_used", "decimal(10,2)", default="0"),
        Field("billing_cycle_day", "smallint", nullable=True),
        Field(
            "status",
            values=("active", "blocked", "expired", "cancelled"),
            default="'active'",
        ),
        Field("issued_date", "date"),
        Field("expiry_date", "date", nullable=True),
        _UPDATED_AT_FIELD,
    ),
)

LOANS = SourceTable(
    "loans",
    "core",
    (
        Field("loan_id", "uuid"),
        _CUSTOMER_ID_FIELD,
        Field("loan_type", values=("mortgage", "personal", "business", "credit_line")),
        Field("principal_amount", "decimal(15,2)"),
        Field("outstanding_balance", "decimal(15,2)"),
        Field("interest_rate", "decimal(5,3)"),
        Field("start_date", "date"),
        Field("maturity_date", "date", nullable=True),
        Field("next_due_date", "date", nullable=True),
        Field("days_past_due", "int", default="0"),
        Field("credit_line_usage_pct", "decimal(5,2)", nullable=True),
        Field("avg_payment_delay_days", "int", default="0"),
        Field(
            "status",
            values=("active", "closed", "defaulted", "restructured"),
            default="'active'",
        ),
        Field(
            "collateral_type",
            values=("property", "vehicle", "securities", "none"),
            default="'none'",
        ),
        _UPDATED_AT_FIELD,
    ),
)

CRM_PROFILES = SourceTable(
    "crm_profiles",
    "crm",
    (
        _CUSTOMER_ID_FIELD,
        Field("profile_id", "uuid", unique=True),
        Field("segment", length=20),
        Field("products_held", "array<string>", default="array()"),
        Field("has_mortgage", "boolean", default="false"),
        Field("has_investments", "boolean", default="false"),
        Field("clv_score", "decimal(5,2)", default="0"),
        Field("churn_risk_score", "decimal(4,3)", default="0"),
        Field("relationship_mgr", "uuid", nullable=True),
        Field("last_contact_date", "date", nullable=True),
        Field(
            "preferred_channel",
            values=("app", "branch", "phone", "email"),
            default="'app'",
        ),
        Field("push_opt_in", "boolean", default="true"),
        Field("avg_session_duration_30d", "int", default="0"),
        Field("push_ignore_streak", "smallint", default="0"),
        Field("days_since_last_contact", "int", default="0"),
        Field("product_usage_score", "decimal(4,3)", default="0"),
        _UPDATED_AT_FIELD,
    ),
)

TRANSACTIONS = SourceTable(
    "bank_transactions",
    "core",
    (
        Field("transaction_id", "uuid"),
        Field("account_id", "uuid", parent="accounts"),
        _CUSTOMER_ID_FIELD,
        Field("amount", "decimal(15,2)"),
        Field("currency", length=3, default="'EUR'"),
        Field("merchant_category", length=50),
        Field("channel", values=CHANNELS),
        Field("counterpart", nullable=True, length=64),
        Field("card_id", "uuid", nullable=True, parent="cards"),
        Field("transaction_date", "timestamp"),
        Field("value_date", "date"),
        Field("description", nullable=True),
        Field("is_recurring", "boolean", default="false"),
        Field("pattern_phase", nullable=True, length=50),
    ),
)

APP_EVENTS = SourceTable(
    "app_events",
    "digital",
    (
        Field("event_id", "uuid"),
        _CUSTOMER_ID_FIELD,
        Field("event_type", length=50),
        Field("screen_name", nullable=True, length=100),
        Field("session_id", "uuid"),
        Field("session_duration_s", "int", default="0"),
        Field("event_timestamp", "timestamp"),
        Field("device_type", values=("ios", "android", "web"), default="'ios'"),
        Field("is_push_opened", "boolean", nullable=True),
        Field(
            "feature_category",
            nullable=True,
            values=("essential", "exploratory", "commercial"),
        ),
        Field("screens_visited_n", "smallint", default="1"),
        Field("is_return_visit", "boolean", default="false"),
    ),
)

MARKET_DATA = SourceTable(
    "market_data",
    "market",
    (
        Field("record_id", "uuid"),
        Field("data_type", values=("ecb_rate", "irs_curve", "index", "inflation")),
        Field("metric_name", length=50),
        Field("value", "decimal(10,5)"),
        Field("previous_value", "decimal(10,5)", nullable=True),
        Field("recorded_at", "timestamp"),
        Field("source", length=20, default="'synthetic'"),
    ),
)

ENTITY_TABLES = (CUSTOMERS, ACCOUNTS, CARDS, LOANS, CRM_PROFILES)
PARENT_TABLES = (CUSTOMERS, ACCOUNTS, CARDS)
SOURCE_TABLES = (*ENTITY_TABLES, TRANSACTIONS, APP_EVENTS, MARKET_DATA)

# Source table schemas as published to the masked topics.
PUBLISHED_TABLES = tuple(
    replace(
        table,
        fields=tuple(
            field for field in table.fields if field.name not in REMOVED_FIELDS
        ),
    )
    for table in SOURCE_TABLES
)

# The raw app event feed: one row per delivery, with its arrival time.
APP_DELIVERIES = SourceTable(
    "app_deliveries",
    "digital",
    (
        Field("delivery_id", "bigint"),
        *APP_EVENTS.fields,
        Field("received_at", "timestamp"),
    ),
)

_MESSAGE_FIELDS = (
    Field("message_id", "bigint"),
    Field("message_key", nullable=True),
    Field("raw_json", nullable=True),
    Field("received_at", "timestamp"),
)
TXN_MESSAGES = SourceTable("txn_messages", "core", _MESSAGE_FIELDS)
ENTITY_CHANGES = SourceTable("entity_changes", "core", _MESSAGE_FIELDS)

# Maps each CDC feed to the tables whose changes it may contain.
FEED_TABLES = {TXN_MESSAGES: (TRANSACTIONS,), ENTITY_CHANGES: ENTITY_TABLES}

# Rows submitted for insertion into the transaction table; every value is an unvalidated string.
TXN_UPLOADS = SourceTable(
    "txn_uploads",
    "core",
    (
        Field("upload_id", "bigint"),
        *(
            Field(field.name, nullable=True, parent=field.parent)
            for field in TRANSACTIONS.fields
        ),
    ),
)
