"""Static and point-in-time lookups of the customer, CRM profile, loan and card state used by the rules."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import DataFrame

from tallywick.config import DEFAULT_THRESHOLDS, Thresholds
from tallywick.functions.dates import MIN_TIMESTAMP, timestamp_literal
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    is_in,
    record,
    union_all,
)
from tallywick.functions.money import to_cents
from tallywick.operators.skew import KeyFilter, lookup_join
from tallywick.operators.windows import asof_join, with_running_aggregates
from tallywick.plans.facts import CUSTOMER_KEY
from tallywick.plans.rules.rulebook import loan_stress_exprs
from tallywick.schemas import CARDS, CRM_PROFILES, CUSTOMERS, LOANS, SourceTable
from tallywick.sources.scratch import materialize

# The only columns that scoring reads, besides each table's key and customer ID. None is personal data
# or a ground-truth label.
SCORING_COLUMNS = {
    CUSTOMERS: ("active_pattern",),
    CRM_PROFILES: (
        "has_mortgage",
        "has_investments",
        "avg_session_duration_30d",
        "push_ignore_streak",
    ),
    LOANS: ("credit_line_usage_pct", "days_past_due"),
    CARDS: ("card_type", "status", "plafond_limit", "plafond_used"),
}

IS_ACTIVE_CREDIT_CARD = (
    "card_type = 'credit' AND status = 'active' AND plafond_limit > 0"
)
_CARD_AMOUNT_EXPRS = {
    f"{name}_cents": to_cents(name) for name in ("plafond_limit", "plafond_used")
}


class EntitySource(Protocol):
    """A source of entity state for events."""

    def owners(self) -> list[DataFrame]:
        """Return the ``customer_id`` of every row that contributes to a customer's change history."""

    def with_state(self, events: DataFrame, busy: str) -> DataFrame:
        """Add the customer's active pattern, CRM attributes and stressed loan counts."""

    def with_cards(
        self, events: DataFrame, busy: str, card_filter: str = "true"
    ) -> DataFrame:
        """Join each event to its customer's active credit cards that match ``card_filter``."""


class StaticEntitySource:
    """Entity state from a single snapshot that applies to every event. Only the given tables are used."""

    def __init__(
        self,
        tables: Mapping[SourceTable, DataFrame],
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self._tables = tables
        self._stress = loan_stress_exprs(limits)

    def owners(self) -> list[DataFrame]:
        """Return an empty list, as static tables have no change history."""
        return []

    def with_state(self, events: DataFrame, busy: str) -> DataFrame:
        """Add the customer's active pattern, CRM attributes and stressed loan counts."""
        states = [
            self._state(table, df)
            for table, df in self._tables.items()
            if table is not CARDS
        ]
        if not states:
            return events
        # Combine the small tables in one aggregation before the join, so the events are shuffled only once.
        unioned = union_all(states)
        agg_exprs = {
            name: f"{'sum' if name in self._stress else 'max'}({name})"
            for name in unioned.columns[1:]
        }
        customer_state = unioned.groupBy(*CUSTOMER_KEY).agg(
            *aliased_columns(**agg_exprs)
        )
        return lookup_join(
            events, customer_state, CUSTOMER_KEY, spread_by="event_id", busy=busy
        )

    def _state(self, table: SourceTable, df: DataFrame) -> DataFrame:
        return df.select(
            *CUSTOMER_KEY,
            *aliased_columns(
                **(
                    self._stress
                    if table is LOANS
                    else _entity_state_exprs(table, "updated_at")
                )
            ),
        )

    def with_cards(
        self, events: DataFrame, busy: str, card_filter: str = "true"
    ) -> DataFrame:
        """Join each event to its customer's active credit cards that match ``card_filter``."""
        active_cards = self._tables[CARDS].filter(IS_ACTIVE_CREDIT_CARD)
        cards = active_cards.select(
            *CUSTOMER_KEY, "card_id", *aliased_columns(**_CARD_AMOUNT_EXPRS)
        ).filter(card_filter)
        return lookup_join(
            events, cards, CUSTOMER_KEY, spread_by="event_id", how="inner", busy=busy
        )


class PointInTimeEntitySource:
    """Entity state as of each event, from table snapshots and the CDC output of ``select_scoring_changes``.

    For each key, an event gets the change with the highest LSN committed at or before its event time, falling
    back to the snapshot row. A delete removes the row, and a card or loan may move to another customer.
    """

    def __init__(
        self,
        tables: Mapping[SourceTable, DataFrame],
        changes: DataFrame,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self._versions = {
            table: _versions(table, df, changes) for table, df in tables.items()
        }
        self._stress = loan_stress_exprs(limits)

    @classmethod
    def of_customers(
        cls,
        customer_filter: KeyFilter,
        tables: Mapping[SourceTable, DataFrame],
        changes: DataFrame,
        limits: Thresholds,
        scratch_dir: str,
    ) -> PointInTimeEntitySource:
        """Build a source limited to entities these customers have ever owned, including all of their versions."""
        keyed_tables = {
            table: with_columns(df, record_key=table.key)
            for table, df in tables.items()
        }
        record_keys = (
            customer_filter.keep(
                get_record_owners(tables, changes), spread_by="record_key"
            )
            .select("record_key")
            .distinct()
        )
        record_filter = KeyFilter(materialize(record_keys, scratch_dir))
        filtered_tables = {
            table: record_filter.keep(df, spread_by="record_key")
            for table, df in keyed_tables.items()
        }
        return cls(
            filtered_tables, record_filter.keep(changes, spread_by="lsn"), limits
        )

    def owners(self) -> list[DataFrame]:
        """Return the ``customer_id`` of every version of every entity."""
        return [versions.select(*CUSTOMER_KEY) for versions in self._versions.values()]

    def with_state(self, events: DataFrame, busy: str) -> DataFrame:
        """Add the customer's active pattern, CRM attributes and stressed loan counts in a single pass."""
        updates = [self._stress_movements()]
        max_exprs = {}
        state_exprs = {}
        for table in (CUSTOMERS, CRM_PROFILES):
            state = _entity_state_exprs(
                table, "if(lsn IS NULL, updated_at, event_time)"
            )
            version_col, row_expr = (
                f"_{table.name}",
                f"if(op = 'd', NULL, {record(**state)})",
            )
            version = aliased_columns(**{version_col: record(lsn="lsn", row=row_expr)})
            updates.append(
                self._versions[table].select(*CUSTOMER_KEY, "event_time", *version)
            )
            max_exprs[version_col] = version_col
            state_exprs |= {column: f"{version_col}.row.{column}" for column in state}
        sum_exprs = {name: name for name in self._stress}
        merged = with_running_aggregates(
            union_all([events, *updates]),
            CUSTOMER_KEY,
            sums=sum_exprs,
            maxima=max_exprs,
            busy=busy,
        )
        return with_columns(merged.filter("event_id IS NOT NULL"), **state_exprs).drop(
            *max_exprs
        )

    def with_cards(
        self, events: DataFrame, busy: str, card_filter: str = "true"
    ) -> DataFrame:
        """Join each event to its customer's active credit cards that match ``card_filter``.

        Events are joined only to cards that are eligible for their customer at some point. An as-of join
        then resolves each card's state, so the join does not fan out with the number of changes.
        """
        versions = with_columns(self._versions[CARDS], **_CARD_AMOUNT_EXPRS)
        is_eligible = f"op != 'd' AND {IS_ACTIVE_CREDIT_CARD} AND {card_filter}"
        versions = with_columns(
            versions, holder=f"if({is_eligible}, customer_id, NULL)"
        ).drop("customer_id")
        customer_cards = (
            versions.selectExpr("holder AS customer_id", "card_id").dropna().distinct()
        )
        event_cards = lookup_join(
            events,
            customer_cards,
            CUSTOMER_KEY,
            spread_by="event_id",
            how="inner",
            busy=busy,
        )
        state_exprs = {"_card": f"struct(lsn, holder, {', '.join(_CARD_AMOUNT_EXPRS)})"}
        history = lookup_join(
            versions, customer_cards, ["card_id"], spread_by="lsn", how="inner"
        )
        matched = asof_join(
            event_cards, history, [*CUSTOMER_KEY, "card_id"], state_exprs, busy=busy
        )
        amount_exprs = {name: f"_card.{name}" for name in _CARD_AMOUNT_EXPRS}
        eligible = matched.filter("_card.holder = customer_id")
        return with_columns(eligible, state_lsn="_card.lsn", **amount_exprs).drop(
            "_card"
        )

    def _stress_movements(self) -> DataFrame:
        """Return stress count deltas: each effective loan change adds its flags and retracts the previous ones."""
        flags = {
            name: f"if(op = 'd', 0L, {flag})" for name, flag in self._stress.items()
        }
        loans = with_columns(
            self._versions[LOANS], new=record(lsn="lsn", owner="customer_id", **flags)
        )
        transitions = with_running_aggregates(
            loans,
            ["loan_id"],
            maxima={"old": "new"},
            tiebreak=["lsn"],
            include_current=False,
        )
        addition = record(
            customer_id="new.owner", **{name: f"new.{name}" for name in flags}
        )
        retraction = record(
            customer_id="old.owner", **{name: f"-old.{name}" for name in flags}
        )
        deltas = transitions.filter("old IS NULL OR new > old").selectExpr(
            "event_time", f"inline(array({addition}, {retraction}))"
        )
        return deltas.filter(" OR ".join(f"{name} != 0" for name in flags))


def select_scoring_changes(
    decoded: DataFrame, tables: Collection[SourceTable]
) -> DataFrame:
    """Select the scoring columns from valid CDC messages for these tables, using commit time as event time."""
    row_exprs = {
        table.name: record(
            **{
                name: f"{table.name}.{name}"
                for name in (table.key, *CUSTOMER_KEY, *SCORING_COLUMNS[table])
            }
        )
        for table in tables
    }
    owner_expr = f"coalesce({', '.join(f'{name}.customer_id' for name in row_exprs)})"
    valid_changes = decoded.filter(
        f"status = 'ok' AND {is_in('source_table', row_exprs)}"
    )
    derived_cols = aliased_columns(
        customer_id=owner_expr, event_time="committed_at", **row_exprs
    )
    return valid_changes.select(
        "source_table", "record_key", "op", "lsn", *derived_cols
    )


def get_record_owners(
    tables: Mapping[SourceTable, DataFrame], changes: DataFrame
) -> DataFrame:
    """Return every ``customer_id`` that has ever owned each ``record_key``, without deduplicating."""
    keyed_dfs = [
        *(with_columns(df, record_key=table.key) for table, df in tables.items()),
        changes,
    ]
    return union_all(df.select(*CUSTOMER_KEY, "record_key") for df in keyed_dfs).filter(
        "customer_id IS NOT NULL"
    )


def _entity_state_exprs(table: SourceTable, updated_at: str) -> dict[str, str]:
    state = {name: name for name in SCORING_COLUMNS[table]}
    return (
        state | {"profile_updated_at": updated_at} if table is CRM_PROFILES else state
    )


def _versions(table: SourceTable, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    initial_versions = with_columns(
        snapshot, op="'r'", event_time=timestamp_literal(MIN_TIMESTAMP)
    )
    table_changes = changes.filter(f"source_table = '{table.name}'")
    return union_all(
        [
            initial_versions,
            table_changes.select(f"{table.name}.*", "op", "lsn", "event_time"),
        ]
    )
