"""Builder for small bank test datasets. All names, account numbers and messages are synthetic."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tallywick import schemas
from tallywick.schemas import Field, SourceTable

Record = dict[str, Any]

# Dummy key for tests; the SQL statements assume the same key.
DEMO_MASKING_KEY = "demo-mask-key"

ALL_TABLES = (
    *schemas.SOURCE_TABLES,
    *schemas.FEED_TABLES,
    schemas.TXN_UPLOADS,
    schemas.APP_DELIVERIES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULTS_BY_TYPE = {
    "string": "x",
    "date": date(2020, 1, 1),
    "timestamp": datetime(2020, 1, 1, tzinfo=UTC),
    "boolean": False,
    "array<string>": [],
}


def uid(name: object) -> str:
    """Return a deterministic UUID for a name."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def parse_utc(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def get_arrival_time(row: Record) -> datetime:
    """Return the arrival time of a streamed row, or the Unix epoch for any other row."""
    timestamps = (
        row.get(name) for name in ("received_at", "transaction_date", "event_timestamp")
    )
    return next(
        (ts for ts in timestamps if isinstance(ts, datetime)), parse_utc("1970-01-01")
    )


def make_cdc_envelope(
    table: SourceTable, op: str, row: Record, lsn: int, committed_at: datetime
) -> Record:
    """Build a JSON-serializable CDC envelope."""
    return {
        "before": {table.key: row[table.key]} if op == "d" else None,
        "after": (
            None
            if op == "d"
            else {name: _to_json_value(value) for name, value in row.items()}
        ),
        "source": {"table": table.name, "lsn": lsn},
        "op": op,
        "ts_ms": (committed_at - parse_utc("1970-01-01")) // timedelta(milliseconds=1),
    }


class Bank:
    """In-memory rows for all input tables. Required columns that a test omits get default values."""

    def __init__(self) -> None:
        self.rows: dict[SourceTable, list[Record]] = defaultdict(list)
        self._numbers = count(1)

    def make(self, table: SourceTable, **values: Any) -> Record:
        """Build a complete row without adding it to its table."""
        row = {field.name: self._filler(field) for field in table.fields} | values
        for field in table.fields:
            if field.kind.startswith("decimal") and row[field.name] is not None:
                row[field.name] = Decimal(str(row[field.name]))
        return row

    def add(self, table: SourceTable, **values: Any) -> Record:
        """Add a row and return it."""
        self.rows[table].append(self.make(table, **values))
        return self.rows[table][-1]

    def pay(
        self,
        customer: str,
        timestamp: datetime,
        amount: float | str,
        category: str = "grocery",
        channel: str = "pos",
        counterpart: str | None = None,
        **values: Any,
    ) -> Record:
        """Add a transaction for the named customer."""
        return self.add(
            schemas.TRANSACTIONS,
            customer_id=uid(customer),
            transaction_date=timestamp,
            amount=amount,
            merchant_category=category,
            channel=channel,
            counterpart=counterpart,
            **values,
        )

    def visit(self, customer: str, timestamp: datetime, **values: Any) -> Record:
        """Add an app event for the named customer."""
        return self.add(
            schemas.APP_EVENTS,
            customer_id=uid(customer),
            event_timestamp=timestamp,
            **values,
        )

    def change(
        self,
        table: SourceTable,
        op: str,
        row: Record,
        lsn: int,
        committed_at: datetime,
        delay_days: float = 0,
    ) -> Record:
        """Add a CDC message to the table's feed."""
        feed = (
            schemas.TXN_MESSAGES
            if table is schemas.TRANSACTIONS
            else schemas.ENTITY_CHANGES
        )
        raw_json = json.dumps(make_cdc_envelope(table, op, row, lsn, committed_at))
        return self.add(
            feed,
            raw_json=raw_json,
            received_at=committed_at + timedelta(days=delay_days),
        )

    def write(
        self,
        data_dir: Path,
        row_filter: Callable[[SourceTable, Record], bool] | None = None,
    ) -> str:
        """Append one Parquet file per table under ``data_dir``, optionally filtering the rows."""
        for table in ALL_TABLES:
            rows = [
                row
                for row in self.rows[table]
                if row_filter is None or row_filter(table, row)
            ]
            schema = pa.schema(
                [(field.name, _to_arrow_type(field)) for field in table.fields]
            )
            table_dir = data_dir / f"{table.name}.parquet"
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                # Write, then rename atomically, so a running stream never reads a partial file.
                pq.write_table(
                    pa.Table.from_pylist(rows, schema), table_dir / "_incoming"
                )
                (table_dir / "_incoming").rename(
                    table_dir / f"{uuid.uuid4().hex}.parquet"
                )
        return str(data_dir)

    def _filler(self, field: Field) -> Any:
        if field.nullable:
            return None
        if field.kind in ("uuid", "bigint"):
            next_id = next(self._numbers)
            return uid(next_id) if field.kind == "uuid" else next_id
        return field.values[0] if field.values else _DEFAULTS_BY_TYPE.get(field.kind, 0)


def _to_arrow_type(field: Field) -> pa.DataType:
    if field.kind.startswith("decimal"):
        return pa.decimal128(
            *map(int, field.kind.removeprefix("decimal(").removesuffix(")").split(","))
        )
    return _ARROW_TYPES[field.sql_type]


def _to_json_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.isoformat().replace("+00:00", "Z")
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days
    if isinstance(value, Decimal):
        return float(value)
    return json.dumps(value) if isinstance(value, list) else value
