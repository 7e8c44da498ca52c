"""Decode raw CDC messages into typed rows.

A message is ``{"before", "after", "source": {"table", "lsn"}, "op", "ts_ms"}``. ``op`` is ``r`` (snapshot
read), ``c`` (insert), ``u`` (update) or ``d`` (delete), and ``lsn`` orders the changes for each
key. Invalid messages never raise an error; each message gets the first ``status`` that applies:

``tombstone``       the payload is null
``malformed``       the payload is not exactly one JSON object
``bad_envelope``    the op is unknown, or the LSN or commit time is not an integer
``unlisted_table``  the source table is not one of the requested tables
``bad_row``         the key is missing or, except for deletes, a required field is missing or unparseable
``ok``              none of the above
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    is_in,
    record,
)
from tallywick.functions.formats import from_epoch_millis, from_json_value, json_type
from tallywick.plans.facts import build_transaction_facts
from tallywick.schemas import TRANSACTIONS, SourceTable

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'trouble')"
)


def decode_messages(messages_df: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Parse each message once, for batch or streaming input.

    Adds ``status``, ``source_table``, ``record_key``, ``op``, ``lsn``, ``ts_ms``, ``committed_at`` and
    one struct column per table, named after the table, containing the typed row for its messages.
    """
    # The parser stops after the first value, so append a sentinel field to detect trailing text.
    wrapped_json_expr = """'{"message":[' || raw_json || '],"end":true}'"""
    parsed_df = with_columns(
        messages_df,
        _json=f"from_json({wrapped_json_expr}, '{_build_wrapper_schema(tables)}', {_STRICT_JSON_OPTIONS})",
    )
    parsed_df = with_columns(parsed_df, _message="get(_json.message, 0)")
    parsed_df = with_columns(
        parsed_df, _row="if(_message.op = 'd', _message.before, _message.after)"
    )
    # A type mismatch only nulls the value, so recheck the JSON syntax just for records flagged as corrupt.
    is_object_expr = (
        "_json.end AND cardinality(_json.message) = 1 AND _message IS NOT NULL "
        "AND (_json.trouble IS NULL OR try_parse_json(raw_json) IS NOT NULL)"
    )
    typed_df = with_columns_no_pushdown(
        parsed_df,
        _is_object=is_object_expr,
        source_table="_message.source.table",
        op="_message.op",
        lsn="_message.source.lsn",
        ts_ms="_message.ts_ms",
        **{table.name: _typed_row_expr(table) for table in tables},
    )
    return with_columns(
        typed_df,
        status=_status_expr(tables),
        record_key=f"coalesce({', '.join(f'{table.name}.{table.key}' for table in tables)})",
        committed_at=from_epoch_millis("ts_ms"),
    ).drop("_json", "_message", "_row", "_is_object")


def select_table_changes(decoded_df: DataFrame, table: SourceTable) -> DataFrame:
    """Select one table's valid messages, including redeliveries, and flatten the row struct into columns."""
    valid_df = decoded_df.filter(f"status = 'ok' AND source_table = '{table.name}'")
    return valid_df.select(
        f"{table.name}.*", "op", "lsn", "committed_at", "message_id", "received_at"
    )


def decode_changes(messages_df: DataFrame, table: SourceTable) -> DataFrame:
    """Decode raw messages and return the valid changes for one table."""
    return select_table_changes(decode_messages(messages_df, [table]), table)


def extract_change_facts(
    messages_df: DataFrame, masking_key: str | None = None
) -> DataFrame:
    """Convert valid transaction messages to facts, keeping ``op``. Deletes carry only their key."""
    return build_transaction_facts(
        decode_changes(messages_df, TRANSACTIONS), masking_key, keep=["op"]
    )


def extract_append_only_facts(
    messages_df: DataFrame, masking_key: str | None = None
) -> DataFrame:
    """Convert transaction messages to facts for an append-only ledger.

    Every insert, update and redelivered message adds a fact. Deletes are ignored.
    """
    return extract_change_facts(messages_df, masking_key).filter("op != 'd'").drop("op")


def _build_wrapper_schema(tables: Sequence[SourceTable]) -> str:
    field_types = {
        field.name: json_type(field) for table in tables for field in table.fields
    }
    row_ddl = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in field_types.items())}>"
    source_ddl = "struct<table: string, lsn: bigint>"
    envelope_ddl = f"struct<before: {row_ddl}, after: {row_ddl}, source: {source_ddl}, op: string, ts_ms: bigint>"
    return f"message array<{envelope_ddl}>, end boolean, trouble string"


def _typed_row_expr(table: SourceTable) -> str:
    field_exprs = {
        field.name: from_json_value(f"_row.{field.name}", field)
        for field in table.fields
    }
    return f"if(_message.source.table = '{table.name}', {record(**field_exprs)}, NULL)"


def _is_complete_expr(table: SourceTable) -> str:
    key_check, *field_checks = (
        f"{table.name}.{field.name} IS NOT NULL"
        for field in table.fields
        if not field.nullable
    )
    return f"({key_check} AND (op = 'd' OR {' AND '.join(field_checks)}))"


def _status_expr(tables: Sequence[SourceTable]) -> str:
    return f"""
        CASE
            WHEN raw_json IS NULL THEN 'tombstone'
            WHEN _is_object IS NOT TRUE THEN 'malformed'
            WHEN (op IN ('r', 'c', 'u', 'd')) IS NOT TRUE OR lsn IS NULL OR ts_ms IS NULL
                THEN 'bad_envelope'
            WHEN {is_in("source_table", (table.name for table in tables))} IS NOT TRUE
                THEN 'unlisted_table'
            WHEN {" OR ".join(map(_is_complete_expr, tables))} THEN 'ok'
            ELSE 'bad_row'
        END"""
