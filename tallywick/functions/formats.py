"""SQL expressions for parsing and serializing column values as text and JSON.

Parsers are strict but never raise: a value that does not match its declared format becomes
null.
"""

from __future__ import annotations

from tallywick.functions.expressions import text
from tallywick.schemas import Field

# Published JSON includes null fields and formats timestamps in UTC with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?"

# Regular expressions that input text must match, by column type.
_TYPE_PATTERNS = {
    "uuid": "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "int": "-?[0-9]+",
    "smallint": "-?[0-9]+",
    "boolean": "true|false",
    "date": _DATE_PATTERN,
    "timestamp": _LOCAL_TIMESTAMP_PATTERN + "(Z|[+-][0-9]{2}:[0-9]{2})",
}

# CDC messages encode decimals as numbers, dates as epoch days, and arrays as JSON strings.
# No declared decimal has more than 15 digits, so they all round-trip through a double without loss.
_JSON_TYPES = {
    "decimal": "double",
    "date": "int",
    "timestamp": "string",
    "array<string>": "string",
}

# Epoch days of 0001-01-01 and 9999-12-31.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def _base_type(field: Field) -> str:
    return field.kind.partition("(")[0]


def _full_match(value: str, pattern: str) -> str:
    return rf"({value} RLIKE r'\A({pattern})\z')"


def is_numeric(field: Field) -> bool:
    """Return whether the field is numeric, in which case a well-formed value can still overflow."""
    return _base_type(field) in ("decimal", "int", "smallint")


def is_well_formed(value: str, field: Field) -> str:
    """Return a SQL predicate that checks a string against the field's format, without trimming or case folding."""
    pattern = _TYPE_PATTERNS.get(_base_type(field))
    return _full_match(value, pattern) if pattern else "true"


def from_text(value: str, field: Field) -> str:
    """Return SQL that parses a string as the field's type. Extra decimal places are rounded half away from zero."""
    return f"if({is_well_formed(value, field)}, try_cast({value} AS {field.sql_type}), NULL)"


def json_type(field: Field) -> str:
    """Return the Spark type that represents the field in CDC messages."""
    return _JSON_TYPES.get(_base_type(field), field.sql_type)


def from_json_value(value: str, field: Field) -> str:
    """Return SQL that converts a value parsed as its ``json_type`` to the field's declared type."""
    match _base_type(field):
        case "decimal":
            return f"try_cast({value} AS {field.kind})"
        case "date":
            return f"if({value} BETWEEN {_FIRST_DAY} AND {_LAST_DAY}, date_from_unix_date({value}), NULL)"
        case "timestamp":
            return f"if({_full_match(value, _LOCAL_TIMESTAMP_PATTERN + 'Z')}, try_cast({value} AS TIMESTAMP), NULL)"
        case "array<string>":
            return f"try_cast(try_parse_json({value}) AS ARRAY<STRING>)"
        case _:
            return value


def to_json_value(value: str, field: Field) -> str:
    """Return SQL that encodes a typed value for a CDC message; the inverse of ``from_json_value``."""
    match _base_type(field):
        case "date":
            return f"unix_date({value})"
        case "array<string>":
            return f"to_json({value})"
        case _:
            return value


def to_message_json(struct: str) -> str:
    """Return SQL that serializes a struct to JSON using ``JSON_OPTIONS``."""
    options = ", ".join(
        f"{text(name)}, {text(value)}" for name, value in JSON_OPTIONS.items()
    )
    return f"to_json({struct}, map({options}))"


def from_epoch_millis(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp, clamped to the years 1 to 9999."""
    min_millis = _FIRST_DAY * 86_400_000
    max_millis = _LAST_DAY * 86_400_000
    return f"timestamp_millis(least(greatest({millis}, {min_millis}), {max_millis}))"
