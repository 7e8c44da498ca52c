"""Compile a JSON Schema into a Spark SQL predicate on a variant value."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from tallywick.functions.expressions import let, is_in, text

Schema = Mapping[str, Any] | bool

# Regexes matching the start of each JSON type's canonical serialization.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": r"[-\d]",
    "integer": r"-?\d+(\.0)?$",
}
_NUMBER = "try_cast(json AS double)"
_STRING = "if(startswith(json, '\"'), string(value), NULL)"
_LIMIT_CHECKS = {
    "minimum": f"{_NUMBER} >=",
    "maximum": f"{_NUMBER} <=",
    "exclusiveMinimum": f"{_NUMBER} >",
    "exclusiveMaximum": f"{_NUMBER} <",
    "minLength": f"length({_STRING}) >=",
    "maxLength": f"length({_STRING}) <=",
    "minItems": "array_size(items) >=",
    "maxItems": "array_size(items) <=",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def matches_schema(value: str, schema: Schema) -> str:
    """Build a SQL predicate that validates a variant against the schema. Unsupported keywords raise ValueError."""
    if isinstance(schema, bool):
        return str(schema).lower()
    # A predicate is null when its keyword does not apply to the value's type, which counts as valid.
    predicates = [
        f"coalesce({_compile_keyword(keyword, schema)}, true)"
        for keyword in schema
        if keyword not in _ANNOTATION_KEYWORDS
    ]
    return let(
        " AND ".join(predicates) or "true",
        value=value,
        json="to_json(value)",
        members="try_cast(value AS map<string, variant>)",
        items="try_cast(value AS array<variant>)",
    )


def _compile_keyword(keyword: str, schema: Mapping[str, Any]) -> str:
    constraint = schema[keyword]
    match keyword:
        case "type":
            patterns = (
                _TYPE_PATTERNS[name]
                for name in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
            return f"json RLIKE {text('^(' + '|'.join(patterns) + ')')}"
        case "enum" | "const":
            choices = constraint if keyword == "enum" else [constraint]
            return (
                " OR ".join(
                    f"json = to_json(parse_json({text(json.dumps(c))}))"
                    for c in choices
                )
                or "false"
            )
        case "pattern":
            return f"{_STRING} RLIKE {text(constraint)}"
        case "anyOf":
            return " OR ".join(
                matches_schema("value", subschema) for subschema in constraint
            )
        case "items":
            return f"forall(items, item -> {matches_schema('item', constraint)})"
        case "required":
            return (
                " AND ".join(
                    f"map_contains_key(members, {text(name)})" for name in constraint
                )
                or "true"
            )
        case "properties":
            members = (
                (f"members[{text(name)}]", subschema)
                for name, subschema in constraint.items()
            )
            return (
                " AND ".join(
                    f"({m} IS NULL OR {matches_schema(m, subschema)})"
                    for m, subschema in members
                )
                or "true"
            )
        case "additionalProperties":
            is_declared = is_in("member.key", schema.get("properties", ()))
            return f"forall(map_entries(members), member -> {is_declared} OR {matches_schema('member.value', constraint)})"
        case _ if keyword in _LIMIT_CHECKS:
            return f"{_LIMIT_CHECKS[keyword]} {float(constraint)!r}D"
    raise ValueError(f"the JSON Schema keyword {keyword!r} is not supported")
