"""Parse chat turns with embedded tool calls into ordered, validated, canonical messages.

An assistant turn may contain blocks such as::

    <tool_call>{"id": "b", "name": "add", "arguments": {"x": 1}, "depends_on": ["a"]}</tool_call>

and a turn with role ``tool`` contains the results, in any order::

    <tool_response>{"id": "b", "content": 2}</tool_response>

Only built-in Spark functions are used. Shuffles are keyed by call rather than by conversation, so a
conversation of any length is distributed across all tasks. Plain text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    let,
    aliased_columns,
    record,
    text,
    union_all,
)
from tallywick.llm.json_schema import Schema, matches_schema
from tallywick.operators.skew import busy_keys, lookup_join
from tallywick.operators.windows import with_running_aggregates
from tallywick.sources.scratch import materialize

_TAG_BY_ROLE = {"assistant": "tool_call", "tool": "tool_response"}
_JSON_STRING_PATTERN = r'"(?:[^"\\\n]++|\\.)*+"'
_IS_MALFORMED = "id IS NULL OR body IS NULL OR role = 'assistant' AND name IS NULL"


def link_tool_calls(
    turns_df: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tool_schemas`` maps each tool to the JSON Schema
    of its arguments. The output has ``conv_id``, ``turn``, ``position``, ``role``, ``call_id``, ``problems`` and
    ``message``. When sorted by turn and position, a turn's plain text comes first, then its calls in dependency
    order, each followed by its result. ``message`` is compact JSON with sorted keys. Turns may reuse an id:
    a result is linked to the latest call with that id at or before its own turn.

    Invalid messages are kept, with their errors listed in ``problems``: ``malformed``, ``unknown_tool``,
    ``invalid_arguments``, ``cycle``, ``unmet_dependency`` (the dependency is missing or in a later turn),
    ``ambiguous_id``, ``no_result``, ``no_call`` and ``early_result``. A result that cannot be linked stays
    in its own turn. Null text is treated as empty, and a null conversation or turn as a regular value. Turns
    with the same number tie, duplicate rows only duplicate their messages, and extra columns are ignored.
    Text is never truncated, and empty input returns no rows.
    """
    turns_df = turns_df.selectExpr(
        "conv_id", "turn", "role", "coalesce(text, '') AS text"
    )
    block_turns_df = turns_df.filter(
        _dispatch_by_role(lambda tag: f"contains(text, '<{tag}>')", "false")
    )
    events_df = materialize(_extract_tool_events(block_turns_df, tool_schemas))
    linked_df = lookup_join(
        events_df,
        _resolve_call_links(events_df),
        ["key", "at"],
        spread_by="struct(rank, message)",
    )

    is_linked_result = "role = 'tool' AND has_call AND NOT is_ambiguous"
    problem_conditions = {
        "cycle": "in_cycle",
        "unmet_dependency": "role = 'assistant' AND is_unmet",
        "ambiguous_id": "is_ambiguous",
        "no_result": "NOT has_result",
        "no_call": "NOT has_call",
        "early_result": f"{is_linked_result} AND turn < call.turn",
    }
    problems_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in problem_conditions.items()
    )
    messages_df = linked_df.select(
        *aliased_columns(
            conv_id="key.conv_id",
            turn=f"if({is_linked_result}, call.turn, turn)",
            position=f"if({is_linked_result}, 2 * call.rank + 2, 2 * rank + 1)",
            role="role",
            call_id="key.id",
            problems=f"array_compact(array(fault, {problems_sql}))",
            message="message",
        )
    )
    return union_all([messages_df, _extract_plain_text(turns_df)])


def _dispatch_by_role(build_expr: Callable[[str], str], otherwise: str) -> str:
    """Build a CASE expression that applies ``build_expr`` to the tag for each turn's role."""
    cases = " ".join(
        f"WHEN '{role}' THEN {build_expr(tag)}" for role, tag in _TAG_BY_ROLE.items()
    )
    return f"CASE role {cases} ELSE {otherwise} END"


def _block(tag: str) -> str:
    """Build a regex literal that captures a block's content, up to the first tag outside a JSON string or end of text."""
    return text(
        rf"<{tag}>((?:{_JSON_STRING_PATTERN}|[^\"<\\]++|\\\"|(?!</?{tag}>).)*+)(?:</{tag}>)?"
    )


def _extract_plain_text(turns_df: DataFrame) -> DataFrame:
    """Extract each turn's text outside its tool blocks, skipping turns that contain only blocks."""
    text_df = with_columns_no_pushdown(
        turns_df,
        content=_dispatch_by_role(
            lambda tag: f"regexp_replace(text, {_block(tag)}, '')", "text"
        ),
    )
    message = f"to_json({record(content='content', role='role')}, map('ignoreNullFields', 'false'))"
    return text_df.filter(r"content = text OR content RLIKE r'\S'").select(
        "conv_id",
        "turn",
        "role",
        *aliased_columns(position="0", problems="array()", message=message),
    )


def _extract_tool_events(
    turns_df: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one row per block, with its ``rank`` within the turn and the results of turn-level validation."""

    def json_field(name: str, data_type: str) -> str:
        return f"try_variant_get(json, '$.{name}', '{data_type}')"

    # Some producers send the arguments as a JSON-encoded string.
    arguments = f"try_parse_json(coalesce({json_field('arguments', 'string')}, '{{}}'))"
    block = record(
        id=json_field("id", "string"),
        name=json_field("name", "string"),
        body=f"to_json(if(role = 'tool', {json_field('content', 'variant')}, {arguments}))",
        needs=f"if(role = 'tool', array(), coalesce(array_compact({json_field('depends_on', 'array<string>')}), array()))",
        raw="raw",
    )
    raw_blocks = _dispatch_by_role(
        lambda tag: f"regexp_extract_all(text, {_block(tag)}, 1)", "NULL"
    )
    turns_df = with_columns_no_pushdown(
        turns_df,
        blocks=f"transform({raw_blocks}, raw -> {let(block, json='try_parse_json(raw)')})",
    )
    events_df = turns_df.selectExpr(
        "conv_id",
        "turn",
        "role",
        f"posexplode({_topological_sort_sql()}) AS (rank, step)",
    )
    events_df = events_df.select(
        "conv_id",
        "turn",
        "role",
        "rank",
        "step.in_cycle",
        "step.outside",
        "step.block.*",
    )

    call = record(
        arguments="parse_json(body)",
        depends_on="sort_array(array_distinct(needs))",
        id="id",
        name="name",
    )
    result = record(content="parse_json(body)", role="role", tool_call_id="id")
    return events_df.select(
        *("turn", "role", "rank", "in_cycle", "outside"),
        *aliased_columns(
            key="struct(conv_id, id)",
            at=f"coalesce(bigint(turn), {-(1 << 62)})",
            fault=_validate_block(tool_schemas),
            message=f"CASE WHEN {_IS_MALFORMED} THEN to_json({record(content='raw', role='role')}) "
            f"WHEN role = 'tool' THEN to_json({result}) ELSE to_json({record(role='role', tool_call=call)}) END",
        ),
    )


def _validate_block(tool_schemas: Mapping[str, Schema]) -> str:
    """Build an expression for a single block's validation error, which is null for a valid block."""
    cases = {_IS_MALFORMED: "'malformed'", "role = 'tool'": "NULL"}
    for name, schema in tool_schemas.items():
        cases[f"name = {text(name)}"] = (
            f"if({matches_schema('parse_json(body)', schema)}, NULL, 'invalid_arguments')"
        )
    return f"CASE {' '.join(f'WHEN {condition} THEN {error}' for condition, error in cases.items())} ELSE 'unknown_tool' END"


def _topological_sort_sql() -> str:
    """Build SQL that sorts a turn's ``blocks`` with Kahn's algorithm, preserving input order within each layer.

    A turn that is already in a valid order is detected in linear time and left unchanged. Blocks in or downstream
    of a cycle come last. If a turn has external dependencies, its blocks list their dependencies in ``outside``.
    """
    initial_node = record(
        place="n", id="block.id", needs="array_intersect(block.needs, ids)"
    )
    updated_node = record(
        place="node.place",
        id="node.id",
        needs="filter(node.needs, id -> NOT array_contains(met, id))",
    )
    next_state = let(
        record(
            done="concat(state.done, ready.place)",
            waiting=f"transform(filter(state.waiting, node -> size(node.needs) * size(met) > 0), node -> {updated_node})",
        ),
        ready="filter(state.waiting, node -> size(node.needs) = 0)",
        met="ready.id",
    )
    initial_state = record(
        done="CAST(array() AS array<int>)",
        waiting=f"transform(blocks, (block, n) -> {initial_node})",
    )
    sorted_indices = let(
        f"aggregate(blocks, {initial_state}, (state, block) -> if(size(state.waiting) = 0, state, {next_state})).done",
        ids="array_intersect(blocks.id, flatten(blocks.needs))",
    )
    # A forward reference makes an id appear out of block order in this list.
    id_references = (
        "flatten(transform(blocks, block -> array_append(block.needs, block.id)))"
    )
    is_sorted = (
        f"array_intersect({id_references}, blocks.id) = array_distinct(blocks.id) "
        "AND NOT exists(blocks, block -> array_contains(block.needs, block.id) IS TRUE)"
    )
    deps_to_check = "if(is_closed, NULL, blocks[place].needs)"
    step = record(
        block="blocks[place]", in_cycle="n >= size(sorted)", outside=deps_to_check
    )
    return let(
        f"transform(array_union(sorted, written), (place, n) -> {step})",
        written="sequence(0, size(blocks) - 1)",
        is_closed="size(array_except(flatten(blocks.needs), blocks.id)) = 0",
        sorted=f"if({is_sorted}, written, {sorted_indices})",
    )


def _resolve_call_links(events_df: DataFrame) -> DataFrame:
    """Resolve each id and turn to its call, flagging missing calls or results, ambiguous ids and unmet dependencies."""
    keyed_df = events_df.filter("key.id IS NOT NULL")
    position = "struct(turn, rank, xxhash64(message) AS content)"
    aggs = {
        f"{prefix}{event_type}": (func, f"if(role = '{role}', {position}, NULL)")
        for event_type, role in (("call", "assistant"), ("result", "tool"))
        for prefix, func in (("", "min"), ("last_", "max"))
    }
    refs_df = keyed_df.groupBy("key", "at").agg(
        *aliased_columns(
            **{name: f"{func}({expr})" for name, (func, expr) in aggs.items()}
        )
    )
    is_hot_key = busy_keys(keyed_df, ["key"])
    max_exprs = {"called_at": "if(call IS NULL, NULL, at)"}
    refs_df = with_running_aggregates(
        refs_df, ["key"], maxima=max_exprs, time="timestamp_micros(at)", busy=is_hot_key
    )
    first_calls_df = (
        keyed_df.filter("role = 'assistant'")
        .groupBy("key")
        .agg(*aliased_columns(first_at="min(at)"))
    )
    refs_df = lookup_join(
        refs_df, first_calls_df, ["key"], spread_by="at", busy=is_hot_key
    )
    refs_df = with_columns(refs_df, called_at="coalesce(called_at, first_at, at)")
    call_results_df = refs_df.groupBy("key", "called_at").agg(
        *aliased_columns(**{n: f"{func}({n})" for n, (func, _) in aggs.items()})
    )

    deps_df = keyed_df.selectExpr("key AS caller", "at", "explode(outside) AS id")
    deps_df = with_columns(deps_df, key="struct(caller.conv_id, id)")
    deps_df = lookup_join(
        deps_df, first_calls_df, ["key"], spread_by="struct(caller, at)"
    )
    unmet_df = deps_df.filter("first_at IS NULL OR first_at > at").selectExpr(
        "caller AS key", "at", "true AS is_unmet"
    )
    links_df = lookup_join(
        refs_df.drop(*aggs),
        call_results_df,
        ["key", "called_at"],
        spread_by="at",
        busy=is_hot_key,
    )
    return links_df.join(unmet_df.distinct(), ["key", "at"], "left").selectExpr(
        "key",
        "at",
        "call",
        "is_unmet",
        "call IS NOT NULL AS has_call",
        "result IS NOT NULL AS has_result",
        "NOT (call <=> last_call AND result <=> last_result) AS is_ambiguous",
    )
