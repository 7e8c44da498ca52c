"""Tests that tool calls are linked to their results in dependency order. All chat turns here are synthetic."""

from __future__ import annotations

import json
import random
from graphlib import TopologicalSorter

import pytest

from tallywick.llm.jobs import tool_messages
from tallywick.llm.json_schema import matches_schema
from tallywick.llm.tool_calls import link_tool_calls
from tests.llm.support import create_df, to_sorted_tuples, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    },
    "any": True,
}


def format_tool_call(call_id, *dependencies, name="add", arguments=None) -> str:
    fields = {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": arguments or {"x": 1},
    }
    return f"<tool_call>\n{json.dumps(fields)}\n</tool_call>"


def result(call_id, content="done") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def run_link_tool_calls(spark, turns):
    return link_tool_calls(
        with_conflicting_columns(create_df(spark, turns, TURNS_SCHEMA)), TOOL_SCHEMAS
    )


def test_messages_are_ordered_and_canonical(spark):
    nested_json_call = format_tool_call(
        "b", "a", name="any", arguments='{"z": 1.50, "y": {"é": [], "b": null}}'
    )
    turns = [
        (1, 2, "tool", result("b", {"z": 1, "a": 2}) + result("a")),
        (1, 1, "assistant", f"Let me {nested_json_call}see.{format_tool_call('a')}"),
        (1, 0, "user", 'A "quoted" <tool_call>'),
    ]
    rows = run_link_tool_calls(spark, turns).orderBy("turn", "position").collect()
    assert [row.message for row in rows] == [
        r'{"content":"A \"quoted\" <tool_call>","role":"user"}',
        '{"content":"Let me see.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"x":1},"depends_on":[],"id":"a","name":"add"}}',
        '{"content":"done","role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":{"arguments":{"y":{"b":null,"é":[]},"z":1.5},'
        '"depends_on":["a"],"id":"b","name":"any"}}',
        '{"content":{"a":2,"z":1},"role":"tool","tool_call_id":"b"}',
    ]
    assert not any(row.problems for row in rows)


def test_call_order_matches_kahn_topological_layers(spark):
    rng, turns, expected = random.Random(5), [], []
    for conv_id in range(20):
        dependencies = {
            str(n): [str(m) for m in range(n) if rng.random() < 0.2] for n in range(12)
        }
        input_order, sorter = rng.sample(
            list(dependencies), len(dependencies)
        ), TopologicalSorter(dependencies)
        turns.append(
            (
                conv_id,
                0,
                "assistant",
                "".join(
                    format_tool_call(call_id, *dependencies[call_id])
                    for call_id in input_order
                ),
            )
        )
        if all(
            input_order.index(dep) < input_order.index(call_id)
            for call_id in dependencies
            for dep in dependencies[call_id]
        ):
            expected += input_order
            continue
        sorter.prepare()
        while layer := sorted(sorter.get_ready(), key=input_order.index):
            expected += layer
            sorter.done(*layer)
    assert [
        row.call_id
        for row in run_link_tool_calls(spark, turns)
        .orderBy("conv_id", "position")
        .collect()
    ] == expected


def test_reports_all_problems_without_dropping_messages(spark):
    calls = [
        format_tool_call("loop", "loop"),
        format_tool_call("after", "loop"),
        format_tool_call("lost", "nothing"),
        format_tool_call("hasty", "later"),
    ]
    calls += [
        format_tool_call("odd", name="fly"),
        format_tool_call("wrong", arguments={"x": "1"}),
        format_tool_call("twice"),
        format_tool_call("twice"),
    ]
    result_ids = [
        "loop",
        "after",
        "lost",
        "hasty",
        "odd",
        "wrong",
        "twice",
        "stray",
        "later",
    ]
    turns = [
        (1, 0, "assistant", "".join(calls)),
        (1, 1, "tool", "".join(map(result, result_ids))),
        (1, 2, "assistant", format_tool_call("later", "odd") + '<tool_call>{"cut off'),
        (2, 0, "assistant", format_tool_call("stray")),
    ]
    expected = [(1, "tool", call_id, []) for call_id in result_ids[:6]] + [
        (1, "assistant", "loop", ["cycle"]),
        (1, "assistant", "after", ["cycle"]),
        (1, "assistant", "lost", ["unmet_dependency"]),
        (1, "assistant", "hasty", ["unmet_dependency"]),
        (1, "assistant", "odd", ["unknown_tool"]),
        (1, "assistant", "wrong", ["invalid_arguments"]),
        *[
            (1, role, "twice", ["ambiguous_id"])
            for role in ("assistant", "assistant", "tool")
        ],
        (1, "tool", "stray", ["no_call"]),
        (1, "tool", "later", ["early_result"]),
        (1, "assistant", "later", []),
        (1, "assistant", None, ["malformed"]),
        (2, "assistant", "stray", ["no_result"]),
    ]
    assert to_sorted_tuples(
        run_link_tool_calls(spark, turns).select(
            "conv_id", "role", "call_id", "problems"
        )
    ) == to_sorted_tuples(expected)


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    long_text = "word " * 50_000
    turns = [(None, None, "assistant", format_tool_call("a"))] * 2 + [
        (None, 1, "tool", result("a", long_text))
    ]
    turns += [(3, 0, None, None), (3, 0, "assistant", "")]
    rows = run_link_tool_calls(spark, turns).collect()
    assert not any(row.problems for row in rows)
    assert sorted(json.loads(row.message).get("content", "call") for row in rows) == [
        "",
        "",
        "call",
        "call",
        long_text,
    ]
    assert run_link_tool_calls(spark, []).isEmpty()


def test_job_matches_reference_on_reused_ids_embedded_tags_and_long_dependency_chain(
    spark, tmp_path
):
    def to_canonical_json(**message):
        return json.dumps(
            message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )

    rng, turns, expected = random.Random(8), [], []
    for exchange_index, num_calls in enumerate([*rng.choices([1, 2, 3], k=60), 4000]):
        conv_id = exchange_index // 40
        calls = []
        results = []
        for n in range(num_calls):
            content = "".join(
                rng.choices(
                    [
                        "</tool_call>",
                        "<tool_call>",
                        "</tool_response>",
                        '"',
                        "\\",
                        "é\n",
                    ],
                    k=4,
                )
            )
            call_id = f"call_{n}"
            dependencies = [f"call_{n - 1}"] * (n > 0)
            arguments = {"x": rng.choice([n, content])}
            calls.append(format_tool_call(call_id, *dependencies, arguments=arguments))
            results.append(result(call_id, content))
            tool_call = {
                "arguments": arguments,
                "depends_on": dependencies,
                "id": call_id,
                "name": "add",
            }
            problems = ["invalid_arguments"] * (arguments["x"] != n)
            expected.append(
                (to_canonical_json(role="assistant", tool_call=tool_call), problems)
            )
            expected.append(
                (
                    to_canonical_json(
                        role="tool", content=content, tool_call_id=call_id
                    ),
                    [],
                )
            )
        turns.append((conv_id, 2 * exchange_index, "assistant", "".join(calls)))
        turns.append(
            (conv_id, 2 * exchange_index + 1, "tool", "".join(reversed(results)))
        )
    create_df(spark, turns, TURNS_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    (tmp_path / "tools.json").write_text(json.dumps(TOOL_SCHEMAS))
    rows = tool_messages(spark, str(tmp_path), tools=f"{tmp_path}/tools.json").collect()
    assert [(row.message, row.problems) for row in sorted(rows)] == expected


SCHEMA_CASES = [
    ({"type": "integer"}, [3, -2, 4.0], [1.5, "3", True, None]),
    (
        {"type": ["string", "null"], "minLength": 2, "pattern": "^a"},
        ["ab", None],
        ["a", "ba", 1],
    ),
    ({"minimum": 1, "exclusiveMaximum": 5}, [1, 4.5, "9"], [0, 5]),
    ({"enum": ["a", 1, {"k": [1]}]}, ["a", 1, {"k": [1]}], ["1", "b", None]),
    (
        {"items": {"type": "boolean"}, "maxItems": 2},
        [[], [True], "text"],
        [[1], [True] * 3, [None]],
    ),
    ({"anyOf": [{"const": 1}, {"type": "array"}]}, [1, []], [2, {}]),
    (
        {"properties": {"it's": {"required": ["b"]}}, "additionalProperties": False},
        [{}, {"it's": {"b": None}}],
        [{"it's": {}}, {"other": 1}],
    ),
]


@pytest.mark.parametrize(("schema", "good", "bad"), SCHEMA_CASES)
def test_validates_json_schema_keywords(spark, schema, good, bad):
    values_df = create_df(spark, enumerate(map(json.dumps, good + bad)))
    actual = to_sorted_tuples(
        values_df.selectExpr("doc_id", matches_schema("parse_json(text)", schema))
    )
    assert [is_valid for _, is_valid in actual] == [True] * len(good) + [False] * len(
        bad
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="uniqueItems"):
        matches_schema("value", {"uniqueItems": True})
