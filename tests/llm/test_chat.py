"""Tests for chat formatting. All turns, tools and malformed arguments are synthetic."""

import json
import re
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from tests.building import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.plans import recorded_plans
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.json_schema import conforms_to_schema
from tillhouse.llm.tables import TABLE_SCHEMAS

BASE_SCHEMA = TABLE_SCHEMAS["conversations"]
TOOL_CALL_SCHEMA = f"{BASE_SCHEMA}, call_id string, tool string, arguments string, depends_on array<string>"
FIND_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "q": {"type": "string"},
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "how": {"enum": ["fast", 2, None]},
        "tags": {
            "type": ["array", "null"],
            "items": {"required": ["k"], "type": "object"},
        },
    },
    "required": ["q"],
    "additionalProperties": False,
}
TOOLS = {"find": FIND_TOOL_SCHEMA, "ping": {}}


def make_message(turn, role, text):
    return turn, role, text, None, None, None, None


def make_tool_call(turn, call_id, *depends_on, tool="ping", arguments=None):
    return turn, "assistant", None, call_id, tool, arguments, list(depends_on)


def result(turn, call_id):
    return turn, "tool", "done", call_id, None, None, None


def collect_formatted_conversations(spark, conversations, **options):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    messages_df = with_conflicting_columns(
        create_dataframe(spark, TOOL_CALL_SCHEMA, Random(0).sample(rows, len(rows)))
    )
    return (
        format_conversations(messages_df, TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_links_orders_and_canonicalizes_tool_calls_without_python_udfs(spark):
    arguments = ' {"tags": [{"z": 1.50, "k": "\\u00e9"}], "q": "x"}'
    messages = [
        make_message(0, "user", 'Say "hi"\n'),
        make_tool_call(1, "b", "a"),
        result(2, "b"),
        make_tool_call(3, "a", tool="find", arguments=arguments),
        make_message(4, "assistant", "hi"),
        result(9, "a"),
    ]
    with recorded_plans(spark) as plans:
        (record,) = collect_formatted_conversations(spark, {None: messages})

    def make_call_and_result(call_id, name, arguments):
        calls = [{"id": call_id, "name": name, "arguments": json.loads(arguments)}]
        yield {"role": "assistant", "content": "", "tool_calls": calls}
        yield {"role": "tool", "content": "done", "name": name, "tool_call_id": call_id}

    expected = [
        {"role": "user", "content": 'Say "hi"\n'},
        *make_call_and_result("a", "find", arguments),
        *make_call_and_result("b", "ping", "{}"),
        {"role": "assistant", "content": "hi"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert record == (None, 0, 6, 2, "", canonical_json)
    assert not re.search("EvalPython|InPandas|InArrow", "".join(plans))


def test_reports_every_validation_problem_without_dropping_messages(spark, split_joins):
    answered_call = [make_tool_call(1, "a"), result(2, "a")]
    cases = {
        "": answered_call,
        "unknown_role": [make_message(0, None, "x"), make_message(1, "narrator", None)],
        "missing_turn": [make_message(None, "user", "x")],
        "unknown_tool": [make_tool_call(1, "a", tool="fly"), result(2, "a")],
        "malformed_arguments": [
            make_tool_call(1, "a", arguments='{"q": 1, "q": 2}'),
            result(2, "a"),
        ],
        "invalid_arguments": [make_tool_call(1, "a", tool="find"), result(2, "a")],
        "unanswered_call": [make_tool_call(1, "a"), make_tool_call(2, None)],
        "orphan_result": [result(2, "a"), result(3, None)],
        "repeated_call,repeated_result": answered_call * 2,
        "missing_dependency": [make_tool_call(1, "a", "gone", None), result(2, "a")],
        "cyclic_dependency": [make_tool_call(1, "a", "a"), result(2, "a")],
    }
    records = collect_formatted_conversations(spark, dict(enumerate(cases.values())))
    assert [record.problems for record in records] == list(cases)
    assert [len(json.loads(record.json)) for record in records] == list(
        map(len, cases.values())
    )


def test_topologically_sorts_random_dependencies_and_flags_cycles(spark):
    rng = Random(1)
    call_ids = "abcde"
    graphs = {}
    conversations = {}
    for conv_id in range(150):
        graphs[conv_id] = {
            n: [d for d in call_ids if d != n and rng.random() < 0.2] for n in call_ids
        }
        calls = [
            make_tool_call(rng.randrange(4), n, *deps)
            for n, deps in graphs[conv_id].items()
        ]
        conversations[conv_id] = calls + [
            result(rng.randrange(4), call_id) for call_id in call_ids
        ]
    for record in collect_formatted_conversations(spark, conversations):
        graph, runnable = graphs[record.conv_id], set()
        for _ in graph:
            runnable |= {
                call_id for call_id, deps in graph.items() if runnable.issuperset(deps)
            }
        messages = json.loads(record.json)
        call_order = [message["tool_calls"][0]["id"] for message in messages[::2]]
        assert call_order == [message["tool_call_id"] for message in messages[1::2]]
        assert all(
            call_order.index(dep) < call_order.index(n)
            for n in runnable
            for dep in graph[n]
        )
        assert record.problems == ("" if len(runnable) == 5 else "cyclic_dependency")


def test_splits_long_conversations_at_max_messages(spark, many_partitions):
    texts = [f"{n:03}" for n in range(50)] + ["same"] * 45 + ["x" * 500_000]
    messages = [
        make_message(n // 20 if n < 50 else None, "user", text)
        for n, text in enumerate(texts)
    ]
    records = collect_formatted_conversations(
        spark, {None: messages[:11], 1: messages, 2: messages[:10]}, max_messages=10
    )
    expected_parts = [
        (None, 0, 10),
        (None, 1, 1),
        *((1, n, 10) for n in range(9)),
        (1, 9, 6),
        (2, 0, 10),
    ]
    assert [record[:3] for record in records] == expected_parts
    assert [
        m["content"] for record in records[2:-1] for m in json.loads(record.json)
    ] == texts


def test_tool_columns_are_optional(spark):
    messages_df = create_dataframe(spark, BASE_SCHEMA, [(1, 0, "user", None)])
    assert (
        format_conversations(messages_df, {}).first().json
        == '[{"content":"","role":"user"}]'
    )
    assert format_conversations(messages_df.limit(0), {}).isEmpty()


def test_validates_arguments_against_json_schema(spark):
    valid = [
        {},
        {"n": 9},
        {"n": 1.0},
        {"how": None},
        {"how": 2},
        {"tags": None},
        {"tags": []},
    ]
    invalid = [
        {"q": 1},
        {"q": None},
        {"n": "1"},
        {"n": 0},
        {"n": 1.5},
        {"n": True},
        {"how": "2"},
    ]
    valid += [{"tags": [{"k": None, "more": 1}]}]
    invalid += [{"tags": [{}]}, {"tags": [None]}, {"tags": "[]"}, {"other": 1}]
    cases = [(json.dumps({"q": ""} | overrides), True) for overrides in valid]
    cases += [(json.dumps({"q": ""} | overrides), False) for overrides in invalid]
    cases += [(text, False) for text in ("{}", "[]", '"q"', "null")]
    cases_df = create_dataframe(spark, "text string, expected boolean", cases)
    assert not cases_df.where(
        conforms_to_schema(parse_json("text"), FIND_TOOL_SCHEMA) != col("expected")
    ).collect()
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(parse_json("text"), {"items": {"oneOf": []}})
