"""Validate chat logs with tool calls and serialise them as canonical JSON for training.

A log has one row per message: `conv_id`, `turn`, `role` and `text`. Where tools are used, it also
has `call_id`, `tool`, `arguments` (JSON text) and `depends_on` (call ids). A message with the role
`tool` is a tool result; any other message with a tool name or call id is a tool call.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    zeroifnull,
)

from tillhouse.llm.json_schema import conforms_to_schema
from tillhouse.llm.tool_calls import call_key, link_calls, logged_position
from tillhouse.operators.numbering import number_rows
from tillhouse.sources.scratch import stage

MAX_MESSAGES = 256

_TOOL_COLUMNS = {
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
_ROLES = ("system", "user", "assistant", "tool")
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def format_conversations(
    log: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    max_messages: int = MAX_MESSAGES,
) -> DataFrame:
    """Validate and serialise a chat log, returning one row per conversation part.

    The output columns are `conv_id`, `part`, `n_messages`, `n_calls`, `problems` and `json`.

    `tool_schemas` maps each tool to the JSON Schema of its arguments. `json` is the message array
    as compact JSON with sorted keys, including within arguments. Messages are ordered by turn,
    except that a call comes after its dependencies and is followed by its result. Conversations
    longer than `max_messages` are split into parts, numbered from 0.

    No message is dropped; `problems` lists validation errors, sorted and comma-separated. Null
    turns sort last, ties are broken by message JSON, and duplicate rows are preserved. Null text
    becomes an empty string, other null fields are omitted, and rows with a null `conv_id` form
    one conversation.
    """
    messages = _classify_messages(log)
    message_counts = messages.groupBy("conversation").count()
    long_conversations = stage(
        message_counts.filter(col("count") > max_messages).select("conversation")
    )
    entries = _build_message_entries(messages, tool_schemas)
    if long_conversations.isEmpty():
        entries_with_part = entries.withColumn("part", lit(0).cast("long"))
    else:
        single_part = entries.join(
            long_conversations, "conversation", "anti"
        ).withColumn("part", lit(0))
        multi_part = entries.join(long_conversations, "conversation", "semi")
        entries_with_part = single_part.unionByName(
            _assign_part_numbers(stage(multi_part), max_messages)
        )

    entries_col = col("entries")
    problems = sort_array(array_distinct(flatten(entries_col.problems)))
    return (
        entries_with_part.groupBy("conversation", "part")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(
            "conversation.conv_id",
            "part",
            size(entries_col).cast("long").alias("n_messages"),
            size(F.filter(entries_col, lambda entry: entry.is_call))
            .cast("long")
            .alias("n_calls"),
            concat_ws(",", problems).alias("problems"),
            concat(lit("["), concat_ws(",", entries_col.json), lit("]")).alias("json"),
        )
    )


def _classify_messages(log: DataFrame) -> DataFrame:
    optional_columns = [
        (col(name) if name in log.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in _TOOL_COLUMNS.items()
    ]
    is_result = col("role").eqNullSafe("tool")
    return log.select(
        "conv_id", col("turn").cast("long"), "role", "text", *optional_columns
    ).withColumns(
        {
            "conversation": struct("conv_id"),
            "is_result": is_result,
            "is_call": ~is_result & coalesce("tool", "call_id").isNotNull(),
        }
    )


def _build_message_entries(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return each message's `conversation` and `entry`, a struct that sorts in output order."""
    with_call_id = messages.filter(isnotnull("call_id"))
    # Only calls and results are shuffled here, and the build side has one narrow row per id.
    links = stage(link_calls(with_call_id)).hint("shuffle_hash")
    linked = with_call_id.join(links, call_key(col("call_id")) == col("key"), "left")
    all_messages = linked.unionByName(
        messages.filter(isnull("call_id")), allowMissingColumns=True
    )
    parsed_args = when(col("is_call"), try_parse_json(coalesce("arguments", lit("{}"))))
    entry = struct(
        coalesce("position", logged_position()).alias("position"),
        "is_result",
        _message_json().alias("json"),
        "is_call",
        _detect_problems(tool_schemas).alias("problems"),
    )
    return all_messages.withColumn("parsed", parsed_args).select(
        "conversation", entry.alias("entry")
    )


def _message_json() -> Column:
    """Serialise a message with sorted keys. Arguments that are not valid JSON stay a string."""
    arguments = coalesce("parsed", col("arguments").cast("variant"))
    call = struct(
        arguments.alias("arguments"),
        col("call_id").alias("id"),
        col("tool").alias("name"),
    )
    message = struct(
        coalesce("text", lit("")).alias("content"),
        when(col("is_result"), col("called_tool")).alias("name"),
        "role",
        when(col("is_result"), col("call_id")).alias("tool_call_id"),
        when(col("is_call"), array(call)).alias("tool_calls"),
    )
    return to_json(message, _IGNORE_NULLS_OPTIONS)


def _detect_problems(tool_schemas: Mapping[str, Mapping]) -> Column:
    is_call = col("is_call")
    is_result = col("is_result")
    parsed_args = col("parsed")
    call_count = zeroifnull("n_calls")
    result_count = zeroifnull("n_results")
    schema_checks = [
        when(col("tool") == name, conforms_to_schema(parsed_args, s))
        for name, s in tool_schemas.items()
    ]
    conditions = {
        "unknown_role": isnull("role") | ~col("role").isin(*_ROLES),
        "missing_turn": isnull("turn"),
        "unknown_tool": is_call & (isnull("tool") | ~col("tool").isin(*tool_schemas)),
        "malformed_arguments": is_call & parsed_args.isNull(),
        "invalid_arguments": parsed_args.isNotNull()
        & ~coalesce(*schema_checks, lit(True)),
        "unanswered_call": is_call & (result_count == 0),
        "repeated_call": call_count > 1,
        "orphan_result": is_result & (call_count == 0),
        "repeated_result": result_count > 1,
        "missing_dependency": col("dangling"),
        "cyclic_dependency": col("cyclic"),
    }
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _assign_part_numbers(entries: DataFrame, max_messages: int) -> DataFrame:
    """Add `part` to staged entries, numbering rows per range partition rather than in one task."""
    with_tiebreaker = entries.withColumn("copy", monotonically_increasing_id())
    numbered = number_rows(with_tiebreaker, ["conversation", "entry", "copy"], "number")
    offsets = stage(
        numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    )
    part = floor((col("number") - col("first")) / max_messages)
    return numbered.join(offsets, "conversation").select(
        "conversation", "entry", part.alias("part")
    )
