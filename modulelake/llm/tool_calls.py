"""Format tool-use conversations: link results to calls, then sort, validate and serialise them.

Logs list parallel calls in arbitrary order and results in arrival order. For training, each call
must follow the calls it depends on, and each result must directly follow the requesting message.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, struct

from modulelake.llm.json_values import (
    canonical,
    check_schema,
    parse,
    iter_result_refs,
    iter_violations,
)
from modulelake.operators.skew import add_group_row_number, skew_join, union_all
from modulelake.scratch import materialize, materialize_with_metrics
from modulelake.sources.records import expand_records, register_pickle_by_value

MESSAGES_PER_PART = 1000

_MESSAGE_COLUMN_TYPES = {
    "role": "STRING",
    "text": "STRING",
    "tool_calls": "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>",
    "call_id": "STRING",
}
_CALL_KEY = ["conversation", "call_id"]

# Link errors for a single call id, as SQL conditions on the aggregates from ``_links``.
_LINK_ERROR_CONDITIONS = {
    "duplicate_call_id": "calls > 1",
    "missing_result": "calls > 0 AND answer IS NULL",
    "duplicate_result": "calls > 0 AND answer <> last_answer",
    "orphan_result": "calls = 0 AND answer IS NOT NULL",
    "unresolved_reference": "needed IS NOT NULL AND (calls = 0 OR asked.place.turn >= needed.turn)",
}


def topological_sort(dependencies: list[set[int]]) -> tuple[list[int], list[int]]:
    """Sort call indices with Kahn's algorithm, taking the lowest ready index first.

    Return the sorted indices and the indices blocked by a cycle.
    """
    in_degree = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for index, deps in enumerate(dependencies):
        for dependency in deps:
            dependents[dependency].append(index)
    ready = [index for index, count in enumerate(in_degree) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return order, [index for index, count in enumerate(in_degree) if count]


def _validate_and_sort_calls(
    tools: Mapping[str, Mapping], listed: list[dict | None]
) -> Iterator[dict]:
    """Validate one message's tool calls and sort them in dependency order.

    The ``needs`` field holds the ids of referenced calls outside this message.
    """
    calls, problems = [], []
    for call in filter(None, listed):
        call_id, arguments = call["id"] or "", call["arguments"] or "{}"
        try:
            arguments = parse(arguments)
            violations = list(iter_violations(arguments, tools.get(call["name"], True)))
        except (ValueError, RecursionError):
            problems.append(f"malformed_arguments {call_id}")
        else:
            problems += [
                f"invalid_arguments {call_id} {violation}" for violation in violations
            ]
        if call["name"] not in tools:
            problems.append(f"unknown_tool {call_id}")
        calls.append({"id": call_id, "name": call["name"], "arguments": arguments})

    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    refs_per_call = [set(iter_result_refs(call["arguments"])) for call in calls]
    dependencies = [
        {index_by_id[ref] for ref in refs if ref in index_by_id}
        for refs in refs_per_call
    ]
    order, blocked = topological_sort(dependencies)
    yield {
        "call_ids": [calls[index]["id"] for index in order + blocked],
        "calls": [canonical(calls[index]) for index in order + blocked],
        "needs": sorted(set().union(*refs_per_call) - index_by_id.keys()),
        "problems": problems
        + [f"cyclic_dependency {calls[index]['id']}" for index in blocked],
    }


def _serialise(entries: list[dict]) -> Iterator[dict]:
    messages = []
    problems = set()
    n_calls = 0
    n_linked = 0
    for entry in entries:
        problems.update(entry["problems"] or ())
        if entry["role"] is None:
            continue
        fields = {"role": entry["role"], "content": entry["text"]}
        if entry["role"] == "tool":
            fields["tool_call_id"] = entry["call_id"]
        message = canonical(fields)
        if entry["calls"]:
            # Appending is safe: the calls are already canonical JSON and "tool_calls" sorts last.
            message = f'{message[:-1]},"tool_calls":[{",".join(entry["calls"])}]}}'
            n_calls += len(entry["calls"])
        messages.append(message)
        n_linked += bool(entry["step"])
    yield {
        "n_messages": len(messages),
        "n_calls": n_calls,
        "n_linked": n_linked,
        "valid": not problems,
        "problems": sorted(problems),
        "json": f'{{"messages":[{",".join(messages)}]}}',
    }


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Normalise messages and add a non-null ``conversation`` key and ``place`` sort key."""
    existing_columns = {name.lower() for name in messages.columns}
    missing_columns = {
        name: lit(None).cast(_MESSAGE_COLUMN_TYPES[name])
        for name in _MESSAGE_COLUMN_TYPES.keys() - existing_columns
    }
    has_tool_calls = "size(tool_calls) > 0 AND NOT lower(trim(role)) <=> 'tool'"
    return messages.withColumns(missing_columns).selectExpr(
        "struct(conv_id) AS conversation",
        f"struct(coalesce(BIGINT(turn), {2**63 - 1}) AS turn, "
        f"xxhash64({', '.join(_MESSAGE_COLUMN_TYPES)}) AS tie) AS place",
        "coalesce(lower(trim(role)), 'unknown') AS role",
        "coalesce(text, '') AS text",
        "coalesce(call_id, '') AS call_id",
        f"IF({has_tool_calls}, tool_calls, NULL) AS tool_calls",
    )


def _links(sorted_calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the position of the first call, result and reference per conversation and call id."""
    calls = sorted_calls.selectExpr(
        "conversation", "place", "posexplode(call_ids) AS (number, call_id)"
    )
    occurrences = [
        calls.distinct().selectExpr(
            *_CALL_KEY, "struct(place, number + 1 AS step) AS asked"
        ),
        results.selectExpr(*_CALL_KEY, "place AS answer"),
        sorted_calls.selectExpr(
            "conversation", "explode(needs) AS call_id", "place AS needed"
        ),
    ]
    first_position_aggs = (
        F.min(name).alias(name) for name in ("asked", "answer", "needed")
    )
    duplicate_check_aggs = F.count("asked").alias("calls"), F.max("answer").alias(
        "last_answer"
    )
    return (
        union_all(occurrences)
        .groupBy(*_CALL_KEY)
        .agg(*first_position_aggs, *duplicate_check_aggs)
    )


def _with_part_numbers(
    entries: DataFrame, messages: DataFrame, messages_per_part: int
) -> DataFrame:
    """Add a ``part`` number that splits long conversations, without loading one into one task."""
    long_conversations, metrics = materialize_with_metrics(
        messages.groupBy("conversation")
        .count()
        .filter(col("count") > messages_per_part),
        "long_conversations",
        found="count(*)",
    )
    if not metrics["found"]:
        return entries.withColumn("part", lit(0))
    entries = materialize(entries, "entries")
    join_keys = ["conversation", "place"]
    positions = skew_join(
        entries.select(*join_keys).distinct(),
        long_conversations,
        ["conversation"],
        "left_semi",
    )
    parts = add_group_row_number(
        positions, ["conversation"], ["place"], "number"
    ).selectExpr(*join_keys, f"INT((number - 1) DIV {messages_per_part}) AS part")
    return entries.join(materialize(parts, "parts"), join_keys, "left").fillna(
        0, ["part"]
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Serialise (conv_id, turn, role, text) rows into one canonical JSON string per conversation.

    A message may have ``tool_calls``, an array of (id, name, arguments as JSON). A message with
    the role 'tool' references its call in ``call_id``. ``tools`` maps each tool name to the JSON
    Schema of its arguments. An argument ``{"$result": id}`` makes a call depend on another.

    The output has ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``n_linked`` (linked
    results), ``valid``, the sorted ``problems`` and ``json``. Each problem starts with its type
    and the call id. The types are malformed_arguments, invalid_arguments, unknown_tool,
    cyclic_dependency, duplicate_call_id, missing_result, duplicate_result, orphan_result and
    unresolved_reference. Problems never cause a message to be dropped: the first result for an id
    is linked to its first call, and other results stay at their original turn. A conversation
    with more than ``messages_per_part`` messages, excluding linked results, is split into parts
    numbered from 0, and each result stays in the same part as its call.

    Duplicate rows are removed, and ties within a turn are broken by a hash. Rows with a null
    ``conv_id`` form one conversation. A null turn sorts last, a null role becomes 'unknown', null
    texts and ids become empty strings, and null arguments become ``{}``. Arguments nested too
    deeply to validate are reported as malformed. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    messages = _normalise_messages(messages)
    message_columns = ["conversation", "place", "role", "text"]
    calls_schema = ", ".join(
        f"{name} ARRAY<STRING>" for name in ("call_ids", "calls", "needs", "problems")
    )
    call_messages = messages.filter("tool_calls IS NOT NULL")
    sorted_calls = expand_records(
        call_messages,
        partial(_validate_and_sort_calls, tools),
        ["tool_calls"],
        message_columns,
        calls_schema,
    )
    sorted_calls = materialize(sorted_calls, "calls")
    results = messages.filter("role = 'tool'")
    links = materialize(_links(sorted_calls, results), "links")

    # The build side has one row per call id, so a heavily reused id cannot cause join fan-out.
    call_lookup = links.filter("calls > 0").selectExpr(
        *_CALL_KEY, "answer AS place", "asked"
    )
    linked_results = results.join(
        call_lookup.hint("shuffle_hash"), [*_CALL_KEY, "place"], "left"
    ).withColumns(
        {"place": coalesce("asked.place", "place"), "step": col("asked.step")}
    )
    error_exprs = (
        f"IF({condition}, '{error_type} ' || call_id, NULL)"
        for error_type, condition in _LINK_ERROR_CONDITIONS.items()
    )
    link_errors = links.selectExpr(
        "conversation",
        "coalesce(asked.place, answer, needed) AS place",
        f"array_compact(array({', '.join(error_exprs)})) AS problems",
    ).filter("size(problems) > 0")
    text_messages = messages.filter("tool_calls IS NULL AND role <> 'tool'").select(
        *message_columns
    )

    fields = ["place", "step", "role", "text", "call_id", "calls", "problems"]
    entries = union_all(
        [text_messages, sorted_calls, linked_results, link_errors]
    ).select("conversation", *fields)
    grouped_entries = (
        _with_part_numbers(entries, messages, messages_per_part)
        .groupBy("conversation.conv_id", "part")
        .agg(sort_array(collect_set(struct(*fields))).alias("entries"))
    )
    schema = (
        "n_messages BIGINT, n_calls BIGINT, n_linked BIGINT, valid BOOLEAN, "
        "problems ARRAY<STRING>, json STRING"
    )
    return expand_records(
        grouped_entries, _serialise, ["entries"], ["conv_id", "part"], schema
    )


register_pickle_by_value(__name__)
