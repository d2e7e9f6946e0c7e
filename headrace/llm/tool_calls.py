"""Convert chat logs with tool calls into validated training transcripts in canonical JSON.

Logs store results in arrival order and calls in arbitrary order. In a transcript, calls are sorted topologically by
their dependencies, and results follow the calling message in call order.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    idents,
    project,
    union_by_name,
    struct_of,
)
from headrace.llm.documents import add_python_columns
from headrace.llm.json_values import (
    Schema,
    to_canonical_json,
    check_supported,
    parse,
    find_violations,
)
from headrace.operators.joins import lookup_join
from headrace.operators.ranking import add_global_row_number
from headrace.storage.scratch import materialize

CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
ROLES = ("system", "user", "assistant", "tool")

_CONTENT_COLUMNS = ("role", "text", "tool_calls", "tool_call_id")
# Each message produces one entry with its JSON, plus one per tool call and one per dependency on another message.
_ENTRIES_SCHEMA = "entries array<struct<kind: string, step: int, call_id: string, json: string, problems: array<string>>>"


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], *, turns_per_part: int = 1000
) -> DataFrame:
    """Build each conversation's ``transcript``, a canonical JSON list of messages, from ``MESSAGES_SCHEMA`` rows.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. A message with the role ``tool`` is a result,
    linked by ``tool_call_id`` to a call in the same conversation. The other output columns are ``conv_id``, ``part``,
    ``n_messages``, ``n_calls``, ``n_linked`` (calls with a result), the sorted ``problems``, and ``is_valid``.
    There is one row per conversation, except that those over ``turns_per_part`` turns are split into numbered parts so
    they are never held in memory in full. Linked results count as part of the calling turn.

    Messages that cannot be linked or validated are kept at their original turn and reported in ``problems``. If calls
    or results share an id, only the first is linked. Identical rows are deduplicated. Ties on turn are broken by hash,
    and null turns sort last. Rows with a null ``conv_id`` form one conversation. A null role or text is written as
    null, and extra columns are ignored.
    """
    for schema in tools.values():
        check_supported(schema)
    content_hash = f"xxhash64(to_json(struct({idents(_CONTENT_COLUMNS)})))"
    sort_key = struct_of(
        {"is_last": "turn IS NULL", "turn": "turn", "hash": content_hash}
    )
    keyed = project(
        messages, *_CONTENT_COLUMNS, conversation="struct(conv_id)", place=sort_key
    )
    parsed = add_python_columns(
        keyed, _ENTRIES_SCHEMA, partial(_parse_messages, dict(tools)), *_CONTENT_COLUMNS
    )
    entries = materialize(parsed.selectExpr("conversation", "place", "inline(entries)"))
    unlinked = with_columns(entries.filter("call_id IS NULL"), is_linked="FALSE")
    combined = union_by_name(
        [
            unlinked,
            materialize(_link_results_to_calls(entries.filter("call_id IS NOT NULL"))),
        ]
    )
    return _build_transcripts(_with_parts(combined, turns_per_part))


def _link_results_to_calls(entries: DataFrame) -> DataFrame:
    """Order each result after its call, and flag unmatched entries, duplicate ids and unmet dependencies."""
    join_keys = ["conversation", "call_id"]
    position = "struct(place, step)"
    calls = aggregate(
        entries.filter("kind = 'call'"), join_keys, call=f"min({position})"
    )
    results = aggregate(
        entries.filter("kind = 'result'"), join_keys, result=f"min({position})"
    )
    # Both sides have one row per join key, so key skew cannot inflate a partition's hash table.
    links = calls.join(results.hint("shuffle_hash"), join_keys, "left")
    problem = case_when(
        {
            f"kind = 'call' AND call != {position}": "'duplicate_call_id'",
            "kind = 'call' AND result IS NULL": "'missing_result'",
            "kind = 'result' AND call IS NULL": "'orphan_result'",
            f"kind = 'result' AND result != {position}": "'duplicate_result'",
            "kind = 'dependency' AND (call IS NULL OR call.place > place)": "'unmet_dependency'",
        }
    )
    joined = with_columns(
        lookup_join(entries, links, join_keys),
        is_linked=f"kind = 'result' AND result <=> {position}",
    )
    return with_columns(
        joined,
        place="IF(is_linked, call.place, place)",
        step="IF(is_linked, call.step, step)",
        problems=f"array_compact(array_append(problems, concat({problem}, ' ', call_id)))",
    ).drop("call", "result")


def _with_parts(entries: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` column. Turns in long conversations are numbered by a distributed sort of their keys only."""
    turns = entries.select("conversation", "place").distinct()
    long_conversations = (
        turns.groupBy("conversation").count().filter(f"count > {turns_per_part}")
    )
    numbered = add_global_row_number(
        lookup_join(turns, long_conversations, ["conversation"], "left_semi"),
        "conversation, place",
        "number",
    )
    with_offsets = lookup_join(
        numbered,
        aggregate(numbered, ["conversation"], first="min(number)"),
        ["conversation"],
    )
    parts = materialize(
        project(
            with_offsets,
            "conversation",
            "place",
            part=f"int((number - first) DIV {turns_per_part})",
        )
    )
    return with_columns(
        entries.join(parts, ["conversation", "place"], "left"), part="coalesce(part, 0)"
    )


def _build_transcripts(entries: DataFrame) -> DataFrame:
    parts = aggregate(
        entries,
        ["conversation", "part"],
        messages="sort_array(collect_set(IF(json IS NULL, NULL, struct(place, step, json)))).json",
        calls="collect_set(IF(kind = 'call', struct(place, step), NULL))",
        linked="collect_set(IF(is_linked, call_id, NULL))",
        problems="sort_array(array_distinct(flatten(collect_set(problems))))",
    )
    return project(
        with_columns(parts, conv_id="conversation.conv_id"),
        "conv_id",
        "part",
        n_messages="size(messages)",
        n_calls="size(calls)",
        n_linked="size(linked)",
        problems="problems",
        is_valid="size(problems) = 0",
        transcript="concat('[', array_join(messages, ','), ']')",
    )


def _parse_messages(tools: dict[str, Schema], *columns: pa.Array) -> Iterator[tuple]:
    for content in zip(*(column.to_pylist() for column in columns)):
        yield (list(_build_entries(tools, *content)),)


def _build_entries(
    tools: dict[str, Schema],
    role: str | None,
    text: str | None,
    calls: list[dict] | None,
    tool_call_id: str | None,
) -> Iterator[tuple]:
    message = {"role": role, "content": text}
    problems = [] if role in ROLES else ["unknown_role"]
    calls = [call for call in calls or () if call]
    message_call_ids = {call["id"] for call in calls}
    ordered, blocked = _sort_calls_topologically(calls)
    problems += [f"dependency_cycle {call['id'] or '?'}" for call in blocked]
    for step, call in enumerate([*ordered, *blocked], 1):
        arguments, errors = _validate_arguments(call, tools)
        message.setdefault("tool_calls", []).append(
            {"id": call["id"], "name": call["name"], "arguments": arguments}
        )
        yield "call", step, call["id"], None, errors + ["missing_call_id"] * (
            call["id"] is None
        )
        yield from (
            ("dependency", step, dependency_id, None, [])
            for dependency_id in _get_dependencies(call) - message_call_ids
        )
    if calls and role != "assistant":
        problems.append("misplaced_calls")
    if role == "tool":
        problems += ["missing_call_id"] * (tool_call_id is None)
        yield "result", 0, tool_call_id, to_canonical_json(
            message | {"tool_call_id": tool_call_id}
        ), problems
    else:
        yield "message", 0, None, to_canonical_json(message), problems


def _get_dependencies(call: dict) -> set[str]:
    return set(call["depends_on"] or ()) - {None}


def _sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return a message's calls in dependency order (ties keep input order) and, separately, those blocked by a cycle."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degree = [0] * len(calls)
    dependants = defaultdict(list)
    for index, call in enumerate(calls):
        for dependency_id in filter(
            first_index_by_id.__contains__, _get_dependencies(call)
        ):
            in_degree[index] += 1
            dependants[first_index_by_id[dependency_id]].append(index)
    ready = [index for index, count in enumerate(in_degree) if not count]
    ordered = []
    while ready:
        index = heapq.heappop(ready)
        ordered.append(calls[index])
        for dependant in dependants[index]:
            in_degree[dependant] -= 1
            if not in_degree[dependant]:
                heapq.heappush(ready, dependant)
    return ordered, [call for call, count in zip(calls, in_degree) if count]


def _validate_arguments(
    call: dict, tools: dict[str, Schema]
) -> tuple[object, list[str]]:
    """Return the parsed arguments (or the raw text if it is not valid JSON) and any validation errors."""
    call_id = call["id"] or "?"
    errors = [] if call["name"] in tools else [f"unknown_tool {call_id}"]
    try:
        arguments = parse(call["arguments"])
    except ValueError:
        return call["arguments"], [*errors, f"malformed_arguments {call_id}"]
    violations = find_violations(arguments, tools.get(call["name"], True))
    return arguments, [
        *errors,
        *(f"invalid_arguments {call_id} {rule}" for rule in violations),
    ]
