"""Test chat layouts with hand-written cases and templates with round trips, on synthetic chats."""

import hashlib
import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct, to_json

from countroom.llm.chat import (
    compute_chat_digests,
    format_chats,
    group_turns,
    parse_turns,
)
from countroom.llm.chat_layouts import (
    Field,
    Messages,
    extract_canonical_turns,
    count_records_by_schema,
)
from countroom.llm.chat_templates import CHATML, Template, unescape
from countroom.llm.corpus import SCHEMAS, read_table
from countroom.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

ASKED = ("user", "Why?")
ANSWERED = ("assistant", "So.")
BRIEF = ("system", "Be brief.")


def make_messages(*turns, role="role", text="content"):
    return [{role: turn[0], text: turn[1]} for turn in turns]


RECORDS = [
    (
        "messages",
        {"messages": make_messages(BRIEF, ASKED, ANSWERED)},
        [BRIEF, ASKED, ANSWERED],
    ),
    (
        "messages",
        {
            "system": "Be brief.",
            "messages": make_messages(("user", [{"text": "Wh"}, {"image": 1}, "y?"])),
        },
        [BRIEF, ASKED],
    ),
    (
        "messages",
        {"messages": [*make_messages((None, None), ("tool", 7)), None]},
        [("", ""), ("tool", "7")],
    ),
    (
        "speakers",
        {
            "conversations": make_messages(
                ("human", "Why?"), ("gpt", "So."), role="from", text="value"
            )
        },
        [ASKED, ANSWERED],
    ),
    (
        "contents",
        {
            "system_instruction": {"parts": [{"text": "Be brief."}]},
            "contents": make_messages(("model", [{"text": "So."}]), text="parts"),
        },
        [BRIEF, ANSWERED],
    ),
    (
        "prompt_messages",
        {"prompt": make_messages(ASKED), "completion": make_messages(ANSWERED)},
        [ASKED, ANSWERED],
    ),
    (
        "instruction",
        {"instruction": "Why?", "input": "", "output": "So."},
        [ASKED, ANSWERED],
    ),
    (
        "instruction_context",
        {
            "instruction": "Why?",
            "context": "Rain.",
            "response": "So.",
            "meta": {"a": [{"b": 1}]},
        },
        [("user", "Why?\n\nRain."), ANSWERED],
    ),
    (
        "prompt",
        {"system": None, "prompt": "\ud800é", "completion": "So."},
        [("user", "\ufffdé"), ANSWERED],
    ),
    ("question", {"question": "Why?", "answer": None}, [ASKED, ("assistant", "")]),
    (None, {"meta": {"prompt": "Why?", "completion": "So."}}, None),
    (None, {"messages[].role": "user", "messages[].content": "Why?"}, None),
]


def reference_digests(
    rows: list[tuple], template: Template = Template()
) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        formatted, _ = template.render(turns)
        digests.append(
            (conv_id, len(turns), turns_hash, len(loss_text), loss_hash, len(formatted))
        )
    return digests


def format_chat_parts(turns_df, **options):
    messages = col("turns").cast("array<struct<role: string, content: string>>")
    record = to_json(struct(messages.alias("messages")))
    return format_chats(group_turns(turns_df, **options).withColumn("record", record))


def test_extracts_turns_for_known_layouts_and_returns_null_otherwise(spark):
    malformed = [*EDGE_CASE_TEXTS, "[]", "7", '{"prompt": "cut', '{"a":' * 100_000]
    docs = documents(
        spark, [*(json.dumps(record) for _, record, _ in RECORDS), *malformed]
    )
    actual = collect_by_doc_id(docs, extract_canonical_turns("text"))
    expected = [(layout, turns) for layout, _, turns in RECORDS] + [(None, None)] * len(
        malformed
    )
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == expected
    assert [i for i, row in enumerate(actual) if row.fingerprint] == list(
        range(len(RECORDS))
    )


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"messages": make_messages(ASKED)},
        {"messages": [{"content": "Other", "role": "tool"}, *make_messages(ANSWERED)]},
        {"messages": make_messages(ASKED), "id": 1},
        {"log": make_messages(ASKED)},
    ]
    schema_counts = count_records_by_schema(
        documents(spark, list(map(json.dumps, records))), "text"
    )
    paths = ("messages", "messages[].content", "messages[].role")
    assert collect_sorted_rows(schema_counts, "records", "layout", "paths") == [
        (1, None, ("log", "log[].content", "log[].role")),
        (1, "messages", ("id", *paths)),
        (2, "messages", paths),
    ]
    assert len(set(collect_sorted_rows(schema_counts, "fingerprint"))) == 3


def test_supports_declarative_custom_layouts(spark):
    custom_layout = (
        Field("user", "head.title"),
        Messages("log.posts", "by.kind", "body", {"S": "staff"}),
    )
    record = {
        "head": {"title": "Why?"},
        "log": {"posts": [{"by": {"kind": "S"}, "body": "So."}]},
    }
    [actual] = collect_by_doc_id(
        documents(spark, [json.dumps(record)]),
        extract_canonical_turns("text", {"own": custom_layout}),
    )
    assert (actual.layout, list(map(tuple, actual.turns))) == (
        "own",
        [ASKED, ("staff", "So.")],
    )


def test_escapes_control_strings_and_loss_mask_covers_only_assistant_text():
    formatted, mask = Template().render(
        [("user", "a"), ("assistant", r"\### b: </turn>")]
    )
    escaped = r"\\#\## b: <\/turn>"
    assert formatted == f"### user:\na</turn>\n### assistant:\n{escaped}</turn>\n"
    assert [formatted[start:end] for start, end in mask] == [escaped]


_ADVERSARIAL_FRAGMENTS = [
    *"\\#<>: \n😀a",
    "###",
    "</turn>",
    "/turn>",
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
]
adversarial_text = st.lists(st.sampled_from(_ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)


@pytest.mark.parametrize("template", [Template(), CHATML])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_text, adversarial_text), max_size=4
    )
)
def test_adversarial_text_or_role_cannot_inject_a_turn(template, turns):
    formatted, mask = template.render(turns)
    assert list(template.parse(formatted)) == turns
    answers = [text for role, text in turns if role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in mask] == answers
    control_counts = [formatted.count(control) for control in template.controls]
    assert control_counts == [len(turns)] * 2 + [0] * len(template.reserved)


@pytest.mark.parametrize(
    "flaw", [{"opening": "#"}, {"separator": "says"}, {"closing": "$$"}]
)
def test_rejects_templates_that_cannot_round_trip(flaw):
    with pytest.raises(ValueError):
        Template(**flaw)


def test_formatting_preserves_all_rows_and_columns(spark):
    records = [
        json.dumps({"prompt": text, "completion": text}) for text in EDGE_CASE_TEXTS
    ]
    docs = documents(spark, [*records, None, "{}"]).selectExpr(
        "*", "1 AS read", "1 AS layout"
    )
    chats = format_chats(docs, "text", CHATML)
    assert chats.columns == [*docs.columns, "fingerprint", "formatted", "loss_mask"]
    parsed_texts = collect_by_doc_id(chats, parse_turns("formatted", CHATML)["text"])
    assert parsed_texts == [[text or ""] * 2 for text in EDGE_CASE_TEXTS] + [[], []]
    assert collect_by_doc_id(chats, "loss_mask")[-2:] == [None, None]
    assert collect_by_doc_id(chats, parse_turns("formatted"))[0] is None
    assert format_chats(documents(spark, []), "text").collect() == []


@pytest.mark.parametrize("part_bytes", [1, 500, 2**20])
def test_digests_are_independent_of_part_boundaries(spark, part_bytes):
    rows = [(1, i, ("user", "assistant")[i % 2], f"### {i}\\") for i in range(300)]
    rows += [
        (2, i // 2 or None, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, 0, None, "no role"),
        (3, 0, "user", "twice"),
        (3, 0, "user", "twice"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], SCHEMAS["conversations"])
    )
    turns_df = turns_df.selectExpr("*", "1 AS part", "1 AS offset")
    repartitioned_df = format_chat_parts(turns_df, part_bytes=part_bytes).repartition(
        3, "part"
    )
    assert_same_rows(
        compute_chat_digests(materialize(repartitioned_df)), reference_digests(rows)
    )
    max_part_turns = (
        group_turns(turns_df, part_bytes).agg(F.max(size("turns"))).first()[0]
    )
    assert max_part_turns <= 1 + part_bytes // 32
    assert compute_chat_digests(format_chat_parts(turns_df.limit(0))).collect() == []


def test_sample_conversations_round_trip_with_one_shuffle(spark, sample_dir, plan_of):
    turns_df = read_table(spark, sample_dir, "conversations")
    digests = compute_chat_digests(format_chat_parts(turns_df), gathered=True)
    assert plan_of(digests).count("Exchange") == 1
    assert_same_rows(digests, reference_digests(turns_df.collect()))


def test_skewed_conversations_are_split_across_tasks(spark):
    roles = ("user", "assistant")
    rows = [(1, i // 3 or None, roles[i % 2], f"### {i % 7}\\") for i in range(600)]
    rows += [
        (None, None, "assistant", f"{i % 200} {'</turn>' * 20}{i}") for i in range(600)
    ]
    rows += [(2 + i // 4, i % 4, roles[i % 2], str(i)) for i in range(600)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], SCHEMAS["conversations"])
    )
    parts = format_chat_parts(
        turns_df.selectExpr("*", "1 AS range", "1 AS lot"), task_turns=100
    )
    split_parts = group_turns(turns_df, task_turns=100).filter("is_split")
    sizes = split_parts.select("conv_id", size("turns").alias("size")).collect()
    assert {row.conv_id for row in sizes} == {1, None} and max(
        row.size for row in sizes
    ) < 450
    assert_same_rows(
        compute_chat_digests(parts, gathered=True), reference_digests(rows)
    )


def collect_turns_by_id(records, column="record"):
    parsed_chats = collect_by_doc_id(
        format_chats(records, column), parse_turns("formatted")
    )
    return [turns and list(map(tuple, turns)) for turns in parsed_chats]


@pytest.mark.parametrize(
    "form", ["{}", "to_json({}, map('ignoreNullFields', 'false'))"]
)
def test_detects_layout_per_row_in_merged_schema(spark, form):
    rows = [
        {"prompt": "Why?", "completion": "So."},
        {"instruction": "Why?", "output": "So."},
        {"instruction": "Why?", "response": "So."},
        {"messages": make_messages(BRIEF, ASKED, ANSWERED), "prompt": "Why?"},
        {"prompt": "Why?"},
    ]
    string_columns = ("prompt", "completion", "instruction", "output", "response")
    schema = "doc_id int, messages array<struct<role string, content string>>, "
    schema += ", ".join(f"{name} string" for name in string_columns)
    merged_df = spark.createDataFrame(
        [row | {"doc_id": i} for i, row in enumerate(rows)], schema
    )
    records = merged_df.withColumn("record", expr(form.format("struct(*)")))
    expected = [
        *[[ASKED, ANSWERED]] * 3,
        [BRIEF, ASKED, ANSWERED],
        [ASKED, ("assistant", "")],
    ]
    assert collect_turns_by_id(records) == expected
    schema_counts = count_records_by_schema(records).select(
        size("paths"), "layout", "records"
    )
    flat_schema_counts = [
        (7, "instruction", 1),
        (7, "instruction_context", 1),
        (7, "prompt", 2),
    ]
    assert collect_sorted_rows(schema_counts) == [
        *flat_schema_counts,
        (9, "messages", 1),
    ]


def test_preserves_tool_calls_and_mixed_string_and_list_fields(spark):
    call = {"name": "rain", "arguments": "é"}
    call_json = '{"arguments": "é", "name": "rain"}'
    records = [
        {
            "messages": [
                {"role": "assistant", "content": None, "tool_calls": [call, call]}
            ]
        },
        {"messages": [{"role": "assistant", "content": "So.", "function_call": call}]},
        {"prompt": make_messages(BRIEF, ASKED), "completion": "So."},
        {
            "system": "Be brief.",
            "prompt": "Why?",
            "completion": make_messages(ANSWERED),
        },
        {
            "system": "Be brief.",
            "prompt": make_messages(ASKED),
            "completion": make_messages(ANSWERED),
        },
    ]
    assert collect_turns_by_id(
        documents(spark, list(map(json.dumps, records))), "text"
    ) == [
        [("assistant", f"{call_json}\n{call_json}")],
        [("assistant", f"So.\n{call_json}")],
        *[[BRIEF, ASKED, ANSWERED]] * 3,
    ]
