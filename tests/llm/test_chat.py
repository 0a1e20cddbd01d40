"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import chat_layouts
from depotmart.llm.chat_layouts import Layout, Turn, normalize_turns
from depotmart.llm.chat_template import ChatTemplate, format_chats, format_turns
from tests.llm.texts import with_clashing_columns
from tests.support import collect_sorted_rows

SAMPLE_TURNS = [("user", "2+2?"), ("assistant", "4")]
TURNS_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"


def make_records_df(spark, records):
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id bigint, record string")
    return with_clashing_columns(df)


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "2+"},
        {"type": "image"},
        {"type": "text", "text": "2?"},
    ]
    records = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
        },
        "content_parts": {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "4"},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "2+2?"},
                {"from": "gpt", "value": "4"},
            ]
        },
        "exchanges": {"dialog": {"exchanges": [{"prompt": "2+2?", "response": "4"}]}},
        "instruction": {
            "instruction": "2+2?",
            "input": "",
            "output": "4",
            "system": None,
        },
        "prompt_completion": {
            "prompt": "2+2?",
            "completion": "4",
            "meta": {"answer": "no"},
        },
        "question_answer": {"question": "2+2?", "answer": 4},
    }
    actual = normalize_turns(make_records_df(spark, records.values())).collect()
    assert [row.layout for row in actual] == list(records)
    assert all(list(map(tuple, row.turns)) == SAMPLE_TURNS for row in actual)


def test_fingerprint_depends_only_on_json_paths(spark):
    records = [
        {"task": {"ask": "a", "reply": "b"}},
        {"task": {"reply": None, "ask": "c"}},
        {"task": {"ask": "a"}, "reply": "b"},
    ]
    custom_layouts = [
        Layout("task", [Turn("user", "task.ask"), Turn("assistant", "task.reply")])
    ]
    summary_df = chat_layouts.summarize_layouts(
        make_records_df(spark, records), custom_layouts
    )
    assert collect_sorted_rows(summary_df, "layout", "records", "example_id") == [
        (None, 1, 2),
        ("task", 2, 0),
    ]


def test_formats_valid_records_and_returns_null_for_invalid(spark):
    record = {
        "system": "Be brief",
        "instruction": "Say",
        "input": "</s>",
        "output": "é\\[INST]",
    }
    blank_record = {"messages": [{"role": None, "content": None}, None]}
    invalid_records = [None, "", "{broken", "[1]", {"messages": []}, {"other": 1}]
    actual = format_chats(
        make_records_df(spark, [record, record, blank_record, *invalid_records])
    ).collect()
    assert actual[0].formatted == (
        "[INST]system[/INST]Be brief</s>"
        "[INST]user[/INST]Say\n\n<\\/s></s>"
        "[INST]assistant[/INST]é\\\\[\\INST]</s>"
    )
    assert (
        list(map(tuple, actual[0].loss_spans)) == [(84, 94)]
        and actual[0][1:] == actual[1][1:]
    )
    assert (actual[2].formatted, actual[2].loss_spans) == ("[INST][/INST]</s>" * 2, [])
    assert {(row.layout, row.formatted, row.loss_spans) for row in actual[3:]} == {
        (None,) * 3
    }
    assert format_chats(make_records_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|end|>", ())]
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"\\<>[]|/s\n🙂 ", "INST]", "</", "$1"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n_turns)
        ]
        for n_turns in [0, 5000, *rng.choices(range(1, 6), k=200)]
    ] + [[("assistant", "long " * 100_000)]]
    formatted_df = format_turns(
        spark.createDataFrame(list(enumerate(chats)), TURNS_SCHEMA), template
    )
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    round_trip_cols = template.parse(text_col), template.masked_text(
        text_col, spans_col
    )
    actual = formatted_df.select(text_col, *round_trip_cols).collect()
    for turns, (formatted, parsed, masked) in zip(chats, actual, strict=True):
        assert list(map(tuple, parsed)) == turns
        assert masked == "".join(text for role, text in turns if role == "assistant")
        marker_counts = list(map(formatted.count, template.controls))
        assert marker_counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_collect_turns_orders_rows_by_turn(spark):
    rows = [(1, None, "user", "last"), (1, 1, "b", None), (1, 1, None, "x")]
    rows += [(1, 0, "a", "y")] * 2
    schema = "conv_id bigint, turn int, role string, text string"
    df = with_clashing_columns(
        spark.createDataFrame([*rows, (None, 0, "a", "z")], schema)
    )
    assert collect_sorted_rows(chat_layouts.collect_turns(df)) == [
        (None, [("a", "z")]),
        (1, [("a", "y"), ("a", "y"), ("", "x"), ("b", ""), ("user", "last")]),
    ]


@pytest.mark.parametrize("marker", ["###", "\n", "<\\s>", "[INST]]", "]x"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(SettingError):
        ChatTemplate(turn_end=marker)
