"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import hashlib
import json
import random

from roadrisk.llm.chat import (
    normalize_turns,
    format_conversations,
    parse_turns,
    unescape,
)
from roadrisk.llm.chat_layouts import LAYOUTS, ChatLayout, TurnRule
from roadrisk.llm.queries import chat_audit
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def collect_canonical_turns(spark, records, layouts=LAYOUTS):
    rows = [
        (i, 0, json.dumps(r) if isinstance(r, dict) else r)
        for i, r in enumerate(records)
    ]
    return sorted(
        normalize_turns(table(spark, rows, RECORDS_SCHEMA), layouts).collect()
    )


def make_turn_records(spark, turns):
    rows = [
        (conv_id, pos, json.dumps({"role": role, "text": text}))
        for conv_id, pos, role, text in turns
    ]
    return with_conflicting_columns(
        table(spark, rows, RECORDS_SCHEMA), "section", "turns", "text"
    )


def test_all_layouts_normalize_to_same_turns(spark):
    question = [{"text": "Q"}]
    answer = [{"text": "A"}]
    records = [
        {
            "messages": [
                {"role": "user", "content": question},
                {"role": "assistant", "content": "A"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ],
            "n": 7,
        },
        {
            "contents": [
                {"role": "user", "parts": question},
                {"role": "model", "parts": answer},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A", "text": "all of it"},
        {"prompt": "Q", "response": "A"},
        {"question": "Q", "answer": "A"},
    ]
    rows = collect_canonical_turns(spark, records)
    assert [(row.layout, row.turns) for row in rows] == [
        (x.name, EXCHANGE) for x in LAYOUTS[:6]
    ]
    assert len({row.fingerprint for row in rows}) == len(records)


def test_fingerprint_ignores_values_key_order_and_list_length(spark):
    a, b = collect_canonical_turns(
        spark, [{"x": [{"y": 1}], "z": "a"}, {"z": None, "x": [{"y": 2}, {"y": 3}]}]
    )
    assert a.fingerprint == b.fingerprint


def test_reports_unparseable_records_and_supports_custom_layouts(spark):
    records = [
        {"qa": {"ask": "Q", "reply": "A"}},
        '{"cut": ',
        None,
        "[1]",
        '{"prompt": "\\ud800"}',
    ]
    rows = collect_canonical_turns(spark, records)
    assert [row.layout for row in rows] == [None, None, None, None, "prompt"]
    assert rows[0].fingerprint and not rows[1].fingerprint
    nested_layout = ChatLayout(
        "nested", (TurnRule(("qa.ask",), "user"), TurnRule(("qa.reply",), "assistant"))
    )
    assert collect_canonical_turns(spark, records, [nested_layout])[0].turns == EXCHANGE


def test_applies_chat_template_and_loss_mask(spark):
    records = make_turn_records(
        spark, [(1, 1, "assistant", "é <|im_end|>"), (1, 0, "user", "Hi")]
    )
    (row,) = format_conversations(normalize_turns(records)).collect()
    assert row.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é <\\|im_end|>"]


def test_large_adversarial_conversation_is_split_and_round_trips(spark):
    rng = random.Random(15)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "\\",
        "<",
        "|",
        "n",
        "\n",
        "assistant",
        "😀",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (rng.choice(["assistant", random_text()]), random_text()) for _ in range(600)
    ]
    records = make_turn_records(
        spark, [(1, pos - 20, *turn) for pos, turn in enumerate(turns)][::-1]
    )
    chunks = sorted(format_conversations(normalize_turns(records), 100, 900).collect())
    assert (
        len({chunk.section for chunk in chunks}) == 6
        and max(len(c.text) for c in chunks) < 1200
    )
    assert [turn for chunk in chunks for turn in parse_turns(chunk.text)] == turns
    loss_texts = [
        unescape(chunk.text[start:end])
        for chunk in chunks
        for start, end in chunk.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_chat_audit_handles_edge_case_turns(spark):
    turns = [
        (None, pos, "assistant", text)
        for pos, text in enumerate([*EDGE_CASE_TEXTS, "y" * 5_000_000])
    ]
    turns += [
        (None, 5000, None, "b"),
        *[(None, 5000, "user", "a")] * 2,
        (None, None, "user", "z"),
    ]
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
    loss_text = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    (row,) = chat_audit(make_turn_records(spark, turns[::-1])).collect()
    assert row[:5] == (None, len(turns), full_digest, len(loss_text), loss_digest)
    assert chat_audit(table(spark, [], RECORDS_SCHEMA)).count() == 0
