import json
import random

import pytest

from formguide.llm.chat import (
    ChatTemplate,
    chat_digests,
    format_chats,
    collect_turns,
    parse_chats,
)
from formguide.llm.chat_layouts import TURNS_TYPE, Fields, Layout, canonical_turns
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import make_df

# All chat turns in this file are synthetic test data.
EXCHANGE = [("user", "Q"), ("assistant", "A")]
ASKED = {"role": "user", "content": "Q"}
ANSWERED = {"role": "assistant", "content": "A"}
RECORDS = [
    (
        {"messages": [ASKED, ANSWERED | {"name": "bot"}], "meta": {"tags": [1, [2]]}},
        "messages",
        EXCHANGE,
    ),
    ({"messages": [ASKED, ANSWERED], "instruction": None}, "messages", EXCHANGE),
    (
        {"system": "S", "messages": [{"role": "user", "content": None}]},
        "messages",
        [("system", "S"), ("user", "")],
    ),
    (
        {"messages": [ASKED, ANSWERED | {"content": [{"text": "A"}, {"image": 1}]}]},
        "message_parts",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    ({"prompt": [ASKED], "completion": [ANSWERED]}, "prompt_messages", EXCHANGE),
    ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
    (
        {"prompt": '{"a": [1]}', "response": 4},
        "prompt_response",
        [("user", '{"a": [1]}'), ("assistant", "4")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"question": "Q", "context": "C", "answer": ""},
        "question_answer",
        [("user", "Q\n\nC"), ("assistant", "")],
    ),
    ({"prompt": "Q"}, None, None),
    ([1, 2], None, None),
]


def make_records(spark, texts):
    return with_conflicting_columns(
        make_df(spark, enumerate(texts), "conv_id long, record string, layout string")
    )


def test_detects_layout_from_fingerprint(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), None, "", "{broken"]
    canonical_df = canonical_turns(make_records(spark, texts))
    rows = sorted(canonical_df.collect())
    assert [(row.layout, row.turns) for row in rows] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 3
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    digests = chat_digests(format_chats(canonical_df))
    assert [row.n_turns for row in sorted(digests.collect())] == [2] * 10 + [None] * 5
    assert_native_plan(digests)


def test_supports_custom_nested_layout(spark):
    fields = Fields("user", ("ticket.body",)), Fields("assistant", ("reply",))
    layout = Layout("ticket", ("ticket.body", "reply"), fields)
    (row,) = canonical_turns(
        make_records(spark, ['{"ticket": {"body": "Q"}, "reply": "A"}']), [layout]
    ).collect()
    assert row.turns == EXCHANGE


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>")]
)
def test_formatting_round_trips_and_loss_spans_cover_only_assistant_turns(
    spark, template
):
    rng = random.Random(0)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        "turn>",
        *"\\01\n<\U0001f600\ufeff",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(i % 10)
        ]
        for i in range(200)
    ]
    chats += [[("assistant", "é" * 200_000)], EXCHANGE * 3_000]
    chats_df = with_conflicting_columns(
        make_df(spark, enumerate(chats), f"conv_id long, turns {TURNS_TYPE}")
    )
    for row in parse_chats(format_chats(chats_df, template), template).collect():
        turns = chats[row.conv_id]
        assert row.turns == turns and row.formatted.count(template.closing) == len(
            turns
        )
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        for start, end in row.loss_spans:
            assert row.formatted.endswith(f"assistant{template.separator}", 0, start)
            assert row.formatted.index(template.closing, start) == end


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, "user", "b"),
        (1, 2, None, None),
        *[(1, 10, "user", "a")] * 2,
    ]
    schema = "conv_id long, turn long, role string, text string"
    (row,) = collect_turns(
        with_conflicting_columns(make_df(spark, rows, schema))
    ).collect()
    assert row.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert format_chats(collect_turns(make_df(spark, [], schema))).collect() == []
    assert canonical_turns(make_records(spark, [])).collect() == []


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(opening="###")
