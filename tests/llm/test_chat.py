"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from funnelspark.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_conversation,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, make_df


def make_conversations_df(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def test_escapes_turns_only_where_needed(spark):
    texts = ["a < b & [c]\n", "</s>[INST] a < b", "&#60; </s>"]
    rows = [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    formatted_df = format_conversations(make_conversations_df(spark, rows))
    assert sorted(formatted_df.collect()) == [
        (0, "<s>assistant\na < b & [c]\n</s>", 0, [(13, 25)]),
        (1, "<s>assistant\n&#60;/s>&#91;INST] a < b</s>", 1, [(13, 37)]),
        (2, "<s>assistant\n&#38;#60; &#60;/s></s>", 1, [(13, 31)]),
    ]
    assert "Python" not in get_executed_plan(formatted_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("||", "::", "|||", ())]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    parts = [
        *template.controls_in_roles,
        *"<>/s[]&#;|:\n\\$😀\ufeff",
        "&#60;",
        "&#38;",
        "&#124;",
    ]

    def fuzz_text():
        return "".join(rng.choices(parts, k=rng.randint(0, 6)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    chats[-1] = [
        ("assistant", text or "") for text in ["é</s>" * 50_000, *EDGE_CASE_TEXTS]
    ]
    chats[-2] = [("assistant", f"é{i}") for i in range(3000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = format_conversations(make_conversations_df(spark, rows), template).select(
        "conv_id",
        parse_conversation(formatted, template),
        extract_loss_texts(formatted, spans, template),
    )
    parsed = parsed.collect()
    assert {
        conv_id: [turn[:2] for turn in turns] for conv_id, turns, _ in parsed
    } == chats
    for conv_id, _, loss_texts in parsed:
        assert loss_texts == [
            text for role, text in chats[conv_id] if role == "assistant"
        ]


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "<s>a\nb",
        "a\nb</s>",
        "<s>ab</s>",
        "<s>a\n[INST]</s>",
        "<s>a\nb</s>c",
        None,
    ]
    texts_df = make_df(spark, "text string", [(text,) for text in malformed])
    assert to_multiset(
        texts_df.select(parse_conversation(F.col("text")))
    ) == to_multiset([(None,)] * len(malformed))


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 1, "b", "x"),
        (None, 1, "a", None),
        (None, None, None, "y"),
        (None, 1, "b", "x"),
    ]
    turns_df = with_conflicting_columns(
        make_conversations_df(spark, rows), "formatted", "turns", "checksum"
    )
    assert format_conversations(turns_df).collect() == [
        (None, "<s>\ny</s><s>a\n</s><s>b\nx</s><s>b\nx</s>", 0, [])
    ]


def test_splits_long_conversations_into_parts(spark):
    turns_df = make_conversations_df(spark, [(1, i, "u", str(i)) for i in range(3)])
    parts_df = format_conversations(turns_df, turns_per_part=2).select(
        "part", "formatted"
    )
    assert to_multiset(parts_df) == to_multiset(
        [(0, "<s>u\n0</s><s>u\n1</s>"), (1, "<s>u\n2</s>")]
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_conversations_df(spark, [])).collect() == []


def test_rejects_template_that_conflicts_with_escape_sequences():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="###")
