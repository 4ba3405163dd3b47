"""Tests for chat formatting and auditing. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import chat, chat_audit
from reelhouse.llm.chat import ChatTemplate
from reelhouse.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, uses_python_workers

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("<|start|>", "\n", "<|end|>", separator="", escape="~")


def round_trip(turns_df, template=ChatTemplate()):
    """Format each conversation and return its parsed turns and loss text.

    Also assert that assembling from segments matches direct formatting.
    """
    formatted_df = chat.format_conversations(turns_df, template)
    assembled_df = chat.assemble(chat.build_segments(turns_df, template), template)
    assert sorted(formatted_df.collect(), key=repr) == sorted(
        assembled_df.collect(), key=repr
    )
    parsed = chat.parse_turns(F.col("formatted"), template)
    loss_text = chat.extract_loss_text(
        F.col("formatted"), F.col("loss_spans"), template
    )
    return {
        row[0]: tuple(row[1:])
        for row in formatted_df.select("conv_id", parsed, loss_text).collect()
    }


def test_turns_have_three_segments_with_assistant_only_loss(spark):
    turns_df = make_df(
        spark, [(1, 1, "assistant", "né </turn>"), (1, 0, "user", "a\\b")], TURNS_SCHEMA
    )
    segments_df = chat.build_segments(turns_df, ChatTemplate(learn_end=True))
    assert sorted(segments_df.select("start", "text", "loss").collect()) == [
        (0, "<turn>user<text>", False),
        (16, "a\\0b", False),
        (20, "</turn>\n", False),
        (28, "<turn>assistant<text>", False),
        (49, "né \\3", True),
        (55, "</turn>\n", True),
    ]


def test_validate_reports_first_invalid_role_transition(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    expected = {
        "sua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "aua": (0, False),
        "uaaua": (2, False),
        "uasua": (2, False),
        "u?a": (1, False),
    }
    rows = [
        (i, t, roles[r], "x")
        for i, role_codes in enumerate(expected)
        for t, r in enumerate(role_codes)
    ]
    results = sorted(
        chat.validate(chat.build_segments(make_df(spark, rows, TURNS_SCHEMA))).collect()
    )
    assert [result[1:] for result in results] == list(expected.values())


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_round_trip_preserves_arbitrary_text_and_roles(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\~0123<>|/\n🎬",
        "turn>",
        "<turn>",
        "</turn>",
        "<text>",
        "<|end|>",
        "<|start|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)
    ]
    turns = [
        (rng.choice(["assistant", rng.choice(fuzz_texts)]), text)
        for text in fuzz_texts + EDGE_CASE_TEXTS
    ]
    actual = round_trip(
        make_df(spark, [(i % 7, i, *t) for i, t in enumerate(turns)], TURNS_SCHEMA),
        template,
    )
    for conv_id in range(7):
        expected_turns = [(role, text or "") for role, text in turns[conv_id::7]]
        assert actual[conv_id] == (
            expected_turns,
            "".join(text for role, text in expected_turns if role == "assistant"),
        )


def test_handles_ties_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
    ]
    rows += [(None, 5, "user", "a"), (None, -3, None, None)]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"position": F.lit(1), "state": F.lit(2)}
    )
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert round_trip(turns_df) == {None: (expected, "last")}
    assert round_trip(turns_df.limit(0)) == {}


def test_large_conversation_is_validated_across_sections(spark):
    turns_df = spark.range(30_000).selectExpr(
        "0L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'é' AS text",
    )
    segments_df = chat.build_segments(turns_df.where("turn <> 20479"))
    assert not uses_python_workers(chat.assemble(segments_df))
    assert chat.validate(segments_df).collect() == [(0, 20_479, False)]
    assert round_trip(turns_df)[0][1] == "é" * 15_000


@pytest.mark.parametrize("part_turns", [4, 1_024])
def test_digests_do_not_depend_on_how_conversations_are_split(
    spark, monkeypatch, part_turns
):
    monkeypatch.setattr(chat, "PART_TURNS", part_turns)
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "\\</turn><turn>", "\\0"]
    conversations = {
        conv_id: [
            (["user", "assistant"][turn % 2], rng.choice(texts))
            for turn in range(num_turns)
        ]
        for conv_id, num_turns in {None: 10, 1: 2, 2: 4, 3: 5, 4: 40, 5: 18}.items()
    }
    del conversations[5][8]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"key": F.lit(1), "part": F.lit(2)}
    )
    formatted_by_id = {
        row.conv_id: row for row in chat.format_conversations(turns_df).collect()
    }

    def compute_expected(conv_id, turns):
        lines = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (lines, loss_text)
        )
        validation = {3: (None, False), 5: (8, False)}.get(conv_id, (None, True))
        return (
            len(turns),
            digest,
            len(loss_text),
            loss_digest,
            len(formatted_by_id[conv_id].formatted),
            *validation,
        )

    digests_df = chat_audit.compute_digests(turns_df)
    actual = sorted(map(tuple, digests_df.collect()), key=repr)
    assert actual == sorted(
        ((i, *compute_expected(i, turns)) for i, turns in conversations.items()),
        key=repr,
    )
    assert not uses_python_workers(chat_audit.compute_digests(materialize(turns_df)))
    assert chat_audit.compute_digests(turns_df.limit(0)).collect() == []


def test_part_size_is_bounded_when_all_turn_numbers_tie(spark):
    turns_df = spark.range(2_500).selectExpr(
        "0 conv_id", "7 turn", "'user' role", "string(id) text"
    )
    parts = chat.assemble_parts(chat.build_segments(turns_df)).orderBy("part").collect()
    assert [part.formatted.count("<turn>") for part in parts] == [1_024, 1_024, 452]
    assert (
        "".join(p.formatted for p in parts)
        == chat.format_conversations(turns_df).first().formatted
    )


def test_format_conversations_uses_one_shuffle_and_no_python_workers(spark):
    turns_df = spark.range(100).selectExpr(
        "id % 9 conv_id", "id turn", "'user' role", "'x' text"
    )
    formatted_df = chat.format_conversations(turns_df)
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert not uses_python_workers(formatted_df)


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "##"}, {"turn_end": "turn"}, {"turn_end": "\\e"}, {"text_start": ""}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
