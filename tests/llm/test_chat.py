"""Tests for chat format round trips and the turn-order state machine, using synthetic turns."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from bankloom.llm import chat, jobs
from bankloom.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    assemble_conversations,
)
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.made_up import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_turns_as_segments_with_loss_flags(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "Hi <|im_end|>"), (1, 0, "user", "Hello")],
    )
    row = format_conversations(turns_df, CHATML).first()
    assert [tuple(segment) for segment in row.segments] == [
        ("<|im_start|>user\n", False),
        ("Hello", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hi \\2", True),
        ("<|im_end|>\n", True),
    ]
    assert row.text == "".join(segment.text for segment in row.segments)


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_state_machine_counts_out_of_order_turns_across_parts(spark, turns_per_part):
    expected = {
        "suaua": (0, True),
        "uatta": (0, True),
        "uau": (0, False),
        "aua": (1, True),
        "uuaa": (2, True),
        "uasua": (1, True),
        "uxa": (2, True),
    }
    rows = [
        (conv_id, turn, ROLES[role_code], role_code)
        for conv_id, sequence in enumerate(expected)
        for turn, role_code in enumerate(sequence)
    ]
    parts_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows[::-1]), turns_per_part=turns_per_part
    )
    sequence = F.array_join(ChatTemplate().read_turns(F.col("text"))["text"], "")
    result_df = assemble_conversations(parts_df).select(
        sequence, "n_out_of_order", "is_complete"
    )
    assert_rows_equal(
        result_df, [(sequence, *outcome) for sequence, outcome in expected.items()]
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    fragments = [
        "",
        "\\",
        "0",
        "1",
        "#",
        "###",
        ": ",
        ":",
        "\n",
        "</turn",
        "</turn>",
        "<|im_end|>",
        "é",
    ]
    texts = ["".join(triple) for triple in itertools.product(fragments, repeat=3)]
    rows = [
        (n // 7, n, role, text)
        for n, (role, text) in enumerate(zip(texts, reversed(texts)))
    ]
    formatted_df = assemble_conversations(
        format_conversations(create_df(spark, TURNS_SCHEMA, rows), template)
    )
    parsed_df = formatted_df.select(
        "conv_id", F.inline(template.read_turns(F.col("text")))
    )
    assert_rows_equal(
        parsed_df, [(conv_id, role, text) for conv_id, _, role, text in rows]
    )
    for row in formatted_df.collect():
        assert row.text.count(template.turn_start.strip()) == row.n_turns


def test_digests_handle_null_tied_duplicate_and_very_long_turns(spark):
    long_text = "\\### \N{BANK}" * 100_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", None),
        (None, 0, None, "a"),
        (2, 5, "assistant", long_text),
        (3, 0, "user", ""),
    ]
    turns_df = made_up.with_colliding_columns(
        create_df(spark, TURNS_SCHEMA, rows), "part", "segments", "order"
    )
    digests_df = chat.digest_conversations(
        assemble_conversations(format_conversations(turns_df))
    )
    transcript = "\na\nassistant\n\nuser\nb\nuser\nb\nassistant\nlast\n"
    expected = [
        (None, 5, sha256(transcript), 4, sha256("last")),
        (2, 1, sha256(f"assistant\n{long_text}\n"), len(long_text), sha256(long_text)),
        (3, 1, sha256("user\n\n"), 0, sha256("")),
    ]
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)
    assert assemble_conversations(format_conversations(turns_df.limit(0))).isEmpty()


def test_digest_parts_matches_digest_of_assembled_conversations(spark):
    rows = [
        (conv_id, n, ROLES["uat"[n % 3]], f"1 ### {n}</turn>\\")
        for conv_id, length in [(None, 5), (1, 32), (2, 2)]
        for n in range(length)
    ]
    parts_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows[::-1]), turns_per_part=2
    )
    expected_df = chat.digest_conversations(assemble_conversations(parts_df))
    assert_rows_equal(chat.digest_parts(parts_df.repartition(5)), expected_df)
    assert chat.digest_parts(parts_df.limit(0)).isEmpty()


def test_splits_long_conversation_into_bounded_parts(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns_df = spark.range(20_000).select(F.lit(1), "id", role, F.lit("x"))
    parts_df = format_conversations(turns_df.toDF("conv_id", "turn", "role", "text"))
    totals_df = parts_df.agg(
        F.max("n_turns"), F.sum("n_turns"), F.sum("n_out_of_order")
    )
    assert_rows_equal(totals_df, [(1024, 20_000, 0)])


def test_splits_identical_turns_into_bounded_parts(spark):
    turns_df = spark.range(5000).select(F.lit(1), F.lit(0), F.lit("user"), F.lit("x"))
    parts_df = format_conversations(
        turns_df.toDF("conv_id", "turn", "role", "text"), turns_per_part=2000
    )
    expected = [(0, 2000, 1999), (1, 2000, 2000), (2, 1000, 1000)]
    assert_rows_equal(parts_df.select("part", "n_turns", "n_out_of_order"), expected)


@pytest.mark.parametrize(
    "markers",
    [{"turn_end": "--"}, {"turn_start": "1>"}, {"role_end": ""}, {"turn_end": "\\n"}],
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_all_sample_turns_round_trip(spark, sample_dir):
    formatted_df = jobs.format_chats(spark, sample_dir)
    parsed_df = formatted_df.select(
        "conv_id", F.inline(ChatTemplate().read_turns(F.col("text")))
    )
    assert_rows_equal(
        parsed_df,
        jobs.read_corpus_table(spark, sample_dir, "conversations").drop("turn"),
    )
