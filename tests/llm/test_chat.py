"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from random import Random

import pyarrow as pa
import pytest

from petrilake.llm.chat import (
    compute_conversation_digests,
    expand_examples,
    parse_turns,
    extract_trained_text,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_conversations(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    return spark.createDataFrame(with_conflicting_columns(table))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "</turn>"),
        ("assistant", "é"),
        ("user", "a<b"),
    ]
    examples_df = expand_examples(
        make_conversations(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    first_example = r"<turn>user<says>Hi</turn><turn>assistant<says><\/turn></turn>"
    second_example = first_example + "<turn>assistant<says>é</turn>"
    assert_same_rows(
        examples_df,
        [
            (1, 0, 1, first_example, 46, 54, False),
            (1, 0, 1, second_example, 82, 83, False),
            (1, 0, 1, second_example + "<turn>user<says>a<b</turn>", 109, 109, True),
        ],
    )


@pytest.mark.parametrize("volume_turns", [512, 20])
def test_adversarial_turns_round_trip_through_every_example(spark, volume_turns):
    rng = Random(3)
    tokens = [
        "<turn>",
        "</turn>",
        "<says>",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "\n",
        "$1",
        "\U0001f600",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(7)))

    messages = [
        (rng.choice(["assistant", "user", fuzz_text()]), fuzz_text())
        for _ in range(150)
    ]
    rows = [
        (1, 3 * i - 40, *turn)
        for i, turn in enumerate([*messages, ("assistant", "end")])
    ]
    shuffled_df = make_conversations(spark, rng.sample(rows, len(rows)))
    examples_df = expand_examples(shuffled_df, volume_turns=volume_turns)
    parsed = examples_df.select(
        parse_turns(examples_df.text), extract_trained_text(), "text"
    ).collect()
    digests = compute_conversation_digests(examples_df).first()
    assert digests.turns_sha256 == sha256(
        "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    )
    assert digests.formatted_chars == sum(len(row.text) for row in parsed)
    assert_same_rows(
        [
            ([*map(tuple, turns)], reply)
            for turns, reply, _ in parsed
            if turns[-1].role == "assistant"
        ],
        [
            ([row[2:] for row in rows[: i + 1]], text)
            for i, (_, _, role, text) in enumerate(rows)
            if role == "assistant"
        ],
    )


@pytest.mark.parametrize(
    "numbers", [range(515), [0, 600, 10**12, None]], ids=["long", "sparse_and_null"]
)
def test_every_example_includes_all_previous_turns(spark, numbers):
    rows = [
        (1, turn, ["user", "assistant"][n % 2], f"é{n}")
        for n, turn in enumerate(numbers)
    ]
    expected, transcript = [], ""
    for row in rows:
        *_, role, text = row
        transcript += f"<turn>{role}<says>{text}</turn>"
        end = len(transcript) - len("</turn>")
        is_reply = role == "assistant"
        if is_reply or row is rows[-1]:
            expected.append(
                (transcript, end - len(text) * is_reply, end, row is rows[-1])
            )
    examples_df = expand_examples(make_conversations(spark, rows))
    assert_same_rows(
        examples_df.select("text", "loss_start", "loss_end", "is_whole"), expected
    )
    expected_chars = sum(len(text) for text, *_ in expected)
    assert (
        compute_conversation_digests(examples_df).first().formatted_chars
        == expected_chars
    )


def test_digests_of_edge_case_conversations(spark, without_broadcasts):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", "twice")] * 2,
        (2, 0, None, None),
        (2, 500, "user", ""),
        (None, 0, "assistant", long_text),
        (None, 99, "assistant", None),
    ]
    first_transcript = (
        "user\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nassistant\nlast\n"
    )
    digests_df = compute_conversation_digests(
        expand_examples(make_conversations(spark, rows))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        [
            (1, 5, sha256(first_transcript), 14, sha256("twicetwicelast")),
            (2, 2, sha256("\n\nuser\n\n"), 0, sha256("")),
            (
                None,
                2,
                sha256(f"assistant\n{long_text}\nassistant\n\n"),
                len(long_text),
                sha256(long_text),
            ),
        ],
    )


def test_empty_input_yields_no_examples(spark):
    assert compute_conversation_digests(
        expand_examples(make_conversations(spark, []))
    ).isEmpty()


def test_long_conversation_examples_are_not_truncated(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'ok' AS text",
    )
    examples_df = expand_examples(turns_df)
    assert_same_rows(
        examples_df.selectExpr("count(*)", "max(length(text))"), [(10_000, 550_000)]
    )
    assert compute_conversation_digests(examples_df).first().loss_sha256 == sha256(
        "ok" * 10_000
    )


def test_tied_and_duplicate_turns_yield_same_examples_regardless_of_chunk_size(
    spark, without_broadcasts
):
    choice = Random(5).choice
    rows = [
        (
            conv_id,
            choice([0, 1, None]),
            choice(["assistant", "user"]),
            generate_text(i % 9, 2),
        )
        for conv_id in (1, None)
        for i in range(60)
    ]
    rows += [(2, 0, "assistant", "again")] * 21 + [
        (3, i, "assistant", "fine") for i in range(10)
    ]
    turns_df = make_conversations(spark, rows)
    chunked_df = expand_examples(turns_df, volume_turns=7)
    unchunked_df = expand_examples(turns_df)
    assert (
        max(
            len(turns)
            for (turns,) in chunked_df.select(parse_turns(chunked_df.text)).collect()
        )
        == 60
    )
    digest_dfs = (compute_conversation_digests(df) for df in (chunked_df, unchunked_df))
    assert_same_rows(next(digest_dfs), next(digest_dfs).collect())
    example_dfs = (df.drop("volume", "volumes") for df in (chunked_df, unchunked_df))
    assert_same_rows(next(example_dfs), next(example_dfs).collect())
    assert (
        chunked_df.groupBy("conv_id", "volume").count().agg({"count": "max"}).first()[0]
        == 7
    )


@pytest.mark.parametrize(
    "text", ["'00000'", "lpad(id, 5, '0')"], ids=["repeated", "distinct"]
)
def test_long_conversation_with_null_turn_numbers_keeps_full_context(spark, text):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "bigint(NULL) AS turn", "'assistant' AS role", f"{text} AS text"
    )
    examples_df = expand_examples(turns_df, volume_turns=64)
    assert_same_rows(
        examples_df.selectExpr("count(*)", "max(length(text))"), [(20_000, 660_000)]
    )
    expected_text = "".join(sorted(row.text for row in turns_df.collect()))
    assert compute_conversation_digests(examples_df).first().loss_sha256 == sha256(
        expected_text
    )
