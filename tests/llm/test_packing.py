from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from petrilake.llm import tokens
from petrilake.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    place_pieces,
    plan_best_fit,
)
from petrilake.llm.recipes import (
    VOCABULARY_FILE,
    SEQUENCE_LENGTH,
    build_training_pieces,
)
from petrilake.llm.tokens import TextEncoder
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import assert_same_rows


def vocabulary(name: str = VOCABULARY_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads produced by best-fit decreasing bin packing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=200), st.integers(16, 40))
def test_plan_matches_best_fit_decreasing(lengths, capacity):
    bin_loads = Counter()
    for step in plan_best_fit(Counter(lengths), capacity):
        for piece_index in range(step.pieces):
            bin_index, slot = divmod(piece_index, step.per_window)
            assert (
                bin_loads[step.first_window + bin_index]
                == step.first_offset + slot * step.length
            )
            bin_loads[step.first_window + bin_index] += step.length
    assert sorted(bin_loads.values()) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = Random(0)
    counts = {length: rng.randrange(10**9) for length in range(1, SEQUENCE_LENGTH + 1)}
    plan = list(plan_best_fit(counts, SEQUENCE_LENGTH))
    assert len(plan) < 22 * SEQUENCE_LENGTH and sum(
        step.pieces for step in plan
    ) == sum(counts.values())


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100_000)
    rng = Random(1)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    fragments = [*" \t\n\r\v\f\x1c\x85  aZ's1.Σİ̸́<語", "<|endoftext|>", "the"]
    encoder = TextEncoder(tokenizer.to_str(), [])
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        texts.append("a \x01 b\x01")
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(text_tokens) for text_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_pieces_cover_each_token_once_and_pack_without_gaps(spark, any_documents):
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = []
    for row in any_documents.to_pylist():
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(token_ids), SEQUENCE_LENGTH):
            piece_tokens = np.array(token_ids[start : start + SEQUENCE_LENGTH], "<u4")
            expected.append(
                (
                    row["doc_id"],
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                    len(token_ids),
                )
            )
    pieces = place_pieces(
        build_training_pieces(spark.createDataFrame(any_documents)), SEQUENCE_LENGTH
    ).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)

    bin_loads = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == bin_loads[piece.sequence_id]
        bin_loads[piece.sequence_id] += piece.length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == reference_best_fit(
        [row[2] for row in expected], SEQUENCE_LENGTH
    )


def test_placement_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    lengths = Random(2).choices(range(1, 17), k=300)
    table = pa.table({"doc_id": range(300), "start": [0] * 300, "length": lengths})
    table = with_conflicting_columns(table.rename_columns(["doc_id", "a", "b"])).drop(
        ["start", "length"]
    )
    pieces = spark.createDataFrame(table.rename_columns({"a": "start", "b": "length"}))
    placements = place_pieces(pieces.coalesce(1), 16).collect()
    assert_same_rows(place_pieces(pieces.repartition(7), 16), placements)
    assert {(piece.rank, piece.place) for piece in placements} == {("rank", "place")}


def test_placement_is_independent_of_row_order_for_duplicate_ids(spark):
    def collect_placements(letters: str) -> list:
        table = make_documents(letters).set_column(
            0, "doc_id", pa.nulls(len(letters), pa.int64())
        )
        pieces = tokenize_into_pieces(
            spark.createDataFrame(table).coalesce(1), vocabulary(), 1, 4
        )
        return place_pieces(pieces, 4).collect()

    assert_same_rows(collect_placements("abcdefgh"), collect_placements("hgfedcba"))


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    (token_id,) = Tokenizer.from_file(vocabulary()).encode("a").ids
    docs = spark.createDataFrame(make_documents(["a " * 7, "a " * 6, "a " * 8, None]))
    sequences = assemble_sequences(
        place_pieces(tokenize_into_pieces(docs, vocabulary(), 1, 10), 10), 10
    )
    assert_same_rows(
        sequences.drop("sequence_id"),
        [
            ([token_id] * 8 + [1, 1], 10, [0, 9]),
            ([token_id] * 7 + [1], 8, [0]),
            ([token_id] * 6 + [1, 0, 0, 0], 7, [0]),
        ],
    )
