from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from petrilake.llm import texts
from petrilake.llm.texts import Words, iter_text_slices, value_bytes

TEXTS = st.lists(st.text(" \t\n\r\v\f\x1f aé語", max_size=12), min_size=1)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_extracts_words_and_bytes_from_sliced_array(values):
    array = pa.array(["skipped", *values])[1:]
    words = Words.of(array)
    expected = [re.findall(r"[^ \t-\r]+", text) for text in values]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])
    assert list(words.counts) == list(map(len, expected))
    assert value_bytes(array)[0].tobytes() == "".join(values).encode()


def test_slices_preserve_text_boundaries(monkeypatch):
    monkeypatch.setattr(texts, "_SLICE_BYTES", 10)
    values = ["a" * size for size in (4, 4, 0, 50, 3, 9)]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(values))
    ]
    assert len(slices) > 2 and sum(slices, []) == values
