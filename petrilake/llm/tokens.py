"""Encode texts as token ids, using a tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from petrilake.llm.arrays import sizes_to_offsets
from petrilake.llm.texts import Words, value_bytes

TOKEN_DTYPE = np.dtype("<u4")

_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 128

# Delimiter between batched words, chosen because it rarely occurs in real text.
_SEPARATOR = "\x01"

# Edge-case words and every kind of ASCII whitespace, to test whether a tokenizer ignores whitespace.
_PROBE_WORDS = ["It's", "'s", "12.5%", "!?", "\u0301e", "ΟΔΟΣ", "語", "a"]
_PROBE_GAPS = [" ", "\t", "\n", "\v", "\f", "\r", " \r\n  "]


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and ignores whitespace gives a word the same ids in
    any context. Each distinct word is then encoded once and stored in ``cache``, which is several
    times faster. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache: list[pa.RecordBatch]) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memory = cache
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._is_wordwise = len(self._separator) == 1 and self._ignores_white_space()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ignores_white_space(self) -> bool:
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return False
        expected_ids = list(chain.from_iterable(map(self._ids, _PROBE_WORDS)))
        return all(
            self._ids(sep.join(["", *_PROBE_WORDS, ""])) == expected_ids
            for sep in _PROBE_GAPS
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids = [np.array(self._ids(text), TOKEN_DTYPE).tobytes() for text in texts]
        return pa.array(ids, pa.large_binary())

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode a batch of words as one text to amortise the tokenizer's per-call overhead."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), TOKEN_DTYPE)
        is_separator = ids == self._separator[0]
        word_ends = np.flatnonzero(is_separator)
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return pack_token_ids(ids[~is_separator], np.diff(word_ends, prepend=-1) - 1)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, using a cache with FIFO eviction."""
        cache_schema = pa.schema({"word": words.type, "ids": pa.large_binary()})
        cache = pa.Table.from_batches(self._memory, cache_schema)
        cache_hits = cache.filter(pc.is_in(cache["word"], words))
        indices = pc.index_in(words, cache_hits["word"]).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        cache_misses = words.filter(is_miss)
        indices[is_miss] = len(cache_hits) + np.arange(len(cache_misses))

        new_words = cache_misses.to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._encode_each([]), *map(self._encode_together, word_batches)]
        )
        if len(cache_misses):
            self._memory.append(pa.record_batch([cache_misses, ids], cache_schema))
        while sum(batch.nbytes for batch in self._memory) > _MEMORY_BYTES:
            del self._memory[0]
        return pa.concat_arrays([*cache_hits["ids"].chunks, ids]).take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if self._is_wordwise:
            words = Words.of(texts)
            data, offsets = value_bytes(
                self._encode_words(words.vocabulary).take(words.codes)
            )
            offsets = offsets[sizes_to_offsets(words.counts)]
        else:
            data, offsets = value_bytes(self._encode_each(texts.to_pylist()))
        return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


def pack_token_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ids into runs of the given sizes and pack each as little-endian uint32 bytes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * TOKEN_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
