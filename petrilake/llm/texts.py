"""Executor-side text helpers: slice Arrow batches to a bounded size and split texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from petrilake.llm.arrays import sizes_to_offsets, run_sums

_SLICE_BYTES = 2 << 20


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def _iter_slice_bounds(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield slice(start, stop)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about 2 MB to bound task memory, without splitting any text."""
    return (texts[bounds] for bounds in _iter_slice_bounds(texts))


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the size of their ``text`` column, as in :func:`iter_text_slices`."""
    return (
        batch[bounds]
        for batch in batches
        if len(batch)
        for bounds in _iter_slice_bounds(batch["text"])
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorised function to the ``text`` column as an Arrow UDF, without a shuffle."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)(sanitise_text())


def value_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets of each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's 64-bit hash from the hashes of its prefix and its last item."""
    mixed = (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return mixed + item_hashes


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        counts = run_sums(is_word, token_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first word."""
        return sizes_to_offsets(self.counts)[:-1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across processes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]
