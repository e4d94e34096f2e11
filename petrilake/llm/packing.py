"""Pack documents into training sequences using best-fit decreasing bin packing.

Documents longer than the context window are first split into window-sized pieces and a remainder.
Pieces are then assigned, longest first, to the open window with the smallest sufficient capacity,
found with a segment tree (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Pieces of equal length are interchangeable, as are windows with equal remaining capacity. The
packing plan therefore depends only on the histogram of piece lengths, whose size is bounded by the
window size. Spark ranks the pieces within each length and joins them to that plan. The result
matches a single sequential pass over the corpus, regardless of how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from petrilake.llm.arrays import concat_ranges
from petrilake.llm.texts import iter_row_slices, value_bytes, sanitise_text
from petrilake.llm.tokens import TOKEN_DTYPE, TextEncoder, pack_token_ids
from petrilake.operators.ordered import Ordering, running_sums
from petrilake.sources.workspace import checkpoint

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Rank each length across this many partitions to avoid skew, as most pieces may be full windows.
_NUM_RANK_PARTITIONS = 4096

# Identifies a piece. Without the checksum, a retried task could swap two pieces with the same id.
_PIECE_KEY = ("doc_id", "start", "ids_crc32")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into full windows and a remainder.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty text yields only ``eos_id``,
    and long text is never truncated. Duplicate rows and rows with null ids each produce their own
    pieces. Other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the cache of encoded words.
    encoder_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, []))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_row_slices(batches):
            encoder = encoder or TextEncoder(*encoder_state.value)
            token_ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            lengths = np.minimum(doc_tokens[row_indices] - starts, window)
            packed_ids = pack_token_ids(
                np.insert(token_ids, offsets[1:], eos_id), lengths
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    pieces = docs.select(col("doc_id").cast("long"), sanitise_text()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


class Placement(NamedTuple):
    """A rank range of equal-length pieces, assigned to consecutive windows, ``per_window`` each."""

    length: int
    first_rank: int
    pieces: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Ranges of consecutive windows, indexed by remaining capacity in a max segment tree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, windows: range) -> None:
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of windows with the smallest remaining capacity that fits ``length``."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._update(capacity)
        return capacity, windows

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(
    counts_by_length: Mapping[int, int], window: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements, batching pieces by length and windows by capacity.

    A window remains the best fit until another piece of the same length no longer fits. Each length
    splits off at most two ranges, and filling a range at least halves its remaining capacity, so
    there are at most about ``2 * window * log2(window)`` placements for any number of pieces.
    """
    open_windows = OpenWindows(window)
    open_windows.add(window, range(sum(counts_by_length.values())))
    for length, count in sorted(counts_by_length.items(), reverse=True):
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        rank = 0
        while rank < count:
            capacity, windows = open_windows.take_tightest(length)
            per_window = min(capacity // length, count - rank)
            num_windows = min(len(windows), (count - rank) // per_window)
            yield Placement(
                length,
                rank,
                num_windows * per_window,
                windows.start,
                per_window,
                window - capacity,
            )
            open_windows.add(capacity - per_window * length, windows[:num_windows])
            open_windows.add(capacity, windows[num_windows:])
            rank += num_windows * per_window


def place_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and a contiguous ``offset`` within it.

    Requires ``doc_id``, ``start`` and ``length``. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Ties in length are broken by a hash of
    id, start and, if present, ``ids_crc32``, which also reduces skew from null or heavily
    duplicated ids. Duplicate pieces are placed separately, and empty input yields no sequences.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    placements = list(
        plan_best_fit(dict(pieces.groupBy("length").count().collect()), window)
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    piece_key = struct(
        *(f"piece.{name}" for name in _PIECE_KEY if name in pieces.columns)
    )
    ordering = Ordering(
        ("length",), pmod(xxhash64(piece_key), lit(_NUM_RANK_PARTITIONS)), piece_key
    )
    piece_structs = pieces.select("length", struct("*").alias("piece"))
    ranked = running_sums(piece_structs, ordering, rank=lit(1))
    return (
        ranked.join(broadcast(plan), "length")
        .withColumn("place", expr("rank - 1 - first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "piece.*",
            "first_window + place div per_window AS sequence_id",
            "first_offset + place % per_window * length AS offset",
        )
    )


def assemble_sequences(
    placed_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces into one row per sequence.

    Returns ``sequence_id``, ``input_ids``, ``n_tokens`` and ``piece_offsets``. Each sequence is
    padded to the window size unless its length is a power of two.
    """

    def unpack_token_ids(binary_ids: pa.Array) -> pa.Array:
        data, offsets = value_bytes(binary_ids)
        return pa.ListArray.from_arrays(
            offsets // TOKEN_DTYPE.itemsize, data.view("<i4")
        )

    pieces = col("pieces")
    n_tokens = col("n_tokens")
    packed_ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    token_ids = arrow_udf(unpack_token_ids, "array<int>")(packed_ids)
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    return sequences.select(
        "sequence_id",
        concat(token_ids, array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        "n_tokens",
        pieces["offset"].alias("piece_offsets"),
    )
