"""Compression-based language identification: predict the language with the shortest code length.

Each language has a byte context tree for prediction by partial matching, with method C escapes and
full exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990). Its statistics are
frozen after training, so a text's code length does not depend on any other text.

Each tree node is a byte n-gram, packed into an integer as a leading 1 bit followed by its bytes.
``node >> 8`` is then its context, and sorting nodes keeps each context's children contiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, row_number

from petrilake.llm.arrays import run_sums, struct_array
from petrilake.llm.texts import (
    apply_text_udf,
    iter_text_slices,
    value_bytes,
    sanitise_text,
)

UNDETERMINED = "und"

_MAX_ORDER = 6
_BYTES_AT_ONCE = 3 << 20


def _last_bytes(nodes: np.ndarray, count: int) -> np.ndarray:
    marker = 1 << 8 * count
    return nodes & (marker - 1) | marker


def _iter_context_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield context windows in bounded chunks, along with each text's byte count in the chunk.

    A window is one byte plus up to ``order`` preceding bytes from the same text.
    """
    data, offsets = value_bytes(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    sizes = np.diff(offsets)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, len(data))
        nodes = np.ones(end - start, np.int64)
        for step in range(order + 1):
            nodes <<= 8
            nodes |= padded[start + step : end + step]
        for position in range(order):
            prefix_idx = offsets[:-1][sizes > position] + position
            prefix_idx = prefix_idx[(start <= prefix_idx) & (prefix_idx < end)] - start
            nodes[prefix_idx] = _last_bytes(nodes[prefix_idx], position + 1)
        yield nodes, np.diff(offsets.clip(start, end))


def _search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``targets`` found in the sorted ``keys``, and their indices there."""
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    found = keys[indices] == targets
    return found, indices[found]


@dataclass(frozen=True)
class ContextTree:
    """One language's PPM code lengths in bits, for each byte in context and for each escape."""

    nodes: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, nodes: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a tree from n-gram counts. ``nodes`` must be sorted and include all their suffixes.

        After an escape, bytes seen in the longer context are excluded from the shorter one. This
        scales all remaining probabilities by the same factor, which is included in the escape cost.
        """
        contexts, parent, num_symbols = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parent, counts) + num_symbols
        # The empty context backs off to a uniform distribution over all 256 bytes.
        backoff_count = np.ones(len(nodes))
        backoff_total = np.full(len(contexts), 256.0)
        for size in range(1, order + 1):
            level_idx = np.flatnonzero(nodes >> 8 * (size + 1) == 1)
            suffix_idx = np.searchsorted(nodes, _last_bytes(nodes[level_idx], size))
            backoff_count[level_idx] = counts[suffix_idx]
            backoff_total[parent[level_idx]] = totals[parent[suffix_idx]]
        remaining_mass = (
            backoff_total - np.bincount(parent, backoff_count)
        ) / backoff_total
        escape_bits = -np.log2(num_symbols / totals / remaining_mass)
        return cls(nodes, -np.log2(counts / totals[parent]), contexts, escape_bits)

    def bits(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each window's last byte, backing off to shorter contexts."""
        bits = np.zeros(len(windows))
        pending = np.ones(len(windows), bool)
        for size in range(order + 1, 0, -1):
            active_idx = np.flatnonzero(pending & (windows >> 8 * size > 0))
            nodes = _last_bytes(windows[active_idx], size)
            matched, indices = _search_sorted_keys(self.nodes, nodes)
            bits[active_idx[matched]] += self.symbol_bits[indices]
            pending[active_idx[matched]] = False
            escaped, indices = _search_sorted_keys(self.contexts, nodes[~matched] >> 8)
            bits[active_idx[~matched][escaped]] += self.escape_bits[indices]
        return bits + 8 * pending


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for windows, sizes in _iter_context_windows(texts, self.order):
            codes, unique_windows = pd.factorize(windows)
            for lang_lengths, tree in zip(lengths, self.trees.values()):
                lang_lengths += run_sums(
                    tree.bits(unique_windows, self.order)[codes], sizes
                )
        return lengths


def _count_byte_ngrams(docs_df: DataFrame, order: int) -> DataFrame:
    """Count byte n-grams of up to ``order + 1`` bytes for each language."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                slices = iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for windows, _ in chain.from_iterable(
                    _iter_context_windows(texts, order) for texts in slices
                ):
                    nodes, counts = pc.value_counts(windows).flatten()
                    langs = pa.repeat(lang, len(nodes))
                    yield pa.record_batch({"lang": langs, "node": nodes, "n": counts})

    labelled_df = docs_df.where(col("lang").isNotNull()).select(
        sanitise_text("lang"), sanitise_text()
    )
    windows_df = labelled_df.mapInArrow(count_windows, "lang string, node long, n long")
    markers = array(*(lit(1 << 8 * size).cast("long") for size in range(1, order + 2)))
    return (
        windows_df.groupBy("lang", "node")
        .agg(F.sum("n").alias("n"))
        .withColumn("marker", explode(markers))
        .where("node >= marker")
        .groupBy("lang", expr("node % marker + marker").alias("node"))
        .agg(F.sum("n").alias("n"))
    )


def fit_language_model(
    docs_df: DataFrame, order: int = 3, most_nodes: int | None = None
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on every ``text`` that has a ``lang``.

    Texts are not truncated, and by default every n-gram is kept, at up to 32 bytes per node. For a
    smaller model, ``most_nodes`` caps each tree independently, so one language cannot displace
    another. The least frequent n-grams are pruned and fall back to escapes, which can encode any
    byte.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    counts_df = _count_byte_ngrams(docs_df, order)
    if most_nodes is not None:
        # A suffix is at least as frequent and has a smaller node value, so it is always kept first.
        rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "node"))
        counts_df = (
            counts_df.withColumn("rank", rank)
            .where(col("rank") <= most_nodes)
            .drop("rank")
        )
    ngrams = counts_df.toArrow().sort_by("node")
    trees = {}
    for lang in sorted(pc.unique(ngrams["lang"]).to_pylist()):
        lang_ngrams = ngrams.filter(pc.equal(ngrams["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_ngrams["node"].to_numpy(), lang_ngrams["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def predict_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its posterior ``score`` and ``code_bits`` for each row.

    Predictions depend only on the text, which is never truncated. Ties are broken alphabetically
    by language. A text that is null or has no letters is labelled ``und``, with score 0 and null
    bits, as is every text if the model has no languages. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input gives an empty result.
    """

    def predict(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_identifiable = has_letter & bool(model.trees)
        min_bits = bits.min(axis=0)
        lang_idx = np.where(is_identifiable, bits.argmin(axis=0), len(model.trees))
        return struct_array(
            lang_pred=pa.array([*model.trees, UNDETERMINED]).take(lang_idx),
            score=is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
            code_bits=pa.array(min_bits, mask=~is_identifiable),
        )

    prediction = apply_text_udf(
        predict, "lang_pred string, score double, code_bits double"
    )
    return docs_df.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
