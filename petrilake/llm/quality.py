"""Quality filtering based on a text's likelihood under trusted text versus the raw corpus.

Unigrams and bigrams are hashed into buckets, giving one multinomial for the trusted texts and one
for the corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
A document's score is its mean log-likelihood ratio per n-gram, compared with a fixed threshold.
Tasks pre-aggregate bucket counts before the shuffle, and the model stores two counts per bucket.

Each document is part of the corpus it is scored against, which would bias texts with rare words
towards the raw distribution, especially if heavily duplicated. Duplicates therefore share the
weight of one document, and a document's own n-grams are subtracted from the raw counts when it is
scored (leave-one-out).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit

from petrilake.llm.arrays import concat_ranges, run_sums, struct_array
from petrilake.llm.shingles import set_summary
from petrilake.llm.texts import (
    Words,
    combine_hashes,
    apply_text_udf,
    iter_row_slices,
    value_bytes,
    sanitise_text,
)
from petrilake.operators.joins import lookup_join, pinned, with_group_aggregates
from petrilake.sources.workspace import checkpoint

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WHITE_SPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 3
_DUPLICATE_SHINGLE_WIDTH = 5

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds a document must meet. ``least_score`` is in nats per n-gram."""

    least_words: int = 50
    most_repeated_percent: int = 50
    least_score: float = -0.18

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        return (n_words < self.least_words) | (
            100 * n_repeated > self.most_repeated_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        return ~self.base_failed(metrics) & (metrics["score"] >= self.least_score)


def _hash_ngrams(words: Words, num_buckets: int) -> np.ndarray:
    """Return each word's unigram and bigram buckets, pairing first words with a start marker."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.starts[words.counts > 0]] = 1
    return (
        (np.column_stack([hashes, combine_hashes(prev_hashes, hashes)]) % num_buckets)
        .astype(np.int64)
        .ravel()
    )


@dataclass(frozen=True)
class QualityModel:
    """N-gram counts per hash bucket for the ``trusted`` texts and the ``raw`` corpus.

    ``prior`` is a smoothing pseudo-count, scaled to each corpus's size so that it favours neither.
    """

    trusted: np.ndarray
    raw: np.ndarray
    prior: float

    def scores(self, words: Words) -> np.ndarray:
        """Return each text's mean trusted-to-raw log-likelihood ratio, or 0 if it has no words."""
        bucket_ids = _hash_ngrams(words, len(self.raw))
        ngram_counts = 2 * words.counts
        doc_bucket_codes, _ = pd.factorize(
            np.repeat(np.arange(len(ngram_counts)), ngram_counts) * len(self.raw)
            + bucket_ids
        )
        other_doc_counts = np.maximum(
            self.raw[bucket_ids] - np.bincount(doc_bucket_codes)[doc_bucket_codes], 0
        )
        expected = other_doc_counts * (self.trusted.sum() / max(self.raw.sum(), 1))
        ratios = (self.trusted[bucket_ids] + self.prior) / (expected + self.prior)
        return run_sums(np.log(ratios), ngram_counts) / np.maximum(ngram_counts, 1)


def _add_duplicate_counts(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with ``copies``, the count of texts sharing its minimum shingle hash."""
    min_hash = get(set_summary(_DUPLICATE_SHINGLE_WIDTH)["least"], 0).alias("min_hash")
    hashed = checkpoint(docs.select("doc_id", min_hash)).dropna()
    group_sizes = with_group_aggregates(
        hashed, ["min_hash"], [count("*").alias("n")], "doc_id"
    )
    duplicate_counts = (
        group_sizes.where("n > 1").groupBy("doc_id").agg(F.max("n").alias("copies"))
    )
    docs_with_counts = lookup_join(
        docs.select("doc_id", "text"), pinned(duplicate_counts), ["doc_id"]
    )
    return docs_with_counts.select(
        sanitise_text(), coalesce("copies", lit(1)).alias("copies")
    )


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets)
        for batch in iter_row_slices(batches):
            words = Words.of(batch["text"])
            weights = np.repeat(1 / batch["copies"].to_numpy(), 2 * words.counts)
            counts += np.bincount(
                _hash_ngrams(words, num_buckets), weights, num_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = _add_duplicate_counts(docs).mapInArrow(
        count_partition_ngrams, "bucket long, n double"
    )
    # Round to single precision so that the result does not depend on summation order.
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)


def fit_quality_model(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    num_buckets: int = 1 << 18,
    prior: float = 3.0,
) -> QualityModel:
    """Fit the model on two tables of ``doc_id`` and ``text``, without sampling or truncation.

    If the trusted texts contain no words, every score is 0 and only the base rules apply.
    """
    return QualityModel(
        _count_ngrams_by_bucket(trusted_docs, num_buckets),
        _count_ngrams_by_bucket(raw_docs, num_buckets),
        prior,
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words that are covered by an n-gram repeated within that text."""
    ngram_counts = np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.starts, ngram_counts)
    ngram_codes = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    for offset in range(_REPEAT_WINDOW):
        ngram_codes, _ = pd.factorize(
            ngram_codes * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return run_sums(is_repeated, words.counts)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _quality_metrics(model: QualityModel) -> Column:
    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        data, offsets = value_bytes(texts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        return struct_array(
            n_words=words.counts,
            word_chars=run_sums(word_lengths[words.codes], words.counts),
            n_symbols=run_sums(_SYMBOL_MASK[data], np.diff(offsets)),
            n_dup_lines=pa.array(
                map(_count_duplicate_lines, texts.to_pylist()), pa.int64()
            ),
            n_repeat_words=_count_repeated_words(words),
            score=model.scores(words),
        )

    return apply_text_udf(compute_metrics, _METRICS_SCHEMA)


def assess_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of ``doc_id`` and ``text``.

    The columns are ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` (count of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in
    repeated trigrams), ``base_failed``, ``kept`` and ``score``.

    Null text is treated as empty: all its metrics are 0 and it fails. Texts are never truncated. A
    score equal to the threshold passes. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input returns an empty result.
    """
    metrics = col("measures")
    doc_metrics = docs.select("doc_id", _quality_metrics(model).alias("measures"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return doc_metrics.select(
        "doc_id",
        *(metrics[name].alias(name) for name in count_columns),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
        metrics["score"].alias("score"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all input columns unchanged."""
    return docs.where(rules.kept(_quality_metrics(model)))
