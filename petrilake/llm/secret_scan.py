"""Secret scanning: high-recall patterns find candidates, and a random forest drops false positives.

Features cover a candidate's length, character transitions, dictionary coverage, path and context
words (based on Saha et al., "Secrets in Source Code", 2020). The forest is trained on labelled
findings with Spark ML. Its trees are then serialised into the UDF closure, so each text is scanned,
scored and redacted within its partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from petrilake.llm.bounds import sample_by_hash
from petrilake.llm.secret_features import (
    BLANKS,
    CONTEXT_CHARS,
    LONGEST_WORD,
    CANDIDATE_PREFILTER,
    NAME_PART,
    VALUE_PREFIX_CHARS,
    SHORTEST_WORD,
    Dictionary,
    Featuriser,
    find_candidates,
    get_preceding_context,
)
from petrilake.llm.texts import Words, iter_row_slices, sanitise_text
from petrilake.operators.grids import to_struct_array
from petrilake.sources.storage import literal
from petrilake.sources.workspace import checkpoint, temporary_folder

REDACTED = "[REDACTED]"

_FINDINGS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)
_SCAN_RESULT_TYPE = pa.struct({"n_candidates": pa.int64(), "secrets": _FINDINGS_TYPE})
_SCORING_BATCH_SIZE = 4096
_MIN_TOKEN_COUNT = 12
_MAX_TOKEN_FEATURES = 20_000
_LEAF = -1


def build_common_word_dictionary(docs: DataFrame) -> Dictionary:
    """Build a dictionary of the lower-case ASCII words that occur more than once, in any language."""
    word_pattern = f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            words = Words.of(batch["text"])
            counts = pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )
            yield counts.filter(
                pc.match_substring_regex(words.vocabulary, word_pattern)
            )

    partial_counts = docs.select(sanitise_text()).mapInArrow(
        count_words, "word string, n long"
    )
    word_counts = (
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    )
    chunks = word_counts.select("word").toArrow()["word"].chunks
    dtype = f"S{LONGEST_WORD}"
    word_arrays = (np.array(chunk.to_pylist(), dtype) for chunk in chunks)
    return Dictionary(np.sort(np.concatenate([np.empty(0, dtype), *word_arrays])))


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays, with children referenced by index."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's probability of being a secret, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (is_internal := self.feature[nodes] != _LEAF).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            children = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
            nodes = np.where(is_internal, children, nodes)
        return self.secret_share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretModel:
    featuriser: Featuriser
    forest: Forest

    def _described(
        self, texts: pa.Array, paths: pa.Array
    ) -> Iterator[tuple[int, int, int, list]]:
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PREFILTER)
        )
        for row_idx in matching_rows.to_pylist():
            text = texts[row_idx].as_py()
            path = paths[row_idx].as_py()
            for start, end in find_candidates(text):
                before = get_preceding_context(text, start)
                value = text[start:end]
                after = text[end : end + CONTEXT_CHARS]
                yield row_idx, start, end, self.featuriser.features(
                    path, before, value, after
                )

    def judge(
        self, texts: pa.Array, paths: pa.Array
    ) -> list[list[tuple[int, int, float]]]:
        """Return the ``(start, end, score)`` of every candidate in each text."""
        results = [[] for _ in range(len(texts))]
        candidates = self._described(texts, paths)
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            scores = self.forest.scores(np.array([features for *_, features in batch]))
            for (row_idx, start, end, _), score in zip(batch, scores):
                results[row_idx].append((start, end, score))
        return results


def _export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a trained model to a :class:`Forest` by reading the node table that Spark ML saves."""
    with temporary_folder(spark) as temp_dir:
        model.write().save(f"{temp_dir}/forest")
        nodes_df = spark.read.parquet(literal(f"{temp_dir}/forest/data")).select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            "split.featureIndex",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "leftChild",
            "rightChild",
            "impurityStats[1] / greatest(impurityStats[0] + impurityStats[1], 1) AS share",
        ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, feature, threshold, left, right, secret_share = map(
        np.asarray, sorted_nodes.columns
    )
    roots = np.arange(len(node_ids)) - node_ids
    return Forest(
        np.unique(roots), feature, threshold, roots + left, roots + right, secret_share
    )


def _compute_token_log_odds(findings: DataFrame) -> dict[tuple[str, str], float]:
    """Compute the log-odds of a secret for frequent context words, path words and value prefixes."""

    def tokenise(column: str) -> dict:
        tokens = regexp_extract_all(column, lit(NAME_PART), 0)
        return {"place": column, "clues": transform(tokens, lambda token: lower(token))}

    value_prefix = {
        "place": "opening",
        "clues": array(substring("value", 1, VALUE_PREFIX_CHARS)),
    }
    token_sources = to_struct_array(
        [tokenise("before"), tokenise("after"), tokenise("path"), value_prefix]
    )
    positives = count_if("is_secret")
    negatives = count_if(~col("is_secret"))
    token_stats = (
        findings.select("is_secret", inline(token_sources))
        .select("is_secret", "place", explode(array_distinct("clues")).alias("clue"))
        .groupBy("place", "clue")
        .agg(
            count("*").alias("n"), log((positives + 5) / (negatives + 5)).alias("odds")
        )
        .where(col("n") >= _MIN_TOKEN_COUNT)
        .orderBy(desc("n"), "place", "clue")
    )
    return {
        (row.place, row.clue): row.odds for row in token_stats.head(_MAX_TOKEN_FEATURES)
    }


def fit_secret_model(
    findings: DataFrame,
    dictionary: Collection[str],
    max_findings: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with columns ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    Up to ``max_findings`` distinct findings are sampled by hash. Rows with a null label or value
    are dropped; other nulls become empty strings. Raises ``ValueError`` unless both classes occur.
    """
    before = regexp_replace(sanitise_text("before"), BLANKS, " ")
    cleaned_df = findings.dropna(subset=["value", "is_secret"]).select(
        sanitise_text("path"),
        F.right(before, lit(CONTEXT_CHARS)).alias("before"),
        sanitise_text("value"),
        F.left(sanitise_text("after"), lit(CONTEXT_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    sample_df = sample_by_hash(cleaned_df, max_findings)
    if sample_df.select("is_secret").distinct().count() < 2:
        raise ValueError("training needs both secrets and false alarms")
    featuriser = Featuriser(
        Dictionary.of(dictionary), _compute_token_log_odds(sample_df)
    )

    def featurise(rows: pa.Array) -> pa.Array:
        features = [featuriser.features(**row) for row in rows.to_pylist()]
        return pa.array(features, pa.list_(pa.float64()))

    features = arrow_udf(featurise, "array<double>")(
        struct("path", "before", "value", "after")
    )
    label = col("is_secret").cast("double").alias("label")
    training_df = checkpoint(
        sample_df.select(array_to_vector(features).alias("features"), label)
    )
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(training_df)
    return SecretModel(featuriser, _export_forest(findings.sparkSession, model))


def _text_and_path(path_column: str | None) -> tuple[Column, Column]:
    return sanitise_text(), sanitise_text(path_column) if path_column else lit("")


def _filter_and_merge_candidates(
    candidates: list[tuple[int, int, float]], threshold: float
) -> list[tuple[int, int, float]]:
    """Drop candidates below the threshold and merge overlapping spans, keeping the highest score."""
    merged = []
    for start, end, score in candidates:
        if score >= threshold:
            if merged and start < merged[-1][1]:
                start, prev_end, prev_score = merged.pop()
                end = max(end, prev_end)
                score = max(score, prev_score)
            merged.append((start, end, score))
    return merged


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row and return its ``doc_id``, ``n_candidates``, ``n_secrets`` and ``secrets``.

    Each secret has ``start`` and ``end`` offsets (zero-based code points) and a ``score``; its value
    is never included in the result. The threshold is inclusive, and overlapping secrets are merged.
    Null texts and paths are treated as empty, and long texts are not truncated. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input produces an empty result.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [
            (len(spans), _filter_and_merge_candidates(spans, threshold))
            for spans in model.judge(texts, paths)
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    scan_result = arrow_udf(scan_batch, from_arrow_type(_SCAN_RESULT_TYPE))(
        *_text_and_path(path_column)
    )
    return docs.select("doc_id", scan_result.alias("judged")).select(
        "doc_id",
        "judged.n_candidates",
        size("judged.secrets").cast("long").alias("n_secrets"),
        "judged.secrets",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` detects in ``text`` with ``[REDACTED]``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        """Redact each text, returning null if it has no secrets to avoid sending it back to the JVM."""
        redacted = [None] * len(texts)
        for row_idx, candidates in enumerate(model.judge(texts, paths)):
            if secrets := _filter_and_merge_candidates(candidates, threshold):
                text, (starts, ends, _) = texts[row_idx].as_py(), zip(*secrets)
                segments = (
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
                redacted[row_idx] = REDACTED.join(segments)
        return pa.array(redacted, texts.type)

    redacted_text = arrow_udf(redact_batch, "string")(*_text_and_path(path_column))
    return docs.withColumn("text", coalesce(redacted_text, "text"))
