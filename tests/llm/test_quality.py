from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import expr

from petrilake.llm.quality import (
    QualityRules,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from petrilake.llm.queries import document_quality
from petrilake.llm.recipes import read_corpus_table
from tests.llm.corpus import run_sql_definition, make_documents, generate_text
from tests.support import assert_same_rows


def ngrams(text: str) -> list:
    return [*text.split(), *pairwise([None, *text.split()])]


def test_metrics_match_sql_definition_and_drive_filtering_without_trusted_docs(
    spark, any_documents
):
    docs = spark.createDataFrame(any_documents)
    model = fit_quality_model(docs.limit(0), docs)
    expected = run_sql_definition("text_measures", any_documents)
    assert_same_rows(
        assess_quality(docs, model), [(*row, not row[-1], 0.0) for row in expected]
    )
    filtered = filter_by_quality(docs, model, QualityRules(least_score=0.0))
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_scores_match_unhashed_ngram_log_ratio(spark):
    texts = [generate_text(seed, 12, "abc") for seed in range(6)]
    docs = spark.createDataFrame(make_documents(texts))
    trusted_counts, raw_counts = (
        Counter(sum(map(ngrams, corpus), [])) for corpus in (texts[:2], texts)
    )

    def compute_expected_score(text: str) -> float:
        doc_ngrams = ngrams(text)
        scale = trusted_counts.total() / raw_counts.total()
        ratios = [
            (trusted_counts[ngram] + 3)
            / ((raw_counts[ngram] - doc_ngrams.count(ngram)) * scale + 3)
            for ngram in doc_ngrams
        ]
        return sum(map(math.log, ratios)) / len(doc_ngrams)

    scored = assess_quality(docs, fit_quality_model(docs.filter("doc_id < 2"), docs))
    assert_same_rows(
        scored.select("doc_id", "score"), enumerate(map(compute_expected_score, texts))
    )


def test_filter_keeps_heavily_duplicated_clean_text_and_drops_noisy_text(spark):
    clean_texts = [generate_text(seed, 200) for seed in range(180)]
    noisy_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:20]]
    docs = spark.createDataFrame(
        make_documents([*clean_texts, *[generate_text(999, 200)] * 100, *noisy_texts])
    )
    model = fit_quality_model(docs.filter("doc_id < 90"), docs)
    assert_same_rows(filter_by_quality(docs, model).select("doc_id"), zip(range(280)))


def test_predictions_agree_with_held_out_labels(spark, datasets):
    folder = datasets["usual"]
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs.join(labels.filter("quality = 1 AND doc_id % 3 > 0"), "doc_id"), docs
    )
    held_out = (
        assess_quality(docs, model)
        .join(labels, "doc_id")
        .filter("doc_id % 3 = 0 AND !base_failed")
    )
    retention_rates = dict(
        held_out.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.2


def test_query_classifies_every_document(spark, datasets):
    assert (
        document_quality(spark, datasets["tiny"]).filter("kept IS NOT NULL").count()
        == 200
    )
