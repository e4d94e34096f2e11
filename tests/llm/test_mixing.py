from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from petrilake.llm.domains import fit_domain_model, predict_domain_posteriors
from petrilake.llm.mixing import MixTarget, fit_mixture
from petrilake.llm.queries import document_sampling_rates
from petrilake.llm.recipes import read_corpus_table
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return documents from three imbalanced domains with overlapping vocabularies.

    Also returns a domain model fitted on half of the labels.
    """
    domains = ["abcd"] * 400 + ["abce"] * 150 + ["abcf"] * 50
    texts = [
        f"{generate_text(n, 20 + n % 30, 'abc')} {generate_text(n, 3, domain)}"
        for n, domain in enumerate(domains)
    ]
    docs = spark.createDataFrame(make_documents(texts))
    labels = spark.createDataFrame(
        list(enumerate(domains))[::2], "doc_id long, domain string"
    )
    return docs, fit_domain_model(docs, labels)


def expected_tokens(rows: list) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_mixture_matches_target_with_soft_memberships(overlapping):
    docs, model = overlapping
    target = MixTarget({"abcd": 2, "abce": 3, "abcf": 5}, epochs=2)
    mixture = fit_mixture(docs, model, target)
    rows = mixture.rates.collect()
    assert sum(max(row.posteriors) < 0.9 for row in rows) > 100
    assert min(row.rate for row in rows) == 0
    target_tokens = 2 * sum(row.n_tokens for row in rows) * np.array([0.2, 0.3, 0.5])
    assert expected_tokens(rows) == pytest.approx(target_tokens, rel=1e-3)
    assert list(mixture.expected.values()) == pytest.approx(expected_tokens(rows))

    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        sum(target_tokens), rel=0.03
    )
    sampled_counts = Counter(row.doc_id for row in mixture.sample(docs).collect())
    assert sampled_counts == Counter({row.doc_id: row.copies for row in rows})


def test_infeasible_target_is_approximated_and_unknown_domain_raises(
    overlapping, caplog
):
    mixture = fit_mixture(*overlapping, MixTarget({"abcf": 1}), most_steps=5)
    assert max(mixture.expected, key=mixture.expected.get) == "abcf"
    assert "closest mixture" in caplog.text
    with pytest.raises(ValueError, match="mistyped"):
        fit_mixture(*overlapping, MixTarget({"mistyped": 1}))


def test_mixed_text_splits_posterior_across_domains(spark):
    texts = ["aa " * 50, "zz " * 50, "aa zz", "aa\naa", None, "new"]
    docs = spark.createDataFrame(make_documents(texts))
    labels = spark.createDataFrame(
        [(0, "a"), (1, "z"), (2, None)], "doc_id long, domain string"
    )
    predictions = predict_domain_posteriors(
        docs.filter("doc_id > 1"), fit_domain_model(docs, labels)
    )
    assert_same_rows(
        predictions.selectExpr("doc_id", "n_tokens", "round(posteriors[0], 2)"),
        [(2, 2, 0.5), (3, 2, 1.0), (4, 0, 0.5), (5, 1, 0.5)],
    )


def test_query_classifies_unlabelled_documents_and_upsamples_minority_languages(
    spark, datasets
):
    folder = datasets["usual"]
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    rates = document_sampling_rates(spark, folder).join(docs, "doc_id")
    rows = rates.join(labels, "doc_id", "left_anti").collect()
    assert sum(row.domain == row.lang for row in rows) >= 0.93 * len(rows)
    assert all(
        (row.rate < 1) == (row.domain == "en") for row in rows if row.membership > 0.99
    )


def test_handles_edge_case_rows_missing_labels_and_empty_input(
    spark, without_broadcasts
):
    docs = spark.createDataFrame(make_edge_case_documents())
    labels = docs.selectExpr("doc_id", "string(doc_id % 2) AS domain")
    model = fit_domain_model(docs, labels)
    mixture = fit_mixture(docs, model, MixTarget(flattening=1, epochs=2))
    assert_same_rows(mixture.sample(docs), docs.collect() * 2)
    unlabelled_mixture = fit_mixture(docs, fit_domain_model(docs, labels.limit(0)))
    assert_same_rows(unlabelled_mixture.sample(docs), docs.collect())
    assert fit_mixture(docs.limit(0), model).rates.isEmpty()
