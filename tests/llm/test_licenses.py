from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import pytest

from petrilake.llm.license_notices import NOTICES
from petrilake.llm.licenses import LicenseScan
from tests.llm.corpus import run_sql_definition, make_documents, generate_text
from tests.support import assert_same_rows


def brute_force_notice_matches(
    texts: list[str], notices: dict, min_percent: int
) -> list[tuple]:
    notice_tokens = [re.findall("[a-z0-9]+", notice.lower()) for notice in notices]
    stride, matches = max(map(len, notice_tokens)), []
    for doc_id, text in enumerate(texts):
        doc_bigrams = list(pairwise(re.findall("[a-z0-9]+", text.lower())))
        for start in range(0, len(doc_bigrams), stride):
            for notice_id, (tokens, label) in enumerate(
                zip(notice_tokens, notices.values())
            ):
                notice_bigrams = set(pairwise(tokens))
                overlap = len(
                    notice_bigrams & set(doc_bigrams[start : start + 2 * stride])
                )
                if 100 * overlap >= min_percent * len(notice_bigrams):
                    matches.append(
                        (doc_id, start, notice_id, label, overlap / len(notice_bigrams))
                    )
    return matches


def test_license_phrases_match_sql_definition(spark, any_documents):
    rows = LicenseScan(spark.createDataFrame(any_documents)).summary().collect()
    assert_same_rows(
        [row[:6] for row in rows], run_sql_definition("license_phrases", any_documents)
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("percent", [40, 80])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = Random(percent)

    def corrupt_notice(notice: str) -> str:
        noisy_words = [word if rng.random() > 0.12 else "x" for word in notice.split()]
        return " ".join([generate_text(1, rng.randrange(70)), *noisy_words])

    texts = [
        " ".join(map(corrupt_notice, rng.sample(list(NOTICES), 3))) for _ in range(150)
    ]
    expected = brute_force_notice_matches(texts, NOTICES, percent)
    assert any(score == percent / 100 for *_, score in expected)
    scan = LicenseScan(spark.createDataFrame(make_documents(texts)), percent=percent)
    assert_same_rows(scan.matches(), expected)


def test_detects_line_wrapped_and_reworded_notices(spark):
    texts = [
        "# Redistribution and use in source and\n# binary forms, with or without changes,\n"
        "# are permitted provided that the following conditions are met:",
        "See the MIT License. Images: CC BY-NC 4.0.",
        "The public was under the general impression that a license had been released.",
    ]
    summary_df = LicenseScan(spark.createDataFrame(make_documents(texts))).summary()
    assert_same_rows(
        summary_df.select("doc_id", "base_labels", "labels", "score"),
        [(0, "", "bsd", 0.9), (1, "mit", "cc-by-nc,mit", 1.0), (2, "", "", 0.0)],
    )
