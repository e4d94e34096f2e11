from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from random import Random
from string import printable

import pyarrow as pa
import pytest

from petrilake.llm import language
from petrilake.llm.language import fit_language_model, predict_languages
from petrilake.llm.queries import document_languages
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    stored,
)
from tests.support import assert_same_rows


def reference_ppm_code_length(
    training_texts: list[str], text: str, order: int
) -> float:
    """Return the code length of ``text`` in bits, using textbook PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for context_len in range(min(order, pos) + 1):
                context_counts[data[pos - context_len : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(order, pos), -1, -1):
            if counts := context_counts[data[pos - context_len : pos]]:
                total = sum(
                    n for sym, n in counts.items() if sym not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order, monkeypatch):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 37)
    training_texts = [generate_text(1, 300, "abcé"), "ab", "", "abracadabra"]
    texts = [generate_text(2, 50, "abcdé"), "", "a", "語 unseen", "abracadabra"]
    model = fit_language_model(
        spark.createDataFrame(make_documents(training_texts)), order
    )
    expected = [
        reference_ppm_code_length(training_texts, text, order) for text in texts
    ]
    assert list(model.code_lengths(pa.array(texts))[0]) == pytest.approx(expected)


def test_pruned_tree_probabilities_sum_to_one(spark):
    model = fit_language_model(
        spark.createDataFrame(make_documents([generate_text(1, 2000)])), most_nodes=300
    )
    assert 50 < len(model.trees["en"].nodes) <= 300
    for context in (b"", b"ab ", b"zzz"):
        texts = pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        context_bits, *extended_bits = model.code_lengths(texts)[0]
        assert sum(
            2 ** (context_bits - bits) for bits in extended_bits
        ) == pytest.approx(1)


def test_large_model_retains_all_counts(spark):
    random_text = "".join(Random(1).choices(printable, k=450_000))
    short_text = "abracadabra"
    table = pa.concat_tables(
        [make_documents([random_text], "en"), make_documents([short_text], "es")]
    )
    model = fit_language_model(spark.createDataFrame(table), order=6)
    assert len(model.trees["en"].nodes) > 2_000_000
    expected = reference_ppm_code_length([short_text], "cadabras", 6)
    assert model.code_lengths(pa.array(["cadabras"]))[1, 0] == pytest.approx(expected)


def test_languages_are_pruned_independently(spark):
    es_docs = make_documents(["abracadabra"], "es")
    mixed_docs = pa.concat_tables(
        [make_documents([generate_text(1, 2000)] * 20, "en"), es_docs]
    )
    es_model, mixed_model = (
        fit_language_model(spark.createDataFrame(docs), 3, 300)
        for docs in (es_docs, mixed_docs)
    )
    assert list(mixed_model.trees["es"].nodes) == list(es_model.trees["es"].nodes)


def test_held_out_documents_are_classified_accurately(spark, datasets):
    docs = stored(datasets["usual"], "documents").to_pydict()
    true_langs = dict(zip(docs["doc_id"], docs["lang"]))
    rows = document_languages(spark, datasets["usual"]).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_prediction_handles_edge_cases_and_ties(spark):
    table = make_edge_case_documents()
    docs_df = spark.createDataFrame(table)
    tied_model = fit_language_model(docs_df.union(docs_df.replace("en", "de", "lang")))
    letter_flags = [
        any(map(str.isalpha, text or "")) for text in table["text"].to_pylist()
    ]
    expected = [
        ("de", 0.5) if has_letter else ("und", 0.0) for has_letter in letter_flags
    ]
    assert_same_rows(
        predict_languages(docs_df, tied_model).select("lang_pred", "score"), expected
    )
    assert predict_languages(docs_df.limit(0), tied_model).isEmpty()
    untrained_predictions_df = predict_languages(
        docs_df, fit_language_model(docs_df.limit(0))
    )
    assert_same_rows(
        untrained_predictions_df.drop("doc_id"), [("und", 0.0, None)] * len(table)
    )


def test_prediction_uses_full_text_not_just_prefix(spark):
    corpora = [
        make_documents([generate_text(1, 500, alphabet)], alphabet)
        for alphabet in ("abc", "xyz")
    ]
    model = fit_language_model(spark.createDataFrame(pa.concat_tables(corpora)))
    mixed_df = spark.createDataFrame(
        make_documents([generate_text(2, 5000, "abc") + generate_text(3, 8000, "xyz")])
    )
    assert predict_languages(mixed_df, model).first().lang_pred == "xyz"
