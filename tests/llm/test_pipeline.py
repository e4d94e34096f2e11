"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from petrilake.llm.queries import document_sampling_rates
from tests.llm.corpus import (
    run_sql_definition,
    make_documents,
    make_edge_case_documents,
    stored,
)
from tests.support import assert_same_rows

EDGE_CASE_LABELS = pa.table(
    {"doc_id": [13, 13, 10, None], "quality": [1, 1, None, 1], "toxic": [None, 0, 1, 0]}
)
ALL_EDGE_CASE_IDS = make_edge_case_documents()["doc_id"].to_pylist()
RETAINED_EDGE_CASE_IDS = {
    "quality": [10, 10, 11, 12, 13, None],
    "near_duplicates": [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 13, None, None],
    "secrets": ALL_EDGE_CASE_IDS,
    "mixing": ALL_EDGE_CASE_IDS,
}


def test_pipeline_applies_every_stage(spark, datasets, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "new_location", lambda *_: str(tmp_path))
    pieces = corpus_pipeline.run(spark, datasets["usual"]).collect()
    stage_outputs = [
        stored(str(tmp_path), name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    raw = stored(datasets["usual"], "documents")
    assert all(table.schema.types == raw.schema.types for table in stage_outputs)
    filtered, deduplicated, redacted, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )

    valid_ids = {
        row[0] for row in run_sql_definition("text_measures", raw) if not row[-1]
    }
    labels = stored(datasets["usual"], "labels").to_pylist()
    assert (
        valid_ids & {row["doc_id"] for row in labels if row["quality"]}
        < set(filtered)
        < valid_ids
    )

    roots = {
        root
        for *_, root in run_sql_definition(
            "near_duplicate_components", stage_outputs[0]
        )
    }
    assert deduplicated == Counter(roots) != filtered

    def count_secrets(table: pa.Table) -> int:
        return len(
            re.findall(
                r'AKIA\w{16}|token = "\w{40}', " ".join(table["text"].to_pylist())
            )
        )

    assert (
        redacted == deduplicated
        and count_secrets(stage_outputs[1]) > count_secrets(stage_outputs[2]) == 0
    )
    assert all(
        len(row["text"]) == row["n_chars"] for row in stage_outputs[2].to_pylist()
    )

    english_ratios = [
        table["lang"].to_pylist().count("en") / len(table)
        for table in stage_outputs[2:]
    ]
    assert english_ratios[1] < english_ratios[0] - 0.1
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == mixed


@pytest.mark.parametrize(
    "table", [make_edge_case_documents(), make_documents([])], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, table):
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(EDGE_CASE_LABELS, tmp_path / "labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        [10, 13, None] if table else []
    )
    rates = document_sampling_rates(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rates} == set(table["doc_id"].to_pylist())


@pytest.mark.parametrize("name", RETAINED_EDGE_CASE_IDS)
def test_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name):
    pq.write_table(EDGE_CASE_LABELS, tmp_path / "labels.parquet")
    docs = spark.createDataFrame(make_edge_case_documents()).coalesce(2)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes
    rows = result.drop("n_chars").collect()
    assert_same_rows([(row.doc_id,) for row in rows], zip(RETAINED_EDGE_CASE_IDS[name]))
    assert set(rows) <= set(docs.drop("n_chars").collect())
