from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from petrilake.llm.neighbours import (
    ForestSettings,
    PrefixForest,
    find_nearest_neighbours,
)
from petrilake.llm.queries import nearest_embeddings
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import assert_same_rows


def compute_recall(hits: list, vectors: np.ndarray, k: int) -> float:
    """Validate hit scores and ranks, then return recall@k. Vector IDs must equal row indices."""
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert [hit.score for hit in hits] == pytest.approx(
        [dot_products[hit[0], hit[2]] for hit in hits]
    )
    query_ids = range(0, len(vectors), 20)
    sorted_hits = sorted(hits, key=lambda hit: (hit.query_id, -hit.score, hit.vec_id))
    assert [hit[:2] for hit in sorted_hits] == [
        (q, n + 1) for q in query_ids for n in range(k)
    ]
    ground_truth = {
        (q, vec_id)
        for q in query_ids
        for vec_id in np.argsort(-dot_products[q], kind="stable")[:k]
    }
    return len(ground_truth & {(hit.query_id, hit.vec_id) for hit in hits}) / len(
        ground_truth
    )


def test_query_recall_is_at_least_90_percent(spark, datasets):
    table = stored(datasets["usual"], "embeddings").sort_by("vec_id")
    hits = nearest_embeddings(spark, datasets["usual"]).collect()
    assert compute_recall(hits, np.array(table["embedding"].to_pylist()), 20) >= 0.9


def test_recall_holds_with_many_shards_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24)) * rng.lognormal(size=(2000, 1))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(2000), "embedding": list(vectors)})
    )
    hits = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 10, ForestSettings(task_bytes=60_000)
    )
    assert compute_recall(hits.collect(), vectors, 10) >= 0.9


def test_search_prunes_most_candidates_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, 0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(np.arange(5000), vectors, ForestSettings())
    scored_rows, original_method = [], forest._scores
    monkeypatch.setattr(
        forest,
        "_scores",
        lambda rows, q: scored_rows.extend(rows) or original_method(rows, q),
    )
    hits = forest.search(np.arange(0, 5000, 50), vectors[::50], 10).to_pydict()
    assert all(
        query_id // 50 == vec_id // 50
        for query_id, vec_id in zip(hits["query_id"], hits["vec_id"])
    )
    assert len(scored_rows) < 0.02 * 100 * 5000


def test_handles_invalid_vectors_ties_and_empty_tables(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        *[(vec_id, [2.0, 1.0]) for vec_id in (9, 3, 3)],
        (4, [-1.0, 0.0]),
        (5, [9.0, 9.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=20),
    ]
    ids, embeddings = zip(*rows)
    df = spark.createDataFrame(
        with_conflicting_columns(pa.table({"vec_id": ids, "embedding": embeddings}))
    )
    queries = df.filter("vec_id IN (0, 5) OR vec_id >= 20")
    assert_same_rows(
        find_nearest_neighbours(queries, df, 20),
        [(0, 1, 3, 2.0), (0, 2, 9, 2.0), (0, 3, 4, -1.0)],
    )
    assert find_nearest_neighbours(queries, df.limit(0), 5).isEmpty()
    assert find_nearest_neighbours(df.limit(0), df, 5).isEmpty()


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    duplicates = spark.range(3000).selectExpr(
        "id AS vec_id", "array(0.1, 0.7, 0.3) AS embedding"
    )
    hits = find_nearest_neighbours(
        duplicates.filter("vec_id = 1"),
        duplicates,
        3,
        ForestSettings(task_bytes=20_000),
    )
    assert_same_rows(hits.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])
