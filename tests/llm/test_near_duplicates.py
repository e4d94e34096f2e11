from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from petrilake.llm.near_duplicates import TokenGroupIndex, drop_near_duplicates
from petrilake.llm.queries import near_duplicate_components
from petrilake.llm.shingles import compute_shared_shingle_bounds
from tests.brute_force import find_components
from tests.llm.corpus import (
    run_sql_definition,
    make_documents,
    make_edge_case_documents,
    generate_text,
    stored,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_edges(
    shingle_sets: list[tuple[int, frozenset]], percent: int
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if a
        and None not in (left_id, right_id)
        and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_components(table: pa.Table, percent: int = 75) -> list[tuple]:
    shingle_sets = [(row["doc_id"], shingles(row["text"])) for row in table.to_pylist()]
    roots = {
        node: min(component)
        for component in find_components(brute_force_edges(shingle_sets, percent))
        for node in component
    }
    return [
        (doc_id, len(doc_shingles), roots.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingle_sets
    ]


def make_near_threshold_texts() -> list[str]:
    """Generate edited copies, a long chain of sliding windows, and texts with a shared prefix."""
    rng, texts = Random(7), []
    for seed in range(8):
        for _ in range(25):
            words = generate_text(seed, 30 + 15 * seed).split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = generate_text(rng.randrange(5), 1)
            texts.append(" ".join(words[rng.randrange(6) :]))
    chain_words = generate_text(100, 500).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 400, 10)]
    texts += [
        f"{generate_text(200, 60)} {generate_text(300 + n, n % 30)}" for n in range(60)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "percent, group_shingles", [(75, 1 << 18), (75, 1500), (50, 1)]
)
def test_edges_and_components_match_brute_force(spark, percent, group_shingles):
    texts = make_near_threshold_texts()
    docs = spark.createDataFrame(make_documents(texts)).repartition(3)
    index = TokenGroupIndex(docs, percent=percent, group_shingles=group_shingles)
    shingle_sets = list(map(shingles, texts))
    distinct_sets = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in enumerate(shingle_sets)
        if shingle_sets.index(doc_shingles) == doc_id
    ]
    assert_same_rows(
        index.membership(), enumerate(map(shingle_sets.index, shingle_sets))
    )
    assert_same_rows(index.links(), brute_force_edges(distinct_sets, percent))
    assert_same_rows(
        index.components(), brute_force_components(make_documents(texts), percent)
    )


def test_query_matches_sql_definition(spark, datasets):
    expected = run_sql_definition(
        "near_duplicate_components", stored(datasets["usual"], "documents")
    )
    assert_same_rows(near_duplicate_components(spark, datasets["usual"]), expected)


@pytest.mark.parametrize(
    "table",
    [make_edge_case_documents(), make_documents([]), make_documents([None, " "])],
)
def test_handles_edge_case_and_empty_tables(spark, table):
    index = TokenGroupIndex(spark.createDataFrame(table))
    assert_same_rows(index.components(), brute_force_components(table))


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = spark.createDataFrame(make_edge_case_documents())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, {row for row in docs.collect() if row.doc_id not in (5, 11, 12)}
    )


def test_large_cluster_is_connected_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_method = TokenGroupIndex._opened

    def record_pair_count(index, pairs, named_by):
        pair_counts.append(0 if pairs is None else pairs.count())
        return original_method(index, pairs, named_by)

    monkeypatch.setattr(TokenGroupIndex, "_opened", record_pair_count)
    docs = spark.createDataFrame(
        make_documents(f"{generate_text(1, 100)} own{n}" for n in range(3000))
    )
    components = TokenGroupIndex(docs, group_shingles=5120).components()
    assert_same_rows(components.groupBy("component_id").count(), [(0, 3000)])
    assert 0 < sum(pair_counts) < 1000


def test_shared_shingle_partition_count_scales_with_corpus_size(spark):
    passage = generate_text(1, 104)
    docs = spark.createDataFrame(
        make_documents([passage, f"{passage} more", generate_text(2, 50)])
    )
    bounds = compute_shared_shingle_bounds(docs, width=5, all_shingles=40_000_000)
    assert bounds.rdd.getNumPartitions() == 20
    assert_same_rows(bounds.select("n_shared"), [(100,), (100,)])


def test_skewed_doc_id_is_split_across_groups(spark):
    table = make_documents(make_near_threshold_texts())
    ids = pa.array([n if n % 3 else 150 for n in range(len(table))])
    table = table.set_column(0, "doc_id", ids)
    index = TokenGroupIndex(spark.createDataFrame(table), group_shingles=5120)
    assert index._groups.selectExpr("max(size(own.ids))").first()[0] < 30
    assert_same_rows(index.components(), brute_force_components(table))
