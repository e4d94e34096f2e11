"""Test that each query with a SQL definition matches its columns, types and rows exactly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from petrilake.catalogue import QUERIES
from petrilake.session import run_concurrently
from petrilake.sql_definitions import get_definition_names
from tests.support import assert_matches_definition

QUERIES_WITH_SQL = [name for name in QUERIES if name in get_definition_names()]

# Together, these queries cover every operator that uses a different strategy on large tables.
SIZE_DEPENDENT = [
    "coverage_time_travel",
    "coverage_upsert",
    "drill_across_facts",
    "fact_global_amr",
    "indicator_section_index",
    "insights_page",
    "missing_coverage_cells",
    "pathogen_volume_rank",
    "release_diff",
    "selection_resistance_measures",
    "silver_system_indicators",
    "stream_refresh_triggers",
    "stream_resistance_trend",
    "weighted_resistance_bias",
    "wide_capacity_unpivot",
]


@pytest.fixture(scope="class")
def comparisons(spark, datasets, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_with_sql(name: str, dataset: str) -> None:
        folder = datasets[dataset]
        assert_matches_definition(QUERIES[name](spark, folder), name, folder)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item: pool.submit(compare_with_sql, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.usefixtures("without_broadcasts")
def test_results_match_sql_with_broadcasts_disabled(spark, datasets):
    def compare_with_sql(name: str) -> None:
        folder = datasets["awkward"]
        assert_matches_definition(QUERIES[name](spark, folder), name, folder)

    run_concurrently(spark, compare_with_sql, SIZE_DEPENDENT)
