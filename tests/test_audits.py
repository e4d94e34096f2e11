"""Test audits that cannot be fully expressed in SQL against brute-force results."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest

from petrilake.audits import queries
from petrilake.audits.lines import quarantine_lines
from petrilake.policy import DEFAULT_WINDOW
from petrilake.sources.tables import read_table
from petrilake.sql_definitions import load_definition
from tests.brute_force import (
    group_rows,
    find_components,
    is_coverage_gap,
    mean_of,
    one_edit_apart,
    ratio_of,
    read_rows,
    read_window_rows,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["usual", "awkward", "empty"])
def folder(request, datasets) -> str:
    return datasets[request.param]


def spelling_groups(folder: str) -> dict[str, frozenset]:
    """Map each canonical area name to its spelling variants using pairwise comparison."""
    name_counts = Counter(
        row["area_name"] for row in read_rows(folder, "coverage_maps")
    )
    del name_counts[None]
    normalized = {
        name: re.sub("[A-Z]", lambda m: m[0].lower(), name.strip(" "))
        for name in name_counts
    }

    def is_fuzzy_match(left: str, right: str) -> bool:
        return (
            left == right
            or min(len(left), len(right)) >= 8
            and one_edit_apart(left, right)
        )

    pairs = itertools.combinations_with_replacement(name_counts, 2)
    groups = find_components(
        pair for pair in pairs if is_fuzzy_match(*map(normalized.get, pair))
    )
    return {
        min(group, key=lambda name: (-name_counts[name], name)): group
        for group in groups
    }


def test_spelling_groups_match_brute_force(spark, folder):
    groups = spelling_groups(folder).items()
    expected = [
        (name, canonical, len(group)) for canonical, group in groups for name in group
    ]
    assert_same_rows(queries.area_spelling_groups(spark, folder), expected)


def test_false_gaps_match_brute_force(spark, folder):
    cells = group_rows(
        read_window_rows(folder, "coverage_maps"), "area_name", "report_year"
    )
    expected = []
    groups = spelling_groups(folder)
    for canonical, year in itertools.product(groups, DEFAULT_WINDOW.years):
        by_name = {name: cells.get((name, year), []) for name in groups[canonical]}
        pooled_rows = list(itertools.chain(*by_name.values()))
        if not is_coverage_gap(pooled_rows):
            density = mean_of(pooled_rows, "bcis_per_million")
            ast_rate = ratio_of(pooled_rows, "isolates_with_ast", "total_isolates")
            expected += [
                (n, year, canonical, density, ast_rate)
                for n in by_name
                if is_coverage_gap(by_name[n])
            ]
    assert bool(expected) == bool(cells)
    assert_same_rows(queries.false_gap_audit(spark, folder), expected)


def test_fingerprints_match_iff_files_are_duplicates(spark, folder):
    result_df = queries.duplicate_file_audit(spark, folder).drop("fingerprint")
    assert_same_rows(result_df, run_sql(folder, load_definition("file_copies"))[1])
