"""Tests for physical plan properties that jobs need in order to scale to a large cluster."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from petrilake import model
from petrilake.catalogue import QUERIES
from petrilake.plans.gold import build_star_schema
from petrilake.plans.silver import cleanse
from petrilake.sources.families import FAMILIES, INDICATORS
from petrilake.sources.landing import LandingFolder
from petrilake.sources.tables import Layer
from tests.sample_exports import write_landing_files
from tests.support import plan_of


def find_plan_operators(plan: str, operator_name: str) -> list[str]:
    """Return the description of each plan operator with the given name."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?\n\n", plan, flags=re.MULTILINE | re.DOTALL
    )


def test_queries_avoid_cross_joins_unpartitioned_windows_and_row_wise_udfs(
    spark, datasets, stored_plans
):
    """Check the plans of intermediate writes and checkpoints as well as final results."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(
            pool.map(lambda query: query(spark, datasets["tiny"]), QUERIES.values())
        )
    assert len(stored_plans) > len(results)
    for plan in [*stored_plans, *map(plan_of, results)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan
        assert not re.search(
            r"windowspecdefinition\((specified|[^,]* (ASC|DESC) )", plan
        ), plan


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_silver_cleansing_shuffles_only_indicator_reports(spark, tmp_path, family):
    plan = plan_of(
        cleanse(
            next(LandingFolder(spark, write_landing_files(tmp_path)).parts(family)),
            family,
        )
    )
    assert bool(find_plan_operators(plan, "Exchange")) == (family is INDICATORS)
    assert "Python" not in plan and "SinglePartition" not in plan


def test_fact_with_small_dimensions_uses_one_filtered_scan_and_broadcast_joins(
    spark, datasets
):
    fact = model.AMR_FACT
    plan = plan_of(
        build_star_schema(Layer(spark, datasets["tiny"]), [fact])[fact.table]
    )
    (scan,) = find_plan_operators(plan, "Scan parquet")
    assert (
        "GreaterThanOrEqual(report_year,2019)" in scan and "ctas_reported" not in scan
    )
    assert len(
        find_plan_operators(plan, "BroadcastHashJoin")
    ) == 3 and not find_plan_operators(plan, "Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "critical_surveillance_gap",
        "resistance_forecast",
        "resistance_yoy_change",
        "testing_density",
    ],
)
def test_grid_and_series_queries_use_one_pruned_scan_and_one_shuffle(
    spark, datasets, name
):
    plan = plan_of(QUERIES[name](spark, datasets["tiny"]))
    (scan,) = find_plan_operators(plan, "Scan parquet")
    assert "ast_result" not in scan and "rate_max" not in scan
    assert len(find_plan_operators(plan, "Exchange")) == 1


def test_emerging_threats_applies_partial_top_k_before_shuffle(spark, datasets):
    plan = plan_of(QUERIES["emerging_threats"](spark, datasets["tiny"]))
    assert any(
        "Partial" in operator
        for operator in find_plan_operators(plan, "WindowGroupLimit")
    )
