"""Coverage reports: testing density, completeness and data reliability by area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping

from petrilake.functions import measures
from petrilake.operators.grids import (
    cube_grouping_sets,
    aggregate_by_year,
    in_year,
    alias_columns,
    aggregate_grouping_sets,
)
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import (
    coverage_measures,
    prepare_all_area_coverage,
    prepare_coverage,
    readiness_subquery,
)


def with_reliability(
    df: DataFrame, indicators: DataFrame, policy: ReliabilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``reliability_score``. Requires ``ast_completeness`` and ``testing_density`` columns."""
    score = measures.reliability_score(
        readiness_subquery(indicators), "ast_completeness", "testing_density", policy
    )
    return df.withColumn("reliability_score", score)


def coverage_by_area_year(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute coverage measures for every known area and year, with nulls for missing data."""
    df = prepare_all_area_coverage(coverage, window)
    return aggregate_by_year(
        df, ["area_name"], window, lambda year: coverage_measures(in_year(year))
    )


def completeness_by_area(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of isolates tested per year and area, with both sums for diagnostics."""
    return (
        prepare_coverage(coverage, window)
        .groupBy("report_year", "area_name")
        .agg(
            measures.total("isolates").alias("isolates"),
            measures.total("tested").alias("tested"),
            measures.ast_completeness().alias("ast_completeness"),
        )
    )


def density_by_area(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute mean isolates per million people by area and infection type."""
    return (
        prepare_coverage(coverage, window)
        .groupBy("area_name", "raw_infection_type")
        .agg(
            measures.sum_counts("density_count").alias("value_count"),
            measures.testing_density().alias("testing_density"),
        )
    )


def gap_map(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the gap flag and map colour per area and year. Years without data count as gaps."""
    is_gap = measures.is_gap("testing_density", "ast_completeness", policy)
    return coverage_by_area_year(coverage, window).withColumns(
        {"is_gap": is_gap, "gap_colour": measures.gap_colour(is_gap)}
    )


def reliability_by_area(
    coverage: DataFrame,
    indicators: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each area's reliability score and its three components over the reporting window."""
    area_measures = (
        prepare_all_area_coverage(coverage, window)
        .groupBy("area_name")
        .agg(*alias_columns(coverage_measures(window.covers())))
    )
    return with_reliability(area_measures, indicators, policy).select(
        "area_name",
        readiness_subquery(indicators).alias("implementation_score"),
        "ast_completeness",
        "testing_density",
        "reliability_score",
    )


def coverage_cube(
    coverage: DataFrame,
    indicators: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute coverage measures for every grouping set of year, area and infection type."""
    slicers = {
        "by_year": "report_year",
        "by_area": "area_name",
        "by_infection": "raw_infection_type",
    }
    agg_exprs = {
        "row_count": measures.sum_counts("coverage_rows"),
        **coverage_measures(),
    }
    cube = aggregate_grouping_sets(
        prepare_coverage(coverage, window),
        cube_grouping_sets(list(slicers.values())),
        {flag: grouping(column) == 0 for flag, column in slicers.items()} | agg_exprs,
    )
    return with_reliability(
        cube.select(*slicers, *slicers.values(), *agg_exprs), indicators, policy
    )
