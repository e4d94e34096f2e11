"""Prepare silver data for aggregation, with slicer columns and additive measure components.

Fixed reports group by name, so they read silver directly and avoid surrogate key lookups.
They apply the same row filters as the fact tables and give the same results as the star schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from petrilake.functions import measures
from petrilake.model import AMR_FACT
from petrilake.operators.grids import Record, aggregate_to_rows, in_year
from petrilake.plans.gold import filter_fact_rows
from petrilake.policy import ReportingWindow


def prepare_coverage(coverage: DataFrame, window: ReportingWindow) -> DataFrame:
    return coverage.filter(window.covers()).withColumns(measures.coverage_parts())


def prepare_all_area_coverage(
    coverage: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Prepare coverage rows for all known areas, including those with no data in the window.

    Rows outside the window are kept so that those areas appear. Aggregates must filter by year.
    """
    has_area_or_in_window = col("area_name").isNotNull() | window.covers()
    return coverage.filter(has_area_or_in_window).withColumns(measures.coverage_parts())


def prepare_resistance(resistance: DataFrame, window: ReportingWindow) -> DataFrame:
    """Filter to rows in the window that have an antibiotic and add the measure components."""
    return filter_fact_rows(resistance, AMR_FACT, window).withColumns(
        measures.resistance_parts()
    )


def prepare_capacity(reporting: DataFrame, window: ReportingWindow) -> DataFrame:
    return reporting.filter(window.covers()).withColumns(measures.capacity_parts())


def readiness_subquery(indicators: DataFrame) -> Column:
    """Return the implementation score as a scalar subquery, since no slicer filters indicators."""
    components = indicators.withColumns(measures.indicator_parts())
    return components.select(measures.implementation_score()).scalar()


def coverage_measures(condition: Column | None = None) -> Record:
    return {
        "testing_density": measures.testing_density(condition),
        "ast_completeness": measures.ast_completeness(condition),
    }


def aggregate_by_period(
    df: DataFrame,
    window: ReportingWindow,
    build_measures: Callable[[Column, int], Record],
) -> DataFrame:
    """Aggregate to one ``period`` row per year plus a ``total`` row.

    ``build_measures`` is called with each period's filter condition and last year.
    """
    periods = [
        {"period": str(year), **build_measures(in_year(year), year)}
        for year in window.years
    ]
    total = {"period": "total", **build_measures(window.covers(), window.last)}
    return aggregate_to_rows(df, [], [*periods, total])
