"""Measures for all saved report filters, computed in a single pass over each fact table.

A selection holds a list of selected members per slicer; a null or empty list applies no filter.
To avoid a cross join with the fact rows, each selection uses its first active slicer (its *anchor*)
as the key of an equi-join to the pre-aggregated rows for the members selected in that slicer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    lit,
    when,
)

from petrilake.functions import measures
from petrilake.model import ANTIBIOTIC, GEOGRAPHY, INFECTION, PATHOGEN
from petrilake.operators.grids import (
    alias_columns,
    to_struct_array,
    union_by_name,
    sum_by_key,
)
from petrilake.operators.joins import flag_matching_keys, pinned
from petrilake.plans.gold import get_dimension_members
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.coverage import with_reliability
from petrilake.reports.inputs import coverage_measures, prepare_resistance
from petrilake.schemas import TABLES

# The selection column that filters each dimension, ordered from most to least selective.
SLICER_COLUMNS = {
    GEOGRAPHY: "areas",
    PATHOGEN: "pathogens",
    ANTIBIOTIC: "antibiotics",
    INFECTION: "specimens",
}

# Map each selection column to the silver table column it filters.
_COVERAGE_SLICERS = {"areas": "area_name", "specimens": "raw_infection_type"}
_RESISTANCE_SLICERS = {
    "pathogens": "pathogen_name",
    "antibiotics": "antibiotic_name",
    "specimens": "specimen",
}
_ANCHOR_COLUMNS = ["anchor_level", "anchor"]


def _is_filter_active(filter_col: str) -> Column:
    return coalesce(array_size(filter_col), lit(0)) > 0


def _matches_filter(filter_col: str, value: Column) -> Column:
    return ~_is_filter_active(filter_col) | array_contains(filter_col, value)


def in_selected_years() -> Column:
    return _matches_filter("report_years", col("report_year"))


def create_selection(spark: SparkSession, **filters: Sequence[str | int]) -> DataFrame:
    """Create a single-row selections DataFrame from the given filters, such as ``areas``."""
    selection_schema = TABLES["slicer_selections"]
    if unknown_filters := filters.keys() - set(selection_schema.names[1:]):
        raise ValueError(
            f"a selection has no list called {', '.join(sorted(unknown_filters))}"
        )
    return spark.createDataFrame(
        [(0, *map(filters.get, selection_schema.names[1:]))], selection_schema
    )


def aggregate_by_selection(
    selections_df: DataFrame,
    fact_df: DataFrame,
    slicers: Mapping[str, str],
    components: measures.Parts,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return partial sums, per year and ``by``, of the rows matching each selection's ``slicers``."""
    filter_cols = list(slicers)
    fact_cols = list(slicers.values())
    unfiltered_key = lit("")

    first_active_level = coalesce(
        *(
            when(_is_filter_active(name), level)
            for level, name in enumerate(filter_cols)
        ),
        lit(len(filter_cols)),
    )
    anchor_members = array(*filter_cols, array(unfiltered_key))[col("anchor_level")]
    anchored_df = selections_df.withColumn(
        "anchor_level", first_active_level
    ).withColumn("anchor", explode(array_distinct(anchor_members)))

    # Slicers before a selection's anchor are inactive, so their columns are rolled up at that level.
    levels = to_struct_array(
        {
            "anchor_level": level,
            "anchor": anchor,
            **{
                name: col(name) if name in fact_cols[level + 1 :] else None
                for name in fact_cols[1:]
            },
        }
        for level, anchor in enumerate([*map(col, fact_cols), unfiltered_key])
    )
    group_aliases = {f"by_{name}": col(name) for name in by}
    exploded_df = fact_df.select(
        "report_year", *alias_columns(group_aliases | components), inline(levels)
    )
    group_keys = [*_ANCHOR_COLUMNS, *fact_cols[1:], *group_aliases, "report_year"]
    aggregated_df = sum_by_key(
        exploded_df, group_keys, dict(zip(components, components))
    )
    # Catalyst pushes the semi join below the aggregation only if the selections are small enough to
    # broadcast. Otherwise it joins the aggregated rows, which no longer have skewed keys.
    matched_df = aggregated_df.join(anchored_df, _ANCHOR_COLUMNS, "left_semi").join(
        anchored_df, _ANCHOR_COLUMNS
    )
    for level in range(1, len(filter_cols)):
        covered_by_join = col("anchor_level") >= level
        matched_df = matched_df.filter(
            covered_by_join | _matches_filter(filter_cols[level], col(fact_cols[level]))
        )
    group_cols = (col(f"by_{name}").alias(name) for name in by)
    return matched_df.select(
        "selection_id", "report_years", "report_year", *group_cols, *components
    )


def coverage_by_selection(
    selections_df: DataFrame,
    coverage_df: DataFrame,
    reporting_df: DataFrame,
    indicators_df: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute coverage, reporting and reliability measures per selection.

    A slicer only applies to fact tables that have its dimension.
    """
    combined_df = union_by_name(
        selections_df.select("selection_id", "report_years"),
        aggregate_by_selection(
            selections_df,
            coverage_df.filter(window.covers()),
            _COVERAGE_SLICERS,
            measures.coverage_parts(),
        ),
        aggregate_by_selection(
            selections_df,
            reporting_df.filter(window.covers()),
            {},
            measures.capacity_parts(),
        ),
    )
    is_selected_year = in_selected_years()
    totals_df = combined_df.groupBy("selection_id").agg(
        measures.sum_counts("coverage_rows", is_selected_year).alias("coverage_rows"),
        *alias_columns(coverage_measures(is_selected_year)),
        measures.active_reporting(is_selected_year).alias("active_reporting"),
    )
    is_gap = measures.is_gap("testing_density", "ast_completeness", policy)
    return with_reliability(
        totals_df.withColumn("is_gap", is_gap), indicators_df, policy
    )


def resistance_by_selection(
    selections_df: DataFrame,
    resistance_df: DataFrame,
    coverage_df: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compare each selection's mean resistance with the year before its latest selected year.

    The comparison year need not be selected. Specimens missing from the coverage data are not
    dimension members, so they never match an active specimen filter.
    """
    known_specimens = pinned(get_dimension_members(coverage_df, INFECTION)).renamed(
        INFECTION.name, "specimen"
    )
    rates_df = flag_matching_keys(
        prepare_resistance(resistance_df, window), known_specimens, "known"
    ).withColumn("specimen", when(col("known"), col("specimen")))
    combined_df = union_by_name(
        selections_df.select("selection_id", "report_years"),
        aggregate_by_selection(
            selections_df, rates_df, _RESISTANCE_SLICERS, measures.resistance_parts()
        ),
    )
    report_year = col("report_year")
    last_year = coalesce(
        *(
            when(_matches_filter("report_years", lit(year)), year)
            for year in reversed(window.years)
        )
    )
    totals_df = (
        combined_df.withColumn("last_year", last_year)
        .groupBy("selection_id", "last_year")
        .agg(
            measures.resistance_avg(in_selected_years()).alias("resistance_avg"),
            measures.resistance_avg(report_year == col("last_year") - 1).alias(
                "previous_avg"
            ),
        )
    )
    return totals_df.select(
        "selection_id",
        "resistance_avg",
        "last_year",
        "previous_avg",
        measures.yoy_change("resistance_avg", "previous_avg").alias("yoy_change"),
    )
