"""Reports that combine facts of different grains without join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from petrilake.functions import measures
from petrilake.model import INFECTION, PATHOGEN
from petrilake.operators.grids import in_year, union_by_name, sum_by_key
from petrilake.operators.joins import (
    SizedTable,
    flag_matching_keys,
    lookup_join,
    pinned,
)
from petrilake.plans.gold import get_dimension_members
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import (
    aggregate_by_period,
    prepare_capacity,
    coverage_measures,
    prepare_coverage,
    prepare_resistance,
)
from petrilake.reports.resistance import with_strict_trend
from petrilake.session import run_concurrently


def build_overview(
    coverage: DataFrame,
    resistance: DataFrame,
    reporting: DataFrame,
    indicators: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute all headline measures per year and overall.

    In the total row, ``yoy_change`` compares the whole window with the year ``window.last - 1``.
    """
    group_cols = ["report_year"]
    yearly_totals = union_by_name(
        sum_by_key(
            coverage.filter(window.covers()), group_cols, measures.coverage_parts()
        ),
        sum_by_key(
            reporting.filter(window.covers()), group_cols, measures.capacity_parts()
        ),
        sum_by_key(
            prepare_resistance(resistance, window),
            group_cols,
            measures.resistance_parts(),
        ),
    )
    periods = aggregate_by_period(
        yearly_totals,
        window,
        lambda condition, last_year: {
            **coverage_measures(condition),
            "active_reporting": measures.active_reporting(condition),
            "resistance_avg": measures.resistance_avg(condition),
            "previous_avg": measures.resistance_avg(in_year(last_year - 1)),
        },
    )
    yoy_change = measures.yoy_change("resistance_avg", "previous_avg")
    periods_with_yoy = periods.withColumn("yoy_change", yoy_change).drop("previous_avg")
    return with_strict_trend(periods_with_yoy, indicators, policy)


def _nullify_unknown_members(df: DataFrame, members: SizedTable) -> DataFrame:
    """Replace names missing from the dimension with null, as an unmatched key lookup would."""
    (column,) = members.rows.columns
    flagged = flag_matching_keys(df, members, "_known")
    return flagged.withColumn(column, when(col("_known"), col(column))).drop("_known")


def drill_across(
    pathogens: DataFrame,
    resistance: DataFrame,
    coverage: DataFrame,
    reporting: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Aggregate isolates and resistance by year, specimen and pathogen, then join coarser measures.

    Each fact is aggregated at its own grain, so testing density repeats across a specimen's
    pathogens and the reporting rate repeats across all rows of a year.
    """
    specimen_rename = {INFECTION.name: "specimen"}
    known_pathogens, known_specimens, density = run_concurrently(
        coverage.sparkSession,
        pinned,
        [
            get_dimension_members(resistance, PATHOGEN),
            get_dimension_members(coverage, INFECTION).withColumnsRenamed(
                specimen_rename
            ),
            prepare_coverage(coverage.withColumnsRenamed(specimen_rename), window)
            .groupBy("report_year", "specimen")
            .agg(measures.testing_density().alias("testing_density")),
        ],
    )
    yearly_reporting = (
        prepare_capacity(reporting, window)
        .groupBy("report_year")
        .agg(measures.active_reporting().alias("active_reporting"))
    )
    pathogen_counts = pathogens.filter(window.covers()).withColumns(
        measures.pathogen_parts()
    )
    combined = union_by_name(
        _nullify_unknown_members(pathogen_counts, known_pathogens),
        prepare_resistance(resistance, window),
    )
    aggregated = (
        _nullify_unknown_members(combined, known_specimens)
        .groupBy("report_year", "specimen", "pathogen_name")
        .agg(
            measures.total("pathogen_isolates").alias("isolates"),
            measures.resistance_avg().alias("resistance_avg"),
        )
    )
    return lookup_join(aggregated, density, ["report_year", "specimen"]).join(
        broadcast(yearly_reporting), "report_year", "left"
    )
