"""Report entry points that read a silver table directory using the default window and policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from petrilake.functions.names import INFECTION_LABELS
from petrilake.plans.gold import load_gold
from petrilake.reports import (
    capacity,
    coverage,
    overview,
    pages,
    resistance,
    selections,
)
from petrilake.sources.tables import Layer, read_table, read_tables
from petrilake.sources.workspace import new_location

COVERAGE = "coverage_maps"
INDICATORS = "system_indicators"
PATHOGENS = "pathogen_infection_coverage"
REPORTING = "cta_reporting_status"
RESISTANCE = "pathogen_antibiotic_coverage"
SELECTIONS = "slicer_selections"

# Antibiotics with a dedicated heatmap column.
KEY_DRUGS = (
    "Velomycin",
    "Tarnacillin",
    "Quorapenem",
    "Dexoroxacin",
    "Ombracycline",
    "Zilvactam",
)


def _get_star_schema(spark: SparkSession, data_dir: str, gold: str | None) -> Layer:
    """Return the star schema published at ``gold`` if given, or build one from the silver tables."""
    return (
        Layer(spark, gold)
        if gold
        else load_gold(spark, data_dir, new_location(spark, "gold"))
    )


def active_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of enrolled areas that submitted data, per year and overall.

    Enrolment alone overstates a programme's reach. Returns one row per year plus a ``total`` row,
    computed as a ratio of sums.
    """
    return capacity.active_reporting_by_period(read_table(spark, data_dir, REPORTING))


def implementation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute laboratory readiness per indicator and overall.

    Readiness is the summed percentage of rows whose status is exactly ``Available``, divided by
    100. It is the first component of the reliability score. The overall row has ``is_total`` set.
    """
    return capacity.readiness_by_indicator(read_table(spark, data_dir, INDICATORS))


def reporting_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from all areas to those enrolled, reporting and meeting the testing target.

    Returns one row per year and stage, with its share of all areas and of the previous stage, to
    show where areas drop out of a programme.
    """
    return capacity.build_funnel(read_table(spark, data_dir, REPORTING))


def system_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in enrolment, activity and quality.

    Returns one row per year with the three rates and their changes. A change is null if the rate
    is missing for either year.
    """
    return capacity.capacity_trend(read_table(spark, data_dir, REPORTING))


def ast_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of isolates tested for susceptibility, per year and area.

    Resistance rates are unreliable where few isolates are tested. The numerator and denominator are
    included so that a ratio above 1 can be traced to its counts.
    """
    return coverage.completeness_by_area(read_table(spark, data_dir, COVERAGE))


def testing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean isolates per million people, per area and infection type.

    This measures the extent of an area's surveillance. The mean is unweighted, and ``value_count``
    is the number of values averaged.
    """
    return coverage.density_by_area(read_table(spark, data_dir, COVERAGE))


def critical_surveillance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each area and year where both testing density and completeness are low.

    This feeds the gap map, so every known area has a row and a colour for every year. A year
    without data counts as a gap.
    """
    return coverage.gap_map(read_table(spark, data_dir, COVERAGE))


def data_reliability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's data reliability score over the whole reporting window.

    Returns one row per known area with laboratory readiness, testing completeness, testing density
    and the score, which weights them 40%, 40% and 20% respectively.
    """
    return coverage.reliability_by_area(
        *read_tables(spark, data_dir, COVERAGE, INDICATORS)
    )


def coverage_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage measures for every combination of year, area and infection slicers.

    Ratios are non-additive, so dashboard totals must be precomputed. The ``by_`` columns
    distinguish a total from a null dimension member.
    """
    return coverage.coverage_cube(*read_tables(spark, data_dir, COVERAGE, INDICATORS))


def resistance_median_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean resistance by specimen, pathogen and antibiotic.

    Values are unadjusted. ``depth`` ranges from 0 (grand total) to 3 (antibiotic), and every level
    is a mean over the source rows.
    """
    return resistance.resistance_rollup(read_table(spark, data_dir, RESISTANCE))


def resistance_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in mean resistance for each pathogen.

    Returns one row per pathogen and year in the window. A missing mean is treated as zero, so the
    change is the current mean for a first year and the negated previous mean for a missing year.
    """
    return resistance.year_over_year_change(read_table(spark, data_dir, RESISTANCE))


def resistance_heatmap(
    spark: SparkSession, data_dir: str, key_drugs: Sequence[str] = KEY_DRUGS
) -> DataFrame:
    """Compute mean resistance per pathogen, with one column per key drug.

    Two additional columns cover the other drugs and all drugs. An untested pair is null, not zero.
    """
    return resistance.build_heatmap(read_table(spark, data_dir, RESISTANCE), key_drugs)


def strict_resistance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and reliability-masked resistance trends for each infection type.

    A drop in laboratory quality can look like a spike in resistance. Returns one row per infection
    type and year; ``strict_trend`` is null where the reliability score is below the threshold.
    """
    tables = read_tables(spark, data_dir, RESISTANCE, COVERAGE, INDICATORS)
    return resistance.strict_trend_by_specimen(*tables)


def strict_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global trend for each area, masking years when the area's data is unreliable.

    Returns one row per known area and year, with its reliability score. Resistance is not reported
    by area, so all unmasked areas have the same value in a given year.
    """
    tables = read_tables(spark, data_dir, RESISTANCE, COVERAGE, INDICATORS)
    return resistance.strict_trend_per_area(*tables)


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all headline measures, per year and in total.

    This feeds the dashboard's overview page, including its raw and masked trend lines.
    """
    tables = read_tables(spark, data_dir, COVERAGE, RESISTANCE, REPORTING, INDICATORS)
    return overview.build_overview(*tables)


def drill_across_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine measures from four fact tables of different grain by year, specimen and pathogen.

    Each fact table is aggregated first to avoid join fan-out. Names with no matching dimension
    member are grouped under null.
    """
    tables = read_tables(spark, data_dir, PATHOGENS, RESISTANCE, COVERAGE, REPORTING)
    return overview.drill_across(*tables)


def selection_coverage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, reporting and reliability measures for each saved selection.

    Returns one row per selection, even if it matches no data. Pathogen and antibiotic filters have
    no effect because these fact tables have neither dimension.
    """
    tables = read_tables(spark, data_dir, SELECTIONS, COVERAGE, REPORTING, INDICATORS)
    return selections.coverage_by_selection(*tables)


def selection_resistance_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean resistance and its year-over-year change for each saved selection.

    Returns one row per selection. The mean over all selected years is compared with the year before
    the latest selected year, whether or not that earlier year is selected.
    """
    tables = read_tables(spark, data_dir, SELECTIONS, RESISTANCE, COVERAGE)
    return selections.resistance_by_selection(*tables)


def insights_page(
    spark: SparkSession, data_dir: str, gold: str | None = None
) -> DataFrame:
    """Build the heatmap, trend lines and pathogen ranking for each saved selection.

    All three use the same star schema, which is built unless ``gold`` points to a published one.
    """
    return pages.insights(
        _get_star_schema(spark, data_dir, gold), read_table(spark, data_dir, SELECTIONS)
    )


def gap_detection_page(
    spark: SparkSession, data_dir: str, gold: str | None = None
) -> DataFrame:
    """Build the critical gap map and the reporting funnel for each saved selection.

    Both use the same star schema, which is built unless ``gold`` points to a published one.
    """
    selections_df = read_table(spark, data_dir, SELECTIONS)
    return pages.gap_detection(_get_star_schema(spark, data_dir, gold), selections_df)
