"""Resistance reports: raw averages, year-over-year changes and reliability-masked trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, broadcast, col, count, grouping_id, when

from petrilake.functions import measures
from petrilake.operators.grids import (
    aggregate_by_year,
    in_year,
    alias_columns,
    rollup_grouping_sets,
    union_by_name,
    sum_by_key,
    aggregate_grouping_sets,
    years,
)
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.coverage import coverage_by_area_year, with_reliability
from petrilake.reports.inputs import coverage_measures, prepare_resistance


def with_strict_trend(
    measures_df: DataFrame,
    indicators_df: DataFrame,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add ``reliability_score`` and ``strict_trend`` to coverage and resistance aggregates."""
    masked_avg = measures.strict_trend(
        col("resistance_avg"), col("reliability_score"), policy
    )
    return with_reliability(measures_df, indicators_df, policy).withColumn(
        "strict_trend", masked_avg
    )


def resistance_rollup(
    resistance_df: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute mean resistance at each ``depth``, from grand total (0) to antibiotic (3)."""
    group_keys = ["specimen", "pathogen_name", "antibiotic_name"]
    return aggregate_grouping_sets(
        prepare_resistance(resistance_df, window),
        rollup_grouping_sets(group_keys),
        {
            "depth": len(group_keys) - bit_count(grouping_id()),
            "value_count": measures.sum_counts("rate_count"),
            "resistance_avg": measures.resistance_avg(),
        },
    ).select("depth", *group_keys, "value_count", "resistance_avg")


def year_over_year_change(
    resistance_df: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    by: Sequence[str] = ("pathogen_name",),
) -> DataFrame:
    """Compare each year's mean resistance with the previous calendar year, never an earlier one."""
    yearly_df = aggregate_by_year(
        prepare_resistance(resistance_df, window),
        by,
        window,
        lambda year: {
            "resistance_avg": measures.resistance_avg(in_year(year)),
            "previous_avg": measures.resistance_avg(in_year(year - 1)),
        },
    )
    return yearly_df.withColumn(
        "yoy_change", measures.yoy_change("resistance_avg", "previous_avg")
    )


def build_heatmap(
    resistance_df: DataFrame,
    key_drugs: Sequence[str],
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Pivot mean resistance per pathogen into columns for each key drug, other drugs and all drugs."""
    drug = col("antibiotic_name")
    conditions = {name.lower(): drug == name for name in key_drugs}
    conditions |= {
        "other_antibiotics": ~drug.isin(list(key_drugs)),
        "all_antibiotics": None,
    }
    agg_exprs = {
        name: measures.resistance_avg(condition)
        for name, condition in conditions.items()
    }
    return (
        prepare_resistance(resistance_df, window)
        .groupBy("pathogen_name")
        .agg(*alias_columns(agg_exprs))
    )


def strict_trend_by_specimen(
    resistance_df: DataFrame,
    coverage_df: DataFrame,
    indicators_df: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the raw and reliability-masked resistance trends for each infection type.

    Specimens missing from the coverage data are grouped under null. That group is always included.
    """
    year_in_window = when(window.covers(), col("report_year")).alias("report_year")
    specimen = col("raw_infection_type").alias("specimen")
    rates_df = prepare_resistance(resistance_df, window)
    combined_df = union_by_name(
        sum_by_key(coverage_df, [specimen, year_in_window], measures.coverage_parts()),
        sum_by_key(rates_df, ["specimen", "report_year"], measures.resistance_parts()),
        years(coverage_df.sparkSession, window),
    )
    # After aggregation, a specimen has at most two rows per year, so window partitions are small.
    is_known_specimen = count("coverage_rows").over(Window.partitionBy("specimen")) > 0
    yearly_df = aggregate_by_year(
        combined_df.withColumn("specimen", when(is_known_specimen, col("specimen"))),
        ["specimen"],
        window,
        lambda year: {
            "resistance_avg": measures.resistance_avg(in_year(year)),
            **coverage_measures(in_year(year)),
        },
    )
    return with_strict_trend(yearly_df, indicators_df, policy).drop(
        "testing_density", "ast_completeness"
    )


def strict_trend_per_area(
    resistance_df: DataFrame,
    coverage_df: DataFrame,
    indicators_df: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the global trend for each area, masking years when the area's data is unreliable.

    Resistance is not reported by area, so all unmasked areas have the same value in a given year.
    """
    yearly_df = (
        prepare_resistance(resistance_df, window)
        .groupBy("report_year")
        .agg(measures.resistance_avg().alias("resistance_avg"))
    )
    measures_df = coverage_by_area_year(coverage_df, window).join(
        broadcast(yearly_df), "report_year", "left"
    )
    return with_strict_trend(measures_df, indicators_df, policy).select(
        "area_name", "report_year", "reliability_score", "strict_trend"
    )
