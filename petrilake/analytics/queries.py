"""Entry points that run each analysis on the silver tables with the default window and policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrilake.analytics import (
    bootstrap,
    clusters,
    density,
    gap_risk,
    gaps,
    imputation,
    sketches,
    trends,
    volume,
)
from petrilake.sources.tables import Layer, read_table, read_tables

COVERAGE = "coverage_maps"
INDICATORS = "system_indicators"
PATHOGENS = "pathogen_infection_coverage"
RESISTANCE = "pathogen_antibiotic_coverage"


def pathogen_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pathogens by isolate count within each year.

    Returns one row per year and pathogen, with its share of the yearly total. Ranks are dense, so
    ties share a rank and no rank is skipped.
    """
    return volume.rank_pathogens(read_table(spark, data_dir, PATHOGENS))


def pathogen_monitoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monitoring coverage for each pathogen.

    Returns one row per pathogen: the years and specimens covered, the shares of tested isolates and
    of areas that test thoroughly, and the number of antibiotics tested.
    """
    return volume.build_monitoring_profile(
        *read_tables(spark, data_dir, PATHOGENS, RESISTANCE)
    )


def reporting_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated the global totals are in the largest reporting areas.

    Returns one row per year and infection type: the share of the top five areas and the minimum
    number of areas that account for 80% of isolates.
    """
    return volume.compute_concentration(read_table(spark, data_dir, COVERAGE))


def approx_distinct_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly sketches and use them to estimate distinct pathogen and pair counts.

    Returns one row per span of years. Distinct counts are not additive, but sketches are mergeable.
    """
    summaries = Layer.at(spark, output, "summaries")
    resistance = read_table(spark, data_dir, RESISTANCE)
    summaries.overwrite("member_sketches", sketches.build_yearly_sketches(resistance))
    return sketches.estimate_distinct_counts_by_span(summaries.read("member_sketches"))


def surveillance_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List participating areas with missing or insufficient testing data.

    Returns one row per area whose latest listed year has no isolates or under 80% of them tested,
    with its counts of ``silent``, ``weak`` and ``good`` years.
    """
    return gaps.find_blind_spots(read_table(spark, data_dir, COVERAGE))


def missing_coverage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every area, infection type and year without reported isolates.

    A cell is ``absent`` if it has no rows, ``blank`` if all its counts are null, and otherwise
    ``zero``.
    """
    return gaps.find_missing_cells(read_table(spark, data_dir, COVERAGE))


def area_reporting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's runs of consecutive reporting years.

    Returns one row per area, infection type and run. ``is_current`` flags runs that extend to the
    window's last year.
    """
    return gaps.find_reporting_streaks(read_table(spark, data_dir, COVERAGE))


def gap_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas that enter, remain in or leave a gap each year.

    Returns one row per year and transition between ``absent``, ``gap`` and ``covered``. A stable
    gap count can hide substantial churn.
    """
    return gaps.count_state_transitions(read_table(spark, data_dir, COVERAGE))


def reliability_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the reliability mask at score floors from 0 to 100.

    Returns one row per year and floor, with the retained area and isolate counts, to help tune
    the threshold.
    """
    return gaps.sweep_reliability_floors(
        *read_tables(spark, data_dir, COVERAGE, INDICATORS)
    )


def gap_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last year's gaps from the earlier years.

    Returns one row per area with its last three states and the predicted ``gap_risk``. The last
    year is held out from training, so it shows how well support could be targeted in advance.
    """
    return gap_risk.backtest_gap_risk(read_table(spark, data_dir, COVERAGE))


def area_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into four peer groups by AST completeness and testing volume.

    Returns one row per area that has both features. Peer groups provide a better benchmark than
    a single global threshold.
    """
    return clusters.assign_clusters(
        clusters.build_area_features(read_table(spark, data_dir, COVERAGE))
    )


def approx_density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a five-number summary of testing density per year and infection type.

    Density has a long tail, which a mean hides. The min and max are exact, and the quartiles come
    from a bounded-size sketch.
    """
    return density.compute_five_number_summary(read_table(spark, data_dir, COVERAGE))


def clipped_testing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean testing density with outliers removed.

    One value in the wrong unit can dominate a mean. Per year and infection type, values more than
    three standard deviations from the mean on a log scale are removed until convergence.
    """
    return density.compute_sigma_clipped_density(read_table(spark, data_dir, COVERAGE))


def emerging_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 pathogen-antibiotic pairs by year-over-year resistance increase.

    Only pairs with a rate in both years are ranked, so newly reported pairs are not flagged.
    """
    return trends.find_top_yoy_increases(read_table(spark, data_dir, RESISTANCE))


def weighted_resistance_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much small samples bias the raw resistance average.

    Returns one row per year and antibiotic: the unweighted mean, plus the mean and median weighted
    by isolates tested.
    """
    return trends.compute_sample_size_bias(read_table(spark, data_dir, RESISTANCE))


def mix_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the yearly resistance trend for changes in the reporting mix.

    Adding resistant pathogens to a programme raises the raw mean by itself. Returns one row per
    year, with the effect estimated from within-series changes only.
    """
    return trends.compute_mix_adjusted_rates(read_table(spark, data_dir, RESISTANCE))


def resistance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's resistance for every series.

    Returns one row per specimen, pathogen and antibiotic with at least three years of data: the
    linear trend slope and the forecast, clamped to 0-100.
    """
    return trends.forecast_linear_trend(read_table(spark, data_dir, RESISTANCE))


def resistance_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each point of the resistance trend.

    Returns one row per year and specimen, to help separate real shifts from noise. Intervals are
    deterministic across reruns.
    """
    return bootstrap.bootstrap_mean_intervals(read_table(spark, data_dir, RESISTANCE))


def resistance_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing years of every series with model estimates.

    Returns one row per series and year. Each estimate is fitted with its own year held out, so
    observed values can be used to measure out-of-sample error.
    """
    return imputation.impute_years(read_table(spark, data_dir, RESISTANCE))
