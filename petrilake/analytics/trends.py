"""Resistance trend analytics: year-over-year increases, bias in averages, and forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    regr_intercept,
    regr_slope,
    row_number,
    when,
)

from petrilake.functions.arithmetic import clamp, finite_or_null, or_zero
from petrilake.functions.measures import total
from petrilake.operators.grids import aggregate_by_year, in_year
from petrilake.operators.ordered import Ordering, float_block, running_sums
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.reports.inputs import prepare_resistance
from petrilake.reports.resistance import year_over_year_change
from petrilake.sources.workspace import checkpoint

SERIES_KEY = ["specimen", "pathogen_name", "antibiotic_name"]

# Rates are 32-bit floats, so changes beyond this many decimals are rounding noise.
_DECIMALS = 4


def filter_rows_with_rate(resistance: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return rows in the reporting window with an antibiotic and a finite ``rate_median``."""
    return prepare_resistance(resistance, window).filter(
        finite_or_null("rate_median").isNotNull()
    )


def filter_series_rows(resistance: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return rows with a finite rate and a complete series key (specimen, pathogen, antibiotic)."""
    return filter_rows_with_rate(resistance, window).filter(
        "specimen != '' AND pathogen_name != ''"
    )


def compute_yearly_series_means(
    resistance: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute the mean rate per series and year as ``observed``, omitting years without data.

    The result is partitioned by series, so aggregating it by series needs no further shuffle.
    """

    def yearly_aggs(year: int) -> dict[str, Column]:
        return {"observed": avg(when(in_year(year), col("rate_median")))}

    means = aggregate_by_year(
        filter_series_rows(resistance, window), SERIES_KEY, window, yearly_aggs
    )
    return means.filter(col("observed").isNotNull())


def find_top_yoy_increases(
    resistance: DataFrame, window: ReportingWindow = DEFAULT_WINDOW, top_n: int = 20
) -> DataFrame:
    """Return each year's ``top_n`` pathogen-antibiotic pairs by year-over-year mean rate increase.

    Spark applies the rank limit in every task before the shuffle, so no task sorts a whole year.
    """
    pair_cols = ["pathogen_name", "antibiotic_name"]
    rounded_increase = F.round("rise", _DECIMALS)
    rank_window = Window.partitionBy("report_year").orderBy(desc("rounded"), *pair_cols)
    return (
        year_over_year_change(
            resistance.filter(col("pathogen_name").isNotNull()), window, by=pair_cols
        )
        .withColumn("rise", col("resistance_avg") - col("previous_avg"))
        .withColumn("rounded", rounded_increase)
        .filter(col("rounded") > 0)
        .withColumn("threat_rank", row_number().over(rank_window))
        .filter(col("threat_rank") <= top_n)
        .select(
            "report_year",
            "threat_rank",
            *pair_cols,
            "previous_avg",
            "resistance_avg",
            "rise",
        )
    )


def compute_sample_size_bias(
    resistance: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare the unweighted mean rate with the mean and median weighted by test count.

    Returns one row per year and antibiotic. The median is exact: it is computed from blockwise
    running sums over a histogram of distinct rates.
    """
    group_cols = ("report_year", "antibiotic_name")
    rate = col("rate_median")
    histogram = (
        filter_rows_with_rate(resistance, window)
        .filter(col("total_bcis_ast") > 0)
        .groupBy(*group_cols, rate)
        .agg(count("*").alias("rows"), F.sum("total_bcis_ast").alias("weight"))
    )
    rate_ordering = Ordering(group_cols, float_block(rate), rate)
    cumulative = running_sums(checkpoint(histogram), rate_ordering, mass=col("weight"))

    def weighted_mean(weight_col: str) -> Column:
        return F.sum(col(weight_col) * rate.cast("double")) / F.sum(weight_col)

    return cumulative.groupBy(*group_cols).agg(
        F.sum("weight").alias("tested"),
        weighted_mean("rows").alias("raw_avg"),
        weighted_mean("weight").alias("weighted_avg"),
        F.min(when(col("mass") * 2 >= col("mass_total"), rate)).alias(
            "weighted_median"
        ),
    )


def forecast_linear_trend(
    resistance: DataFrame, window: ReportingWindow = DEFAULT_WINDOW, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares line to each series' yearly means and forecast one year ahead."""
    next_year = window.last + 1
    year_offset = col("report_year") - next_year
    slope = regr_slope("observed", year_offset)
    return (
        compute_yearly_series_means(resistance, window)
        .groupBy(SERIES_KEY)
        .agg(
            count("*").cast("int").alias("years_used"),
            when(F.abs(slope) < 10**-_DECIMALS, 0.0).otherwise(slope).alias("slope"),
            clamp(regr_intercept("observed", year_offset), 0, 100).alias(
                f"forecast_{next_year}"
            ),
        )
        .filter(col("years_used") >= max(min_years, 2))
    )


def _solve_year_effects(
    overlap: np.ndarray, residual_sums: Sequence[float], base_index: int
) -> dict[int, float]:
    """Solve the reduced normal equations for the years connected to ``base_index``.

    Returns the year effects keyed by year index.
    """
    connected = [base_index]
    for i in connected:
        connected += [j for j in np.flatnonzero(overlap[i]) if j not in connected]
    free_indices = connected[1:]
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)],
        [residual_sums[i] for i in free_indices],
    )
    return {base_index: 0.0, **dict(zip(free_indices, effects))}


def compute_mix_adjusted_rates(
    resistance: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute yearly resistance rates adjusted for changes in the mix of series.

    Fits a two-way fixed-effects model (rate = series level + year effect) by least squares.
    Eliminating the series levels leaves one equation per year. Spark aggregates the coefficients in
    a single pass, so only that small system is collected and solved on the driver.
    """
    year_indices = range(len(window.years))
    year_pairs = list(combinations(year_indices, 2))
    series_stats = (
        filter_series_rows(resistance, window)
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("n"),
            avg("rate_median").alias("level"),
            *(
                count_if(in_year(year)).alias(f"n{i}")
                for i, year in enumerate(window.years)
            ),
            *(
                or_zero(total("rate_median", in_year(year))).alias(f"sum{i}")
                for i, year in enumerate(window.years)
            ),
        )
    )
    term_groups = (
        [f"n{i}" for i in year_indices],
        [f"sum{i}" for i in year_indices],
        [f"sum{i} - n{i} * level" for i in year_indices],
        [f"n{i} / n * n{j}" for i, j in year_pairs],
    )
    counts, sums, residual_sums, pair_weights = series_stats.selectExpr(
        *(
            f"array({', '.join(f'coalesce(sum({term}), 0)' for term in terms)})"
            for terms in term_groups
        )
    ).first()

    overlap = np.zeros((len(year_indices), len(year_indices)))
    for (i, j), weight in zip(year_pairs, pair_weights):
        overlap[i, j] = overlap[j, i] = weight
    observed_indices = [i for i in year_indices if counts[i]]
    effects = (
        _solve_year_effects(overlap, residual_sums, observed_indices[0])
        if observed_indices
        else {}
    )
    means = [sums[i] / counts[i] for i in observed_indices]
    fitted_table = pa.table(
        {
            "report_year": pa.array(
                [window.years[i] for i in observed_indices], pa.int32()
            ),
            "value_count": pa.array([counts[i] for i in observed_indices], pa.int64()),
            "raw_avg": pa.array(means, pa.float64()),
            "year_effect": pa.array(
                [effects.get(i) for i in observed_indices], pa.float64()
            ),
        }
    )
    base_mean = means[0] if means else 0.0
    yearly_rates = resistance.sparkSession.createDataFrame(fitted_table)
    return yearly_rates.withColumn("adjusted_avg", col("year_effect") + base_mean)
