"""Impute missing years in resistance series, with leave-one-year-out validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    var_pop,
    when,
)

from petrilake.analytics.trends import SERIES_KEY, filter_series_rows
from petrilake.functions.arithmetic import clamp, or_zero, safe_divide
from petrilake.operators.grids import in_year, alias_columns, to_struct_array
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow

# Fall back to the midpoint of the scale when no other year has a rate.
_DEFAULT_RATE = 50.0


def _build_leave_one_year_out_features(
    resistance: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the observed rate and leave-one-year-out statistics for each series and year.

    Each series is pivoted in a single aggregation to one row with a column per year. In the
    statistics, x is another year's offset from the held-out year and y is its rate, clamped to
    0-100 so that one data entry error cannot distort the whole model.
    """

    def sum_over_other_years(template: str) -> str:
        terms = (
            f"if(report_year != {year} AND y{year} IS NOT NULL, "
            f"{template.format(x=f'({year} - report_year)', y=f'y{year}')}, 0)"
            for year in window.years
        )
        return f"({' + '.join(terms)})"

    yearly_means = {
        f"y{year}": avg(when(in_year(year), col("rate_median")))
        for year in window.years
    }
    observations = to_struct_array(
        {"report_year": year, "observed": col(f"y{year}")} for year in window.years
    )
    clamped_cols = {
        name: when(col(name).isNotNull(), clamp(col(name), 0, 100))
        for name in yearly_means
    }
    return (
        filter_series_rows(resistance, window)
        .groupBy(SERIES_KEY)
        .agg(*alias_columns(yearly_means))
        .select(*SERIES_KEY, *alias_columns(clamped_cols), inline(observations))
        .selectExpr("*", sum_over_other_years("1") + " AS others")
        .selectExpr(
            "*",
            f"try_divide({sum_over_other_years('{y}')}, others) AS level",
            f"try_divide({sum_over_other_years('{x}')}, others) AS distance",
        )
        .selectExpr(
            "*",
            sum_over_other_years("pow({x} - distance, 2)") + " AS sxx",
            sum_over_other_years("({x} - distance) * ({y} - level)") + " AS sxy",
            sum_over_other_years("pow({y} - level, 2)") + " AS syy",
        )
    )


def impute_years(
    resistance: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return ``observed`` and ``estimate``, coalesced into ``filled``, for every series and year.

    One model is fitted per year with that year held out, so comparing ``estimate`` with
    ``observed`` gives the out-of-sample error. It shrinks each series mean towards the overall
    mean according to the within-series variance, then applies a slope pooled across all series.
    """
    features_df = _build_leave_one_year_out_features(resistance, window)
    noise_variance = or_zero(
        safe_divide(F.sum("syy"), F.sum(greatest(col("others") - 1, lit(0))))
    )
    signal_variance = var_pop("level") - noise_variance * avg(
        safe_divide(lit(1), "others")
    )
    model_params_df = features_df.groupBy("report_year").agg(
        avg("level").alias("overall"),
        or_zero(safe_divide(F.sum("sxy"), F.sum("sxx"))).alias("slope"),
        noise_variance.alias("noise"),
        greatest(signal_variance, lit(0.0)).alias("signal"),
    )
    weighted_signal = col("signal") * col("others")
    series_weight = coalesce(
        safe_divide(weighted_signal, weighted_signal + col("noise")), lit(1.0)
    )
    shrunk_mean = col("overall") + series_weight * (col("level") - col("overall"))
    prediction = coalesce(
        shrunk_mean - col("slope") * col("distance"), "overall", lit(_DEFAULT_RATE)
    )
    return (
        features_df.join(broadcast(model_params_df), "report_year")
        .select(
            *SERIES_KEY,
            "report_year",
            "observed",
            clamp(prediction, 0, 100).alias("estimate"),
        )
        .withColumn("filled", coalesce("observed", "estimate"))
    )
