"""Test non-SQL analytics against brute-force results, error bounds or held-out years."""

from __future__ import annotations

import itertools
import math
import statistics
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr

from petrilake.analytics import (
    bootstrap,
    clusters,
    density,
    gap_risk,
    imputation,
    queries,
    trends,
)
from petrilake.policy import DEFAULT_WINDOW
from petrilake.sources.tables import read_table
from tests.brute_force import (
    group_rows,
    is_coverage_gap,
    mean_of,
    ratio_of,
    sum_of,
    finite_values,
    read_window_rows,
)
from tests.support import assert_same_rows, frame

YEARS = DEFAULT_WINDOW.years
COVERAGE = "coverage_maps"
RESISTANCE = "pathogen_antibiotic_coverage"
CELL_KEY = ("report_year", "raw_infection_type")


@pytest.fixture(params=["usual", "awkward", "empty"])
def folder(request, datasets) -> str:
    return datasets[request.param]


def read_rows_with_rates(folder: str, *required_columns: str) -> list[dict]:
    rows = read_window_rows(folder, RESISTANCE)
    return [
        row
        for row in rows
        if all(map(row.get, required_columns)) and finite_values([row], "rate_median")
    ]


def test_quartiles_are_within_rank_error(spark, folder):
    cells = group_rows(read_window_rows(folder, COVERAGE), *CELL_KEY)
    groups = {
        key: sorted(finite_values(rows, "bcis_per_million"))
        for key, rows in cells.items()
    }
    actual = queries.approx_density_quantiles(spark, folder).collect()
    assert_same_rows(
        [(*row[:4], row.density_max) for row in actual],
        [
            (*key, len(values), values[0], values[-1])
            for key, values in groups.items()
            if values
        ],
    )
    for row in actual:
        values, tolerance = groups[row[:2]], 0.01 * row.value_count + 1
        for probability, quartile in zip((0.25, 0.5, 0.75), row[4:7]):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_merged_sketches_approximate_exact_distinct_counts(spark, folder):
    pair_key = ("pathogen_name", "antibiotic_name")
    rows = [
        row for row in read_window_rows(folder, RESISTANCE) if row["antibiotic_name"]
    ]
    rows = [row for row in rows if row["pathogen_name"] is not None]
    spans = queries.approx_distinct_members(spark, folder).collect()
    assert sorted(row[:2] for row in spans) == [
        *itertools.combinations_with_replacement(YEARS, 2)
    ]
    for span in spans:
        span_rows = [
            row
            for row in rows
            if span.first_year <= row["report_year"] <= span.last_year
        ]
        assert span.row_count == len(span_rows)
        exact = (
            len(group_rows(span_rows, "pathogen_name")),
            len(group_rows(span_rows, *pair_key)),
        )
        assert (span.pathogens, span.pairs) == pytest.approx(exact, rel=0.05)


def sigma_clip(values: list[float]) -> tuple:
    inliers, iterations = values, 0
    while True:
        log_values = [math.log(value) for value in inliers]
        log_mean, threshold = statistics.mean(log_values), 3 * statistics.pstdev(
            log_values
        )
        next_inliers = [
            value
            for value in inliers
            if abs(math.log(value) - log_mean) <= threshold + 1e-12
        ]
        if next_inliers == inliers:
            return (
                len(values),
                len(inliers),
                iterations,
                statistics.mean(values),
                statistics.mean(inliers),
            )
        inliers, iterations = next_inliers, iterations + 1


def test_clipping_matches_brute_force(spark, folder):
    expected = []
    for key, rows in group_rows(read_window_rows(folder, COVERAGE), *CELL_KEY).items():
        if values := [
            value for value in finite_values(rows, "bcis_per_million") if value > 0
        ]:
            expected.append((*key, *sigma_clip(values)))
    assert_same_rows(queries.clipped_testing_density(spark, folder), expected)


def test_clipping_removes_outliers_iteratively_and_keeps_boundary_value(spark):
    groups = {
        "nested": [1.0] * 30 + [2.0 ** (3**power) for power in range(5)],
        "on the limit": [5.0] * 9 + [700.0],
        "all equal": [0.75] * 20,
    }
    rows = [
        {"report_year": 2020, "raw_infection_type": name, "bcis_per_million": value}
        for name, values in groups.items()
        for value in values
    ]
    result_df = density.compute_sigma_clipped_density(frame(spark, COVERAGE, rows))
    assert_same_rows(
        result_df.select("raw_infection_type", "kept_count", "rounds"),
        [("nested", 30, 5), ("on the limit", 10, 0), ("all equal", 20, 0)],
    )


def test_bootstrap_intervals_match_normal_approximation(spark, folder):
    cells = group_rows(
        read_rows_with_rates(folder, "antibiotic_name"), "report_year", "specimen"
    )
    actual = queries.resistance_bootstrap_interval(spark, folder).collect()
    expected = [
        (*key, len(rows), mean_of(rows, "rate_median")) for key, rows in cells.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        values = finite_values(cells[row[:2]], "rate_median")
        assert (
            min(values) - 1e-9
            <= row.interval_low
            <= row.interval_high
            <= max(values) + 1e-9
        )
        if len(values) >= 100:
            std_error = statistics.pstdev(values) / math.sqrt(len(values))
            normal_interval = (
                row.resistance_avg - 1.96 * std_error,
                row.resistance_avg + 1.96 * std_error,
            )
            assert row[4:] == pytest.approx(normal_interval, abs=std_error)


def test_bootstrap_upper_bound_is_stable_with_one_extreme_outlier(spark):
    """The outlier dominates the mean, and 97.5% of resamples contain it at most three times."""
    df = spark.range(40 * 5000).selectExpr(
        "2020 AS report_year",
        "string(id div 5000) AS specimen",
        "'Velomycin' AS antibiotic_name",
        "float(if(id % 5000 = 0, 5e9, id % 50)) AS rate_median",
    )
    upper_bounds = [
        row.interval_high for row in bootstrap.bootstrap_mean_intervals(df).collect()
    ]
    assert upper_bounds == pytest.approx([3e6] * 40, rel=0.05)


def test_bootstrap_resamples_do_not_depend_on_partitioning(spark, datasets):
    source_df = read_table(spark, datasets["tiny"], RESISTANCE)
    baseline_df, repartitioned_df = (
        bootstrap.bootstrap_mean_intervals(df)
        for df in (source_df, source_df.repartition(5))
    )
    assert_same_rows(baseline_df, repartitioned_df.collect())


@pytest.mark.parametrize("dataset", ["tiny", "awkward", "empty"])
def test_year_effects_match_full_least_squares_fit(spark, datasets, dataset):
    rows = read_rows_with_rates(datasets[dataset], *trends.SERIES_KEY)
    expected = []
    if rows:
        design_matrix, rates = [], []
        by_series = group_rows(rows, *trends.SERIES_KEY)
        for series, series_rows in by_series.items():
            for row in series_rows:
                year_dummies = [row["report_year"] == year for year in YEARS[1:]]
                design_matrix.append(
                    year_dummies + [series == other for other in by_series]
                )
                rates.append(row["rate_median"])
        effects = [
            0.0,
            *np.linalg.lstsq(np.array(design_matrix, float), rates)[0].tolist(),
        ]
        by_year = [
            [row for row in rows if row["report_year"] == year] for year in YEARS
        ]
        means = [mean_of(year_rows, "rate_median") for year_rows in by_year]
        adjusted = [means[0] + effect for effect in effects]
        expected = zip(YEARS, map(len, by_year), means, effects, adjusted)
    assert_same_rows(queries.mix_adjusted_trend(spark, datasets[dataset]), expected)


def test_year_effect_is_null_unless_series_connect_it_to_base_year(spark):
    series = {"specimen": "BLOOD", "antibiotic_name": "Velomycin"}
    points = [
        ("a", 2020, 10),
        ("a", 2023, 13),
        ("b", 2023, 50),
        ("b", 2021, 45),
        ("c", 2022, 7),
    ]
    rows = [
        dict(zip(["pathogen_name", "report_year", "rate_median"], p), **series)
        for p in points
    ]
    fitted_df = trends.compute_mix_adjusted_rates(frame(spark, RESISTANCE, rows))
    assert_same_rows(
        fitted_df.select("report_year", "year_effect"),
        [(2020, 0.0), (2021, -2.0), (2022, None), (2023, 3.0)],
    )


def test_imputation_is_no_worse_than_mean_of_other_years(spark, folder):
    cells = group_rows(
        read_rows_with_rates(folder, *trends.SERIES_KEY),
        *trends.SERIES_KEY,
        "report_year",
    )
    observed = {key: mean_of(rows, "rate_median") for key, rows in cells.items()}
    grid = [(*series, year) for series in {key[:3] for key in cells} for year in YEARS]
    actual = queries.resistance_imputation(spark, folder).collect()
    assert_same_rows(
        [row[:5] for row in actual], [(*key, observed.get(key)) for key in grid]
    )
    for row in actual:
        assert 0 <= row.estimate <= 100
        assert row.filled == (row.estimate if row.observed is None else row.observed)
    if len(observed) < 500:
        return

    def predict_baseline(key: tuple) -> float:
        other_year_keys = [(*key[:3], year) for year in YEARS if year != key[3]]
        other_year_rates = [
            observed[cell] for cell in other_year_keys if cell in observed
        ]
        return np.mean(
            other_year_rates
            or [rate for cell, rate in observed.items() if cell[3] != key[3]]
        )

    squared_error = sum(
        (row.estimate - row.observed) ** 2 for row in actual if row.observed is not None
    )
    assert squared_error <= sum(
        (predict_baseline(key) - rate) ** 2 for key, rate in observed.items()
    )


def test_imputation_does_not_leak_target_year(spark, datasets):
    source_df = read_table(spark, datasets["tiny"], RESISTANCE)
    perturbed_df = source_df.withColumn(
        "rate_median", expr("rate_median * if(report_year = 2021, 9F, 1F)")
    )
    before_df, after_df = (
        imputation.impute_years(df)
        .filter("report_year = 2021")
        .drop("observed", "filled")
        for df in (source_df, perturbed_df)
    )
    assert_same_rows(after_df, before_df.collect())


def test_imputation_is_robust_to_outlier_in_another_series(spark, datasets):
    source_df = read_table(spark, datasets["tiny"], RESISTANCE)
    outlier = dict.fromkeys(trends.SERIES_KEY, "made up") | {
        "report_year": 2020,
        "rate_median": 1e11,
    }
    before, after = (
        {row[:4]: row.estimate for row in imputation.impute_years(df).collect()}
        for df in (source_df, source_df.union(frame(spark, RESISTANCE, [outlier])))
    )
    assert max(abs(after[cell] - before[cell]) for cell in before) < 1


def test_gap_risk_error_is_comparable_to_transition_rate_baseline(spark, folder):
    cells = group_rows(read_window_rows(folder, COVERAGE), "area_name", "report_year")
    areas = {area for area, year in cells if area is not None and year < 2023}
    states = [
        (area, *(is_coverage_gap(cells.get((area, y), [])) for y in YEARS[-3:]))
        for area in areas
    ]
    actual = queries.gap_risk_model(spark, folder).collect()
    assert_same_rows([row[:4] for row in actual], states)
    assert all(0 <= row.gap_risk <= 1 for row in actual)
    if len(actual) >= 200:
        transition_rates = {
            state: np.mean([r.gap_2022 for r in actual if r.gap_2021 == state])
            for state in (0, 1)
        }
        squared_error = sum((row.gap_risk - row.gap_2023) ** 2 for row in actual)
        assert squared_error <= 1.1 * sum(
            (transition_rates[row.gap_2022] - row.gap_2023) ** 2 for row in actual
        )


def test_gap_risk_does_not_leak_test_year(spark, datasets):
    source_df = read_table(spark, datasets["usual"], COVERAGE)
    before_df, after_df = (
        gap_risk.backtest_gap_risk(df).select("area_name", "gap_risk")
        for df in (source_df, source_df.filter("report_year != 2023"))
    )
    assert_same_rows(after_df, before_df.collect())


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    groups = (points[labels == label] for label in set(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def test_clusters_converge_and_fit_no_worse_than_quadrants(spark, folder):
    features = []
    for (area,), rows in group_rows(
        read_window_rows(folder, COVERAGE), "area_name"
    ).items():
        ast_rate = ratio_of(rows, "isolates_with_ast", "total_isolates")
        volume = mean_of(rows, "bcis_per_million")
        if None not in (area, ast_rate, volume) and sum_of(rows, "total_isolates") > 0:
            features.append((area, *np.clip([ast_rate, volume / 500], 0, 1).tolist()))
    actual = queries.area_profile_clusters(spark, folder).collect()
    assert_same_rows([row[:3] for row in actual], features)
    if actual:
        points = np.array([r[1:3] for r in actual])
        labels = np.array([r.cluster_id for r in actual])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.98
        assert within_cluster_sum_of_squares(
            points, labels
        ) <= within_cluster_sum_of_squares(
            points, (points > points.mean(axis=0)) @ [2, 1]
        )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_collinear_points_yield_one_cluster_per_distinct_point(spark, distinct):
    points = [(0.5, step / 4) for step in range(distinct)] + [(0.5, 0.0)] * 300
    result_df = clusters.assign_clusters(
        spark.createDataFrame(points, "diligence double, volume double")
    )
    assert result_df.select("cluster_id").distinct().count() == distinct
