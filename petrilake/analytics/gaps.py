"""Identify missing or weak surveillance coverage and track it across years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    posexplode,
    when,
)

from petrilake.analytics.volume import filter_reported_isolates
from petrilake.functions import measures
from petrilake.functions.arithmetic import or_zero, safe_divide
from petrilake.operators import grids
from petrilake.operators.grids import aggregate_by_year, in_year
from petrilake.operators.joins import lookup_join
from petrilake.operators.keys import assign_surrogate_keys
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.coverage import with_reliability
from petrilake.reports.inputs import (
    coverage_measures,
    prepare_all_area_coverage,
    prepare_coverage,
)

_HAS_AREA_NAME = "area_name IS NOT NULL"


def find_blind_spots(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    min_tested_percent: int = 80,
) -> DataFrame:
    """Find areas whose latest listed year is ``silent`` (no isolates) or ``weak`` (undertested)."""
    isolates = or_zero(F.sum("total_isolates"))
    tested = or_zero(F.sum("isolates_with_ast"))
    state_expr = (
        when(isolates <= 0, "silent")
        .when(tested * 100 >= isolates * min_tested_percent, "good")
        .otherwise("weak")
    )
    area_years_df = (
        coverage.filter(window.covers())
        .filter(_HAS_AREA_NAME)
        .groupBy("area_name", "report_year")
        .agg(state_expr.alias("state"))
    )

    def last_year_in_state(state: str) -> Column:
        return F.max(when(col("state") == state, col("report_year")))

    latest_year = F.max("report_year")
    failing_state = coalesce(
        *(
            when(last_year_in_state(state) == latest_year, state)
            for state in ("silent", "weak")
        )
    )
    areas_df = area_years_df.groupBy("area_name").agg(
        latest_year.alias("latest_year"),
        failing_state.alias("latest_state"),
        *(
            count_if(col("state") == state).cast("int").alias(f"{state}_years")
            for state in ("silent", "weak", "good")
        ),
        last_year_in_state("good").alias("last_good_year"),
    )
    return areas_df.filter(col("latest_state").isNotNull())


def find_missing_cells(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find each area, infection type and year with no isolates: ``absent``, ``blank`` or ``zero``."""
    area_col = "area_name"
    type_col = "raw_infection_type"
    infection_types = assign_surrogate_keys(
        coverage.select(type_col).filter(col(type_col) != "").distinct(), "kind_no"
    )
    named_areas_df = coverage.filter(col(area_col) != "")
    key_grid_df = grids.explode_key_range(
        named_areas_df.select(area_col).distinct(), "kind_no", 1, infection_types.count
    )
    expected_df = lookup_join(key_grid_df, infection_types, ["kind_no"])
    reported_df = named_areas_df.filter(window.covers() & (col(type_col) != ""))

    def classify_cell(year: int) -> grids.Record:
        max_isolates = F.max(when(in_year(year), col("total_isolates")))
        is_absent = count_if(in_year(year)) == 0
        missing_kind = (
            when(is_absent, "absent")
            .when(max_isolates.isNull(), "blank")
            .when(max_isolates <= 0, "zero")
        )
        return {"missing_kind": missing_kind}

    cells_df = aggregate_by_year(
        grids.union_by_name(expected_df, reported_df),
        [area_col, type_col],
        window,
        classify_cell,
    )
    return cells_df.filter(col("missing_kind").isNotNull())


def find_reporting_streaks(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find runs of consecutive years with reported isolates per area and infection type."""
    series_key = ["area_name", "raw_infection_type"]
    # One row per series and year. Later steps reuse this partitioning, so there is only one shuffle.
    yearly_df = aggregate_by_year(
        filter_reported_isolates(coverage, window),
        series_key,
        window,
        lambda year: {"isolates": measures.total("total_isolates", in_year(year))},
    ).filter(col("isolates").isNotNull())
    row_number = F.row_number().over(
        Window.partitionBy(series_key).orderBy("report_year")
    )
    return (
        yearly_df.withColumn("run", col("report_year") - row_number)
        .groupBy(*series_key, "run")
        .agg(
            F.min("report_year").alias("first_year"),
            F.max("report_year").alias("last_year"),
            count("*").cast("int").alias("run_years"),
            F.sum("isolates").alias("isolates"),
            (F.max("report_year") == window.last).alias("is_current"),
        )
        .drop("run")
    )


def gap_state(year: int, policy: ReliabilityPolicy) -> Column:
    """Return an aggregate that classifies an area's year as ``absent``, ``gap`` or ``covered``."""
    is_gap = measures.is_gap(*coverage_measures(in_year(year)).values(), policy)
    return (
        when(count_if(in_year(year)) == 0, "absent")
        .when(is_gap, "gap")
        .otherwise("covered")
    )


def count_state_transitions(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count areas per year-over-year transition between ``absent``, ``gap`` and ``covered``."""
    states = array(*(gap_state(year, policy) for year in window.years)).alias("states")
    transitions_df = (
        prepare_all_area_coverage(coverage, window)
        .filter(_HAS_AREA_NAME)
        .groupBy("area_name")
        .agg(states)
        .select("states", posexplode("states").alias("place", "to_state"))
        .filter(col("place") > 0)
        .groupBy(
            (col("place") + window.first).alias("report_year"),
            get("states", col("place") - 1).alias("from_state"),
            "to_state",
        )
        .agg(count("*").alias("areas"))
    )
    from_state_total = F.sum("areas").over(
        Window.partitionBy("report_year", "from_state")
    )
    return transitions_df.withColumn(
        "from_share", safe_divide("areas", from_state_total)
    )


def sweep_reliability_floors(
    coverage: DataFrame,
    indicators: DataFrame,
    floors: Sequence[int] = range(0, 101, 10),
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the areas and isolates that pass the reliability mask per year and candidate floor."""
    area_years_df = (
        prepare_coverage(coverage, window)
        .filter(_HAS_AREA_NAME)
        .groupBy("report_year", "area_name")
        .agg(
            measures.total("isolates").alias("isolates"),
            *grids.alias_columns(coverage_measures()),
        )
    )
    scored_df = grids.union_by_name(
        with_reliability(area_years_df, indicators, policy),
        grids.years(coverage.sparkSession, window),
    )

    def build_floor_metrics(floor: int) -> grids.Record:
        meets_floor = col("reliability_score") >= floor
        isolates_kept = measures.sum_counts("isolates", meets_floor)
        return {
            "score_floor": floor,
            "areas_kept": count_if(meets_floor),
            "areas_masked": count_if(~meets_floor),
            "isolates_kept": isolates_kept,
            "isolate_share": safe_divide(isolates_kept, F.sum("isolates")),
        }

    return grids.aggregate_to_rows(
        scored_df, ["report_year"], map(build_floor_metrics, floors)
    )
