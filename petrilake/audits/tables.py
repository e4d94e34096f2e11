"""Audits of the silver tables, to run before they are loaded into the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, struct

from petrilake.functions import measures
from petrilake.functions.arithmetic import nullify_non_finite_floats
from petrilake.model import CAPACITY_FACT, COVERAGE_FACT, FACTS, AMR_FACT, Fact
from petrilake.operators.grids import (
    aggregate_to_rows,
    alias_columns,
    to_struct_array,
    union_by_name,
    sum_by_key,
    years,
)
from petrilake.plans.gold import filter_fact_rows
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import readiness_subquery
from petrilake.rules import VALUE_RULES, Rule, holds, with_verdict
from petrilake.schemas import STATS

KEYED_FACTS = [fact for fact in FACTS if fact.lookups]

# Maps each yearly measure to the columns that count its source rows.
_ROW_COUNT_COLUMNS_BY_MEASURE = {
    "testing_density": ["coverage_rows"],
    "ast_completeness": ["coverage_rows"],
    "reliability_score": ["coverage_rows"],
    "resistance_avg": ["amr_rows"],
    "yoy_change": ["amr_rows"],
    "strict_trend": ["coverage_rows", "amr_rows"],
    "active_reporting": ["capacity_rows"],
}


def count_rule_violations(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, Rule]] = VALUE_RULES,
) -> DataFrame:
    """Count the checked and failed rows per table and rule, scanning each table once."""

    def evaluate_rules(table_name: str) -> DataFrame:
        rule_counts = (
            {
                "table_name": table_name,
                "rule_name": rule_name,
                "checked_rows": count(holds(rule)),
                "failed_rows": count_if(~holds(rule)),
            }
            for rule_name, rule in rules[table_name].items()
        )
        return aggregate_to_rows(
            nullify_non_finite_floats(tables[table_name]), [], rule_counts
        )

    return union_by_name(*map(evaluate_rules, rules))


def compare_screened_measures(
    coverage: DataFrame,
    resistance: DataFrame,
    reporting: DataFrame,
    indicators: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each yearly measure over all rows and over only the rows with no rule violations.

    ``row_count`` and ``impossible_rows`` count that year's total and invalid rows in the measure's
    source facts.
    """
    year = col("report_year")
    is_valid = col("is_possible")
    is_current_year = col("is_own")

    def aggregate_fact(df: DataFrame, fact: Fact, parts: measures.Parts) -> DataFrame:
        validated = with_verdict(filter_fact_rows(df, fact, window), fact.source)
        return sum_by_key(validated, [year, is_valid], parts).withColumn(
            "is_own", lit(True)
        )

    def build_base_measures(condition: Column) -> Column:
        return struct(
            measures.testing_density(is_current_year & condition).alias("density"),
            measures.ast_completeness(is_current_year & condition).alias(
                "completeness"
            ),
            measures.resistance_avg(is_current_year & condition).alias("rate"),
            measures.resistance_avg(~is_current_year & condition).alias("previous"),
            measures.active_reporting(is_current_year & condition).alias("active"),
        )

    def derive_measures(base: Column) -> dict[str, Column]:
        score = measures.reliability_score(
            "readiness", base.completeness, base.density, policy
        )
        return {
            "testing_density": base.density,
            "ast_completeness": base.completeness,
            "reliability_score": score,
            "resistance_avg": base.rate,
            "yoy_change": measures.yoy_change(base.rate, base.previous),
            "strict_trend": measures.strict_trend(base.rate, score, policy),
            "active_reporting": base.active,
        }

    resistance_totals = aggregate_fact(
        resistance, AMR_FACT, measures.resistance_parts()
    )
    fact_totals = union_by_name(
        years(coverage.sparkSession, window),
        aggregate_fact(coverage, COVERAGE_FACT, measures.coverage_parts()),
        aggregate_fact(reporting, CAPACITY_FACT, measures.capacity_parts()),
        resistance_totals,
        resistance_totals.withColumns({"report_year": year + 1, "is_own": lit(False)}),
    )

    def count_source_rows(condition: Column) -> Column:
        counts = (
            sum(measures.sum_counts(column, condition) for column in columns)
            for columns in _ROW_COUNT_COLUMNS_BY_MEASURE.values()
        )
        return struct(*alias_columns(dict(zip(_ROW_COUNT_COLUMNS_BY_MEASURE, counts))))

    yearly_measures = (
        fact_totals.filter(window.covers())
        .groupBy(year)
        .agg(
            count_source_rows(is_current_year).alias("rows"),
            count_source_rows(is_current_year & ~is_valid).alias("impossible"),
            build_base_measures(lit(True)).alias("loaded"),
            build_base_measures(is_valid).alias("kept"),
        )
        .withColumn("readiness", readiness_subquery(indicators))
    )
    as_loaded = derive_measures(col("loaded"))
    screened = derive_measures(col("kept"))
    comparisons = to_struct_array(
        {
            "measure": name,
            "row_count": col("rows")[name],
            "impossible_rows": col("impossible")[name],
            "as_loaded": as_loaded[name],
            "screened": screened[name],
        }
        for name in _ROW_COUNT_COLUMNS_BY_MEASURE
    )
    return yearly_measures.select(year, inline(comparisons))


def find_duplicate_grains(resistance: DataFrame) -> DataFrame:
    """Find duplicate grain keys in the resistance rows. ``versions`` exceeds 1 if values conflict."""
    grain_cols = ["report_year", "specimen", "pathogen_name", "antibiotic_name"]
    return (
        nullify_non_finite_floats(resistance)
        .groupBy(*grain_cols, *STATS)
        .count()
        .groupBy(grain_cols)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            F.min("rate_median").alias("least_median"),
            F.max("rate_median").alias("greatest_median"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphan_members(
    tables: Mapping[str, DataFrame], window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find names with no matching dimension key and count their rows in the reporting window.

    Each lookup column is reduced to its distinct names first, so no fact row is ever joined.
    """

    def count_lookup_names(fact: Fact, column: str) -> DataFrame:
        dimension = fact.lookups[column]
        creates_member = dimension.admits(col("orphan_name")) & (
            dimension.source == fact.source
        )
        labels = {
            "table_name": fact.source,
            "column_name": column,
            "dimension": dimension.table,
        }
        return (
            tables[fact.source]
            .groupBy(col(column).alias("orphan_name"))
            .agg(count_if(window.covers()).alias("row_count"))
            .select("*", creates_member.alias("makes_member"), *alias_columns(labels))
        )

    name_counts = union_by_name(
        *(
            count_lookup_names(fact, column)
            for fact in KEYED_FACTS
            for column in fact.lookups
        )
    )
    # Each name has one row per table here, so the window partitions are tiny.
    is_member = F.max("makes_member").over(
        Window.partitionBy("dimension", "orphan_name")
    )
    return (
        name_counts.withColumn("is_member", is_member)
        .filter(~col("is_member") & (col("row_count") > 0))
        .select("table_name", "column_name", "orphan_name", "row_count")
    )


def reconcile_isolate_totals(
    macro: DataFrame,
    pathogens: DataFrame,
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compare isolate totals per year and specimen across the macro, pathogen and area reports."""
    group_cols = ["report_year", "specimen"]
    reported = union_by_name(
        macro.select(*group_cols, col("total_bcis").alias("macro_total")),
        pathogens.select(*group_cols, col("total_bcis").alias("pathogen_total")),
        coverage.withColumnRenamed("raw_infection_type", "specimen").select(
            *group_cols, col("total_isolates").alias("area_total")
        ),
    )
    total_cols = {name: name for name in reported.columns if name not in group_cols}
    return sum_by_key(
        reported.filter(window.covers()), group_cols, total_cols
    ).withColumns(
        {
            "pathogen_difference": col("pathogen_total") - col("macro_total"),
            "area_difference": col("area_total") - col("macro_total"),
        }
    )
