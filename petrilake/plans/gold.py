"""Gold layer job: builds five dimensions and five fact tables from the silver tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petrilake.functions.arithmetic import nullify_non_finite_floats
from petrilake.model import DIMENSIONS, FACTS, Dimension, Fact, get_fact_dimensions
from petrilake.operators.grids import years
from petrilake.operators.joins import SizedTable, lookup_join, measure_table
from petrilake.operators.keys import assign_surrogate_keys
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.rules import with_verdict
from petrilake.session import run_concurrently
from petrilake.sources.tables import Layer

Dimensions = Mapping[Dimension, SizedTable]


class ValidatedLayer(Layer):
    """A silver layer that filters out rows with invalid values on read. Stored data is unchanged."""

    def read(self, name: str) -> DataFrame:
        return (
            with_verdict(super().read(name), name)
            .filter("is_possible")
            .drop("is_possible")
        )


def get_dimension_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct valid member names for a dimension, without filtering by year."""
    return (
        df.select(dimension.name)
        .filter(dimension.admits(col(dimension.name)))
        .distinct()
    )


def build_dimension(df: DataFrame, dimension: Dimension) -> SizedTable:
    """Build a dimension with surrogate keys assigned from 1 in code point order."""
    return assign_surrogate_keys(get_dimension_members(df, dimension), dimension.key)


def filter_fact_rows(df: DataFrame, fact: Fact, window: ReportingWindow) -> DataFrame:
    """Keep silver rows valid for every required dimension and, for yearly facts, in the window."""
    if fact.is_yearly:
        df = df.filter(window.covers())
    for column, dimension in fact.lookups.items():
        if dimension.required:
            df = df.filter(dimension.admits(col(column)))
    return df


def build_fact(
    df: DataFrame,
    fact: Fact,
    dimensions: Dimensions,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Replace natural keys with surrogate keys. Unmatched rows are kept with a null key."""
    fact_df = filtered_df = filter_fact_rows(df, fact, window)
    for column, dimension in fact.lookups.items():
        lookup = dimensions[dimension].renamed(dimension.name, column)
        fact_df = lookup_join(fact_df, lookup, [column], usage=filtered_df)
    return nullify_non_finite_floats(fact_df.select(*fact.columns))


def build_dimensions(silver: Layer, facts: Iterable[Fact]) -> Dimensions:
    """Build the dimensions referenced by the given facts."""
    referenced_dims = get_fact_dimensions(facts)

    def build(dimension: Dimension) -> SizedTable:
        return build_dimension(silver.read(dimension.source), dimension)

    return dict(
        zip(referenced_dims, run_concurrently(silver.spark, build, referenced_dims))
    )


def build_star_schema(
    silver: Layer, facts: Sequence[Fact], window: ReportingWindow = DEFAULT_WINDOW
) -> dict[str, DataFrame]:
    """Build the fact tables and their dimensions, keyed by table name.

    Surrogate keys are regenerated, so these tables must be written together.
    """
    dimensions = build_dimensions(silver, facts)
    fact_tables = {
        fact.table: build_fact(silver.read(fact.source), fact, dimensions, window)
        for fact in facts
    }
    return fact_tables | {
        dimension.table: dim_table.rows for dimension, dim_table in dimensions.items()
    }


def rebuild_stale_tables(
    silver: Layer,
    changed_sources: Collection[str],
    previous_gold: Layer,
    window: ReportingWindow,
) -> dict[str, DataFrame]:
    """Rebuild and return only the ``previous_gold`` tables affected by changed silver tables.

    A fact is stale if its source changed, or if the members of any of its dimensions changed.
    """

    def refresh_dimension(dimension: Dimension) -> tuple[SizedTable, bool]:
        existing = measure_table(previous_gold.read(dimension.table))
        if dimension.source not in changed_sources:
            return existing, False
        rebuilt = build_dimension(silver.read(dimension.source), dimension)
        new_members = rebuilt.rows.join(existing.rows, dimension.name, "left_anti")
        return rebuilt, rebuilt.count != existing.count or not new_members.isEmpty()

    refreshed = dict(
        zip(DIMENSIONS, run_concurrently(silver.spark, refresh_dimension, DIMENSIONS))
    )
    dimensions = {
        dimension: dim_table for dimension, (dim_table, _) in refreshed.items()
    }
    tables = {
        dim.table: dim_table.rows
        for dim, (dim_table, has_changed) in refreshed.items()
        if has_changed
    }
    for fact in FACTS:
        if fact.source in changed_sources or any(
            dim.table in tables for dim in fact.lookups.values()
        ):
            tables[fact.table] = build_fact(
                silver.read(fact.source), fact, dimensions, window
            )
    return tables


def write_gold(gold: Layer, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given gold tables concurrently."""
    run_concurrently(
        gold.spark, lambda name: gold.overwrite(name, tables[name]), tables
    )


def load_gold(
    spark: SparkSession,
    silver: Layer | str,
    location: str,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> Layer:
    """Rebuild the full star schema from ``silver``, overwriting the tables at ``location``."""
    source = Layer(spark, silver) if isinstance(silver, str) else silver
    gold = Layer(spark, location)
    write_gold(
        gold,
        build_star_schema(source, FACTS, window) | {"dim_year": years(spark, window)},
    )
    return gold
