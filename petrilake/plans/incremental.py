"""Incremental loads: upsert silver rows, add new dimension members and reload a single year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType

from petrilake.functions.arithmetic import nullify_non_finite_floats, or_zero
from petrilake.model import YEARLY_FACTS, Dimension, Fact, get_fact_dimensions
from petrilake.operators.grids import years
from petrilake.operators.joins import SizedTable, semi_join, measure_table, pinned
from petrilake.operators.keys import assign_surrogate_keys
from petrilake.plans.gold import build_fact, get_dimension_members
from petrilake.plans.silver import parse_coverage
from petrilake.policy import ReportingWindow
from petrilake.schemas import SILVER, TEXT
from petrilake.session import run_concurrently
from petrilake.sources.deliveries import explode_delivery_lines
from petrilake.sources.families import MAPS, filter_by_family
from petrilake.sources.tables import Layer
from petrilake.sources.versioned import KeyedTable
from petrilake.sources.workspace import checkpoint

COVERAGE_KEY = ["report_year", "raw_infection_type", "area_name"]


def parse_delivered_coverage(deliveries: DataFrame) -> DataFrame:
    """Parse coverage records from all deliveries, including superseded ones."""
    return parse_coverage(explode_delivery_lines(filter_by_family(deliveries, MAPS)))


class MergedCoverage:
    """A coverage table that deliveries are upserted into by year, infection type and area.

    ``merge_action`` records each row's origin: ``kept`` from the initial load, or ``updated`` or
    ``inserted`` by a merge. A merge writes only the incoming keys, so merging one network's
    release is cheap regardless of table size.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = StructType(
            [*SILVER["coverage_maps"], StructField("merge_action", TEXT)]
        )
        self._table = KeyedTable(spark, location, schema, COVERAGE_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def store(self, coverage: DataFrame) -> None:
        self._table.overwrite(
            nullify_non_finite_floats(coverage).withColumn("merge_action", lit("kept"))
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the latest record per key, replacing all its existing rows. No key is deleted."""
        value_columns = [
            name for name in SILVER["coverage_maps"].names if name not in COVERAGE_KEY
        ]
        latest_struct = F.max(
            struct("landed_at", "drop_id", "line_no", *value_columns)
        ).alias("last")
        incoming = parse_delivered_coverage(deliveries).filter(
            col("report_year").isNotNull()
        )
        latest_records = checkpoint(
            incoming.groupBy(COVERAGE_KEY)
            .agg(latest_struct)
            .select(*COVERAGE_KEY, "last.*")
        )
        incoming_keys = measure_table(latest_records.select(COVERAGE_KEY))
        matched_keys = semi_join(
            self._table.read_around(latest_records).select(COVERAGE_KEY), incoming_keys
        )
        updated_keys = matched_keys.distinct().withColumn(
            "merge_action", lit("updated")
        )
        upserts = latest_records.join(updated_keys, COVERAGE_KEY, "left").fillna(
            {"merge_action": "inserted"}
        )
        self._table.replace(incoming_keys.rows, upserts)


def extend_dimension(gold: Layer, dimension: Dimension, df: DataFrame) -> SizedTable:
    """Append new members from ``df`` to a stored dimension and return the full dimension.

    New members get the next surrogate keys in code point order. Existing keys never change, so
    stored facts remain valid.
    """
    existing = measure_table(gold.read(dimension.table))
    new_members = pinned(
        get_dimension_members(df, dimension).join(
            existing.rows, dimension.name, "left_anti"
        )
    )
    if not new_members.count:
        return existing
    (max_key,) = existing.rows.agg(or_zero(F.max(dimension.key))).first()
    inserts = assign_surrogate_keys(new_members.rows, dimension.key, after=max_key)
    gold.append(dimension.table, inserts.rows)
    dimension_df = gold.read(dimension.table)
    return SizedTable(
        dimension_df,
        existing.count + inserts.count,
        existing.size_bytes + inserts.size_bytes,
    )


def load_year(
    silver: Layer, gold: Layer, year: int, facts: tuple[Fact, ...] = YEARLY_FACTS
) -> None:
    """Overwrite one year's partition of each fact table, leaving other years' files untouched.

    The year's new members are added to the dimensions first. The load is idempotent.
    """
    spark = gold.spark
    year_window = ReportingWindow(year, year)
    referenced_dims = get_fact_dimensions(facts)

    def add_new_members(dimension: Dimension) -> SizedTable:
        return extend_dimension(
            gold, dimension, silver.read(dimension.source).filter(year_window.covers())
        )

    dimensions = dict(
        zip(referenced_dims, run_concurrently(spark, add_new_members, referenced_dims))
    )

    def overwrite_partition(fact: Fact) -> None:
        fact_df = build_fact(silver.read(fact.source), fact, dimensions, year_window)
        gold.replace_year(fact.table, fact_df, year)

    run_concurrently(spark, overwrite_partition, facts)
    if (
        gold.has("dim_year")
        and gold.read("dim_year").filter(year_window.covers()).isEmpty()
    ):
        gold.append("dim_year", years(spark, year_window))
