"""Measures updated incrementally from streams of silver rows.

Corrections can arrive years late and must still be included, so there is no watermark. The state is
a few sums per group, and each batch writes only the groups it changed. Spark fixes the number of
state partitions on the first run, using the session's ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from petrilake.functions import measures
from petrilake.functions.arithmetic import finite_or_null
from petrilake.model import INFECTION
from petrilake.operators.grids import alias_columns
from petrilake.operators.joins import SizedTable, lookup_join, measure_table
from petrilake.plans.gold import build_dimension
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import (
    coverage_measures,
    prepare_coverage,
    prepare_resistance,
)
from petrilake.schemas import DOUBLE, FLOAT, INT, LONG, TEXT, schema
from petrilake.sources.tables import Layer
from petrilake.streaming.job import TableJob


class GapMonitor(TableJob):
    """Tracks the areas and years in a critical gap, removing them when new rows close the gap."""

    schema = schema(
        area_name=TEXT,
        report_year=INT,
        row_count=LONG,
        testing_density=DOUBLE,
        ast_completeness=DOUBLE,
    )
    key = ["area_name", "report_year"]

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window: ReportingWindow = DEFAULT_WINDOW,
        policy: ReliabilityPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, location)
        self._window, self._policy = window, policy

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            prepare_coverage(stream_df, self._window)
            .filter(col("area_name").isNotNull())
            .groupBy("area_name", "report_year")
            .agg(count("*").alias("row_count"), *alias_columns(coverage_measures()))
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_gap = measures.is_gap("testing_density", "ast_completeness", self._policy)
        self.table.replace(batch_df, batch_df.filter(is_gap), batch_id)


class ResistanceTrend(TableJob):
    """Aggregates resistance by year, infection key and antibiotic.

    The aggregation state depends on stable keys, so the infection dimension is built from
    ``coverage`` on the first run and stored with the job. Later runs reuse those keys even if
    ``coverage`` has changed.
    """

    schema = schema(
        report_year=INT,
        infection_id=INT,
        antibiotic_name=TEXT,
        row_count=LONG,
        resistance_avg=DOUBLE,
        lowest_rate=FLOAT,
        highest_rate=FLOAT,
    )
    key = ["report_year", "infection_id", "antibiotic_name"]

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        coverage: DataFrame,
        window: ReportingWindow = DEFAULT_WINDOW,
    ) -> None:
        super().__init__(spark, location)
        self._coverage, self._window = coverage, window

    def _infections(self) -> SizedTable:
        job_layer = Layer(self.spark, self.location)
        if not job_layer.has(INFECTION.table):
            job_layer.overwrite(
                INFECTION.table, build_dimension(self._coverage, INFECTION).rows
            )
        return measure_table(job_layer.read(INFECTION.table))

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            prepare_resistance(stream_df, self._window),
            self._infections().renamed(INFECTION.name, "specimen"),
            ["specimen"],
            usage=self._coverage.withColumnRenamed(INFECTION.name, "specimen"),
        )
        return joined_df.groupBy(self.key).agg(
            count("*").alias("row_count"),
            measures.resistance_avg().alias("resistance_avg"),
            F.min(finite_or_null("rate_min")).alias("lowest_rate"),
            F.max(finite_or_null("rate_max")).alias("highest_rate"),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df, batch_df, batch_id)
