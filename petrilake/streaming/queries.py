"""Entry points that run each streaming job on the available input and return its stored result.

The streaming source is a table's Parquet files. Rerunning a job with the same ``output`` processes
only new files; without ``output``, it starts from scratch in the session's shared directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from petrilake.policy import NEXT_WINDOW
from petrilake.sources.landing import LandingTable
from petrilake.sources.tables import Layer
from petrilake.sources.workspace import new_location
from petrilake.streaming.deliveries import (
    CoverageIngest,
    ReadinessScores,
    RefreshTriggers,
    SignalHistory,
)
from petrilake.streaming.lakehouse import LiveLakehouse
from petrilake.streaming.measures import GapMonitor, ResistanceTrend


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the coverage table, replacing a file's rows whenever that file is redelivered.

    Returns one row per data line of each file's latest delivery. An older delivery that arrives
    late is ignored.
    """
    job = CoverageIngest(spark, output or new_location(spark, "coverage"))
    return job.catch_up(Layer(spark, data_dir).read_stream("export_drops"))


def stream_signal_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each distinct version of the resistance exports to a history table and summarise it.

    The history preserves what was reported before a revision. Returns one row per file; identical
    redeliveries are deduplicated no matter how late they arrive.
    """
    job = SignalHistory(spark, output or new_location(spark, "history"))
    return job.catch_up(Layer(spark, data_dir).read_stream("export_drops"))


def stream_implementation_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each network's readiness scores whenever its indicator report is redelivered.

    Returns one row per indicator in each report's latest delivery. Indicators that are no longer
    in the report are removed.
    """
    job = ReadinessScores(spark, output or new_location(spark, "readiness"))
    return job.catch_up(Layer(spark, data_dir).read_stream("export_drops"))


def stream_refresh_triggers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group deliveries into session windows so a release triggers one refresh, not one per file.

    Returns one row per network and session. A session ends after more than 30 minutes of
    inactivity, and a late delivery may merge two sessions.
    """
    job = RefreshTriggers(spark, output or new_location(spark, "triggers"))
    return job.catch_up(Layer(spark, data_dir).read_stream("export_drops"))


def stream_gap_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the areas and years currently in a critical gap.

    Only areas and years with input rows are included. An entry is removed when later rows close
    the gap.
    """
    job = GapMonitor(spark, output or new_location(spark, "gaps"))
    return job.catch_up(Layer(spark, data_dir).read_stream("coverage_maps"))


def stream_resistance_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the resistance trend for each antibiotic, keyed by the infection dimension.

    Returns one row per year, infection key and antibiotic, with the running mean, min and max rate.
    """
    source = Layer(spark, data_dir)
    location = output or new_location(spark, "trend")
    job = ResistanceTrend(spark, location, source.read("coverage_maps"))
    return job.catch_up(source.read_stream("pathogen_antibiotic_coverage"))


def stream_lakehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Publish both layers to the catalog, refresh them from deliveries, and return control totals.

    Returns one row per layer and table. Tables are registered in ``<catalog>_silver`` and
    ``<catalog>_gold``; by default, ``catalog`` is derived from the job's location.
    """
    source = Layer(spark, data_dir)
    location = output or new_location(spark, "live")
    catalog = catalog or f"lakehouse_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    landing = LandingTable(source.read("landing_lines"))
    job = LiveLakehouse(spark, location, landing, catalog, NEXT_WINDOW)
    return job.catch_up(source.read_stream("export_drops")).drop("text_chars")
