"""Full history of the silver coverage table, stored with SCD Type 2 validity intervals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    to_date,
    to_timestamp_ntz,
)

from petrilake.operators.grids import union_by_name
from petrilake.operators.joins import lookup_join, measure_table
from petrilake.operators.ordered import Ordering, integer_block, running_sums
from petrilake.plans.silver import parse_coverage
from petrilake.schemas import SILVER
from petrilake.sources.deliveries import explode_delivery_lines
from petrilake.sources.families import MAPS, filter_by_family
from petrilake.sources.landing import LandingZone
from petrilake.sources.tables import Layer
from petrilake.sources.workspace import checkpoint

_TABLE = "coverage_history"
_ROW_COLUMNS = ("file_path", *SILVER["coverage_maps"].names)


def _get_delivery_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per path and landing time, with a 1-based version ``state_no``."""
    latest_deliveries = deliveries.groupBy("file_path", "landed_at").agg(
        F.max("drop_id").alias("drop_id")
    )
    time_order = Ordering(("file_path",), to_date("landed_at"), "landed_at")
    return checkpoint(
        running_sums(latest_deliveries, time_order, state_no=lit(1)).drop(
            "state_no_total"
        )
    )


def _runs(row_counts: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` version of each run in which a row's count is unchanged.

    Uses gaps and islands: within a run of consecutive versions, the version number minus the row's
    running count of versions is constant.
    """
    version_order = Ordering(
        (*_ROW_COLUMNS, "copies"), integer_block(col("state_no")), "state_no"
    )
    return (
        running_sums(row_counts, version_order, seen=lit(1))
        .groupBy(*_ROW_COLUMNS, "copies", (col("state_no") - col("seen")).alias("run"))
        .agg(F.min("state_no").alias("first"), F.max("state_no").alias("last"))
    )


class CoverageHistory:
    """The coverage history table. Each row is stored once per interval in which it is unchanged."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._tables = Layer(spark, location)

    def rebuild(self, landing: LandingZone, deliveries: DataFrame) -> None:
        """Rebuild the history from the initial landing files and all subsequent deliveries.

        Each delivery replaces its entire file. Ties on landing time go to the highest ``drop_id``,
        which is the last one registered.
        """
        deliveries = filter_by_family(deliveries, MAPS)
        versions = _get_delivery_versions(deliveries)
        versioned = lookup_join(
            deliveries,
            measure_table(versions.select("drop_id", "state_no")),
            ["drop_id"],
        )
        lines = union_by_name(
            landing.numbered_lines(MAPS).withColumn("state_no", lit(0)),
            explode_delivery_lines(
                versioned.dropna().select("file_path", "state_no", "file_text")
            ),
        )
        row_counts = (
            parse_coverage(lines)
            .groupBy(*_ROW_COLUMNS, "state_no")
            .agg(count("*").alias("copies"))
        )
        history = checkpoint(_runs(checkpoint(row_counts)))
        for version_col, offset, validity_col in (
            ("first", 0, "valid_from"),
            ("last", 1, "valid_to"),
        ):
            version_times = versions.select(
                "file_path", col("state_no") - offset, "landed_at"
            )
            join_keys = ["file_path", version_col]
            history = lookup_join(
                history,
                measure_table(version_times.toDF(*join_keys, validity_col)),
                join_keys,
            )
        self._tables.overwrite(_TABLE, history)

    def read(self) -> DataFrame:
        """Return history rows with their count in ``copies``, valid in ``[valid_from, valid_to)``.

        A null ``valid_from`` means the row was in the initial landing file. A null ``valid_to``
        means it is still current.
        """
        return self._tables.read(_TABLE)

    def as_of(self, timestamp: datetime | str) -> DataFrame:
        """Return a snapshot of the silver coverage table as of a UTC timestamp."""
        as_of_ts = to_timestamp_ntz(lit(str(timestamp)))
        has_started = coalesce(col("valid_from") <= as_of_ts, lit(True))
        has_expired = coalesce(col("valid_to") <= as_of_ts, lit(False))
        copy_index = explode(sequence(lit(1), "copies"))
        snapshot = (
            self.read()
            .filter(has_started & ~has_expired)
            .withColumn("copy", copy_index)
        )
        return snapshot.select(SILVER["coverage_maps"].names)
