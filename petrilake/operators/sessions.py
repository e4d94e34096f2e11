"""Sessionization of grouped events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from petrilake.operators.joins import with_group_aggregates


def sessionize(
    events: DataFrame,
    group_col: str,
    time_col: str,
    max_gap: timedelta,
    spread: Column | str,
) -> DataFrame:
    """Add ``session_start``. A session ends when the gap to the next event exceeds ``max_gap``.

    Events are bucketed into tumbling windows of that duration, so events in a bucket always share
    a session. Window functions run only over buckets, so the work per group is bounded by its time
    span rather than its event count.
    """
    duration = f"{max_gap // timedelta(microseconds=1)} microseconds"
    bucketed = events.withColumn("_slot", F.window(time_col, duration)["start"])

    def assign_session_starts(buckets: DataFrame) -> DataFrame:
        window = Window.partitionBy(group_col).orderBy("_slot")
        session_expiry = lag("_last").over(window) + expr(f"INTERVAL {duration}")
        is_same_session = col("_first") <= session_expiry
        new_session_start = when(is_same_session, None).otherwise(col("_first"))
        with_starts = buckets.withColumn("session_start", new_session_start).drop(
            "_first", "_last"
        )
        return with_starts.withColumn(
            "session_start", F.max("session_start").over(window)
        )

    time_bounds = [F.min(time_col).alias("_first"), F.max(time_col).alias("_last")]
    return with_group_aggregates(
        bucketed, [group_col, "_slot"], time_bounds, spread, assign_session_starts
    ).drop("_slot")
