"""Deliveries: whole files, with ``drop_id``, ``file_path``, ``landed_at`` and ``file_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct

from petrilake.functions.text import split_lines
from petrilake.operators.joins import SizedTable, semi_join, pinned
from petrilake.schemas import LONG, TEXT, TIME, schema

# Columns that identify a delivery, and the sort key that orders deliveries of the same path.
DELIVERY_SCHEMA = schema(file_path=TEXT, landed_at=TIME, drop_id=LONG)
RECENCY_COLUMNS = ("landed_at", "drop_id")


def get_latest_delivery_ids(deliveries_df: DataFrame) -> SizedTable:
    """Return the latest ``drop_id`` per ``file_path`` by landing time, breaking ties by highest ID."""
    latest_id = F.max(struct(*RECENCY_COLUMNS))["drop_id"].alias("drop_id")
    return pinned(deliveries_df.groupBy("file_path").agg(latest_id))


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery per path, joining on its unique ID to avoid sorting file contents."""
    return semi_join(
        deliveries_df, get_latest_delivery_ids(deliveries_df).only("drop_id")
    )


def get_latest_distinct_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate the result of :func:`get_latest_deliveries`, as a stream may repeat a delivery."""
    return get_latest_deliveries(deliveries_df).distinct()


def explode_delivery_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per line, with a 1-based ``line_no`` and ``line_text``."""
    passthrough_cols = [name for name in deliveries_df.columns if name != "file_text"]
    lines = posexplode(split_lines(col("file_text"))).alias("line_no", "line_text")
    return deliveries_df.select(*passthrough_cols, lines).withColumn(
        "line_no", col("line_no").cast("bigint") + 1
    )
