"""Streaming jobs for file deliveries, which may be late, duplicated or out of order."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    sha2,
    to_date,
)
from pyspark.sql.types import StructType

from petrilake.functions import measures, names
from petrilake.operators.grids import union_by_name
from petrilake.operators.joins import semi_join, lookup_join, pinned
from petrilake.operators.sessions import sessionize
from petrilake.plans.silver import parse_coverage, parse_indicators, parse_records
from petrilake.schemas import DOUBLE, LONG, SILVER, TEXT, TIME, schema
from petrilake.sources import families
from petrilake.sources.deliveries import (
    DELIVERY_SCHEMA,
    RECENCY_COLUMNS,
    explode_delivery_lines,
    get_latest_distinct_deliveries,
)
from petrilake.sources.storage import Folder, literal
from petrilake.sources.versioned import KeyedTable
from petrilake.sources.workspace import checkpoint
from petrilake.streaming.job import TableJob

_ARRIVAL_SCHEMA = schema(network=TEXT, drop_id=LONG, file_path=TEXT, landed_at=TIME)


class LatestFileJob(TableJob):
    """Maintains rows derived from the latest delivery of each file in a family.

    Each batch writes rows only for its own files. The table orders versions by landing time, so a
    newer delivery, even an empty one, supersedes older deliveries that arrive late.
    """

    family: families.FileFamily
    columns: StructType
    key = ["file_path"]
    order = RECENCY_COLUMNS

    @property
    def schema(self) -> StructType:
        extra_fields = [
            field for field in DELIVERY_SCHEMA if field.name not in self.columns.names
        ]
        return StructType([*self.columns, *extra_fields])

    def read(self) -> DataFrame:
        return self.table.read().select(self.columns.names)

    @abstractmethod
    def _derive(self, lines_df: DataFrame) -> DataFrame:
        """Transform delivery lines into output rows, keeping their path, landing time and ID."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return families.filter_by_family(stream_df, self.family)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint(get_latest_distinct_deliveries(batch_df))
        self.table.replace(
            latest_df, self._derive(explode_delivery_lines(latest_df)), batch_id
        )


class CoverageIngest(LatestFileJob):
    """Maintains the silver coverage table. Each delivery replaces the rows for its file."""

    family = families.MAPS
    columns = StructType(
        [*schema(file_path=TEXT, line_no=LONG, drop_id=LONG), *SILVER["coverage_maps"]]
    )

    def _derive(self, lines_df: DataFrame) -> DataFrame:
        return parse_coverage(lines_df)


class ReadinessScores(LatestFileJob):
    """Computes the implementation score of each indicator in each network's latest report."""

    family = families.INDICATORS
    columns = schema(
        file_path=TEXT,
        indicator_name=TEXT,
        entry_count=LONG,
        implementation_score=DOUBLE,
    )

    def _derive(self, lines_df: DataFrame) -> DataFrame:
        return (
            parse_indicators(lines_df)
            .withColumns(measures.indicator_parts())
            .groupBy("file_path", "landed_at", "drop_id", "indicator_name")
            .agg(
                count("*").alias("entry_count"),
                measures.implementation_score().alias("implementation_score"),
            )
        )


class SignalHistory(TableJob):
    """Stores each distinct version of the pathogen-by-antibiotic exports exactly once.

    A version is identified by the SHA-256 of its text. Duplicates can arrive at any time, so the
    job's table tracks every version seen. Each batch appends only new versions to the history.
    """

    schema = schema(file_path=TEXT, version=TEXT)
    key = schema.names

    def history(self) -> DataFrame:
        """Return the committed history rows with ``file_path``, ``version`` and ``line_no``."""
        folder = Folder(self.spark, f"{self.location}/history")
        fields = [
            *self.schema,
            *schema(line_no=LONG, batch=LONG),
            *families.ANTIBIOTICS.layout,
        ]
        paths = [literal(folder.location)] if folder.exists() else []
        history_df = self.spark.read.schema(StructType(fields)).parquet(*paths)
        return history_df.filter(col("batch") <= self.table.last_batch()).drop("batch")

    def read(self) -> DataFrame:
        """Return the version count, row count, total isolates and mean resistance per file."""
        return (
            union_by_name(self.table.read(), self.history().drop("version"))
            .groupBy("file_path")
            .agg(
                count("version").alias("versions"),
                count("line_no").alias("stored_rows"),
                F.sum("total_bcis").alias("isolates"),
                avg("rate_median").alias("resistance_avg"),
            )
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        exports_df = families.filter_by_family(stream_df, families.ANTIBIOTICS)
        return exports_df.select(
            "file_path", sha2("file_text", 256).alias("version"), "file_text"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read_around(batch_df.select("file_path"))
        # Unlike streaming deduplication, batch distinct() drops most duplicates before the shuffle.
        new_df = checkpoint(
            batch_df.distinct().join(existing_df, self.key, "left_anti")
        )
        records_df = parse_records(
            explode_delivery_lines(new_df), families.ANTIBIOTICS
        ).drop("line_text")
        records_df.write.parquet(
            f"{self.location}/history/batch={batch_id}", mode="overwrite"
        )
        self.table.append(new_df, batch_id)


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(sequence(to_date(start), to_date(end))).alias("day")


class RefreshTriggers(TableJob):
    """Sessionizes deliveries by network and stores one refresh request per session.

    A late delivery can merge two sessions of any age, which rules out a watermarked session
    window. Instead, arrivals are appended to a table without their file contents. Each batch
    recomputes only the sessions for the networks and days it affects, regardless of history size.
    """

    schema = schema(
        network=TEXT,
        first_landed=TIME,
        last_landed=TIME,
        drop_count=LONG,
        file_count=LONG,
    )
    key = ["network", "first_landed"]

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        session_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, location)
        self._quiet = session_gap
        self._arrivals = KeyedTable(
            spark, f"{location}/arrivals", _ARRIVAL_SCHEMA, ["landed_at"]
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("file_text").withColumn(
            "network", names.network("file_path")
        )

    def _neighbours(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored sessions that the batch may extend or merge, and their arrivals."""
        landed_at = col("landed_at")
        gap = lit(self._quiet)
        join_keys = ["network", "day"]
        session_days = _explode_date_range(col("first_landed"), col("last_landed"))
        affected_days = pinned(
            batch_df.select(
                "network", _explode_date_range(landed_at - gap, landed_at + gap)
            ).distinct()
        )
        existing_df = self.table.read_around(affected_days.rows).select(
            "*", session_days
        )
        sessions_df = checkpoint(
            semi_join(existing_df, affected_days).drop("day").distinct()
        )
        bound_exprs = [
            F.min("first_landed").alias("first"),
            F.max("last_landed").alias("last"),
        ]
        bounds = pinned(
            sessions_df.select("*", session_days).groupBy(join_keys).agg(*bound_exprs)
        )
        endpoints_df = bounds.rows.select(
            explode(array("first", "last")).alias("landed_at")
        )
        arrivals_df = self._arrivals.read_around(endpoints_df).withColumn(
            "day", to_date(landed_at)
        )
        in_range_df = lookup_join(arrivals_df, bounds, join_keys).filter(
            "landed_at BETWEEN first AND last"
        )
        return sessions_df, in_range_df.select(_ARRIVAL_SCHEMA.names)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        replaced_dfs, arrivals_df = [], batch_df
        if self.table.exists():
            affected_df, prior_arrivals_df = self._neighbours(batch_df)
            replaced_dfs = [affected_df]
            arrivals_df = union_by_name(batch_df, prior_arrivals_df)
        if self._arrivals.last_batch() < batch_id:
            self._arrivals.append(batch_df, batch_id)
        # Deduplicate so that repeated deliveries and replayed batches are counted once.
        deduped_df = checkpoint(arrivals_df.distinct())
        sessionized_df = sessionize(
            deduped_df, "network", "landed_at", self._quiet, "drop_id"
        )
        sessions_df = checkpoint(
            sessionized_df.groupBy(
                "network", col("session_start").alias("first_landed")
            ).agg(
                F.max("landed_at").alias("last_landed"),
                count("*").alias("drop_count"),
                count_distinct("file_path").alias("file_count"),
            )
        )
        self.table.replace(
            union_by_name(sessions_df, *replaced_dfs).select(self.key).distinct(),
            sessions_df,
            batch_id,
        )
