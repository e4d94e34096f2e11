"""Read and write lakehouse layers, each stored as a folder of named Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from petrilake.schemas import PARTITIONED_BY, TABLES
from petrilake.session import run_concurrently
from petrilake.sources.catalog import Namespace
from petrilake.sources.storage import Folder, literal
from petrilake.sources.workspace import new_location

log = logging.getLogger(__name__)

_BATCH_BYTES_PER_CORE = 128 << 20

# Session config key for how long a stream tracks processed files, e.g. "30d".
MAX_FILE_AGE_CONF = "spark.petrilake.streamFileAge"
_UNLIMITED_FILE_AGE = "36500d"

# The tables rely on these Spark defaults, which some clusters override.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that sizes micro-batches to the cluster and skips no files.

    By default, Spark ignores files more than a week older than the newest one it has seen. Lifting
    that limit keeps every path in memory. If file lateness is bounded, set
    :data:`MAX_FILE_AGE_CONF` so the stream can evict older paths and ignore those files.
    """
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_file_age = spark.conf.get(MAX_FILE_AGE_CONF, _UNLIMITED_FILE_AGE)
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=max_file_age
    )


@dataclass(frozen=True)
class Layer:
    """A set of tables at ``<location>/<name>.parquet``, each read with its declared schema."""

    spark: SparkSession
    location: str
    # Location overrides for tables shared with an earlier layer.
    shared: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str | None, label: str) -> Layer:
        """Return the layer at ``location``, or a new one in the shared folder if none is given."""
        return cls(spark, location or new_location(spark, label))

    def path(self, name: str) -> str:
        return f"{self.shared.get(name, self.location)}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return Folder(self.spark, self.path(name)).holds("_SUCCESS")

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(TABLES[name])
        return _select_schema_columns(name, reader.parquet(literal(self.path(name))))

    def read_stream(self, name: str) -> DataFrame:
        """Read the table as a stream that processes each Parquet file once."""
        # A plain path must be a folder, whereas a glob also matches a single-file table.
        pattern = f"{literal(self.location)}/{{{name}.parquet}}"
        return file_stream_reader(self.spark).schema(TABLES[name]).parquet(pattern)

    def overwrite(self, name: str, df: DataFrame) -> None:
        _create_writer(name, df).parquet(self.path(name), mode="overwrite")
        log.info("wrote %s", self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        _create_writer(name, df).parquet(self.path(name), mode="append")
        log.info("appended to %s", self.path(name))

    def replace_year(self, name: str, df: DataFrame, year: int) -> None:
        """Overwrite one ``report_year`` partition, leaving all other partitions untouched."""
        df = _select_schema_columns(name, df).filter(col("report_year") == year)
        if df.isEmpty():
            # Dynamic overwrite skips partitions with no incoming rows, leaving stale data behind.
            partition_path = f"{self.path(name)}/report_year={year}"
            df.drop("report_year").write.parquet(partition_path, mode="overwrite")
        else:
            writer = _create_writer(name, df).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path(name), mode="overwrite")
        log.info("replaced %d in %s", year, self.path(name))

    def register(self, database: Namespace | str, names: Iterable[str]) -> None:
        """Register tables in the catalog as ``<database>.<name>`` for SQL and reporting tools.

        Catalog entries only reference the files. Call this again after each write.
        """
        namespace = (
            Namespace(self.spark, database) if isinstance(database, str) else database
        )
        run_concurrently(
            self.spark, lambda name: namespace.point(name, self.path(name)), names
        )


def _select_schema_columns(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(*TABLES[name].names)


def _create_writer(name: str, df: DataFrame) -> DataFrameWriter:
    writer = _select_schema_columns(name, df).write.options(**_WRITE_OPTIONS)
    return (
        writer.partitionBy(PARTITIONED_BY[name]) if name in PARTITIONED_BY else writer
    )


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read the named tables from one layer, in the order given."""
    layer = Layer(spark, location)
    return [layer.read(name) for name in names]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return Layer(spark, location).read(name)
