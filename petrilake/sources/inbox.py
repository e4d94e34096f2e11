"""File source that exposes an upload directory to the streaming jobs as a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, regexp_replace, xxhash64

from petrilake.sources.raw_files import original_path
from petrilake.sources.storage import Folder, literal
from petrilake.sources.tables import file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_inbox_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream each new file at ``<location>/<upload>/<file path>`` as one delivery.

    Spark processes each path only once, so every upload needs its own directory, with any name.
    This allows a file to be redelivered. ``landed_at`` is the file's modification time in UTC.

    Move an upload into the inbox only when it is complete. Spark skips zero-byte files, so to
    retract a file, upload a version containing only a newline.
    """
    folder = Folder(spark, location)
    files_df = file_stream_reader(spark).load(
        literal(folder.location),
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    upload_path = original_path(col("_metadata.file_path"), folder)
    local_time = col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        xxhash64(upload_path).alias("drop_id"),
        regexp_replace(upload_path, r"\A[^/]*+/", "").alias("file_path"),
        convert_timezone(None, lit("UTC"), local_time).alias("landed_at"),
        col("content").cast("string").alias("file_text"),
    )
