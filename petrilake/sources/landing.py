"""Landing zone sources: a folder of text files, or a table with one row per line.

Networks deliver to a folder. Listing and opening millions of small files is slow on any storage,
so a folder can be compacted into a landing table, and the table restored to a folder for replay.
Every load accepts either form, optionally overlaid with later deliveries.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import StructType

from petrilake.operators.grids import computed_once
from petrilake.operators.joins import anti_join, semi_join, lookup_join, pinned
from petrilake.schemas import INT, TABLES, schema
from petrilake.session import few_listing_tasks, prefetch
from petrilake.sources import raw_files
from petrilake.sources.deliveries import explode_delivery_lines, get_latest_delivery_ids
from petrilake.sources.families import FileFamily, filter_by_family, with_family_number
from petrilake.sources.storage import Batch, Folder, literal
from petrilake.sources.workspace import checkpoint, new_location, temporary_folder

_LINES_SCHEMA = TABLES["landing_lines"]

# By default, Spark packs only 32 small files into a task.
_FILES_PER_TASK = 1000
_BYTES_PER_TASK = 128 << 20


class LandingZone(ABC):
    """Exposes landed files as rows of ``file_path``, ``line_no`` and ``line_text``."""

    spark: SparkSession

    @abstractmethod
    def parts(self, *families: FileFamily) -> Iterator[DataFrame]:
        """Yield the given families' lines (default: all) as one or more sequential batches."""

    def pack(self, location: str, *families: FileFamily) -> DataFrame:
        """Overwrite the Parquet table at ``location`` with the families' lines and return it."""
        for part_index, lines in enumerate(self.parts(*families)):
            lines.write.parquet(location, mode="append" if part_index else "overwrite")
        return self.spark.read.schema(_LINES_SCHEMA).parquet(literal(location))

    def numbered_lines(self, *families: FileFamily) -> DataFrame:
        """Return the given families' lines as a single DataFrame."""
        return self.pack(new_location(self.spark, "lines"), *families)

    @contextmanager
    def split(
        self, families: Collection[FileFamily]
    ) -> Iterator[dict[FileFamily, DataFrame]]:
        """Partition lines by family in one scan. The results are valid only inside the context."""
        with temporary_folder(self.spark) as location:
            for lines in self.parts(*families):
                tagged_df = with_family_number(lines, families)
                tagged_df.write.parquet(
                    location, mode="append", partitionBy="family_no"
                )
            reader = self.spark.read.schema(
                StructType([*_LINES_SCHEMA, *schema(family_no=INT)])
            )
            partitioned_df = reader.parquet(literal(location))
            yield {
                family: partitioned_df.filter(col("family_no") == family_no).drop(
                    "family_no"
                )
                for family_no, family in enumerate(families)
            }


class LandingTable(LandingZone):
    """A landing zone backed by a DataFrame with one row per line."""

    def __init__(self, rows: DataFrame) -> None:
        self.spark, self._rows = rows.sparkSession, rows

    def parts(self, *families: FileFamily) -> Iterator[DataFrame]:
        yield self.numbered_lines(*families)

    def numbered_lines(self, *families: FileFamily) -> DataFrame:
        return filter_by_family(self._rows, *families)


class LandingFolder(LandingZone):
    """A read-only landing zone backed by a folder of text files, scanned recursively.

    Spark holds file listings on the driver, so the folder is read in batches of at most
    ``most_listed`` files and subfolders. While one batch is read, the next is listed and the one
    after it is counted, so two listings are in memory at a time. Filtering by family prunes each
    listing by file name, so other files are never opened.

    Files of up to ``whole_file_bytes`` are read whole, which is much cheaper than opening a line
    reader and provides line numbers at no extra cost. Larger and compressed files use Spark's
    line reader, which splits a large file across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        whole_file_bytes: int = 8 << 20,
        most_listed: int = 100_000,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._whole_file_bytes = whole_file_bytes
        self._most_listed = most_listed
        if not self._folder.exists():
            raise FileNotFoundError(f"there is no folder at {self._folder.location}")

    def signature(self) -> str:
        """Return a metadata-only fingerprint that detects added, modified or deleted files."""
        listing_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
        file_count = combined_hash = 0
        for batch in self._folder.batches(self._most_listed):
            count, digest = (
                self._scan(batch, "binaryFile").agg(F.count("*"), listing_hash).first()
            )
            file_count = file_count + count
            combined_hash = combined_hash ^ (digest or 0)
        return f"{file_count}-{combined_hash % 2**64:X}"

    def parts(self, *families: FileFamily) -> Iterator[DataFrame]:
        batches = prefetch(self.spark, self._folder.batches(self._most_listed))
        return prefetch(self.spark, (self._lines(batch, families) for batch in batches))

    def _lines(self, batch: Batch, families: Collection[FileFamily]) -> DataFrame:
        is_large = col("_metadata.file_size") > self._whole_file_bytes
        use_line_reader = is_large | raw_files.is_compressed()
        in_family = _family_path_filter(families)
        files_df = self._scan(batch, "binaryFile")
        small_files_df = files_df.filter(in_family & ~use_line_reader)
        lines = self._short_lines(small_files_df).coalesce(self._tasks_for(batch))
        if not files_df.filter(use_line_reader & in_family).isEmpty():
            text_df = self._scan(batch, "text").filter(use_line_reader & in_family)
            lines = lines.union(self._long_lines(text_df))
        return filter_by_family(lines, *families)

    def _scan(self, batch: Batch, file_format: str) -> DataFrame:
        paths = list(map(literal, batch.locations))
        with few_listing_tasks(self.spark):
            return self.spark.read.load(
                paths, format=file_format, recursiveFileLookup=True
            )

    def _tasks_for(self, batch: Batch) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            cores, batch.entries // _FILES_PER_TASK, batch.size_bytes // _BYTES_PER_TASK
        )

    def _origin(self, uri: Column) -> dict[str, Column]:
        """Derive the path and line offset from a file URI. Too expensive to evaluate per line."""
        return {
            "file_path": raw_files.original_path(uri, self._folder),
            "lines_before": raw_files.lines_before(uri),
        }

    def _short_lines(self, files_df: DataFrame) -> DataFrame:
        resolved_df = computed_once(files_df, self._origin(col("_metadata.file_path")))
        text_df = resolved_df.selectExpr(
            "file_path", "lines_before", "string(content) AS file_text"
        )
        line_no_expr = "lines_before + line_no AS line_no"
        return explode_delivery_lines(text_df).selectExpr(
            "file_path", line_no_expr, "line_text"
        )

    def _long_lines(self, text_df: DataFrame) -> DataFrame:
        """Number lines using the row count of each input split, which a task reads in order.

        Split boundaries depend on the cluster size at scan time, so the scan is checkpointed to
        keep them stable.
        """
        lines = checkpoint(
            text_df.selectExpr(
                "_metadata.file_path AS uri",
                "_metadata.file_block_start AS first_byte",
                "monotonically_increasing_id() AS position",
                "value AS line_text",
            )
        )
        cumulative_window = Window.partitionBy("uri").orderBy("first_byte")
        split_offsets_df = (
            lines.groupBy("uri", "first_byte")
            .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
            .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last"))
            .withColumns(self._origin(col("uri")))
        )
        return lookup_join(
            lines, pinned(split_offsets_df), ["uri", "first_byte"]
        ).selectExpr(
            "file_path", "lines_before + position + shift AS line_no", "line_text"
        )


def _family_path_filter(families: Collection[FileFamily]) -> Column:
    """Build a path-only predicate that Spark pushes down to the file listing.

    Spark evaluates it in a single thread, so names are decoded only if the encoded match fails.
    """
    if not families:
        return lit(True)
    encoded_name = col("_metadata.file_name")
    encoded_families = (
        replace(family, pattern=quote(family.pattern, "*")) for family in families
    )
    encoded_matches = [family.matches(encoded_name) for family in encoded_families]
    decoded_matches = [
        family.matches(raw_files.stored_file_name()) for family in families
    ]
    return reduce(
        operator.or_, [*encoded_matches, *decoded_matches, raw_files.has_split_name()]
    )


class DeliveryOverlay(LandingZone):
    """A landing zone view that upserts whole files from the latest delivery for each path.

    The underlying landed files are not modified.
    """

    def __init__(self, base_zone: LandingZone, deliveries_df: DataFrame) -> None:
        self.spark = base_zone.spark
        self._landed = base_zone
        self._drops = deliveries_df
        self._latest = get_latest_delivery_ids(deliveries_df)

    def parts(self, *families: FileFamily) -> Iterator[DataFrame]:
        latest_df = semi_join(
            filter_by_family(self._drops, *families), self._latest.only("drop_id")
        )
        delivered_df = explode_delivery_lines(latest_df).select(_LINES_SCHEMA.names)
        for part_index, lines in enumerate(self._landed.parts(*families)):
            unchanged_df = anti_join(lines, self._latest.only("file_path"))
            yield unchanged_df if part_index else unchanged_df.unionByName(delivered_df)


def resolve_landing_zone(
    spark: SparkSession, landing: LandingZone | str
) -> LandingZone:
    """Wrap a path in a :class:`LandingFolder`, or return an existing landing zone unchanged."""
    return LandingFolder(spark, landing) if isinstance(landing, str) else landing


def restore_folder(lines: DataFrame, location: str) -> None:
    """Write the rows of a :class:`LandingTable` to an empty folder, one text file per path."""
    folder = Folder(lines.sparkSession, location)
    if folder.names():
        raise FileExistsError(
            f"{location} is not empty; landed files are never overwritten"
        )
    folder.create()
    raw_files.write_text_files(lines, folder)


class _StagedFolder(LandingFolder):
    def parts(self, *families: FileFamily) -> Iterator[DataFrame]:
        for lines in super().parts(*families):
            yield lines.withColumn("line_text", raw_files.unescape(col("line_text")))


@contextmanager
def unpacked(
    lines: DataFrame, *families: FileFamily, **reading: int
) -> Iterator[LandingFolder]:
    """Stage a landing table, optionally filtered by family, as a temporary landing folder.

    Unlike :func:`restore_folder`, this writes even a single large file in parallel and round-trips
    rows that plain text files cannot represent, such as lines with embedded newlines. Options in
    ``reading`` are passed to :class:`LandingFolder`. The folder is deleted when the context exits.
    """
    spark = lines.sparkSession
    escaped_line = raw_files.escape_line(col("line_text"))
    with temporary_folder(spark) as location:
        escaped_df = filter_by_family(lines, *families).withColumn(
            "line_text", escaped_line
        )
        raw_files.write_text_files(escaped_df, Folder(spark, location), staged=True)
        yield _StagedFolder(spark, location, **reading)
