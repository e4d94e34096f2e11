"""Raw archive of the initial landing files and all deliveries, used to replay loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    sha2,
    sort_array,
    split,
    struct,
    to_timestamp_ntz,
    when,
)

from petrilake.operators.grids import union_by_name
from petrilake.schemas import TABLES
from petrilake.sources import raw_files
from petrilake.sources.deliveries import get_latest_deliveries
from petrilake.sources.landing import LandingZone, LandingTable, DeliveryOverlay
from petrilake.sources.storage import Folder
from petrilake.sources.tables import Layer
from petrilake.sources.workspace import checkpoint

_DELIVERED = "archive_manifest"
_LANDED = "landed_manifest"
_FILES_PER_FOLDER = 1000

# SQL expressions per manifest for an entry's archive path and its label in error messages.
_TARGET_PATH_EXPRS = {
    _DELIVERED: f"concat(drop_id div {_FILES_PER_FOLDER}, '/', drop_id, '.raw')",
    _LANDED: "concat('landed/', left(checksum, 2), '/', substr(checksum, 3, 2), '/', checksum)",
}
_LABEL_EXPRS = {_DELIVERED: "concat('delivery ', drop_id)", _LANDED: "file_path"}


def _raise_if_corrupt(manifest: str, is_intact: Column, value_col: str) -> Column:
    error_message = concat(
        lit("the archive holds other bytes for "), expr(_LABEL_EXPRS[manifest])
    )
    return when(is_intact, col(value_col)).otherwise(raise_error(error_message))


class Archive:
    """A raw file store with manifests of file sizes and checksums.

    Deliveries are stored byte for byte and named by ID, so a redelivery never overwrites a file.
    Initial landing files are stored as bounded-size chunks of lines, named by their checksums.
    Every file is read back and added to its manifest only if its checksum matches.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._tables = Layer(spark, location)
        self._files = Folder(spark, f"{location}/files")

    def manifest(self) -> DataFrame:
        """Return the manifest of archived deliveries."""
        return self._entries(_DELIVERED)

    def add(self, deliveries: DataFrame) -> None:
        """Archive deliveries that are not yet in the manifest. Existing files are never rewritten."""
        if Folder(self._spark, self._tables.path(_DELIVERED)).exists():
            deliveries = deliveries.join(self.manifest(), "drop_id", "left_anti")
            if deliveries.isEmpty():
                return
        self._tables.append(_DELIVERED, self._stored(_DELIVERED, deliveries))

    def add_landed(self, landing: LandingZone) -> None:
        """Archive the landing files that predate all deliveries, unless already archived."""
        if self._tables.has(_LANDED):
            return
        line = struct("line_no", raw_files.escape_line(col("line_text")).alias("text"))
        sorted_lines = sort_array(collect_list(line))["text"]
        chunks = (
            landing.numbered_lines()
            .groupBy("file_path", raw_files.chunk_number().alias("volume"))
            .agg(
                F.min("line_no").alias("first_line"),
                array_join(sorted_lines, "\n").alias("file_text"),
            )
        )
        self._tables.overwrite(_LANDED, self._stored(_LANDED, chunks))

    def damaged(self) -> DataFrame:
        """Return entries whose file is corrupt or missing. Landing files have a null ``drop_id``."""
        checked = (
            self._with_content(name, self._entries(name)) for name in _TARGET_PATH_EXPRS
        )
        return (
            union_by_name(*checked)
            .filter("NOT intact")
            .drop("target", "content", "intact")
        )

    def replay(self, landed_by: str | None = None) -> LandingZone:
        """Reconstruct the landing zone as of ``landed_by``, defaulting to its latest state.

        Fails without loading anything if a required file is corrupt or missing.
        """
        entries = self.manifest()
        if landed_by:
            entries = entries.filter(
                col("landed_at") <= to_timestamp_ntz(lit(landed_by))
            )
        active_landed_entries = self._entries(_LANDED).join(
            entries, "file_path", "left_anti"
        )
        lines = posexplode(split("file_text", "\n")).alias("place", "line")
        landed_lines = (
            self._texts(_LANDED, active_landed_entries)
            .select("file_path", "first_line", lines)
            .select(
                "file_path",
                (col("first_line") + col("place")).alias("line_no"),
                raw_files.unescape(col("line")).alias("line_text"),
            )
        )
        return DeliveryOverlay(
            LandingTable(landed_lines),
            self._texts(_DELIVERED, get_latest_deliveries(entries)),
        )

    def _entries(self, manifest: str) -> DataFrame:
        if Folder(self._spark, self._tables.path(manifest)).exists():
            return self._tables.read(manifest)
        return self._spark.createDataFrame([], TABLES[manifest])

    def _stored(self, manifest: str, file_texts: DataFrame) -> DataFrame:
        content = col("file_text").cast("binary")
        files = (
            file_texts.withColumns({"content": content, "checksum": sha2(content, 256)})
            .withColumn("target", expr(_TARGET_PATH_EXPRS[manifest]))
            .withColumnRenamed("checksum", "given")
        )
        verified_checksum = _raise_if_corrupt(
            manifest, col("checksum") == col("given"), "checksum"
        )
        stored = raw_files.write_if_absent(files.drop("file_text"), self._files)
        return stored.withColumn("checksum", verified_checksum)

    def _texts(self, manifest: str, entries: DataFrame) -> DataFrame:
        verified_text = _raise_if_corrupt(manifest, col("intact"), "content").cast(
            "string"
        )
        files = self._with_content(manifest, entries)
        return checkpoint(
            files.select(*entries.columns, verified_text.alias("file_text"))
        )

    def _with_content(self, manifest: str, entries: DataFrame) -> DataFrame:
        with_paths = entries.withColumn("target", expr(_TARGET_PATH_EXPRS[manifest]))
        files = raw_files.read_target_files(with_paths, self._files)
        return files.withColumn(
            "intact", sha2("content", 256).eqNullSafe(col("checksum"))
        )
