"""Web archives stored as seekable Zstandard bundles of WARC 1.1 records.

An archive is a folder of ``bundles/*.warc.zst`` and a Parquet ``index``, which maps each record id
to its bundle, its frame and its offset within that frame. Fetching a record decompresses one frame.

Each task writes its own content-addressed bundles, so task retries are idempotent. Readers rely on
the index, which Spark commits last, so it never references a partially written file.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema

from petrilake.llm.seekable import SeekableReader, SeekableWriter
from petrilake.llm.texts import sanitise_text
from petrilake.operators.joins import lookup_join, pinned
from petrilake.schemas import BYTES, INT, LONG, TEXT, schema
from petrilake.sources.raw_files import open_storage, put_file, require_arrow_location
from petrilake.sources.storage import Folder, literal

INDEX_SCHEMA = schema(
    record_id=TEXT, page_id=LONG, bundle=TEXT, frame=INT, offset=LONG, length=LONG
)
RECORDS_SCHEMA = schema(
    page_id=LONG,
    record_id=TEXT,
    record_type=TEXT,
    url=TEXT,
    payload=BYTES,
    payload_bytes=LONG,
    payload_digest=TEXT,
    refers_to=LONG,
    refers_to_record=TEXT,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256
_FRAMES_PER_READER = 16


@dataclass(frozen=True)
class BundleLayout:
    """Bundle settings. A frame is flushed once it reaches ``frame_bytes``; records never span frames."""

    frame_bytes: int = 512 << 10
    frames_per_bundle: int = 256
    compression_level: int = 3


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, payload_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_hash}').urn}>"


def _format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _encode_record(page: dict, captured_at: str) -> tuple[dict, bytes]:
    """Return a page's partial index entry and its serialised WARC record."""
    payload = page["payload"]
    record_id = _record_id(page["page_id"], page["identity"])
    is_revisit = page["keeper"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"], string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(page["keeper"], page["identity"])
        warc_headers["Refers-To-Page-ID"] = page["keeper"]
    entry = {"record_id": record_id, "page_id": page["page_id"]}
    return entry, _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _decode_record(record: bytes) -> dict:
    warc_headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(warc_headers["Content-Length"])]
    )
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"record {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_ids = {
        name: int(value)
        for name, value in warc_headers.items()
        if name.endswith("Page-ID")
    }
    return {
        "page_id": page_ids.get("Page-ID"),
        "record_id": warc_headers["WARC-Record-ID"],
        "record_type": warc_headers["WARC-Type"],
        "url": warc_headers["WARC-Target-URI"],
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "refers_to_record": warc_headers.get("WARC-Refers-To"),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[tuple[list[dict], bytes]]:
    """Pack records into frames, yielding each frame's index entries and uncompressed content."""
    entries, content = [], bytearray()
    for entry, record in records:
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield entries, bytes(content)
            entries, content = [], bytearray()
    if entries:
        yield entries, bytes(content)


def _add_canonical_page_ids(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add ``keeper``, the highest page id for each duplicated payload, or null for unique payloads.

    Only digests are aggregated, and the lookup join handles skew from very common payloads. The
    deduplication key is SHA-256, because SHA-1 collisions can be crafted.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    hashed_pages = pages.select(
        col("page_id").cast("long"), sanitise_text("url"), payload
    ).withColumn("identity", sha2("payload", 256))
    canonical_ids = (
        hashed_pages.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("identity")
        .agg(F.max("page_id").alias("keeper"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return lookup_join(hashed_pages, pinned(canonical_ids), ["identity"])


class WebArchive:
    """A web archive stored in one folder, which must be accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)

    def write(
        self,
        pages: DataFrame,
        captured_at: str = "1970-01-01T00:00:00Z",
        least_revisit_bytes: int = 0,
        layout: BundleLayout = BundleLayout(),
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must be empty.

        Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the highest id
        becomes the response record and the others become revisit records. Rows tied for that id are
        all responses, and null ids rank lowest. Null html becomes an empty payload, and long html is
        not truncated. URLs are percent-encoded, and missing ones become ``about:blank``. Other
        columns are ignored, and empty input produces an archive with no bundles.
        """
        location = require_arrow_location(self._folder)
        if self._folder.names():
            raise FileExistsError(
                f"{location} is not empty; an archive is never overwritten"
            )

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = open_storage(location)
            records = (_encode_record(page, captured_at) for page in _rows(batches))
            indexed_frames = enumerate(_frames(records, layout.frame_bytes))
            for _, frames in groupby(
                indexed_frames, lambda item: item[0] // layout.frames_per_bundle
            ):
                writer, index_entries = SeekableWriter(layout.compression_level), []
                for frame_idx, (entries, content) in frames:
                    writer.add_frame(content)
                    frame_position = {"frame": frame_idx % layout.frames_per_bundle}
                    index_entries += [entry | frame_position for entry in entries]
                bundle = writer.finish()
                bundle_name = f"{hashlib.sha256(bundle).hexdigest()[:32]}.warc.zst"
                put_file(filesystem, f"{root}/bundles/{bundle_name}", [bundle])
                index_entries = [
                    entry | {"bundle": bundle_name} for entry in index_entries
                ]
                yield pa.RecordBatch.from_pylist(
                    index_entries, to_arrow_schema(INDEX_SCHEMA)
                )

        index_df = _add_canonical_page_ids(pages, least_revisit_bytes).mapInArrow(
            write_bundles, INDEX_SCHEMA
        )
        index_df.write.parquet(f"{location}/index")

    def index(self) -> DataFrame:
        """Read the index of each record's bundle, frame, and offset and length within the frame."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            literal(f"{self._folder.location}/index")
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those matching ``keys_df`` on ``record_id`` or ``page_id``.

        Only the required frames are decompressed, and every frame and payload read is verified. A
        revisit reports the size and digest of the full payload, stored in ``refers_to_record``.
        """
        location = require_arrow_location(self._folder)

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = open_storage(location)
            for bundle_name, bundle_entries in groupby(
                _rows(batches), itemgetter("bundle")
            ):
                with filesystem.open_input_file(
                    f"{root}/bundles/{bundle_name}"
                ) as file:
                    reader = SeekableReader(file)
                    for frame_idx, entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_idx)
                        spans = map(itemgetter("offset", "length"), entries)
                        records = [
                            _decode_record(frame[offset : offset + length])
                            for offset, length in spans
                        ]
                        yield pa.RecordBatch.from_pylist(
                            records, to_arrow_schema(RECORDS_SCHEMA)
                        )

        index_df = self.index()
        if keys_df is not None:
            index_df = index_df.join(keys_df, keys_df.columns, "left_semi")
        return (
            index_df.select("bundle", "frame", "offset", "length")
            .repartition(
                int(self._spark.conf.get("spark.sql.shuffle.partitions")),
                "bundle",
                floor(col("frame") / _FRAMES_PER_READER),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_frames, RECORDS_SCHEMA)
        )
