"""Tests for reading and writing WARC archives, using synthetic pages and simulated corruption."""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from petrilake.llm import warc
from petrilake.llm.queries import archived_pages
from petrilake.llm.warc import BundleLayout, WebArchive
from tests.llm.corpus import generate_text, stored, with_conflicting_columns
from tests.support import assert_same_rows

FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né"
PAGES = [
    (1, "http://example.com/a", "<p>same"),
    (7, "http://example.com/b c\r\nWARC-Type: é", "<p>same"),
    (7, "http://example.com/again", "<p>same"),
    (None, None, "<p>same"),
    (2, "", None),
    (3, "http://example.com/%20", ""),
    (4, "http://example.com/forged", FORGED_RECORD),
    (5, "http://example.com/long", generate_text(1, 200_000)),
    *((n, "http://example.com/", generate_text(n, 100)) for n in range(10, 60)),
]
SMALL_LAYOUT = BundleLayout(frame_bytes=2000, frames_per_bundle=4)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture
def pages(spark):
    table = pa.table(dict(zip(["page_id", "url", "html"], zip(*PAGES))))
    return spark.createDataFrame(with_conflicting_columns(table)).coalesce(2)


@pytest.fixture
def archive(spark, pages, tmp_path) -> WebArchive:
    web_archive = WebArchive(spark, str(tmp_path))
    web_archive.write(pages, layout=SMALL_LAYOUT)
    return web_archive


def test_payloads_round_trip_and_are_deduplicated(archive):
    records = archive.read().collect()
    payloads = {record.record_id: record.payload for record in records}
    assert_same_rows(
        [
            (
                r.page_id,
                payloads[r.refers_to_record or r.record_id].decode(),
                r.payload_digest,
            )
            for r in records
        ],
        [(page_id, html or "", digest(html or "")) for page_id, _, html in PAGES],
    )
    revisits = [r for r in records if r.record_type == "revisit"]
    assert_same_rows(
        [(r.page_id, r.refers_to, r.payload_bytes, r.url) for r in revisits],
        [
            (1, 7, 7, "http://example.com/a"),
            (None, 7, 7, "about:blank"),
            (2, 3, 0, "about:blank"),
        ],
    )


def test_bundles_decompress_to_plain_warc_with_standard_zstd_reader(archive, tmp_path):
    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    contents = [zstandard.open(path).read() for path in bundles]
    assert len(bundles) > 2 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert sum(content.count(b"\r\nWARC-Record-ID: ") for content in contents) == len(
        PAGES
    )


def test_record_lookup_reads_only_its_frame(spark, archive, tmp_path):
    entry = archive.index().filter("frame = 2 AND offset > 0 AND page_id >= 10").first()
    with open(tmp_path / "bundles" / entry.bundle, "r+b") as bundle:
        bundle.write(b"damage in the first frame")
    record_ids = spark.createDataFrame([(entry.record_id,)], "record_id string")
    assert_same_rows(
        archive.read(record_ids).selectExpr("string(payload)"),
        [(generate_text(entry.page_id, 100),)],
    )
    with pytest.raises(Exception, match="ZstdError"):
        archive.read().collect()


@pytest.mark.usefixtures("without_broadcasts")
def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, pages, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages, least_revisit_bytes=7)
    assert_same_rows(
        archive.read().filter("refers_to > 0").select("page_id"), [(1,), (None,)]
    )


def test_task_retry_does_not_duplicate_records(spark, pages, tmp_path, monkeypatch):
    original_put_file = warc.put_file

    def put_file_then_fail_first_attempt(*args) -> None:
        original_put_file(*args)
        if not TaskContext.get().attemptNumber():
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(warc, "put_file", put_file_then_fail_first_attempt)
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages, layout=SMALL_LAYOUT)
    assert archive.read().count() == len(PAGES)


def test_write_accepts_empty_input_and_rejects_existing_archive(spark, pages, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages.limit(0))
    assert archive.read().isEmpty()
    with pytest.raises(FileExistsError):
        archive.write(pages)


def test_query_returns_every_archived_page(spark, datasets):
    pages = stored(datasets["usual"], "pages").to_pylist()
    assert_same_rows(
        [row[:3] for row in archived_pages(spark, datasets["usual"]).collect()],
        [
            (page["page_id"], len(page["html"].encode()), digest(page["html"]))
            for page in pages
        ],
    )
