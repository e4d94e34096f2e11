"""Streaming results must not depend on arrival order, batch boundaries, restarts or crashes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from petrilake.catalogue import QUERIES
from petrilake.sources.inbox import read_inbox_stream
from petrilake.sources.tables import Layer
from petrilake.streaming.deliveries import CoverageIngest, RefreshTriggers
from petrilake.streaming.measures import GapMonitor
from tests.awkward_tables import ROWS
from tests.sample_exports import maps_file, upload
from tests.support import (
    arrow_table,
    assert_matches_definition,
    assert_same_rows,
    write_table,
)

STREAM_SOURCE_TABLES = {
    "stream_file_ingest": "export_drops",
    "stream_signal_history": "export_drops",
    "stream_implementation_score": "export_drops",
    "stream_refresh_triggers": "export_drops",
    "stream_lakehouse_refresh": "export_drops",
    "stream_gap_monitor": "coverage_maps",
    "stream_resistance_trend": "pathogen_antibiotic_coverage",
}


def append_input_file(folder: Path, table: str, rows: list[dict]) -> None:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table(table, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def simulate_crash_before_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between its writes and its commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (job_dir / "progress" / "commits" / name).unlink()


def test_missing_checkpoint_raises_instead_of_skipping_input(spark, tmp_path):
    append_input_file(tmp_path, "coverage_maps", ROWS["coverage_maps"])
    monitor = GapMonitor(spark, str(tmp_path / "job"))
    monitor.table.replace(monitor.read(), monitor.read(), batch_id=5)
    with pytest.raises(Exception, match="ahead of its progress"):
        monitor.catch_up(Layer(spark, str(tmp_path)).read_stream("coverage_maps"))


def test_running_monitor_retracts_gap_closed_by_later_rows(spark, tmp_path):
    group_key = {"area_name": "Brava", "report_year": 2020}
    append_input_file(
        tmp_path, "coverage_maps", [group_key | {"bcis_per_million": 10.0}]
    )
    monitor = GapMonitor(spark, str(tmp_path / "job"))
    query = monitor.follow(
        Layer(spark, str(tmp_path)).read_stream("coverage_maps"), "1 second"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(monitor.read(), [("Brava", 2020, 1, 10.0, None)])
        append_input_file(
            tmp_path, "coverage_maps", [group_key | {"bcis_per_million": 90.0}]
        )
        query.processAllAvailable()
        assert monitor.read().isEmpty()
    finally:
        query.stop()


def test_ingest_applies_newer_file_revision_and_ignores_stale_revision(spark, tmp_path):
    inbox = tmp_path / "in box"
    path = maps_file(2022, "BLOOD")
    job = CoverageIngest(spark, str(tmp_path / "job"))
    for name, text, minute in [
        ("a", "Alba\nBrava", 10),
        ("b", "Calma", 30),
        ("c", "Stale", 20),
    ]:
        upload(inbox, name, {path: text}, minute)
        job.catch_up(read_inbox_stream(spark, str(inbox)))
    assert_same_rows(job.read().select("file_path", "area_name"), [(path, "Calma")])


def test_file_arriving_weeks_late_merges_two_sessions(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = RefreshTriggers(spark, str(tmp_path / "job"))
    for minute in (1, 61, 60 * 24 * 31):
        upload(inbox, f"at {minute}", {"north/a.csv": "x"}, minute)
    assert job.catch_up(read_inbox_stream(spark, str(inbox))).count() == 3
    upload(inbox, "late", {"north/b.csv": "x"}, 31)
    assert_same_rows(
        job.catch_up(read_inbox_stream(spark, str(inbox))),
        [
            ("north", datetime(1970, 1, 1, 0, 1), datetime(1970, 1, 1, 1, 1), 3, 2),
            ("north", datetime(1970, 2, 1), datetime(1970, 2, 1), 1, 1),
        ],
    )


def test_batch_rewrites_only_nearby_sessions(spark, tmp_path):
    def make_export_drops(*minutes: int) -> list[dict]:
        timestamps = {n: datetime(2025, 1, 1) + timedelta(minutes=n) for n in minutes}
        return [
            dict(drop_id=n, file_path="hot/a", landed_at=ts)
            for n, ts in timestamps.items()
        ]

    name = "stream_refresh_triggers"
    job_dir = tmp_path / "job"
    minutes_per_day = 24 * 60
    three_day_session = range(500 * minutes_per_day, 503 * minutes_per_day, 30)
    append_input_file(
        tmp_path,
        "export_drops",
        make_export_drops(
            *range(-20, 400 * minutes_per_day, minutes_per_day), *three_day_session
        ),
    )
    QUERIES[name](spark, str(tmp_path), str(job_dir))
    existing_paths = set(job_dir.glob("table/data-*"))
    append_input_file(
        tmp_path,
        "export_drops",
        make_export_drops(7 * minutes_per_day + 5, 503 * minutes_per_day),
    )
    assert_matches_definition(
        QUERIES[name](spark, str(tmp_path), str(job_dir)), name, str(tmp_path)
    )
    (new_path,) = set(job_dir.glob("table/data-*")) - existing_paths
    assert pq.read_table(new_path).num_rows <= 6
