"""Tests for counting and listing landing folders with many small files."""

from __future__ import annotations

import os
import threading

import pytest

from petrilake.sources.landing import LandingFolder
from petrilake.sources.storage import Folder
from tests.sample_exports import write_landing_files
from tests.support import settings, stage_sizes

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def make_network_files(num_networks: int, files: int = 1) -> dict[str, str]:
    return {f"net{n}/{k}.csv": "a,1" for n in range(num_networks) for k in range(files)}


def test_listing_parallelism_is_capped_for_many_small_folders(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    num_folders = 40 + 4 * cores
    folder = LandingFolder(
        spark,
        write_landing_files(tmp_path, make_network_files(num_folders)),
        most_listed=2 * num_folders,
    )
    with settings(spark, {LISTING_PARALLELISM_CONF: "3"}):
        with stage_sizes(spark) as configured_task_counts:
            list(folder.parts())
        spark.conf.unset(LISTING_PARALLELISM_CONF)
        with stage_sizes(spark) as default_task_counts:
            (lines_df,) = folder.parts()
        assert spark.conf.get(LISTING_PARALLELISM_CONF, None) is None
    assert (
        max(configured_task_counts),
        max(default_task_counts),
        lines_df.count(),
    ) == (3, 2 * cores, num_folders)


def test_next_listing_is_prefetched_and_raises_only_when_consumed(
    spark, tmp_path, monkeypatch
):
    original_scan = LandingFolder._scan
    scanned_batches = []
    second_scan_started = threading.Event()

    def fail_on_second_scan(self, batch, reader):
        scanned_batches.append(batch)
        if len(scanned_batches) == 2:
            second_scan_started.set()
            raise OSError("made-up loss of the storage")
        return original_scan(self, batch, reader)

    monkeypatch.setattr(LandingFolder, "_scan", fail_on_second_scan)
    parts = LandingFolder(
        spark, write_landing_files(tmp_path, make_network_files(4)), most_listed=2
    ).parts()
    assert next(parts).count() == 1
    assert second_scan_started.wait(10)
    with pytest.raises(OSError, match="made-up loss"):
        next(parts)


def test_batches_are_listed_lazily(spark, tmp_path, monkeypatch):
    batches = Folder(
        spark, write_landing_files(tmp_path, make_network_files(50, files=4))
    ).batches(10)
    original_stat, stat_calls = os.stat, []
    with monkeypatch.context() as patch:
        patch.setattr(
            os,
            "stat",
            lambda path, **kwargs: stat_calls.append(path)
            or original_stat(path, **kwargs),
        )
        first_batch = next(batches)
    assert 10 <= len(stat_calls) <= 30
    assert [(batch.entries, batch.size_bytes) for batch in [first_batch, *batches]] == [
        (10, 24)
    ] * 25


@pytest.mark.parametrize("most_listed", [2, 100])
def test_follows_symlinked_folders_and_skips_dangling_symlinks(
    spark, tmp_path, most_listed
):
    location = write_landing_files(tmp_path / "landing", make_network_files(1))
    os.symlink(
        write_landing_files(tmp_path / "elsewhere", make_network_files(3)),
        f"{location}/linked",
    )
    os.symlink(tmp_path / "missing", f"{location}/net0/dangling.csv")
    assert (
        LandingFolder(spark, location, most_listed=most_listed).numbered_lines().count()
        == 4
    )
