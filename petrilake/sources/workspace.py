"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import itertools
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from petrilake.session import prefetch
from petrilake.sources.storage import Folder, mounted_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_DELETES_PER_TASK = 2000
_DELETE_TASKS_PER_CORE = 4

_init_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder.

    Only local sessions may fall back to a temporary folder, which is deleted at process exit.
    """
    sc = spark.sparkContext
    with _init_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="petrilake-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """Return a unique location in the shared folder."""
    return f"{get_shared_folder(spark)}/petrilake/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits.

    Mounted file systems delete file by file, so executors delete large folders there in parallel.
    """
    location = new_location(spark, "temporary")
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    folder = Folder(spark, location)
    root = mounted_path(folder.location)

    def delete_paths(paths: list[str]) -> None:
        """Delete paths that resolve inside the folder. The final delete removes any leftovers."""
        root_prefix = os.path.realpath(root) + os.sep
        for entry in paths:
            with suppress(OSError):
                if os.path.realpath(entry).startswith(root_prefix):
                    (shutil.rmtree if os.path.isdir(entry) else os.remove)(entry)

    try:
        yield location
        if root:
            for partitions in prefetch(spark, _partition_paths(spark, folder)):
                spark.sparkContext.parallelize(partitions, len(partitions)).foreach(
                    delete_paths
                )
    finally:
        fs.delete(path, True)


def _partition_paths(spark: SparkSession, folder: Folder) -> Iterator[list[list[str]]]:
    """Yield a mounted folder's paths as per-task lists for each job, skipping single-task jobs."""
    max_tasks = _DELETE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    batches = folder.batches(_DELETES_PER_TASK)
    while len(job_batches := list(itertools.islice(batches, max_tasks))) > 1:
        yield [list(map(mounted_path, batch.locations)) for batch in job_batches]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
