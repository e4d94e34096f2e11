"""Helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from petrilake.schemas import SILVER, TABLES
from petrilake.sql_definitions import load_definition

INPUT_TABLES = ["landing_lines", "export_drops", *SILVER, "slicer_selections"]
BOM = "\N{BYTE ORDER MARK}"

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), TABLES[table])


def write_table(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    pq.write_table(arrow_table(table, rows), folder / f"{table}.parquet")


def make_file_lines(path: str, lines: Iterable[str], step: int = 1) -> list[dict]:
    return [
        {"file_path": path, "line_no": 1 + index * step, "line_text": text}
        for index, text in enumerate(lines)
    ]


def make_deliveries(*files: tuple[str, str]) -> list[dict]:
    """Build one delivery record per (path, text) pair, timestamped a minute apart in order."""
    start = datetime(2025, 1, 1)
    return [
        dict(
            drop_id=n,
            file_path=path,
            file_text=text,
            landed_at=start + timedelta(minutes=n),
        )
        for n, (path, text) in enumerate(files)
    ]


def snapshot_files(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Return each file's modification time and contents, so tests can assert it is unchanged."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def plan_of(rows: DataFrame) -> str:
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    label: str = "result",
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{label}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{label}: {len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> None:
    """Assert that the result has the same schema and rows as the named SQL definition."""
    expected_schema, expected_rows = run_sql(folder, load_definition(name))
    actual_schema = [(column, _SQL_TYPES[dtype]) for column, dtype in result.dtypes]
    assert (
        actual_schema == expected_schema
    ), f"{name}: {actual_schema} != {expected_schema}"
    assert_same_rows(result, expected_rows, f"{name} on {folder}")


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage the block started."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        task_counts += [
            tracker.getStageInfo(stage_id).numTasks
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
