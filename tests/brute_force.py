"""Pure Python reference implementations of the measures and operators, to verify the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq

from petrilake.policy import DEFAULT_WINDOW


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_window_rows(data_dir: str, table: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, table)
        if row["report_year"] in DEFAULT_WINDOW.years
    ]


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in columns), []).append(row)
    return groups


def finite_values(rows: Iterable[dict], column: str) -> list:
    values = (row.get(column) for row in rows)
    return [value for value in values if value is not None and math.isfinite(value)]


def sum_of(rows: list[dict], column: str) -> float | None:
    values = finite_values(rows, column)
    return sum(values) if values else None


def mean_of(rows: list[dict], column: str) -> float | None:
    values = finite_values(rows, column)
    return sum(values) / len(values) if values else None


def ratio_of(
    rows: list[dict], numerator_col: str, denominator_col: str
) -> float | None:
    numerator = sum_of(rows, numerator_col)
    denominator = sum_of(rows, denominator_col)
    return numerator / denominator if numerator is not None and denominator else None


def is_coverage_gap(rows: list[dict]) -> bool:
    is_low_density = (mean_of(rows, "bcis_per_million") or 0) < 50
    return (
        is_low_density
        and (ratio_of(rows, "isolates_with_ast", "total_isolates") or 0) < 0.5
    )


def find_components(edges: Iterable[Sequence]) -> set[frozenset]:
    """Return the connected components of the graph defined by ``edges``."""
    component_by_node: dict[object, frozenset] = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
