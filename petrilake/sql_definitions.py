"""Reference implementations of the queries in plain DuckDB SQL.

Each package has one ``sql/<name>.sql`` per result, written for clarity rather than scale. Tests
validate the Spark jobs against them. A ``${other}`` placeholder inlines the text of ``other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_definition_names() -> set[str]:
    return set(_files())


def load_definition(name: str) -> str:
    """Return a self-contained SQL statement that queries views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"\n{load_definition(match[1])}", template
    )
