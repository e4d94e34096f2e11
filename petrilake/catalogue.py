"""Registry of built-in queries by name. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from petrilake.analytics import queries as analytics
from petrilake.audits import queries as audits
from petrilake.plans import queries as plans
from petrilake.reports import queries as reports
from petrilake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, reports, audits, analytics, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
