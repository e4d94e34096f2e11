"""A surveillance lakehouse on Spark: raw exports to typed tables, a star schema and measures."""

from petrilake.policy import ReliabilityPolicy, ReportingWindow
from petrilake.session import start_session

__all__ = [
    "ReliabilityPolicy",
    "ReportingWindow",
    "start_session",
]
