"""Surveillance programme configuration: reporting window and reliability policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class ReportingWindow:
    """Inclusive range of years covered by facts and measures."""

    first: int = 2019
    last: int = 2023

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the window starts in {self.first}, after its end in {self.last}"
            )

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)

    def covers(self, year_col: str = "report_year") -> Column:
        """Return a predicate matching years within the window. Null years never match."""
        return col(year_col).between(self.first, self.last)


@dataclass(frozen=True)
class ReliabilityPolicy:
    """Weights and thresholds for the reliability score, resistance masking and the gap flag."""

    # Points out of 100 for laboratory readiness, susceptibility testing and testing volume.
    readiness_points: float = 40.0
    diligence_points: float = 40.0
    volume_points: float = 20.0
    # Isolates per million people required for the maximum volume score.
    full_density: float = 500.0
    # Resistance values are masked below this score.
    score_floor: float = 40.0
    # An area is flagged as a critical gap when it is below both thresholds.
    gap_density: float = 50.0
    gap_completeness: float = 0.5


DEFAULT_WINDOW = ReportingWindow()
# The default window extended to include the next annual release.
NEXT_WINDOW = ReportingWindow(DEFAULT_WINDOW.first, DEFAULT_WINDOW.last + 1)
DEFAULT_POLICY = ReliabilityPolicy()
