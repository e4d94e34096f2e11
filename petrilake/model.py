"""Star schema definitions: each dimension's silver source column and each fact's dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit

from petrilake.schemas import GOLD


@dataclass(frozen=True)
class Dimension:
    """The distinct values of column ``name`` in silver table ``source``, with surrogate key ``key``."""

    table: str
    key: str
    name: str
    source: str
    # A required dimension excludes empty names, and fact rows with no matching member are dropped.
    required: bool = False

    def admits(self, name: Column) -> Column:
        """Return a predicate that checks whether ``name`` is a valid dimension member."""
        return (
            name.isNotNull() & (name != lit("")) if self.required else name.isNotNull()
        )


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact built from silver table ``source``, replacing ``lookups`` columns with dimension keys."""

    table: str
    source: str
    lookups: Mapping[str, Dimension] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return GOLD[self.table].names

    @property
    def is_yearly(self) -> bool:
        return "report_year" in self.columns


GEOGRAPHY = Dimension("dim_geography", "geography_id", "area_name", "coverage_maps")
INFECTION = Dimension(
    "dim_infection", "infection_id", "raw_infection_type", "coverage_maps"
)
PATHOGEN = Dimension(
    "dim_pathogen", "pathogen_id", "pathogen_name", "pathogen_antibiotic_coverage"
)
ANTIBIOTIC = Dimension(
    "dim_antibiotic",
    "antibiotic_id",
    "antibiotic_name",
    "pathogen_antibiotic_coverage",
    required=True,
)
DIMENSIONS = (GEOGRAPHY, INFECTION, PATHOGEN, ANTIBIOTIC)

# Not materialised: the fact table stores the names, and reports that slice by them generate the keys.
INDICATOR = Dimension(
    "dim_indicator", "indicator_id", "indicator_name", "system_indicators"
)

COVERAGE_FACT = Fact(
    "fact_country_coverage",
    "coverage_maps",
    {"area_name": GEOGRAPHY, "raw_infection_type": INFECTION},
)
PATHOGEN_FACT = Fact(
    "fact_global_pathogen",
    "pathogen_infection_coverage",
    {"specimen": INFECTION, "pathogen_name": PATHOGEN},
)
AMR_FACT = Fact(
    "fact_global_amr",
    "pathogen_antibiotic_coverage",
    {"specimen": INFECTION, "pathogen_name": PATHOGEN, "antibiotic_name": ANTIBIOTIC},
)
CAPACITY_FACT = Fact("fact_system_capacity", "cta_reporting_status")
INDICATOR_FACT = Fact("fact_current_indicators", "system_indicators")
FACTS = (COVERAGE_FACT, PATHOGEN_FACT, AMR_FACT, CAPACITY_FACT, INDICATOR_FACT)
YEARLY_FACTS = tuple(fact for fact in FACTS if fact.is_yearly)


def get_fact_dimensions(facts: Iterable[Fact]) -> list[Dimension]:
    """Return the distinct dimensions referenced by the given facts."""
    return list(
        dict.fromkeys(
            dimension for fact in facts for dimension in fact.lookups.values()
        )
    )
