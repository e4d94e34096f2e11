"""Tests for incremental loads without a full rebuild. All test data is synthetic."""

from __future__ import annotations

from petrilake import model
from petrilake.plans.gold import build_star_schema, write_gold
from petrilake.plans.incremental import MergedCoverage, load_year
from petrilake.sources.tables import Layer
from tests.sample_exports import maps_file
from tests.support import (
    assert_same_rows,
    make_deliveries,
    snapshot_files,
    frame,
    write_table,
)


def coverage(*rows: tuple) -> list[dict]:
    columns = ["report_year", "area_name", "total_isolates"]
    return [dict(zip(columns, row), raw_infection_type="BLOOD") for row in rows]


def test_merge_is_idempotent(spark, tmp_path):
    table = MergedCoverage(spark, str(tmp_path))
    existing_rows = coverage(
        (2022, "Brava", 1), (2022, "Brava", 2), (2022, "Calma", 3), (None, "Alba", 4)
    )
    table.store(frame(spark, "coverage_maps", existing_rows))
    path = maps_file(2022, "BLOOD")
    deliveries = make_deliveries(
        (path, "Brava,0,10\nAlba,0,40"), (path, "Brava,0,20\nBrava,0,NA")
    )
    for _ in range(2):
        table.merge(frame(spark, "export_drops", deliveries))
        assert_same_rows(
            table.read().select("report_year", "area_name", "total_isolates"),
            [
                (2022, "Brava", None),
                (2022, "Calma", 3),
                (2022, "Alba", 40),
                (None, "Alba", 4),
            ],
        )


def test_load_year_preserves_other_partitions_and_surrogate_keys(spark, tmp_path):
    fact = model.COVERAGE_FACT
    silver = Layer(spark, str(tmp_path))
    gold = Layer(spark, str(tmp_path / "gold"))
    write_table(tmp_path, fact.source, coverage((2023, "Calma", 1)))
    years_df = frame(spark, "dim_year", [{"report_year": 2023}])
    write_gold(gold, build_star_schema(silver, [fact]) | {"dim_year": years_df})
    existing_partition = (
        tmp_path / "gold" / f"{fact.table}.parquet" / "report_year=2023"
    )
    before = snapshot_files(existing_partition)

    def load_rows(*rows: tuple):
        write_table(tmp_path, fact.source, coverage(*rows))
        load_year(silver, gold, 2024, (fact,))
        return gold.read(fact.table).select(
            "report_year", "geography_id", "total_isolates"
        )

    for _ in range(2):
        loaded_df = load_rows(
            (2023, "Calma", 99), (2024, "Alba", 2), (2024, "Calma", 3)
        )
        assert_same_rows(loaded_df, [(2023, 1, 1), (2024, 2, 2), (2024, 1, 3)])
    assert_same_rows(load_rows(), [(2023, 1, 1)])
    assert_same_rows(gold.read("dim_geography"), [(1, "Calma"), (2, "Alba")])
    assert_same_rows(gold.read("dim_year"), [(2023,), (2024,)])
    assert before and snapshot_files(existing_partition) == before
