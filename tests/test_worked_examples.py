"""Check query results against hand-calculated rows for small synthetic tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from petrilake.catalogue import QUERIES
from petrilake.plans.gold import load_gold
from petrilake.plans.history import CoverageHistory
from petrilake.sources.families import REPORTING
from petrilake.sources.tables import Layer
from tests.sample_exports import maps_file
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    make_deliveries,
    make_file_lines,
    write_table,
)

RED, GREY = "#D32F2F", "#E0E0E0"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


# Coverage data ends in 2019, while resistance data continues into 2020.
# Alba's isolates_with_ast exceeds its total_isolates.
SILVER = {
    "coverage_maps": rows(
        "report_year raw_infection_type area_name "
        "bcis_per_million total_isolates isolates_with_ast",
        (2019, "BLOOD", "Alba", 480.0, 100, 170),
        (2019, "BLOOD", "Brava", 20.0, 100, 10),
    ),
    "pathogen_antibiotic_coverage": rows(
        "report_year specimen pathogen_name antibiotic_name rate_median",
        (2019, "BLOOD", "Coccus", "Velomycin", 10.0),
        (2020, "BLOOD", "Coccus", "Velomycin", 50.0),
        (2020, "BLOOD", "Coccus", "", 99.0),
    ),
    "pathogen_infection_coverage": rows(
        "report_year specimen pathogen_name total_bcis",
        (2019, "BLOOD", "Coccus", 7),
        (2019, "BLOOD", "Coccus", 5),
        (2019, "PUS", "Stranger", 3),
    ),
    "cta_reporting_status": rows(
        "report_year total_ctas enrolled_ctas reporting_any_bci reporting_80_ast",
        (2019, 10, 8, 4, 2),
    ),
    "system_indicators": rows(
        "indicator_name status percentage",
        ("Laboratory", "Available", 40.0),
        ("Training", "Available", 10.0),
        ("Training", "Not available", 90.0),
    ),
    "slicer_selections": [
        {"selection_id": 1, "report_years": [2019, 2020], "areas": []},
        {
            "selection_id": 2,
            "report_years": [2019],
            "areas": ["Brava"],
            "pathogens": ["None"],
        },
    ],
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in INPUT_TABLES:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **SILVER)


@pytest.fixture(scope="module")
def gold(spark, folder) -> Layer:
    return load_gold(spark, folder, f"{folder}/gold")


def test_insights_page_returns_heatmap_trend_and_ranking_rows(spark, folder, gold):
    assert_same_rows(
        QUERIES["insights_page"](spark, folder, gold.location),
        [
            (1, "heatmap", None, "Coccus", "Velomycin", 30.0, None, None, None, None),
            (1, "trend", 2019, None, None, 10.0, 66.0, 10.0, None, None),
            (1, "trend", 2020, None, None, 50.0, 20.0, None, None, None),
            (1, "ranking", None, "Coccus", None, None, None, None, 12, 1),
            (2, "trend", 2019, None, None, None, 24.8, None, None, None),
        ],
    )


def test_gap_detection_page_returns_map_and_funnel_rows(spark, folder, gold):
    stage_counts = {
        "total_ctas": 10,
        "enrolled_ctas": 8,
        "reporting_any_bci": 4,
        "reporting_80_ast": 2,
    }
    funnel_rows = [
        ("funnel", None, name, None, None, None, n, n / 10)
        for name, n in stage_counts.items()
    ]
    brava_row = ("map", "Brava", None, 20.0, 0.1, RED, None, None)
    assert_same_rows(
        QUERIES["gap_detection_page"](spark, folder, gold.location),
        [
            (1, "map", "Alba", None, 480.0, 1.7, GREY, None, None),
            *(
                (selection_id, *row)
                for selection_id in (1, 2)
                for row in [brava_row, *funnel_rows]
            ),
        ],
    )


def test_measures_apply_saved_filters(spark, folder):
    assert_same_rows(
        QUERIES["selection_coverage_measures"](spark, folder),
        [(1, 2, 250.0, 0.9, 0.5, False, 66.0), (2, 1, 20.0, 0.1, 0.5, True, 24.8)],
    )
    assert_same_rows(
        QUERIES["selection_resistance_measures"](spark, folder),
        [(1, 30.0, 2020, 10.0, 20.0), (2, None, 2019, None, None)],
    )


def test_drill_across_avoids_join_fan_out(spark, folder):
    columns = "report_year specimen pathogen_name isolates resistance_avg active_reporting".split()
    assert_same_rows(
        QUERIES["drill_across_facts"](spark, folder).select(columns),
        [
            (2019, "BLOOD", "Coccus", 12, 10.0, 0.5),
            (2019, None, None, 3, None, 0.5),
            (2020, "BLOOD", "Coccus", None, 50.0, None),
        ],
    )


def test_screening_masks_year_with_reliability_inflated_by_invalid_row(spark, folder):
    impact_df = QUERIES["screening_impact"](spark, folder)
    assert_same_rows(
        impact_df.filter(
            "report_year = 2019 OR report_year = 2020 AND measure = 'yoy_change'"
        ),
        [
            (2019, "testing_density", 2, 1, 250.0, 20.0),
            (2019, "ast_completeness", 2, 1, 0.9, 0.1),
            (2019, "reliability_score", 2, 1, 66.0, 24.8),
            (2019, "resistance_avg", 1, 0, 10.0, 10.0),
            (2019, "strict_trend", 3, 1, 10.0, None),
            (2019, "active_reporting", 1, 0, 0.5, 0.5),
            (2019, "yoy_change", 1, 0, 10.0, 10.0),
            (2020, "yoy_change", 1, 0, 40.0, 40.0),
        ],
    )


def test_coverage_history_supports_point_in_time_reads(spark, tmp_path):
    path = maps_file(2022, "BLOOD")
    timestamps = [datetime(2025, 1, 1, 0, minute) for minute in range(4)]
    revisions = [
        "Alba,1\nBrava,2\nBrava,2",
        '"Alba",1.0\nBrava,2\nBrava,2',
        "",
        "Alba,1",
    ]
    folder = write_tables(
        tmp_path,
        landing_lines=make_file_lines(path, ["Alba,1", "Brava,2"]),
        export_drops=make_deliveries(*((path, text) for text in revisions)),
    )
    history_df = QUERIES["coverage_time_travel"](spark, folder, f"{folder}/history")
    assert_same_rows(
        history_df.select("area_name", "copies", "valid_from", "valid_to"),
        [
            ("Alba", 1, None, timestamps[2]),
            ("Alba", 1, timestamps[3], None),
            ("Brava", 1, None, timestamps[0]),
            ("Brava", 2, timestamps[0], timestamps[2]),
        ],
    )
    history = CoverageHistory(spark, f"{folder}/history")
    expected_areas = {
        "2024-12-31": "Alba Brava",
        timestamps[0]: "Alba Brava Brava",
        timestamps[2]: "",
        timestamps[3]: "Alba",
    }
    for timestamp, areas in expected_areas.items():
        assert_same_rows(
            history.as_of(timestamp).select("area_name"), zip(areas.split())
        )
