"""CLI tests using the sample exports."""

from __future__ import annotations

import pytest

from petrilake.catalogue import QUERIES
from petrilake.cli import main
from tests.sample_exports import FILES, INDICATOR_FILE, write_landing_files
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a CLI command and returns its saved result."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "table")
        assert main([*map(str, args), "--save", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)


def test_refresh_with_custom_file_pattern_then_report(run, tmp_path):
    files = FILES | {INDICATOR_FILE: "", "Readiness 2023.csv": FILES[INDICATOR_FILE]}
    landing = write_landing_files(tmp_path / "landing", files)
    lakehouse = tmp_path / "lakehouse"
    options = ["--years", 2022, 2023, "--pattern", "system_indicators=Readiness *"]
    summary_df = run("refresh", landing, lakehouse, *options)
    assert_same_rows(
        summary_df.select("report_year", "amr_rows"), [(2022, 2), (2023, 1)]
    )

    report_args = (
        "--measures reliability_score is_gap --by area --filter year=2023".split()
    )
    report_df = run("report", lakehouse, *report_args)
    non_reporting_areas = [(2, "Calma", 20.0, True), (3, "Côte dIvoire", 20.0, True)]
    assert_same_rows(report_df, [(1, "Brava", 24.4, True), *non_reporting_areas])

    page_df = run(
        "page", lakehouse, *"gaps --filter year=2022 --filter area=Brava".split()
    )
    assert_same_rows(
        page_df.filter("visual = 'map'").select("testing_density"), [(400.0,)]
    )


def test_pipeline_stages_run_individually(run, tmp_path):
    silver = tmp_path / "silver"
    gold = tmp_path / "gold"
    assert (
        run("silver", write_landing_files(tmp_path / "landing"), silver)
        .filter("row_count > 0")
        .count()
        == 6
    )
    assert (
        run("gold", silver, gold, "--years", 2022, 2022).filter("row_count > 0").count()
        == 10
    )
    summary_df = run("load-year", silver, gold, 2023)
    assert_same_rows(
        summary_df.select("report_year", "yoy_change"), [(2022, 20.0), (2023, 30.0)]
    )


def test_packed_folder_can_be_audited_and_restored(run, tmp_path, capsys):
    run("pack", write_landing_files(tmp_path / "landing"), tmp_path / "tables")
    assert main(["run", "indicator_section_index", str(tmp_path / "tables")]) == 0
    assert "Quality assurance" in capsys.readouterr().out
    inventory_df = run("restore", tmp_path / "tables", tmp_path / "restored")
    assert_same_rows(inventory_df.select("file_path"), zip(FILES))


def test_ingest_scores_uploaded_report(run, tmp_path):
    write_landing_files(tmp_path / "inbox" / "monday")
    scores_df = run(
        "ingest", tmp_path / "inbox", tmp_path / "scores", "--job", "readiness"
    )
    assert_same_rows(
        scores_df.drop("file_path"),
        [("Reference laboratory", 2, 0.4), ("Quality assurance", 1, 0.1)],
    )


def test_live_lakehouse_reports_reflect_uploads(run, tmp_path):
    write_landing_files(
        tmp_path / "inbox" / "monday", {INDICATOR_FILE: "Training\nAvailable,1,75\n"}
    )
    folders = (
        write_landing_files(tmp_path / "landing"),
        tmp_path / "inbox",
        tmp_path / "lakehouse",
    )
    assert run("live", *folders, "--catalog", "uploaded").count() == 16
    report_df = run(
        "report", folders[2], *"--measures implementation_score --by indicator".split()
    )
    assert_same_rows(report_df, [(1, "Training", 0.75)])


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("run no_such_query {0}", "unknown query"),
        ("run testing_density {0} --output {0}", "--save"),
        ("silver {0}/mistyped {0}/silver", "no folder"),
        ("silver {0} {0}/silver --pattern maps=x", "no silver table"),
        ("report {0} --measures is_gap", "0 published releases"),
        ("gold {0} {0}/gold --years 2023 2019", "after its end"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, command, complaint
):
    assert main([arg.format(tmp_path) for arg in command.split()]) == 1
    assert complaint in capsys.readouterr().err
