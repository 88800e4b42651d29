"""Tests for running jobs by name from the CLI and configuring them with a settings file."""

import json
from pathlib import Path

import pytest

from shelftally import Rules, jobs
from shelftally.cli import get_job_options, main
from tests.support.compare import assert_same_rows
from tests.support.offices import build_valid_office_files


def run_cli_job(job, input_dir, output_dir, *extra_args):
    return main(
        [
            "run",
            job,
            "--input",
            str(input_dir),
            "--output",
            str(output_dir),
            *map(str, extra_args),
        ]
    )


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in jobs.JOBS)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in jobs.JOBS if f"\n| `{name}` |" not in job_docs] == []


def test_report_is_written_to_directory_named_after_job(spark, example, tmp_path):
    assert (
        run_cli_job("first_threshold_per_bu", example, tmp_path, "--format", "csv") == 0
    )
    report_df = spark.read.csv(f"{tmp_path}/first_threshold_per_bu", header=True)
    assert_same_rows(report_df, [("HC", "100"), ("FR", "50"), ("BW", "0")])


def test_settings_override_workbook_prefix(spark, tmp_path):
    input_dir = tmp_path / "office"
    settings_path = tmp_path / "settings.json"
    input_dir.mkdir()
    for name, content in build_valid_office_files().items():
        (input_dir / name.replace("Base_", "Lojas_")).write_bytes(content)
    settings_path.write_text(json.dumps({"layout": {"stores": {"prefix": "Lojas_"}}}))
    assert (
        run_cli_job(
            "validate_workbook_folders",
            input_dir,
            tmp_path,
            "--settings",
            settings_path,
        )
        == 0
    )
    assert all(
        row.folder_ok
        for row in spark.read.load(f"{tmp_path}/validation_report").collect()
    )


def test_job_options_include_only_applicable_settings():
    settings = {"rules": {"min_units": 6}, "top_products_per_bu": {"count": 3}}
    expected = {"rules": Rules(min_units=6), "count": 3}
    assert get_job_options(jobs.top_products_per_bu, settings) == expected
    assert get_job_options(jobs.product_base, settings) == {}


@pytest.mark.parametrize("section", ["layout", "rules", "product_base", "misspelt"])
def test_unknown_setting_is_reported_in_error(tmp_path, capsys, section):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({section: {"misspelt": {}}}))
    with pytest.raises(SystemExit):
        run_cli_job("product_base", tmp_path, tmp_path, "--settings", settings_path)
    assert "misspelt" in capsys.readouterr().err.rpartition("settings.json")[2]


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_returns_exit_code_1(tmp_path, capsys):
    assert run_cli_job("publish_targets", tmp_path, tmp_path / "out") == 1
    assert "kpi_targets is missing" in capsys.readouterr().err
