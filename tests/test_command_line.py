"""Tests for the CLI commands, their exit codes and their output files."""

import json
from pathlib import Path

import pytest

from tablegate import Settings, cli
from tablegate.queries import catalog
from tablegate.reports.analysis import summarize_reports
from tablegate.reports.stored import parse_reports, read_report_files
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.workbooks import make_workbook

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
CLINICS_ARGS = [f"{EXAMPLES_DIR}/clinics.csv", "--rules", f"{EXAMPLES_DIR}/rules.yaml"]

# The example fails only the coherence check, and has one warning.
PASSING_ARGS = ["--skip", "coherence", "geospatial", "uniqueness", "--format", "json"]


@pytest.fixture
def main(spark, tmp_path):
    return lambda *args: cli.main([*args, "--output", f"{tmp_path}/new/reports"], spark)


def test_failing_run_writes_all_reports(main, tmp_path, capsys):
    assert main("gate", *CLINICS_ARGS, "--format", "all") == 2
    assert "FAILED: 8 of 9 checks passed" in capsys.readouterr().out
    [run_dir] = tmp_path.glob("new/reports/run-*")
    assert len(list(run_dir.glob("check_*.md"))) == 9
    assert "| coherence | FAILED | 1 | 0 | 0 |" in (run_dir / "summary.md").read_text(
        "utf-8"
    )
    assert 'tests="9" failures="1"' in (run_dir / "junit.xml").read_text("utf-8")

    report = json.loads((run_dir / "report.json").read_text("utf-8"))
    assert (report["metadata"]["row_count"], report["metadata"]["column_count"]) == (
        3,
        8,
    )
    assert report["summary"]["errors_by_severity"] == {
        "BLOCKER": 0,
        "MAJOR": 1,
        "MINOR": 0,
        "INFO": 0,
    }
    [error] = [error for result in report["results"] for error in result["errors"]]
    assert error["row_indices"] == [2]
    assert error["details"]["top_values"] == [{"value": "TR -> Upland", "n": 1}]
    assert "TR -> Upland" in (run_dir / "check_5_coherence.md").read_text("utf-8")
    [phone_warning] = report["results"][2]["warnings"]
    assert phone_warning["expected"] == [Settings().phone_pattern]
    markdown = (run_dir / "check_3_constraints.md").read_text("utf-8")
    assert (
        "- Expected: " in markdown
        and phone_warning["details"]["first_values"][0] in markdown
    )
    assert len(report["results"][7]["info"][0]["details"]["column_digests"]) == 8


def test_runs_return_exit_codes_and_preserve_earlier_reports(spark, main, tmp_path):
    assert main("run", *CLINICS_ARGS, "--format", "json") == 1
    assert main("run", *CLINICS_ARGS, *PASSING_ARGS) == 0
    assert main("gate", *CLINICS_ARGS, *PASSING_ARGS, "--fail-on-warning") == 1
    assert main("gate", *CLINICS_ARGS, *PASSING_ARGS, "--fail-on", "MINOR") == 2
    assert not list(tmp_path.rglob("*.md"))
    runs_df = summarize_reports(
        parse_reports(read_report_files(spark, str(tmp_path))), ["report_path"]
    )
    assert [run.passed for run in sorted(runs_df.collect())] == [
        False,
        True,
        True,
        True,
    ]


def test_manifest_can_set_input_file_and_report_folder(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(make_workbook())
    settings = {"input_file": f"{tmp_path}/a.xlsx", "input_sheet": "units"}
    settings["report_folder"] = f"{tmp_path}/mine"
    (tmp_path / "rules.json").write_text(json.dumps({"settings": settings}))
    assert (
        cli.main(["gate", "--rules", f"{tmp_path}/rules.json", *PASSING_ARGS], spark)
        == 2
    )
    [report_path] = tmp_path.glob("mine/*/report.json")
    assert json.loads(report_path.read_text("utf-8"))["metadata"]["row_count"] == 5
    assert cli.main(["gate"], spark) == 1


@pytest.mark.parametrize(
    ("job", "state"),
    [
        ("gated_import", "gated_import/production"),
        ("upsert_register", "upsert_register/set_aside"),
        ("stream_latest_verdicts", "latest_verdicts/quarantine"),
    ],
)
def test_job_rerun_is_idempotent(spark, main, odd_dir, tmp_path, job, state):
    def read_output(subdir: str):
        return spark.read.parquet(f"{tmp_path}/new/reports/{subdir}").drop(
            "tablegate_write"
        )

    assert main("job", job, odd_dir) == 0
    first_run_rows = read_output(state).collect()
    assert first_run_rows and main("job", job, odd_dir) == 0
    assert_same_rows(read_output(state), first_run_rows)
    assert_matches_sql(read_output(f"results/{job}"), connect_duckdb(odd_dir), job)


def test_every_job_is_documented_and_listed_in_help(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__ and name in help_text for name, job in catalog().items())


def test_release_must_match_pinned_baseline(spark, main, tmp_path):
    pin_path = f"{tmp_path}/pin.json"
    edited_csv = tmp_path / "edited.csv"
    edited_csv.write_bytes(
        (EXAMPLES_DIR / "clinics.csv").read_bytes().replace(b"Dois", b"Doze")
    )
    assert cli.main(["pin", *CLINICS_ARGS, "--to", pin_path], spark) == 0
    assert main("gate", *CLINICS_ARGS, *PASSING_ARGS, "--pin", pin_path) == 0
    assert (
        main(
            "gate", str(edited_csv), *CLINICS_ARGS[1:], *PASSING_ARGS, "--pin", pin_path
        )
        == 2
    )
    report = json.loads(max(tmp_path.rglob("report.json")).read_text("utf-8"))
    [error] = [error for result in report["results"] for error in result["errors"]]
    assert error["details"]["changed_columns"] == ["Name"]


def test_strict_gate_exit_codes(spark, main, small_dir, tmp_path):
    lines_path = f"{small_dir}/upload_rows.parquet"
    spark.read.parquet(lines_path).limit(0).write.parquet(f"{tmp_path}/none.parquet")
    assert main("strict", lines_path) == 2
    assert main("strict", f"{tmp_path}/none.parquet") == 0


def test_unreadable_input_or_invalid_arguments_exit_with_1(main, tmp_path, caplog):
    (tmp_path / "broken.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    assert main("gate", f"{tmp_path}/absent.csv") == 1
    assert "no such file" in caplog.text
    assert main("gate", f"{tmp_path}/broken.parquet") == 1
    with pytest.raises(SystemExit, match="1"):
        main("gate", *CLINICS_ARGS, "--skip", "everything")
