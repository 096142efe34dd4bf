import inspect
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.deliveries import GREEN, GREEN_APRIL, make_trip
from tripmart.cli import build_parser, build_job_kwargs, main
from tripmart.config import MonthlyFile, RunConfig
from tripmart.jobs import JOBS
from tripmart.streaming.arrivals import Pacing


def parse_job_arguments(command_line):
    args = build_parser().parse_args(command_line.split())
    return build_job_kwargs(JOBS[args.job], args)


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    for name, job in JOBS.items():
        assert name in help_text and inspect.getdoc(job).splitlines()[0] in help_text


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_cli_options_map_to_job_kwargs():
    audit_kwargs = parse_job_arguments(
        "quality_audit in --year 2024 --last-month 3 --fleets green,fhv"
    )
    assert audit_kwargs == {
        "config": RunConfig(2024, 1, 3, ("green", "fhv"), "yellow", 3)
    }
    backfill_kwargs = parse_job_arguments(
        f"skipped_file_backfill in --store out --file {GREEN_APRIL}"
    )
    assert (backfill_kwargs["location"], backfill_kwargs["file"]) == (
        "out",
        MonthlyFile("green", 2023, 4),
    )
    stream_kwargs = parse_job_arguments(
        "stream_silver_trips in --store out --files-per-batch 2"
    )
    assert stream_kwargs["pacing"] == Pacing(2)


def test_invalid_period_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["monthly_revenue", "in", "--first-month", "9"])
    assert "first_month" in capsys.readouterr().err


def test_result_is_printed_or_written_to_parquet(spark, landing, tmp_path, capsys):
    landing.add(
        "green_tripdata_2024-12", [make_trip("2024-12-31 23:00", 12.5)], like=GREEN
    )
    config_args = (
        "--year 2024 --first-month 12 --last-month 12 --revenue-fleet green".split()
    )
    command = ["monthly_revenue_report", landing.source, *config_args]
    assert main(command) == 0
    assert "$12.50" in capsys.readouterr().out
    assert main([*command, "--output", str(tmp_path / "report")]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "month_label"
    ) == [("Dez",)]


def test_failed_quality_gate_aborts_job(spark, landing, tmp_path, caplog):
    landing.add(GREEN, [make_trip("05-02 10:00")])
    assert (
        main(
            ["resumable_run", landing.source, "--gate", "--store", str(tmp_path / "s")]
        )
        == 1
    )
    assert "quality gate" in caplog.text
    assert not (tmp_path / "s").exists()
