"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from tallyworth.catalog import get_jobs
from tallyworth.cli import main
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.schemas import SCORING_ROWS
from tests.odd_shop import boundary_lines, csv_line
from tests.support import assert_matches_reference, sorted_rows


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_run_produces_predictions_from_csv_files(
    spark, command, tmp_path, caplog, capsys
):
    dump_path = tmp_path / "dump.csv"
    requests_path = tmp_path / "requests.csv"
    out_dir = tmp_path / "out"
    dump_path.write_text("\n".join(map(csv_line, boundary_lines())))
    requests_path.write_text(
        f"{','.join(SCORING_ROWS.names)}\n7,45,20,2,1,104,250,52,22.5,7,0,0,1,20\n8{',' * 13}\n"
    )

    for _ in range(2):
        assert (
            command(
                "run",
                "--dump",
                dump_path,
                "--requests",
                requests_path,
                "--out",
                out_dir,
                "--strict-dates",
            )
            == 0
        )
    assert "the run took" in caplog.text
    assert (
        command("paths", out_dir / "value_model") == 0
        and "data-000002" in capsys.readouterr().out
    )
    predictions_df = spark.read.csv(
        f"{out_dir}/predictions", header=True, recursiveFileLookup=True
    )
    assert sorted_rows(predictions_df.select("customer_id", "status")) == [
        ("7", "scored"),
        ("8", "rejected"),
    ]

    assert (
        command(
            "score",
            "--model",
            out_dir / "value_model",
            "--requests",
            requests_path,
            "--out",
            tmp_path,
        )
        == 0
    )
    assert sorted_rows(
        spark.read.csv(f"{tmp_path}/predictions", header=True)
    ) == sorted_rows(predictions_df)


def test_failed_stage_is_reported_and_exits_nonzero(command, tmp_path, capsys):
    assert command("refresh", "--dump", tmp_path / "missing", "--out", tmp_path) == 1
    assert "stage 'load' failed" in capsys.readouterr().err


def test_report_is_written_and_overwritten_only_with_refresh(
    spark, command, odd_dir, tmp_path
):
    args = "job", "customer_eligibility", "--data", odd_dir, "--out", tmp_path
    table = OutputTable(spark, tmp_path, "customer_eligibility")
    assert command(*args, "--cutoff", "1960-01-01") == 0
    assert table.read().filter("is_repeat").isEmpty()
    assert command(*args) == 1
    assert command(*args, "--refresh") == 0
    assert_matches_reference(table.read(), odd_dir, "customer_eligibility")


def test_unsupported_job_option_is_rejected(command, odd_dir, tmp_path, capsys):
    assert (
        command("job", "daily_orders", "--data", odd_dir, "--out", tmp_path, "--strict")
        == 1
    )
    assert "takes no strict" in capsys.readouterr().err


def test_list_prints_every_job(command, capsys):
    assert command("list") == 0
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_jobs())
