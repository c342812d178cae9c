"""Tests for the command-line interface."""

from datetime import date

from tablewright import __main__ as command_line
from tests.support import read_stored_rows


def test_job_parameters_become_cli_options():
    args = command_line.build_parser().parse_args(
        ["overlay_cells", "in", "--run-date", "2024-05-06"]
    )
    assert (args.data_dir, args.run_date, args.out) == ("in", date(2024, 5, 6), None)


def test_runs_job_and_saves_result(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["head_rows", awkward_dir, "--n", "2", "--save", f"{out}/head"])
    assert read_stored_rows(out, "head", "pos") == [(1,), (2,)]
