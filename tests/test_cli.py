"""Tests for the CLI, using synthetic input files."""

import pytest

from cytoloom.cli import build_parser, main
from cytoloom.jobs import discover_jobs
from tests.facility import make_measurement_line, make_sheet_line, write_lines


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def inputs(tmp_path):
    lines = [
        make_measurement_line(ly6c=n % 8 / 4, cd11b=n % 3 / 2, sca1=n % 5 / 4)
        for n in range(60)
    ]
    sheet = write_lines(tmp_path / "experiments.csv", [make_sheet_line("A", "Ada; Bo")])
    return sheet, write_lines(tmp_path / "cells.csv", lines)


def test_individual_commands_write_same_reports_as_study(spark, inputs, tmp_path):
    sheet, cells = inputs
    steps_dir = tmp_path / "steps"
    fit_args = ["--iterations", 2, "--seed", 5]
    assert run("study", sheet, cells, tmp_path / "study", *fit_args) == 0
    assert run("leaderboard", sheet, cells, steps_dir / "leaderboard.tsv") == 0
    assert run("cluster", cells, steps_dir / "clusters.tsv", *fit_args) == 0
    assert (
        run(
            "trim",
            cells,
            steps_dir / "clusters.tsv",
            steps_dir / "trimmed_clusters.tsv",
            *fit_args,
        )
        == 0
    )

    for name in ("leaderboard.tsv", "clusters.tsv", "trimmed_clusters.tsv"):
        assert (
            (steps_dir / name).read_text()
            == (tmp_path / "study" / name).read_text()
            != ""
        )


def test_plot_data_exports_labelled_points_and_centroids(spark, inputs, tmp_path):
    model = write_lines(tmp_path / "model.tsv", ["1\t24\t0\t0\t0", "2\t99\t1\t1\t1"])
    assert run("label", inputs[1], model, tmp_path / "points") == 0

    def get_plot_values(kind, source, column):
        assert run("plot-data", kind, source, tmp_path / f"plot-{kind}") == 0
        df = spark.read.csv(str(tmp_path / f"plot-{kind}"), header=True)
        return sorted(int(row[column]) for row in df.collect())

    assert get_plot_values("points", tmp_path / "points", "point_no") == [1, 26, 51]
    assert get_plot_values("points2d", tmp_path / "points", "point_no") == [25, 50]
    assert get_plot_values("centroids", model, "weight") == [0, 3]


def test_cli_options_are_passed_to_job(spark, odd_data, tmp_path):
    out_dir = tmp_path / "result"
    assert (
        run(
            "run",
            "trim_fraction_sweep",
            odd_data,
            "--percents",
            10,
            20,
            "--result",
            out_dir,
        )
        == 0
    )
    assert {row.keep_percent for row in spark.read.parquet(str(out_dir)).collect()} == {
        10,
        20,
    }


def test_overwriting_input_fails_with_error_message_and_exit_code(
    spark, inputs, capsys
):
    sheet, cells = inputs
    assert run("leaderboard", sheet, cells, sheet) == 1
    assert "overwrite" in capsys.readouterr().err


def test_skipped_option_writes_malformed_lines(spark, inputs, tmp_path):
    cells = write_lines(tmp_path / "m.csv", ["A,1,1", "A;1;1"])
    skipped = tmp_path / "skipped"
    assert (
        run(
            "leaderboard",
            inputs[0],
            cells,
            tmp_path / "board.tsv",
            "--skipped",
            skipped,
        )
        == 0
    )
    assert spark.read.json(str(skipped)).collect() == [("m.csv", 2, "A;1;1")]


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(["run", name, "--help"])
        assert "data_dir" in capsys.readouterr().out
