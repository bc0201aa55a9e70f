"""End-to-end study tests from CSV files to reports. Names and malformed lines are synthetic."""

import logging
import random

import pytest

from cytoloom.model import Model
from cytoloom.operators import kmeans
from cytoloom.plans import study
from cytoloom.sources import files
from cytoloom.sources.delimited import MalformedLineError
from tests.facility import (
    MEASUREMENT_HEADER,
    SHEET_HEADER,
    make_measurement_line,
    make_sheet_line,
    write_lines,
)

# The middle cluster gets no points, and the point at 2 is equidistant from the other two centroids.
INITIAL_MODEL = Model.from_centres([(0, 0, 0), (100, 100, 100), (4, 0, 0)])
REPORT_FILES = [
    study.CLUSTERS_FILE,
    study.LEADERBOARD_FILE,
    study.TRIMMED_CLUSTERS_FILE,
]


@pytest.fixture
def sheet(tmp_path):
    teams = {
        "A": "Ada; Bo",
        "B": "Bo",
        "C": "Cy",
        "D": "Di",
        "E": "Ed; Ed",
        "F": "Flo;Gus",
    }
    lines = [make_sheet_line(sample, names) for sample, names in teams.items()]
    return write_lines(
        tmp_path / "experiments.csv", [SHEET_HEADER, *lines, SHEET_HEADER]
    )


@pytest.fixture
def cells(tmp_path):
    lines = [make_measurement_line("A", ly6c=value) for value in (0, 2, 3, 9, 10)]
    outside_gate = make_measurement_line("C", fsc_a=-1, ly6c="unreadable")
    write_lines(
        tmp_path / "cells/1.csv", [MEASUREMENT_HEADER, *lines[:2], outside_gate]
    )
    write_lines(
        tmp_path / "cells/2.csv", [lines[2], MEASUREMENT_HEADER, "", *lines[3:]]
    )
    return str(tmp_path / "cells")


def list_visible_files(directory) -> list[str]:
    return sorted(
        path.name for path in directory.iterdir() if not path.name.endswith(".crc")
    )


def test_leaderboard_counts_every_researcher_entry_and_keeps_zero_totals(
    spark, sheet, tmp_path
):
    scatter = {
        "A": [(0, 0), (150_000, 150_000), (-1, 5)],
        "B": [(10, 10), (5, 150_001)],
        "C": [(150_001, 5), (5, -1)],
        "E": [(1, 1), (-1, -1)],
        "F": [(7, 7)],
        "Z": [(1, 1)],
    }
    lines = [
        f"{sample},{fsc},{ssc}"
        for sample, pairs in scatter.items()
        for fsc, ssc in pairs
    ]
    measurements = write_lines(tmp_path / "m.csv", lines)
    report = tmp_path / "board.tsv"

    result = study.run_leaderboard(spark, sheet, measurements, str(report))

    assert report.read_text() == "Bo\t3\nAda\t2\nEd\t2\nFlo;Gus\t1\nCy\t0\n"
    assert [row.place for row in result.rows.collect()] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("iterations", "centres"),
    [(1, (1.0, 22 / 3)), (2, (5 / 3, 9.5)), (10, (5 / 3, 9.5))],
)
def test_cluster_report_after_n_iterations(spark, cells, tmp_path, iterations, centres):
    report = tmp_path / "clusters.tsv"
    study.run_clustering(
        spark, cells, str(report), iterations, start=INITIAL_MODEL, strict=True
    )
    assert report.read_text() == "1\t3\t{}\t0.0\t0.0\n2\t2\t{}\t0.0\t0.0\n".format(
        *centres
    )


def test_cluster_report_is_independent_of_line_order_and_file_count(spark, tmp_path):
    rng = random.Random(0)
    markers = [[round(rng.uniform(0, 2), 3) for _ in range(3)] for _ in range(3_000)]
    lines = [make_measurement_line("A", 1, 1, *values) for values in markers]

    def generate_report(n_files: int) -> str:
        rng.shuffle(lines)
        input_dir = tmp_path / f"in {n_files}"
        report = tmp_path / f"{n_files}.tsv"
        for file_index in range(n_files):
            write_lines(input_dir / f"{file_index}.csv", lines[file_index::n_files])
        study.run_clustering(spark, str(input_dir), str(report), 3)
        return report.read_text()

    assert generate_report(1) == generate_report(7)


def test_trim_quotas_use_saved_cluster_sizes_regardless_of_line_order(
    spark, cells, tmp_path
):
    model = write_lines(
        tmp_path / "model.tsv", ["12\t2\t10.0\t0\t0", "3\t3\t3.0\t0\t0"]
    )
    report = tmp_path / "trimmed.tsv"
    study.run_trimmed_clustering(spark, cells, model, str(report), start=INITIAL_MODEL)
    assert report.read_text() == "1\t2\t2.5\t0.0\t0.0\n2\t1\t10.0\t0.0\t0.0\n"


def test_labelled_points_match_cluster_report_schema(spark, cells, tmp_path):
    model = write_lines(
        tmp_path / "model.tsv", ["3\t3\t3.0\t0\t0", "12\t2\t10.0\t0\t0"]
    )
    rows = study.run_labelling(
        spark, cells, model, str(tmp_path / "points")
    ).rows.collect()
    expected = [(3, 0.0), (3, 2.0), (3, 3.0), (12, 9.0), (12, 10.0)]
    assert sorted(rows) == [(cluster_id, 1, x, 0.0, 0.0) for cluster_id, x in expected]


@pytest.mark.parametrize("iterations", [0, -1, "3", 2.5, True])
def test_iterations_must_be_a_positive_integer(spark, cells, tmp_path, iterations):
    with pytest.raises(ValueError, match="iterations"):
        study.run_clustering(spark, cells, str(tmp_path / "clusters.tsv"), iterations)


def test_replacing_existing_report_requires_overwrite(spark, sheet, cells, tmp_path):
    report = tmp_path / "board.tsv"
    report.write_text("earlier")
    with pytest.raises(FileExistsError):
        study.run_leaderboard(spark, sheet, cells, str(report))
    assert report.read_text() == "earlier"

    study.run_leaderboard(spark, sheet, cells, str(report), overwrite=True)
    assert report.read_text() == "Ada\t5\nBo\t5\nCy\t0\n"


def test_report_never_overwrites_a_directory(spark, sheet, cells):
    with pytest.raises(IsADirectoryError):
        study.run_leaderboard(spark, sheet, cells, cells, overwrite=True)


@pytest.mark.parametrize(
    "bad_line", ["A,1.5,2", "A,1", "A,,2", make_measurement_line(ly6c="nan")]
)
def test_strict_study_raises_and_writes_no_output(
    spark, sheet, cells, tmp_path, bad_line
):
    write_lines(
        f"{cells}/broken.csv", ["sample,FSC-A", "", make_measurement_line(), bad_line]
    )
    with pytest.raises(MalformedLineError, match="broken.csv, line 4"):
        study.run_study(spark, sheet, cells, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_leaderboard_requires_eight_sheet_fields_but_no_markers(
    spark, sheet, tmp_path
):
    nan_marker = write_lines(
        tmp_path / "m.csv", [make_measurement_line("B", ly6c="nan")]
    )
    result = study.run_leaderboard(
        spark, sheet, nan_marker, str(tmp_path / "a.tsv"), strict=True
    )
    assert result.rows.collect() == [("Bo", 1, 1)]

    extra_field = write_lines(tmp_path / "wide.csv", [make_sheet_line("B", "Bo, Cy")])
    with pytest.raises(MalformedLineError, match="Bo, Cy"):
        study.run_leaderboard(
            spark, extra_field, nan_marker, str(tmp_path / "b.tsv"), strict=True
        )
    assert not (tmp_path / "b.tsv").exists()


def test_skipped_lines_are_logged_and_returned(spark, sheet, cells, tmp_path, caplog):
    write_lines(f"{cells}/broken.csv", ["A,1.5,2", "", "A;1;2"])
    with caplog.at_level(logging.WARNING, "cytoloom"):
        result = study.run_leaderboard(spark, sheet, cells, str(tmp_path / "board.tsv"))

    assert "skipped 2 malformed" in caplog.text
    assert result.skipped[sheet].n_lines == 0
    skipped = result.skipped[cells].lines.collect()
    assert sorted(skipped) == [("broken.csv", 1, "A,1.5,2"), ("broken.csv", 3, "A;1;2")]


def test_runs_all_ten_iterations_despite_early_convergence(
    spark, cells, tmp_path, monkeypatch
):
    models, step = [], kmeans.lloyd_step
    monkeypatch.setattr(
        kmeans, "lloyd_step", lambda *args: models.append(args[1]) or step(*args)
    )
    study.run_clustering(spark, cells, str(tmp_path / "model.tsv"))
    assert len(models) == 10 and models[3].centres == models[-1].centres


def test_study_preserves_reports_when_interrupted_and_overwrites_on_rerun(
    spark, sheet, cells, tmp_path, monkeypatch
):
    out = tmp_path / "out"
    for name in REPORT_FILES:
        write_lines(out / name, ["earlier"])

    def run():
        study.run_study(
            spark,
            sheet,
            cells,
            str(out),
            2,
            start=INITIAL_MODEL,
            refit_start=INITIAL_MODEL,
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", raise_interrupted)
        run()
    assert [(out / name).read_text() for name in list_visible_files(out)] == [
        "earlier\n"
    ] * 3

    run()
    assert list_visible_files(out) == REPORT_FILES
    assert (out / study.LEADERBOARD_FILE).read_text() == "Ada\t5\nBo\t5\nCy\t0\n"
    trimmed = (out / study.TRIMMED_CLUSTERS_FILE).read_text()
    assert trimmed == "1\t2\t2.5\t0.0\t0.0\n2\t1\t9.0\t0.0\t0.0\n"
