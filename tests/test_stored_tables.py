"""Tests for the persisted output and rerun behaviour of batch jobs.

All file contents are synthetic, including the malformed lines.
"""

from collections import Counter
from datetime import UTC, datetime
from math import nan

import pandas as pd
import pytest

from cytoloom.jobs import discover_jobs
from cytoloom.plans import archive, exports, ingest, outliers, researchers
from cytoloom.sources.delimited import parse_measurements, parse_and_materialise
from cytoloom.workspace import scratch_scope
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.facility import (
    add_file,
    make_measurement,
    make_dirty_tables,
    make_sheet_line,
    write_lines,
    write_tables,
)


def read_quarantined_rows(spark, out_dir) -> list:
    return sorted(ingest.quarantine_table(spark, str(out_dir)).read().collect())


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_measurement_files,
        ingest.load_experiment_sheet,
        archive.merge_measurement_files,
        archive.upsert_experiments,
    ],
)
def test_load_is_idempotent_for_table_and_quarantine(spark, odd_data, tmp_path, job):
    job(spark, odd_data, out_dir=str(tmp_path))
    quarantined_rows = read_quarantined_rows(spark, tmp_path)

    assert_matches_sql(
        job(spark, odd_data, out_dir=str(tmp_path)), job.__name__, odd_data
    )
    assert read_quarantined_rows(spark, tmp_path) == quarantined_rows != []


@pytest.mark.parametrize(
    ("name", "output"),
    [
        ("approx_trim", "kept"),
        ("labelled_points_export", "points"),
        ("trim_outliers", "cells"),
    ],
)
def test_existing_output_raises_before_archive_is_read(spark, tmp_path, name, output):
    dir_without_archive = write_tables(tmp_path / "data", measurements=None)
    (tmp_path / output).write_text("earlier")
    with pytest.raises(FileExistsError):
        discover_jobs()[name](spark, dir_without_archive, out_dir=str(tmp_path))


def test_corrected_file_replaces_its_rows_and_clears_its_quarantine_entries(
    spark, tmp_path
):
    def write_and_load(file_name, lines):
        df = ingest.load_measurements(
            spark, write_lines(tmp_path / file_name, lines), out_dir
        )
        return sorted(df.select("file_name", "line_no", "fsc_a").collect())

    out_dir = str(tmp_path / "out")
    write_and_load("a.csv", ["A,1,1"])
    assert write_and_load("b.csv", ["B,2,2", "", "B,3.5,3"]) == [
        ("a.csv", 1, 1),
        ("b.csv", 1, 2),
    ]
    assert read_quarantined_rows(spark, out_dir) == [("b.csv", 3, "B,3.5,3")]

    assert write_and_load("b.csv", ["", "B,3,3"]) == [("a.csv", 1, 1), ("b.csv", 2, 3)]
    assert read_quarantined_rows(spark, out_dir) == []


def test_sheet_lines_without_sample_id_are_quarantined(spark, empty_data, tmp_path):
    lines = [
        make_sheet_line("A", "Ada"),
        make_sheet_line("", "Bo"),
        "C,short",
        make_sheet_line("A", ""),
    ]
    existing_df = spark.read.parquet(f"{empty_data}/experiments.parquet")
    sheet_path = write_lines(tmp_path / "e.csv", lines)

    (row,) = archive.upsert_sheet(
        spark, existing_df, sheet_path, str(tmp_path)
    ).collect()

    assert (row.sample_id, row.researchers, row.outcome) == ("A", None, "inserted")
    assert [row.line_no for row in read_quarantined_rows(spark, tmp_path)] == [2, 3]


def test_uncommitted_merge_replaces_no_rows_until_retried(spark, odd_data, tmp_path):
    archive.merge_measurement_files(spark, odd_data, out_dir=str(tmp_path))
    max(tmp_path.glob("archive/*/_SUCCESS")).unlink()

    stored_rows = archive.merged_archive_table(spark, str(tmp_path)).read().collect()
    original_pdf = brute_force.table(odd_data, "measurements")
    assert Counter(row.sample_id for row in stored_rows) == Counter(
        original_pdf.sample_id
    )
    retried_df = archive.merge_measurement_files(spark, odd_data, out_dir=str(tmp_path))
    assert_matches_sql(retried_df, "merge_measurement_files", odd_data)


def test_leaderboard_refresh_adds_only_newly_loaded_rows(spark, odd_data, tmp_path):
    tables = make_dirty_tables()
    cutoff = datetime(2025, 5, 20, tzinfo=UTC)
    tables["measurements"] = [
        row for row in tables["measurements"] if row["loaded_at"] < cutoff
    ]

    for data_dir in (write_tables(tmp_path / "earlier", **tables), odd_data, odd_data):
        leaderboard_df = researchers.refresh_leaderboard(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
        assert_matches_sql(leaderboard_df, "refresh_leaderboard", data_dir)


@pytest.mark.parametrize(
    "job", [researchers.refresh_leaderboard, archive.approx_distinct_events]
)
def test_incremental_run_matches_full_run_after_files_are_added_or_deleted(
    spark, tmp_path, job
):
    def run_incremental() -> list:
        return sorted(job(spark, data_dir, out_dir=str(tmp_path / "out")).collect())

    def make_batch(month: int, *event_ids: int) -> list[dict]:
        return [
            make_measurement(n, loaded_at=datetime(2025, month, 9, tzinfo=UTC))
            for n in event_ids
        ]

    experiments = [{"sample_id": "A", "researchers": "Ada"}]
    data_dir = write_tables(
        tmp_path / "data", measurements=None, experiments=experiments
    )
    add_file(data_dir, "measurements", make_batch(2, 1) + make_batch(3, 2))
    add_file(data_dir, "measurements", make_batch(6, 3, 4))
    initial_rows = run_incremental()

    # Add the second half of the latest batch, then backfill a file of much older rows.
    add_file(data_dir, "measurements", make_batch(6, 5, 6))
    add_file(data_dir, "measurements", make_batch(1, 7) + make_batch(3, 8))
    assert (
        initial_rows
        != run_incremental()
        == run_incremental()
        == sorted(job(spark, data_dir).collect())
    )

    (tmp_path / "data/measurements.parquet/0.parquet").unlink()
    assert run_incremental() == sorted(job(spark, data_dir).collect())


def test_scratch_stores_raw_text_only_for_malformed_lines(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["sample,FSC-A", "A,1,1", "", "A,oops"])
    with scratch_scope() as folders:
        parsed_df = parse_and_materialise(spark, path, parse_measurements)
        assert sorted(parsed_df.select("line_no", "fsc_a").collect()) == [
            (2, 1),
            (4, None),
        ]
        scratch_contents = [
            spark.read.parquet(folder.path).collect() for folder in folders
        ]
    assert "A,oops" in str(scratch_contents) and "A,1,1" not in str(scratch_contents)


def test_export_writes_headers_and_verbatim_values_without_overwriting(spark, tmp_path):
    sample_ids = ["#1", '"quoted" \\', " padded\t", "", "\0", "a,b"]
    experiment_names = ["", "E/1", "e/1", "x" * 300]
    experiments = [
        {"sample_id": s, "experiment": name}
        for s in sample_ids
        for name in experiment_names
    ]
    rows = [
        make_measurement(n, s, ch3=nan, ly6c=0.1 + n * 1e-16)
        for n, s in enumerate(sample_ids)
    ]
    rows += [make_measurement(10, "unknown"), make_measurement(11, "#1", ssc_a=None)]
    data_dir = write_tables(
        tmp_path / "data", measurements=rows, experiments=experiments
    )
    out_dir = tmp_path

    result_df = exports.export_experiment_files(spark, data_dir, out_dir=str(out_dir))

    assert_matches_sql(result_df, "export_experiment_files", data_dir)
    headers = {"measurements": "sample,FSC-A,", "descriptions": "sample,sample_date,"}
    for table, header in headers.items():
        contents = [
            path.read_text() for path in out_dir.glob(f"export-1/{table}/*/*.csv")
        ]
        assert len(contents) == len(experiment_names) and all(
            text.startswith(header) for text in contents
        )
        assert {line.split(",")[0] for line in contents[0].splitlines()[1:]} == set(
            sample_ids[:-1]
        )
    quarantined_pdf = pd.read_parquet(out_dir / "export-1/quarantine/measurements")
    assert sorted(quarantined_pdf.event_id) == [5, 10, 11]
    assert set(
        pd.read_parquet(out_dir / "export-1/quarantine/descriptions").sample_id
    ) == {"a,b"}
    with pytest.raises(FileExistsError):
        exports.export_experiment_files(spark, data_dir, out_dir=str(out_dir))
    exports.export_experiment_files(
        spark, data_dir, out_dir=str(out_dir), overwrite=True
    )
    assert (out_dir / "export-2/index/_SUCCESS").exists()


def test_overwriting_one_month_partition_preserves_others(spark, tmp_path):
    def write_months(ly6c_by_month, **options):
        rows = [
            make_measurement(
                month, ly6c=ly6c, acquired_at=datetime(2025, month, 1, tzinfo=UTC)
            )
            for month, ly6c in ly6c_by_month.items()
        ]
        data_dir = write_tables(tmp_path / "data", measurements=rows)
        points_df = archive.gated_points_table(
            spark, data_dir, out_dir=str(out_dir), **options
        )
        return sorted(points_df.select("acquired_month", "ly6c").collect())

    out_dir = tmp_path / "out"
    assert write_months({1: 1.0, 2: nan}) == [("2025-01", 1.0)]
    assert pd.read_parquet(out_dir / "quarantine").event_id.tolist() == [2]
    january_files = sorted(out_dir.glob("points/acquired_month=2025-01/*"))

    assert write_months({1: 5.0, 2: 2.0}, months=["2025-02"]) == [
        ("2025-01", 1.0),
        ("2025-02", 2.0),
    ]
    assert sorted(out_dir.glob("points/acquired_month=2025-01/*")) == january_files
    assert pd.read_parquet(out_dir / "quarantine").empty
    with pytest.raises(ValueError, match="month"):
        write_months({1: 1.0}, months=["2025-01/../.."])


def test_trim_splits_all_points_into_inliers_and_outliers(spark, odd_data, tmp_path):
    outliers.trim_outliers(spark, odd_data, out_dir=str(tmp_path))

    inliers_pdf, outliers_pdf = (
        pd.read_parquet(tmp_path / f"cells/side={s}") for s in ("kept", "outliers")
    )
    all_event_ids = brute_force.points(odd_data).event_id
    assert sorted([*inliers_pdf.event_id, *outliers_pdf.event_id]) == sorted(
        all_event_ids
    )
    radii = inliers_pdf.groupby("cluster_id").distance.max()
    assert (outliers_pdf.distance >= outliers_pdf.cluster_id.map(radii)).all()
