"""Tests that run jobs on small synthetic inputs and check hand-computed results."""

from datetime import timedelta
from math import nan, sqrt

import pytest
from pytest import approx

from cytoloom.jobs import discover_jobs
from tests.facility import (
    BASE_TIMESTAMP,
    make_measurement,
    make_dirty_tables,
    write_tables,
)

JOBS = discover_jobs()

# A dim and a bright cluster on the Ly6C axis.
TWO_CLUSTERS = [("baseline", 1, 10, 0.0, 0.0, 0.0), ("baseline", 2, 10, 2.0, 0.0, 0.0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables) -> list[dict]:
        data_dir = write_tables(tmp_path, **{"cluster_models": TWO_CLUSTERS} | tables)
        return [row.asDict() for row in JOBS[name](spark, data_dir).collect()]

    return run_job


def cells(**ly6c_by_sample) -> list[dict]:
    pairs = [
        (sample, value) for sample, values in ly6c_by_sample.items() for value in values
    ]
    return [
        make_measurement(n, sample, ly6c=float(value))
        for n, (sample, value) in enumerate(pairs)
    ]


def make_experiments(sample_ids: str, **fields) -> list[dict]:
    return [
        {"sample_id": sample_id, "experiment": "E", **fields}
        for sample_id in sample_ids
    ]


def select_sorted(rows: list[dict], *columns: str) -> list[tuple]:
    return sorted((tuple(row[column] for column in columns) for row in rows), key=str)


def test_differential_abundance(run):
    # Bright fractions are 1 and 1/2 vs. 0 and 1/2: the means differ by 1/2, both variances are 1/8.
    rows = cells(A=[2], B=[0, 2], C=[0], D=[0, 2], X=[2])
    experiments = make_experiments("ABAX", kind="infected") + make_experiments(
        "CDX", kind="control"
    )
    result = run("differential_abundance", measurements=rows, experiments=experiments)
    assert select_sorted(
        result, "cluster_id", "n_infected", "mean_infected", "t_value"
    ) == [
        (1, 2, 0.25, approx(-sqrt(2))),
        (2, 2, 0.75, approx(sqrt(2))),
    ]


def test_cluster_time_course(run):
    rows = cells(A=[0], B=[0, 2], C=[2, 2, 2])
    experiments = make_experiments("A", kind="k", study_day="9") + make_experiments(
        "BC", kind="k", study_day="010"
    )
    result = run("cluster_time_course", measurements=rows, experiments=experiments)
    assert select_sorted(
        result, "cluster_id", "n_samples", "day_no", "mean_share", "fold_change"
    ) == [
        (1, 1, 9, 1.0, 1.0),
        (1, 2, 10, 0.25, 0.25),
        (2, 1, 9, 0.0, None),
        (2, 2, 10, 0.75, None),
    ]


def test_instrument_drift(run):
    ly6c_by_day = [(0, 1.0), (0, 2.0), (1, 1.5), (15, 2.0), (30, 9.0)]
    rows = [
        make_measurement(n, ly6c=value, acquired_at=BASE_TIMESTAMP + timedelta(day))
        for n, (day, value) in enumerate(ly6c_by_day)
    ]
    result = run(
        "instrument_drift",
        measurements=rows,
        experiments=make_experiments("A", instrument="I"),
    )
    daily_stats = sorted(
        (r for r in result if r["marker"] == "ly6c"), key=lambda r: r["acquired_date"]
    )
    assert [(r["day_mean"], r["trailing_mean"], r["is_jump"]) for r in daily_stats] == [
        (1.5, None, False),
        (1.5, 1.5, False),
        (2.0, 1.5, True),
        (9.0, None, False),
    ]


def test_yield_rollup(run):
    rows = [*cells(A=[0, 0], B=[0], unknown=[0]), make_measurement(9, "B", fsc_a=-1)]
    experiments = make_experiments("AAB", instrument="I", kind="x") + make_experiments(
        "B", instrument="I", kind="y"
    )
    result = run("yield_rollup", measurements=rows, experiments=experiments)
    assert select_sorted(result, "depth", "kind", "n_samples", "n_rows", "n_valid") == [
        *[(depth, None, 2, 4, 3) for depth in range(3)],
        (3, "x", 2, 4, 3),
        (3, "y", 1, 2, 1),
    ]


def test_gate_tree_counts(run):
    gates = [
        (2, None, "bright", "ly6c", 1.0, None, "fsc_a", None, None),
        (1, 2, "medium", "ly6c", None, 2.0, "sca1", 0.0, 0.0),
        (3, 99, "orphan", "ly6c", None, None, "sca1", None, None),
    ]
    result = run(
        "gate_tree_counts", measurements=cells(A=[0, 1, 3, nan], B=[0]), gates=gates
    )
    assert select_sorted(
        result, "sample_id", "gate_path", "n_events", "parent_share"
    ) == [
        ("A", "bright", 2, 0.5),
        ("A", "bright/medium", 1, 0.5),
        ("B", "bright", 0, 0.0),
        ("B", "bright/medium", 0, None),
    ]


def test_channel_thresholds(run):
    # The threshold is the upper edge of the dim peak's bin; the bin width is 1/16.
    rows = cells(A=[0.5, 0.5, 0.5, 2])
    experiments = make_experiments("A", instrument="I")
    result = run("channel_thresholds", measurements=rows, experiments=experiments)
    assert select_sorted(
        result, "channel", "threshold", "bright_share", "separation"
    ) == [("ly6c", 0.5625, 0.25, approx(1.0))]


def test_instrument_aligned_points(run):
    # The pooled mean is 3, and the per-instrument means are 2 and 4.
    rows = cells(A=[1.5, 2.5], B=[4, 4], C=[3])
    experiments = make_experiments("AC", instrument="I") + make_experiments(
        "BC", instrument="J"
    )
    result = run(
        "instrument_aligned_points", measurements=rows, experiments=experiments
    )
    assert select_sorted(result, "event_id", "ly6c") == list(
        enumerate([2.5, 3.5, 3.0, 3.0, 3.0])
    )


def test_annotator_agreement(run):
    annotations = [
        (1, "x", "a"),
        (1, "x", "b"),
        (1, "y", "c"),
        (2, "y", "a"),
        (3, "x", "d"),
    ]
    labels = [(*annotation, BASE_TIMESTAMP) for annotation in annotations]
    labels.append((1, "x", "c", BASE_TIMESTAMP - timedelta(1)))
    result = run("annotator_agreement", manual_labels=labels)
    assert select_sorted(
        result, "annotator", "n_events", "n_second_opinions", "agreement"
    ) == [
        ("a", 2, 2, 0.5),
        ("b", 1, 2, 0.5),
        ("c", 1, 2, 0.0),
        ("d", 1, 0, None),
    ]


def test_distinct_event_leaderboard(run):
    corrected = make_measurement(1, fsc_a=-1, loaded_at=BASE_TIMESTAMP + timedelta(1))
    rows = [*cells(A=[0, 0], B=[0, 0]), make_measurement(0), corrected]
    experiments = make_experiments("A", researchers="Ada") + make_experiments(
        "B", researchers="Bo"
    )
    result = run(
        "distinct_event_leaderboard", measurements=rows, experiments=experiments
    )
    assert select_sorted(
        result, "researcher", "n_events", "place", "n_rows", "place_by_rows"
    ) == [
        ("Ada", 1, 2, 3, 1),
        ("Bo", 2, 1, 2, 2),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cluster_silhouette",
        "trim_by_cluster_shape",
    ],
)
def test_variance_overflow_error_includes_channel_name(run, name):
    rows = [*make_dirty_tables()["measurements"], make_measurement(-1, ly6c=1e200)]
    with pytest.raises(OverflowError, match="variance of ly6c overflows"):
        run(name, measurements=rows)
