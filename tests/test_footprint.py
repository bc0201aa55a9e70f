"""Tests for job disk usage and partition sizes."""

import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from cytoloom import views
from cytoloom.operators import skew
from cytoloom.operators.quantisation import fit_centres
from cytoloom.plans.label_checks import suspect_labels
from cytoloom.schema import CHANNELS
from cytoloom.sources import files
from cytoloom.streaming import clogs
from cytoloom.workspace import SHUFFLE_CLEANUP_KEY, materialise, scratch_scope
from tests.facility import BASE_TIMESTAMP, make_measurement, write_tables
from tests.sessions import settings


@pytest.fixture
def released_bytes(spark, monkeypatch):
    """Record the size in bytes of each scratch table released during the test."""
    sizes = []
    original_release = files.UniqueFolder.release

    def release_spy(folder):
        sizes.append(files.size_in_bytes(spark, folder.path))
        original_release(folder)

    monkeypatch.setattr(files.UniqueFolder, "release", release_spy)
    return sizes


def partition_sizes(df) -> list[int]:
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


def test_materialise_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [local_dir.getPath() for local_dir in disk_block_manager.localDirs()]
    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 30

    materialised_df = materialise(spark.range(1_000).repartition(3))

    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        materialised_df.count() == 1_000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    )


def test_fit_centres_uses_all_points_in_bounded_partitions(spark, monkeypatch):
    def fit_spy(estimator, vectors):
        sizes.extend(partition_sizes(vectors))
        return original_fit(estimator, vectors)

    sizes, original_fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", fit_spy)
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    points = spark.range(1_200, numPartitions=1).selectExpr("double(id % 2) AS x")

    assert fit_centres(points, ["x"], 2).sizes == (600, 600)
    assert sum(sizes) == 1_200 and max(sizes) <= 100


def test_suspect_labels_bounds_scratch_bytes_per_cell_on_nine_channels(
    spark, tmp_path, released_bytes
):
    values = np.random.default_rng(0).random((3_000, len(CHANNELS))).tolist()
    cells = [
        make_measurement(n, **dict(zip(CHANNELS, row))) for n, row in enumerate(values)
    ]
    labels = [
        (n, "monocyte" if n else "neutrophil", "a1", BASE_TIMESTAMP)
        for n in range(len(cells))
    ]
    data_dir = write_tables(tmp_path, measurements=cells, manual_labels=labels)

    with scratch_scope():
        assert suspect_labels(spark, data_dir).collect() == [
            (0, "neutrophil", "monocyte", 10)
        ]

    assert sum(released_bytes) < 450 * len(cells)


def test_unlabelled_rows_are_pruned_before_shuffle_when_ids_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    def current_cells_spy(measurements, **kwargs):
        input_counts.append(measurements.count())
        return original_current_cells(measurements, **kwargs)

    input_counts = []
    original_current_cells = views.current_cells
    ids = range(0, 3_000, 10)
    monkeypatch.setattr(views, "current_cells", current_cells_spy)
    cells = [make_measurement(n) for n in range(3_000)]
    labels = [(n, "monocyte", "a1", BASE_TIMESTAMP) for n in ids]
    data_dir = write_tables(tmp_path, measurements=cells, manual_labels=labels)

    with settings(spark, {skew.BROADCAST_BYTES_SETTING: 4 * len(ids)}):
        result = views.read_labelled_cells(spark, data_dir).collect()

    assert sorted(row.event_id for row in result) == list(ids)
    assert input_counts[0] < 2 * len(ids)


def test_label_voting_supports_full_int64_event_id_range(spark, tmp_path):
    ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    populations = ["c", "b", "b", "a", "a"]
    values = np.random.default_rng(0).random((len(ids), len(CHANNELS))).tolist()
    cells = [
        make_measurement(n, **dict(zip(CHANNELS, row))) for n, row in zip(ids, values)
    ]
    labels = [
        (event_id, label, "a1", BASE_TIMESTAMP)
        for event_id, label in zip(ids, populations)
    ]
    data_dir = write_tables(tmp_path, measurements=cells, manual_labels=labels)

    result = suspect_labels(spark, data_dir, k=4, min_votes=2).collect()

    assert sorted(result) == list(
        zip(ids, populations, ["a", "a", "a", "b", "b"], [2] * 5)
    )


def test_large_event_batch_is_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    def standing_events_spy(entries):
        sizes.extend(partition_sizes(entries))
        return original_standing_events(entries)

    sizes = []
    original_standing_events = clogs._standing_events
    monkeypatch.setattr(clogs, "_standing_events", standing_events_spy)
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    rows = [make_measurement(n, sample_id=f"S{n // 5}", fsc_a=-1) for n in range(1_500)]

    alarms = clogs.stream_clog_alarms(spark, write_tables(tmp_path, measurements=rows))

    assert [row.n_events for row in alarms.collect()] == [5] * 300
    assert sum(sizes) == 1_500 and max(sizes) <= 200
