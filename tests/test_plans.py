"""Tests for the physical plan and workspace properties that determine job scalability."""

import re
import subprocess
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from cytoloom.jobs import discover_jobs
from cytoloom.operators.assignment import assign, assign_with_distance, tally_batch
from cytoloom.operators.kmeans import update_centres
from cytoloom.operators.ranking import running_total
from cytoloom.operators.trimming import flag_kept_points, quotas_from_point_counts
from cytoloom.sources.catalog import read_model
from cytoloom.views import read_latest_cells, read_archive_points
from cytoloom.workspace import (
    CHECKPOINT_DIR_KEY,
    materialise,
    scratch_scope,
    get_shared_folder,
)

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_kmeans_step_reads_five_columns_and_shuffles_only_partial_aggregates(
    spark, odd_data, plan_of
):
    assigned_df = assign(
        read_archive_points(spark, odd_data), read_model(spark, odd_data, "baseline")
    )
    plan = plan_of(update_centres(assigned_df))

    assert (
        "struct<fsc_a:bigint,ssc_a:bigint,sca1:double,cd11b:double,ly6c:double>" in plan
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ssc_a,150000\)", plan)
    operators = parse_plan_operators(plan)
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )
    assert not re.search("Join|Python", plan)


@pytest.mark.parametrize("name", ["valid_measurements", "point_residuals"])
def test_map_only_jobs_do_not_shuffle(spark, odd_data, plan_of, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, odd_data))


@pytest.mark.parametrize(
    "name",
    [
        "centres_by_instrument",
        "cluster_time_course",
        "differential_abundance",
        "gate_tree_counts",
        "instrument_drift",
        "monthly_top_researchers",
        "plot_density_grid",
        "sample_gate_counts",
        "unmatched_samples",
        "validate_measurement_files",
        "yield_rollup",
    ],
)
def test_measurements_are_scanned_once_and_aggregated_before_shuffle(
    spark, odd_data, plan_of, name
):
    plan = plan_of(JOBS[name](spark, odd_data))

    _, after_scan = re.split(r"Location: .*/measurement\w+\.parquet", plan)
    operators = parse_plan_operators(after_scan)
    assert "HashAggregate" in operators[: operators.index("Exchange")]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_each_line_is_split_once_and_each_number_parsed_once(spark, odd_data, plan_of):
    plan = plan_of(JOBS["validate_measurement_files"](spark, odd_data))
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 5)


def test_duplicate_events_are_dropped_before_shuffle(spark, odd_data, plan_of):
    operators = parse_plan_operators(plan_of(read_latest_cells(spark, odd_data)))
    assert "WindowGroupLimit" in operators[: operators.index("Exchange")]


def test_trim_shuffles_only_cutoff_band(spark, odd_data, plan_of):
    scored_df = assign_with_distance(
        read_archive_points(spark, odd_data), read_model(spark, odd_data, "baseline")
    )
    plan = plan_of(flag_kept_points(scored_df, quotas_from_point_counts()))

    before_shuffle, _ = re.split(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)
    assert re.search(r"Join condition: .*distance#\d+ >= _low", before_shuffle)


def test_running_total_balances_single_group_across_partitions(spark, tight_limits):
    df = spark.range(3_000).selectExpr("'only' AS key", "id", "1 AS weight")
    totals_df = running_total(df, ["key"], ["id"], "weight").selectExpr(
        "*", "spark_partition_id()"
    )
    partition_sizes = Counter(row[-1] for row in totals_df.collect())
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 1_300


def test_materialised_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        paths = [
            Path(urlparse(uri).path) for uri in materialise(spark.range(5)).inputFiles()
        ]
        assert all(
            path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY)) for path in paths
        )
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_job_retains_only_scratch_tables_read_by_its_result(spark, odd_data):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY), "cytoloom/scratch")
    existing_dirs = set(scratch_dir.glob("*"))
    result_df = JOBS["researcher_groups"](spark, odd_data)
    input_dirs = {Path(urlparse(uri).path).parent for uri in result_df.inputFiles()}
    assert set(scratch_dir.glob("*")) - existing_dirs == {
        path for path in input_dirs if path.parent == scratch_dir
    }


def test_trim_writes_inliers_and_outliers_in_three_scans(spark, odd_data):
    def count_input_records() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        store = context.statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("trim"))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
        )

    n_rows = spark.read.parquet(f"{odd_data}/measurements.parquet").count()
    spark.sparkContext.setJobGroup("trim", "one run of the trim")
    JOBS["trim_outliers"](spark, odd_data)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert round(count_input_records() / n_rows) == 3


def test_size_estimates_stay_bounded_across_iterative_joins(spark, plan_of):
    df = spark.range(10)
    for _ in range(4):
        df = materialise(df.join(df, "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", plan_of(df, "cost"))


def test_pickled_kernel_runs_without_package_installed(tmp_path):
    worker_script = "import numpy, pickle, sys; pickle.load(sys.stdin.buffer)(numpy.eye(3), numpy.eye(3))"
    pickled_kernel = cloudpickle.dumps(tally_batch)
    subprocess.run(
        [sys.executable, "-E", "-c", worker_script],
        input=pickled_kernel,
        cwd=tmp_path,
        check=True,
    )


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
