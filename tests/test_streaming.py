"""Tests for streaming jobs under micro-batching, out-of-order data, failures and replays."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cytoloom.functions.times import utc_midnight
from cytoloom.jobs import discover_jobs
from cytoloom.sources.versioned import AppendTable, PartialAggregateTable, UpsertTable
from cytoloom.streaming import acquisition, clogs, loading, scoring
from cytoloom.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql, run_sql
from tests.facility import (
    BASE_TIMESTAMP,
    add_file,
    make_measurement,
    make_dirty_tables,
    write_lines,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = ("measurements", "measurement_lines", "manual_labels")
BUCKETED_STREAMING_JOBS = (
    "stream_event_upsert",
    "stream_clog_alarms",
    "stream_label_match",
)
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
N_DELIVERIES = 3


@pytest.fixture
def deliver(tmp_path, name):
    """Provide a function that appends a random third of the dirty rows and returns the data path."""
    tables = make_dirty_tables()
    data_dir = write_tables(
        tmp_path / "data", **tables | dict.fromkeys(STREAMED_TABLES)
    )
    if name == "stream_outlier_alerts":
        # This job trains on historical data, which must exist before the stream starts.
        rows = tables["measurements"]
        history_end = utc_midnight(scoring.HISTORY_END)
        add_file(
            data_dir,
            "measurements",
            [row for row in rows if row["loaded_at"] < history_end],
        )
        tables["measurements"] = [
            row for row in rows if row["loaded_at"] >= history_end
        ]

    def add_delivery(index: int) -> str:
        for table in STREAMED_TABLES:
            add_file(data_dir, table, tables[table][index::N_DELIVERIES])
        return data_dir

    return add_delivery


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_and_replays_without_loss_or_duplicates(
    spark, deliver, tmp_path, name
):
    out_dir = tmp_path / "out"
    deliver(0)
    STREAMING_JOBS[name](
        spark, deliver(1), out_dir=str(out_dir), pace=ONE_FILE_PER_BATCH
    )

    # Delete the last batch's commit log entry so it replays, as after a crash just before commit.
    for commit_file in ("1", ".1.crc"):
        (out_dir / "progress/commits" / commit_file).unlink()
    data_dir = deliver(2)
    result_df = STREAMING_JOBS[name](
        spark, data_dir, out_dir=str(out_dir), pace=ONE_FILE_PER_BATCH
    )

    assert_matches_sql(result_df, name, data_dir)


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("stream_clog_alarms", UpsertTable, "upsert"),
        ("stream_kmeans", UpsertTable, "upsert"),
        ("stream_gate_windows", PartialAggregateTable, "append"),
        ("stream_label_match", PartialAggregateTable, "append"),
    ],
)
def test_stream_recovers_from_failure_between_writes_in_batch(
    spark, deliver, tmp_path, monkeypatch, name, table, write
):
    def run_job(data_dir):
        return STREAMING_JOBS[name](spark, data_dir, out_dir=str(tmp_path / "out"))

    def fail_write(*_):
        raise InterruptedError

    run_job(deliver(0))
    data_dir = deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, write, fail_write)
        run_job(data_dir)

    assert_matches_sql(run_job(data_dir), name, data_dir)


def test_late_valid_event_retracts_alarm(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", measurements=None)

    def ingest_and_collect_alarms(rows):
        add_file(data_dir, "measurements", rows)
        alarms_df = clogs.stream_clog_alarms(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
        return alarms_df.select("first_event_id", "n_events").collect()

    assert ingest_and_collect_alarms(
        [make_measurement(n, fsc_a=-1) for n in (1, 2, 3, 5, 6)]
    ) == [(1, 5)]
    assert ingest_and_collect_alarms([make_measurement(4)]) == []


@pytest.mark.parametrize("name", BUCKETED_STREAMING_JOBS)
def test_batch_with_very_late_event_reads_only_affected_buckets(
    spark, tmp_path, name, capsys
):
    def make_events(*event_ids: int, delay_days: int = 0) -> list[dict]:
        timestamps = [
            (
                BASE_TIMESTAMP + timedelta(n // 10),
                BASE_TIMESTAMP + timedelta(delay_days),
            )
            for n in event_ids
        ]
        return [
            make_measurement(
                n, fsc_a=n % 8 - 6, acquired_at=acquired_at, loaded_at=loaded_at
            )
            for n, (acquired_at, loaded_at) in zip(event_ids, timestamps)
        ]

    labels = [(n, "monocyte", "a1", BASE_TIMESTAMP) for n in (7, 807)]
    data_dir = write_tables(tmp_path / "data", measurements=None, manual_labels=labels)
    options = {"ids_per_bucket": 100, "out_dir": str(tmp_path / "out")}
    add_file(
        data_dir,
        "measurements",
        make_events(*range(10), *range(400, 410), *range(800, 805)),
    )
    STREAMING_JOBS[name](spark, data_dir, **options)
    middle_bucket_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("out/**/event_id_range=4/part-*")
    }

    # Corrupt the middle bucket for this batch so that any attempt to read it fails.
    for path, content in middle_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    add_file(data_dir, "measurements", make_events(7, *range(805, 810), delay_days=1))
    STREAMING_JOBS[name](spark, data_dir, **options)
    for path, content in middle_bucket_files.items():
        path.write_bytes(content)

    result_df = STREAMING_JOBS[name](spark, data_dir, **options)
    assert middle_bucket_files
    assert_matches_sql(result_df, name, data_dir)
    if name == "stream_event_upsert":
        result_df.explain()
        assert "Exchange" not in capsys.readouterr().out


def test_late_rows_are_written_to_side_table(spark, odd_data, tmp_path):
    acquisition.stream_gate_windows(spark, odd_data, out_dir=str(tmp_path))

    late_rows = (
        AppendTable(spark, str(tmp_path / "late_rows"), "event_id bigint")
        .read()
        .collect()
    )
    expected = run_sql(
        odd_data,
        "SELECT event_id FROM measurements "
        "WHERE acquired_at IS NULL OR loaded_at > acquired_at + INTERVAL 24 HOURS ORDER BY 1",
    )
    assert (
        sorted(event_id for (event_id,) in late_rows)
        == expected["event_id"].to_pylist()
    )


def test_arriving_text_files_are_loaded_exactly_once(spark, tmp_path):
    def write_and_load(name, lines):
        write_lines(tmp_path / "inbox" / name, lines)
        df = loading.load_arriving_files(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return df.select("file_name", "fsc_a", "line_text").orderBy("fsc_a").collect()

    # The malformed line is synthetic test data.
    first_file_rows = [("a.csv", None, "A,oops"), ("a.csv", 1, None)]
    assert write_and_load("a.csv", ["s,FSC-A", "A,1,1", "A,oops"]) == first_file_rows
    assert write_and_load("b.csv", ["B,2,2"]) == [*first_file_rows, ("b.csv", 2, None)]
