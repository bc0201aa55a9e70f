"""Helpers for reading file streams and running streaming queries."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cytoloom.schema import TABLE_SCHEMAS
from cytoloom.sources import files
from cytoloom.sources.catalog import table_path
from cytoloom.sources.lines import (
    LINE_FEED,
    LINES_SCHEMA,
    is_line_table,
    text_line_columns,
)
from cytoloom.workspace import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a streaming job.

    ``files_per_batch`` limits the work lost if the job is interrupted. With an ``interval`` such as
    ``"1 minute"``, the job keeps polling for files instead of returning once it has caught up.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


DEFAULT_TRIGGER = TriggerConfig()

# Width of the event id range stored in each bucket folder. A batch should touch at most a few
# thousand buckets, and an old event adds one more.
IDS_PER_BUCKET = 1 << 20


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Read a table in ``data_dir`` as a file stream, oldest files first."""
    return _stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], pace)


def stream_lines(spark: SparkSession, path: str, pace: TriggerConfig) -> DataFrame:
    """Streaming version of ``read_lines``. ``line_no`` is not available for text files."""
    if is_line_table(path):
        return _stream_parquet(spark, path, LINES_SCHEMA, pace)
    return (
        _stream_reader(spark, pace)
        .text(path, lineSep=LINE_FEED)
        .select(*text_line_columns())
    )


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    out_dir: str,
    pace: TriggerConfig,
    mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its id. It must be idempotent to allow replays."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, batch_id)

    _run_query(
        stream.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup),
        out_dir,
        pace,
    )


def write_stream_to_table(
    stream: DataFrame,
    name: str,
    out_dir: str,
    pace: TriggerConfig,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table with Spark's exactly-once file sink and read it back."""
    path = f"{out_dir}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_query(writer.partitionBy(*partition_by), out_dir, pace)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def make_sum_combiner(group_keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``PartialAggregateTable`` combiner that sums non-key columns by ``group_keys``."""

    def combine(df: DataFrame) -> DataFrame:
        totals = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in group_keys
        ]
        return df.groupBy(*group_keys).agg(*totals)

    return combine


def _stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    # The default maxFileAge would skip files over a week older than the newest file seen.
    return spark.readStream.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )


def _stream_parquet(
    spark: SparkSession, path: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return _stream_reader(spark, pace).schema(schema).parquet(path)


def _run_query(writer: DataStreamWriter, out_dir: str, pace: TriggerConfig) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{out_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
