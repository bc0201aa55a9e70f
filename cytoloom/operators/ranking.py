"""Row numbers and running totals that never put a whole table or group in one task.

A plain window sorts each partition key in a single task. These operators range-partition the rows
evenly instead, and offset each partition by the total of the preceding ones. Range boundaries are
sampled, so the partitions are materialised: offsets and rows must agree on them, even on retry.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cytoloom.operators.skew import get_max_group_rows
from cytoloom.session import create_local_df, get_shuffle_partitions
from cytoloom.workspace import materialise


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global, 1-based row number as column ``name``. The sort key should have few ties."""
    sorted_df = _materialise_sorted_partitions(
        df.repartitionByRange(*order_by), order_by
    )
    return _apply_partition_offsets(
        sorted_df, sorted(_collect_partition_stats(sorted_df)), name
    )


def add_row_numbers_in_place(
    df: DataFrame, order_by: Sequence[str], name: str, skip: Column
) -> DataFrame:
    """Like ``add_row_numbers``, by ascending, non-null columns; rows matching ``skip`` get null.

    Partitions read from one file already cover disjoint line ranges. If the partitions of ``df``
    have disjoint key ranges, it is read once and not shuffled.
    """
    sorted_df = _materialise_sorted_partitions(df, [skip, *order_by])
    included = sorted_df.filter(~skip)
    key = struct(*order_by)
    partitions = _collect_partition_stats(
        included, F.min(key).alias("low"), F.max(key).alias("high")
    )
    partitions.sort(key=lambda stats: stats.low)
    if all(previous.high < current.low for previous, current in pairwise(partitions)):
        numbered = _apply_partition_offsets(included, partitions, name)
    else:
        numbered = add_row_numbers(included.select(*df.columns), order_by, name)
    return numbered.unionByName(
        sorted_df.filter(skip).select(*df.columns), allowMissingColumns=True
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str,
) -> DataFrame:
    """Add ``running_total``, the group's inclusive cumulative weight, and ``group_total``.

    Group keys must not be null. Rows with equal sort keys stay in one partition, so heavily
    repeated keys should first be aggregated into one weighted row.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = materialise(partitioned.withColumn("_range", spark_partition_id()))
    segment_key = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by)
    subtotals = partitioned.groupBy(*segment_key).agg(F.sum(weight).alias("_own"))
    offsets = subtotals.select(
        *segment_key,
        (F.sum("_own").over(group_window.orderBy("_range")) - col("_own")).alias(
            "_before"
        ),
        (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
    )
    # Only a partition's first and last group can span partitions: two rows per shuffle partition.
    offsets = broadcast(
        offsets.filter((col("_before") != 0) | (col("_elsewhere") != 0))
    )

    # Use one task per range, and thus per file. Hash partitioning would give some tasks several.
    by_range = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_range"
    )
    local_totals = running_total_by_window(by_range, segment_key, order_by, weight)
    return local_totals.join(offsets, segment_key, "left").select(
        *df.columns,
        (col("running_total") + zeroifnull("_before")).alias("running_total"),
        (col("group_total") + zeroifnull("_elsewhere")).alias("group_total"),
    )


def running_total_by_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str,
) -> DataFrame:
    """Compute ``running_total`` with a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {
            "running_total": F.sum(weight).over(running),
            "group_total": F.sum(weight).over(unbounded),
        }
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in column ``name``.

    Spark also applies a small constant limit before the shuffle, so a hot group shuffles only
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn(name, row_number).filter(col(name) <= n)
    return top_rows.withColumn(name, col(name).cast("bigint"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row as many times as its ``count_col`` value, spreading copies across tasks."""
    chunk_size = get_max_group_rows(df)
    starts = sequence(lit(0), col(count_col) - 1, lit(chunk_size))
    chunks = df.filter(col(count_col) > 0).withColumn("_start", explode(starts))
    # An explicit partition count keeps these few rows from being coalesced before the explode.
    chunks = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copies = sequence(lit(1), least(col(count_col) - col("_start"), lit(chunk_size)))
    return chunks.withColumn("_copy", explode(copies)).drop(
        count_col, "_start", "_copy"
    )


def _materialise_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialise sorted partitions with their id (``_range``) and consecutive ``_row`` ids."""
    id_columns = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialise(df.sortWithinPartitions(*order_by).withColumns(id_columns))


def _collect_partition_stats(df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row of statistics per partition, regardless of table size."""
    aggs = [count("*").alias("n_rows"), F.max("_row").alias("last_id"), *extra_aggs]
    return df.groupBy("_range").agg(*aggs).collect()


def _apply_partition_offsets(
    df: DataFrame, partitions: Sequence[Row], name: str
) -> DataFrame:
    """Offset the row ids of ``partitions``, in the given order, to be consecutive from 1."""
    ends = accumulate(stats.n_rows for stats in partitions)
    offsets = [
        (stats["_range"], end - stats.last_id) for stats, end in zip(partitions, ends)
    ]
    offsets = create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    numbered = df.join(broadcast(offsets), "_range").withColumn(
        name, expr("_row + _shift")
    )
    return numbered.drop("_range", "_row", "_shift")
