"""Limit the memory that Python stages use outside the executor heap.

Spark reuses Python workers across tasks and jobs, and allocators retain freed memory. Without
cleanup, each worker stays at its peak memory usage, in addition to the executor's full heap.
"""

import ctypes
import gc
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

# An executor retains off-heap buffers several times the size of its largest Arrow batch.
BATCH_BYTES = 512 << 10
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a session-wide byte limit on Arrow batches sent to Python, unless one is already set.

    Spark's default of 10,000 rows suits short rows, but 10,000 documents take tens of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release this process's unused memory to the operating system."""
    # Functions from earlier tasks form reference cycles that keep their models alive until GC.
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on groups that are several megabytes in size.

    Releases working memory after each group and returns its result in small batches.
    """

    def apply_and_release(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        rows_per_batch = max(1, result.num_rows * BATCH_BYTES // max(result.nbytes, 1))
        return pa.Table.from_batches(result.to_batches(rows_per_batch), result.schema)

    return groups.applyInArrow(apply_and_release, schema)
