"""Storage for intermediate results, in the executor cache or the cluster's shared folder.

Both tolerate executor loss: cached DataFrames are recomputed from their lineage, and materialised
DataFrames are read back from the shared folder.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cytoloom.session import setting
from cytoloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[list[files.UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cytoloom-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run in the shared folder."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/cytoloom/{job_name}-{uuid.uuid4().hex}"


def require_new_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a write-once output, failing fast if it exists to avoid a wasted run."""
    path = f"{folder}/{name}"
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; choose another output folder")
    return path


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table in the shared folder and read it back.

    The table is deleted by an enclosing ``releases_scratch`` function or ``scratch_scope``, or
    otherwise at application exit. ``DataFrame.checkpoint`` would keep the planner's size estimate,
    which every join multiplies; after a few loop iterations, planning alone would take hours.
    A table reports its actual size. The shuffle files are never reused, so Spark is configured to
    delete them immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark)
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def bucketed_scratch(
    spark: SparkSession, column: str, n_buckets: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends rows to a bucketed scratch table and returns the full table.

    Bucketing lets Spark group by ``column`` without a shuffle. The table is dropped from the session
    catalog when the block exits, but its files have the same lifetime as those of ``materialise``.
    """
    folder = _create_scratch_folder(spark)
    table_name = f"spark_catalog.default.cytoloom_scratch_{folder.name}"

    def append(rows: DataFrame) -> DataFrame:
        writer = rows.write.bucketBy(n_buckets, column)
        with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
            writer.saveAsTable(
                table_name, "parquet", "append", path=folder.path, compression="zstd"
            )
        return spark.table(table_name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def releases_scratch(function: Callable) -> Callable:
    """Decorate ``function`` to delete the scratch tables it creates, unless its result reads them.

    The result must be a DataFrame, a tuple containing DataFrames, or a value with no DataFrames.
    """

    @wraps(function)
    def wrapper(*args, **kwargs):
        with scratch_scope() as folders:
            result = function(*args, **kwargs)
            input_folders = _get_input_folders(result) if folders else set()
            referenced_folders = [
                folder for folder in folders if folder.name in input_folders
            ]
            folders[:] = [
                folder for folder in folders if folder.name not in input_folders
            ]
        _defer_cleanup(referenced_folders)
        return result

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[list[files.UniqueFolder]]:
    """Delete a block's scratch tables on exit so they do not accumulate in long-lived sessions."""
    folders = []
    token = _scratch_scope.set(folders)
    try:
        yield folders
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.release()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block, unless the caller has already cached them."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scratch_folder(spark: SparkSession) -> files.UniqueFolder:
    folder = files.UniqueFolder(spark, f"{get_shared_folder(spark)}/cytoloom/scratch")
    folder.release_at_exit()
    _defer_cleanup([folder])
    return folder


def _defer_cleanup(folders: list[files.UniqueFolder]) -> None:
    """Register ``folders`` for cleanup by the enclosing scratch scope, if there is one."""
    if (scope := _scratch_scope.get()) is not None:
        scope.extend(folders)


def _get_input_folders(result: object) -> set[str]:
    values = result if isinstance(result, tuple) else (result,)
    dataframes = [value for value in values if isinstance(value, DataFrame)]
    return {path.split("/")[-2] for df in dataframes for path in df.inputFiles()}
