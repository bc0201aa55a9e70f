"""Crash-safe, versioned Parquet tables.

Each commit writes a new numbered folder, which becomes visible only once Spark has written its
``_SUCCESS`` marker. Write cost therefore scales with the change rather than the table, partial
writes are never read, and rewriting a version (as a replayed micro-batch does) is a no-op. Nothing
is renamed. A table has one writer at a time, which deletes only the folders that it wrote itself.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit
from pyspark.sql.types import StructType

from cytoloom.operators.skew import join_lookup
from cytoloom.session import create_local_df
from cytoloom.sources import files
from cytoloom.workspace import materialise

# Once a table has this many live folders, a commit first compacts the newer ones.
COMPACTION_FOLDERS = 32

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<last>\d{12})-(?P<n_versions>\d{12})-[0-9a-f]{32}"
)


class _VersionFolder(NamedTuple):
    """A committed folder covering versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionedTable:
    """Base class that handles version discovery, commits and compaction."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._file_schema = schema
        self._written: list[files.UniqueFolder] = []

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((folder.last for folder in self._live_folders()), default=-1)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merged(self._live_folders())

    def _commit(self, df: DataFrame, version: int | None) -> None:
        folders = self._live_folders()
        next_version = folders[-1].last + 1 if folders else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        if len(folders) >= COMPACTION_FOLDERS:
            self._compact(folders)
        self._write(df, version, version)

    def _compact(self, folders: list[_VersionFolder]) -> None:
        """Compact from the oldest folder that is no larger than all newer folders combined.

        Skipping larger folders keeps the cost proportional to the data written. Superseded folders
        are no longer read, but are deleted only by the next compaction, so that in-flight readers
        have time to finish.
        """
        live_names = {folder.path.rsplit("/", 1)[1] for folder in folders}
        for superseded in [
            folder for folder in self._written if folder.name not in live_names
        ]:
            superseded.release()
            self._written.remove(superseded)
        sizes = [files.size_in_bytes(self.spark, folder.path) for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        self._write(
            self._merged(folders[start:]), folders[start].first, folders[-1].last
        )

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        folder = files.UniqueFolder(
            self.spark, self.path, f"{last:012d}-{last - first + 1:012d}-"
        )
        writer.parquet(folder.path)
        self._written.append(folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _live_folders(self) -> list[_VersionFolder]:
        """Return the minimal set of committed folders covering all versions, oldest first."""
        folders = []
        for name in reversed(files.list_names(self.spark, self.path)):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                last = int(match["last"])
                path = f"{self.path}/{name}"
                is_covered = folders and last >= folders[0].first
                if not is_covered and files.exists(self.spark, f"{path}/_SUCCESS"):
                    folders.insert(
                        0,
                        _VersionFolder(last - int(match["n_versions"]) + 1, last, path),
                    )
        return folders

    def _merged(self, folders: list[_VersionFolder]) -> DataFrame:
        """Read ``folders`` and merge them into the rows that a compacted folder would contain."""
        return self._scan([folder.path for folder in folders])

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(*paths)


class AppendTable(VersionedTable):
    """A table in which each version appends rows."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` as ``version`` (default: the next one). No-op if already committed."""
        self._commit(df.select(*self.columns), version)


class BucketedTable(AppendTable):
    """An ``AppendTable`` range-partitioned on integer columns, with one subfolder per bucket.

    ``widths`` maps each column to its bucket width and must not change once the table exists.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, widths: Mapping[str, int]
    ):
        layout = "-".join(f"{column}-{width}" for column, width in widths.items())
        if other_layouts := set(files.list_names(spark, path)) - {layout}:
            raise ValueError(
                f"{path} is laid out as {min(other_layouts)}, not as {layout}"
            )
        super().__init__(spark, f"{path}/{layout}", schema)
        self.widths = dict(widths)

    def read_buckets_of(self, df: DataFrame, column: str) -> DataFrame:
        """Read the stored buckets of ``column`` that occur in ``df``, pruning all others."""
        buckets = df.select(self._bucket(column)).dropna().distinct().collect()
        bucket_filter = ",".join(str(bucket_id) for (bucket_id,) in buckets)
        return self._read_buckets(
            self._live_folders() if buckets else [], {column: bucket_filter}
        )

    def _bucket(self, column: str) -> Column:
        return expr(f"`{column}` DIV {self.widths[column]}").alias(f"{column}_range")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = [f"{column}_range" for column in self.widths]
        df = df.select("*", *map(self._bucket, self.widths)).hint(
            "rebalance", *partition_columns
        )
        return df.sortWithinPartitions(
            *partition_columns, *self.widths
        ).write.partitionBy(*partition_columns)

    def _merged(self, folders: list[_VersionFolder]) -> DataFrame:
        return self._read_buckets(folders, {})

    def _read_buckets(
        self, folders: list[_VersionFolder], choices: Mapping[str, str]
    ) -> DataFrame:
        pattern = "/".join(
            f"{name}_range={{{choices.get(name, '*')}}}" for name in self.widths
        )
        bucket_paths = [
            (bucket, f"{folder.path}/{bucket}")
            for folder in folders
            for bucket in files.glob_relative(self.spark, folder.path, pattern)
        ]
        return self._scan(self._current_paths(bucket_paths))

    def _current_paths(self, buckets_oldest_first: list[tuple[str, str]]) -> list[str]:
        return [path for _, path in buckets_oldest_first]


class MergeOnWriteTable(BucketedTable):
    """A table that merges changes at write time, so reads are plain scans.

    Each version applies ``settle`` to the union of the new rows and the existing rows in the
    affected buckets, and the result supersedes those buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        width: int,
        settle: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, {key: width})
        self.key, self.settle = key, settle

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Merge ``df`` into the affected buckets and rewrite them as ``version``."""
        existing = self.read_buckets_of(df, self.key)
        super().append(self.settle(existing.union(df.select(*self.columns))), version)

    def _current_paths(self, buckets_oldest_first: list[tuple[str, str]]) -> list[str]:
        return list(dict(buckets_oldest_first).values())


class PartialAggregateTable(AppendTable):
    """A table whose versions are partial aggregates, such as counts, that ``fold`` combines.

    ``fold`` must preserve the schema and give the same result however the rows are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.fold = fold

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Aggregate ``df`` with ``fold`` and append the result as ``version``."""
        super().append(self.fold(df.select(*self.columns)), version)

    def _merged(self, folders: list[_VersionFolder]) -> DataFrame:
        df = super()._merged(folders)
        return self.fold(df).select(*self.columns) if len(folders) > 1 else df


class UpsertTable(VersionedTable):
    """A table in which each version replaces all earlier rows for the keys it contains.

    Null keys never match, so their rows are never replaced.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._file_schema = f"{schema}, _key_only boolean, _version bigint"

    def read(self) -> DataFrame:
        """Read the rows from the latest version of each key, excluding tombstones."""
        return super().read().filter(isnull("_key_only")).select(*self.columns)

    def upsert(
        self, df: DataFrame, version: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete any of ``keys`` that have no row in ``df``."""
        changes = df.select(*self.columns)
        if keys is not None:
            tombstones = keys.select(*self.key, lit(True).alias("_key_only"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, version)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        super()._write(df.withColumn("_version", lit(last).cast("bigint")), first, last)

    def _merged(self, folders: list[_VersionFolder]) -> DataFrame:
        df = super()._merged(folders)
        if len(folders) < 2:
            return df
        changes_by_key = super()._merged(folders[1:]).groupBy(*self.key)
        latest_versions = materialise(
            changes_by_key.agg(F.max("_version").alias("_newest"))
        )
        df = join_lookup(df, latest_versions, self.key, "left")
        return df.filter(col("_version") == coalesce("_newest", "_version")).drop(
            "_newest"
        )
