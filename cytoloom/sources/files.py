"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_relative(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, relative to that folder."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, glob = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    paths = [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def parent_folder(spark: SparkSession, path: str) -> str:
    """Return the parent folder of ``path``."""
    _, hadoop_path = _resolve_path(spark, path)
    return hadoop_path.getParent().toString()


@contextmanager
def temporary_folder(spark: SparkSession, inside: str) -> Iterator[str]:
    """Yield a subfolder path that Spark scans of ``inside`` ignore, and delete it on exit."""
    folder = UniqueFolder(spark, inside, "_work-")
    try:
        yield folder.path
    finally:
        folder.release()


class UniqueFolder:
    """A uniquely named folder under ``inside``, owned exclusively by the current run."""

    def __init__(self, spark: SparkSession, inside: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self._file_system, self._folder = _resolve_path(spark, f"{inside}/{self.name}")
        self.path = self._folder.toString()

    def release_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def publish(spark: SparkSession, staged_file: str, path: str, overwrite: bool) -> None:
    """Atomically rename a staged file to its final path, so readers never see a partial file."""
    file_system, target = _resolve_path(spark, path)
    _, staged = _resolve_path(spark, staged_file)
    if not file_system.exists(target):
        if not file_system.rename(staged, target):
            raise OSError(f"could not rename {staged_file} to {path}")
        return
    if not overwrite:
        raise FileExistsError(f"{path} exists")
    # Only Hadoop's newer FileContext API can overwrite a file atomically.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(target.toUri(), file_system.getConf())
    context.rename(staged, target, options)
