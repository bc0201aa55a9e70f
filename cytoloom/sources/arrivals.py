"""File ids that let a job track which of a table's files it has processed.

A timestamp watermark is not enough: one load may span several files, and files may become visible
in any order. The id hashes path, size and modification time, so a rewritten file counts as new.
"""

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, xxhash64


def file_id() -> Column:
    """Return the id of each scanned row's source file."""
    fields = [
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    ]
    return xxhash64(*fields).alias("file_id")


def list_file_ids(spark: SparkSession, path: str) -> set[int]:
    """Return the current file ids of the table at ``path`` without reading file contents."""
    listing = spark.read.format("binaryFile").load(path).select(file_id())
    return {fid for (fid,) in listing.collect()}


def file_id_filter(file_ids: Iterable[int]) -> Column:
    """Build an ``IN`` predicate on the ``file_id`` column. On a scan, it prunes all other files."""
    id_literals = ", ".join(f"{fid}L" for fid in sorted(file_ids))
    return expr(f"file_id IN ({id_literals})" if id_literals else "false")
