"""Read raw text as one row per line: ``file_name``, ``line_no``, ``line_text``, ``landed_at``.

A path points either to text files (a single file or a folder) or, if it ends in ``.parquet``,
to a table of their lines. Every job that reads text accepts both.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    replace,
    unhex,
    url_decode,
)

from cytoloom.operators.skew import join_lookup
from cytoloom.schema import TABLE_SCHEMAS
from cytoloom.workspace import materialise

LINES_SCHEMA = TABLE_SCHEMAS["measurement_lines"]

# Only a line feed ends a line. A carriage return is whitespace that the parsers strip.
LINE_FEED = "\n"


def is_line_table(path: str) -> bool:
    """Check whether ``path`` points to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``.

    ``line_no`` is null for text files; use ``read_numbered_lines`` to populate it.
    """
    if is_line_table(path):
        lines = spark.read.schema(LINES_SCHEMA).parquet(path)
        return lines.fillna({"file_name": posixpath.basename(path.rstrip("/"))})
    return spark.read.text(path, lineSep=LINE_FEED).select(*text_line_columns())


def read_numbered_lines(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read lines, apply ``transform``, and return the result with line numbers.

    Numbering text files requires a scratch table, which stores the transformed rows (e.g. typed
    fields instead of raw text). ``transform`` must preserve every row, and every column except
    ``line_text``.
    """
    if is_line_table(path):
        return transform(read_lines(spark, path))
    return _add_line_numbers(spark.read.text(path, lineSep=LINE_FEED), transform)


def locate_lines(lines: DataFrame, path: str) -> DataFrame:
    """Return the file name, line number and text of every occurrence of ``lines`` in their files.

    Only the files containing those lines are rescanned, and their lines are stored as hashes.
    """
    join_keys = ["file_name", "digest"]
    targets = materialise(lines.select("file_name", "line_text").distinct())
    file_names = [name for (name,) in targets.select("file_name").distinct().collect()]
    text_df = lines.sparkSession.read.text(path, lineSep=LINE_FEED)
    text_df = text_df.filter(text_line_columns()[0].isin(file_names))

    def add_digest(df: DataFrame) -> DataFrame:
        return df.withColumn("digest", unhex(md5(make_valid_utf8("line_text"))))

    numbered = _add_line_numbers(text_df, lambda df: add_digest(df).drop("line_text"))
    return join_lookup(numbered, add_digest(targets), join_keys).select(
        "file_name", "line_no", "line_text"
    )


def text_line_columns() -> list[Column]:
    """Return the line columns for a batch or streaming text scan, with a null ``line_no``."""
    # Spark reports a URI-encoded name, where "+" is literal and must not decode to a space.
    escaped_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return [
        url_decode(escaped_name).alias("file_name"),
        lit(None).cast("bigint").alias("line_no"),
        col("value").alias("line_text"),
        col("_metadata.file_modification_time").alias("landed_at"),
    ]


def _add_line_numbers(
    text_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Number each file's lines without shuffling them, even if the file spans several tasks.

    A task reads a split sequentially, so row ids are consecutive within it. One offset per split
    is enough to convert those ids to line numbers. The ids are materialised because a second scan
    may be split differently if the cluster has gained or lost executors.
    """
    split_keys = ["file_path", "split_start"]
    lines = text_df.select(
        *text_line_columns(),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
    )
    lines = materialise(transform(lines))
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.max("row_id").alias("last")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = materialise(
        split_stats.select(*split_keys, (last_line_no - col("last")).alias("shift"))
    )
    numbered = join_lookup(lines, offsets, split_keys).withColumn(
        "line_no", expr("row_id + shift")
    )
    return numbered.drop(*split_keys, "row_id", "shift")
