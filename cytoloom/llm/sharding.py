"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix, and only an oversized bucket splits, on
the next bit. As a corpus grows, a document therefore stays in its shard or moves to a child shard.
A bucket id is a leading 1 bit followed by the prefix: the root is 1, and n splits into 2n and
2n + 1. Everything runs as built-in aggregations and joins.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from cytoloom.llm.expressions import null_to_empty
from cytoloom.llm.rows import ROW_ID_COLUMNS, AliasedTable, identify
from cytoloom.operators.skew import join_lookup
from cytoloom.workspace import materialise, releases_scratch

HASH_BITS = 62
DEFAULT_SHARD_BYTES = 64 << 20

# Extra prefix bits per directory page beyond what uniform splits need, so one page usually suffices.
EXTRA_SPLIT_BITS = 3


@releases_scratch
def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Assign each row to a shard that holds at most ``max_bytes`` of UTF-8 text.

    Adds ``n_bytes``, ``shard_id``, ``shard_prefix`` (the hash bits that the shard's rows share)
    and ``shard_bytes``. Computing the shards shuffles only sizes, not text.

    Rows are hashed by id, so large sources and duplicate texts are distributed evenly, as are rows
    with duplicate or null ids. A null text has 0 bytes. A text over the limit cannot be split and
    gets its own shard. Empty input produces no shards. Other columns pass through unless replaced
    by an output column of the same name.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    aliased = AliasedTable(docs, id=id_col, text=text_col)
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *ROW_ID_COLUMNS), 64 - HASH_BITS)
    df = identify(aliased.rows).withColumns(
        {
            "hash": row_hash.bitwiseOR(1 << HASH_BITS),
            "n_bytes": octet_length(null_to_empty("text")).cast("bigint"),
            "shard": lit(None).cast("struct<shard_id: bigint, shard_bytes: bigint>"),
        }
    )
    for depth, page in _build_directory(
        materialise(df.select("hash", "n_bytes")), max_bytes
    ):
        df = join_lookup(
            df.withColumn("slot", _bucket_at_depth(depth)), page, ["slot"], "left"
        )
        df = df.withColumn("shard", coalesce("shard", "entry")).drop("entry")
    df = df.select("*", "shard.*")
    df = df.withColumn("shard_prefix", substring(F.bin("shard_id"), 2, HASH_BITS))
    return aliased.restore(df, "n_bytes", "shard_id", "shard_prefix", "shard_bytes")


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write each shard as one Parquet file under ``path/shard_id=N``, and return the stored rows.

    The path must not exist. A single shuffle co-locates the rows of each size-bounded shard.
    """
    df.repartition("shard_id").write.partitionBy("shard_id").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bucket_at_depth(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Return ``(depth, page)`` pairs, where ``depth`` prefix bits index the page's slots.

    Each subsequent page covers only the buckets that are still oversized, so that a few deep
    splits do not double the whole directory.
    """
    pages, first_depth = [], 0
    pending_buckets = sizes.agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_rows")
    )
    depth = _compute_split_bits(pending_buckets, max_bytes)
    while True:
        buckets = materialise(_compute_bucket_sizes(sizes, first_depth, depth))
        pages.append(
            (depth, materialise(_build_directory_page(buckets, depth, max_bytes)))
        )
        pending_buckets = buckets.filter(col("depth") == depth).filter(
            _is_oversized(max_bytes)
        )
        if pending_buckets.isEmpty():
            return pages
        bucketed = sizes.withColumn("bucket", _bucket_at_depth(depth))
        sizes = materialise(
            join_lookup(bucketed, pending_buckets, ["bucket"], "semi").drop("bucket")
        )
        first_depth = depth + 1
        depth = min(depth + _compute_split_bits(pending_buckets, max_bytes), HASH_BITS)


def _compute_split_bits(buckets: DataFrame, max_bytes: int) -> int:
    n_parts = least(col("n_bytes") / max_bytes, col("n_rows"))
    ((max_parts,),) = buckets.agg(F.max(n_parts)).collect()
    return math.ceil(math.log2(max(max_parts, 1))) + EXTRA_SPLIT_BITS


def _is_oversized(
    max_bytes: int, bytes_col: str = "n_bytes", rows_col: str = "n_rows"
) -> Column:
    """Return whether a bucket must be split. A single-row bucket cannot be split."""
    return (col(bytes_col) > max_bytes) & (col(rows_col) > 1)


def _compute_bucket_sizes(
    sizes: DataFrame, first_depth: int, last_depth: int
) -> DataFrame:
    """Compute byte and row counts for every non-empty bucket in the depth range in one pass."""
    n_bytes = F.sum("n_bytes").alias("n_bytes")
    # Rows with identical hashes cannot be split, so count them as one at the maximum depth.
    n_rows = count("*") if last_depth < HASH_BITS else lit(1)
    slots = sizes.groupBy(_bucket_at_depth(last_depth).alias("slot")).agg(
        n_bytes, n_rows.alias("n_rows")
    )
    slot_depths = slots.withColumn(
        "depth", explode(sequence(lit(first_depth), lit(last_depth)))
    )
    bucket = expr(f"shiftright(slot, {last_depth} - depth)").alias("bucket")
    return slot_depths.groupBy("depth", bucket).agg(
        n_bytes, F.sum("n_rows").alias("n_rows")
    )


def _build_directory_page(buckets: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each ``slot`` to the ``entry`` of its shallowest bucket that is not oversized."""
    parent_window = Window.partitionBy(shiftright("bucket", 1))
    buckets = buckets.withColumns(
        {
            f"parent_{name}": F.sum(f"n_{name}").over(parent_window)
            for name in ("bytes", "rows")
        }
    )
    bucket_exists = (col("depth") == 0) | _is_oversized(
        max_bytes, "parent_bytes", "parent_rows"
    )
    start_slot, end_slot = (
        f"shiftleft(bucket + {offset}, {depth} - depth)" for offset in (0, 1)
    )
    entry = struct(col("bucket").alias("shard_id"), col("n_bytes").alias("shard_bytes"))
    return buckets.filter(bucket_exists & ~_is_oversized(max_bytes)).select(
        explode(expr(f"sequence({start_slot}, {end_slot} - 1)")).alias("slot"),
        entry.alias("entry"),
    )
