"""Join, filter and partitioning helpers that keep tasks balanced under key skew."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cytoloom.workspace import materialise

# Session config keys for the two size limits, and their defaults.
BROADCAST_BYTES_SETTING = "spark.cytoloom.maxBroadcastBytes"
GROUP_ROWS_SETTING = "spark.cytoloom.maxGroupRows"
DEFAULT_BROADCAST_BYTES = 32 << 20
DEFAULT_GROUP_ROWS = 100_000

# Salting this many keys leaves no other key with more than a ten-thousandth of the rows.
MAX_SALTED_KEYS = 10_000

# Expected number of sampled rows for a key that fills one task, when estimating key sizes.
SAMPLES_PER_TASK = 100

# Target row count for a task that holds its rows in memory.
TASK_ROWS = 400_000

# A single task merges all partial sketches of a group, so cap the tasks that produce them.
MAX_SKETCHING_TASKS = 10_000

# These Bloom filter parameters give a false positive rate of about 1 in 200.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4

# Size of a row holding one Bloom filter word and its index, as estimated by ``fits_broadcast``.
_WORD_ROW_BYTES = 24


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores, with at most about ``TASK_ROWS`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast limit."""
    sizes = [
        size
        for field in df.schema
        for size in _estimate_value_sizes(df[field.name], field.dataType)
    ]
    fixed_bytes = 8 + sum(size for size in sizes if isinstance(size, int))
    variable_bytes = [F.sum(size) for size in sizes if not isinstance(size, int)]
    ((n_rows, *totals),) = df.agg(count("*"), *variable_bytes).collect()
    return n_rows * fixed_bytes + sum(
        total or 0 for total in totals
    ) <= _get_max_broadcast_bytes(df)


def prefilter_by_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows matching single-column ``keys``, plus false positives, without shuffling ``df``.

    The key must have the same type in both tables. Keys are broadcast as a blocked Bloom filter,
    with each key's bits in one word. The filter is capped at the broadcast limit; beyond that,
    more keys only raise the false positive rate.
    """
    (key,) = keys.columns
    n_words = (
        min(
            keys.count() // KEYS_PER_WORD,
            _get_max_broadcast_bytes(keys) // _WORD_ROW_BYTES,
        )
        or 1
    )
    word_index = pmod(xxhash64(key), lit(n_words))
    bits = [
        f"shiftleft(1L, hash({k}, xxhash64(`{key}`)) & 63)" for k in range(BITS_PER_KEY)
    ]
    mask = expr(" | ".join(bits))
    bloom = materialise(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom), may_match, "semi")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, skewed fact table to a lookup table with few rows per key.

    The lookup is broadcast if its measured size allows; otherwise the hot keys are salted.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The lookup is computed once for the
    measurement and once for the join, so an expensive one should be materialised first.
    """
    return choose_lookup_join(lookup)(facts, lookup, key, how)


def choose_lookup_join(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Return the join function ``join_lookup`` would use, for reuse with lookups of this size."""
    return _broadcast_join if fits_broadcast(lookup) else salted_join


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key across as many tasks as its fact rows need.

    Only the lookup rows of hot keys are replicated, once per salt value. Key sizes are estimated
    from a sample, which affects load balance but never the result.
    """
    key = list(key)
    max_rows = get_max_group_rows(facts)
    fraction = min(1.0, SAMPLES_PER_TASK / max_rows)
    n_salts = ceil(count("*") / (fraction * max_rows)).alias("_n_salts")
    hot_keys = (
        facts.select(*key)
        .sample(fraction, 0)
        .groupBy(*key)
        .agg(n_salts)
        .filter("_n_salts > 1")
    )
    hot_keys = broadcast(
        materialise(hot_keys.orderBy(desc("_n_salts")).limit(MAX_SALTED_KEYS))
    )

    # The partition id spreads exact duplicates. Unlike a random salt, it is stable across retries.
    hashable = [
        name
        for name, kind in facts.dtypes
        if "map<" not in kind and "variant" not in kind
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable)
    salt_count = coalesce("_n_salts", lit(1))
    left = facts.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(row_hash, salt_count)
    )
    salts = explode(sequence(lit(0), salt_count - 1))
    right = lookup.join(hot_keys, key, "left").withColumn("_salt", salts)
    joined = left.drop("_n_salts").join(
        right.drop("_n_salts").hint("merge"), [*key, "_salt"], how
    )
    return joined.drop("_salt")


def filter_by_key_range(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` lies between its minimum and maximum in ``keys``.

    The predicate is pushed down to the scan. If the column increases over time, as ids and dates
    do, old Parquet files are skipped based on their statistics.
    """
    low, high = keys.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(low, high))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the distinct ``keys``, pruning the scan by the last key column."""
    return join_lookup(
        filter_by_key_range(df, keys, keys.columns[-1]), keys, keys.columns, "semi"
    )


def apply_by_group_size(
    df: DataFrame,
    key: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``small`` to the groups that fit in one task and ``large`` to the others, if any.

    Both must return the same columns. The key must not be null. ``df`` is read up to three times.
    """
    sizes = df.groupBy(*key).agg(count("*").alias("_n_rows"))
    hot_keys = materialise(
        sizes.filter(col("_n_rows") > get_max_group_rows(df)).select(*key)
    )
    if hot_keys.isEmpty():
        return small(df)
    join = choose_lookup_join(hot_keys)
    small_df, large_df = (
        join(df, hot_keys, key, how).select(*df.columns) for how in ("anti", "semi")
    )
    return small(small_df).unionByName(large(large_df))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, for aggregations with large partial results."""
    return df.coalesce(MAX_SKETCHING_TASKS)


def _get_max_broadcast_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _broadcast_join(
    facts: DataFrame, measured_lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    return facts.join(broadcast(measured_lookup), list(key), how)


def _estimate_value_sizes(value: Column, kind: DataType) -> Iterator[Column | int]:
    """Yield a value's estimated sizes in bytes: one word, plus any variable-length content."""
    yield 8
    if isinstance(kind, (StringType, BinaryType)):
        yield octet_length(value)
    elif isinstance(kind, StructType):
        for field in kind:
            yield from _estimate_value_sizes(value[field.name], field.dataType)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        yield array_size(value).cast("bigint") * 8 + 16
    elif isinstance(kind, (ArrayType, MapType)):
        yield octet_length(to_json(value)).cast("bigint") * 2
