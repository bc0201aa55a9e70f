"""Shared helpers for corpus operators: column aliasing, unique row ids and hash partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cytoloom.operators.ranking import running_total
from cytoloom.operators.skew import choose_lookup_join
from cytoloom.workspace import materialise, releases_scratch

# The columns that ``identify`` adds. Together they form a unique, non-null composite key.
ROW_ID_COLUMNS = ("key", "copy")


class AliasedTable:
    """A DataFrame whose columns are aliased to avoid collisions with an operator's own columns.

    ``AliasedTable(docs, id="doc_id", text="body").rows`` has ``id``, ``text`` and numbered columns.
    """

    def __init__(self, df: DataFrame, **columns_by_alias: str) -> None:
        self._names = df.columns
        if missing := set(columns_by_alias.values()) - set(self._names):
            raise ValueError(f"the table lacks the columns {sorted(missing)}")
        alias_by_index = {
            self._names.index(name): alias for alias, name in columns_by_alias.items()
        }
        self._neutral = [
            alias_by_index.get(i, f"_c{i}") for i in range(len(self._names))
        ]
        self.rows = df.toDF(*self._neutral)

    def restore(self, rows: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the input columns and append ``output_cols``, replacing any of the same name."""
        name_pairs = zip(self._neutral, self._names)
        input_cols = [
            col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in output_cols
        ]
        return rows.select(*input_cols, *output_cols)


def row_key(row_id: Column | str) -> Column:
    """Hash an id to the ``key`` that ``identify`` assigns to it."""
    return xxhash64(row_id)


@releases_scratch
def identify(rows: DataFrame, content: str = "text") -> DataFrame:
    """Add ``ROW_ID_COLUMNS`` to identify each row uniquely, even if ``id`` is duplicated or null.

    ``copy`` is a zero-based index among the rows that share an id, ordered by content hash.
    Only those rows are shuffled, into balanced ranges, so heavily skewed ids are safe.
    """
    keyed = rows.withColumns({"key": row_key("id"), "copy": lit(0).cast("bigint")})
    duplicate_keys = materialise(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    if duplicate_keys.isEmpty():
        return keyed
    join = choose_lookup_join(duplicate_keys)
    helper_cols = {
        "_hash": xxhash64(content),
        "_row": monotonically_increasing_id(),
        "_n": lit(1),
    }
    duplicates = materialise(
        join(keyed, duplicate_keys, ["key"], "semi").withColumns(helper_cols)
    )
    duplicates = running_total(duplicates, ["key"], ["_hash", "_row"], "_n")
    duplicates = duplicates.withColumn("copy", col("running_total") - 1).select(
        *keyed.columns
    )
    return materialise(duplicates).unionByName(
        join(keyed, duplicate_keys, ["key"], "anti")
    )


def estimate_num_blocks(
    rows: DataFrame, row_size: Column | str, target_block_size: int
) -> int:
    """Return the number of blocks of about ``target_block_size`` needed, at least one."""
    ((total_size,),) = rows.agg(F.sum(row_size)).collect()
    return max(1, math.ceil((total_size or 0) / target_block_size))


def hash_block_id(n_blocks: int, *columns: Column | str) -> Column:
    """Hash columns to a block id. It is non-nullable, so joins add no null filter to the scan."""
    return coalesce(pmod(xxhash64(*columns), lit(n_blocks)), lit(0))
