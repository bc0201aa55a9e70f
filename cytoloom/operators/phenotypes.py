"""Cell and sample counts for every combination of bright and dim channels.

A cell's channel states are encoded as a base-3 number (0 = unknown, 1 = dim, 2 = bright).
Phenotypes use the same encoding, with 0 as a wildcard. Cells are therefore counted by their exact
code only, and the counts for all phenotypes are derived with one roll-up along each digit.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    expr,
    isnotnull,
    size,
    struct,
    zeroifnull,
)

from cytoloom.functions.numbers import finite_or_null
from cytoloom.workspace import materialise

# Number of samples whose phenotype lattices are held in memory at once, one bit per sample.
SAMPLES_PER_BATCH = 1024


def count_phenotypes(
    cells: DataFrame, channels: Sequence[str], bright_threshold: float, one_in: int
) -> DataFrame:
    """Return cell and sample counts for phenotypes matching at least one in ``one_in`` cells."""
    n_codes = 3 ** len(channels)

    def roll_up(by_code: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        for index in range(len(channels)):
            by_digit = by_code.reshape(3**index, 3, -1)
            by_digit[:, 0] = reducer.reduce(by_digit, axis=1)
        return by_code

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_cells, n_samples = np.zeros((2, n_codes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), SAMPLES_PER_BATCH):
                has_sample_id, counts = batch.slice(start, SAMPLES_PER_BATCH).columns
                codes, cell_counts = map(np.asarray, counts.flatten().flatten())
                np.add.at(n_cells, codes, cell_counts)
                sample_indices = pc.list_parent_indices(counts).to_numpy()
                seen = np.zeros((n_codes, len(counts)), bool)
                seen[codes, sample_indices] = np.asarray(has_sample_id)[sample_indices]
                sample_bitmaps = roll_up(np.packbits(seen, axis=1), np.bitwise_or)
                n_samples += np.unpackbits(sample_bitmaps, axis=1).sum(
                    axis=1, dtype=np.int64
                )
        totals = {"n_cells": roll_up(n_cells, np.add), "n_samples": n_samples}
        yield pa.record_batch({"code": np.arange(n_codes), **totals}).filter(
            n_cells > 0
        )

    states = [
        (finite_or_null(name) > bright_threshold).cast("int") + 1 for name in channels
    ]
    code = sum(zeroifnull(state) * 3**index for index, state in enumerate(states))
    # Each sample collects at most one entry per code, regardless of its cell count.
    samples = (
        cells.groupBy("sample_id", code.alias("code")).count().groupBy("sample_id")
    )
    samples = samples.agg(collect_list(struct("code", "count")).alias("counts"))
    partials = samples.select(isnotnull("sample_id"), "counts").mapInArrow(
        count_partition, "code bigint, n_cells bigint, n_samples bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("n_cells", "n_samples")]
    totals = materialise(partials.groupBy("code").agg(*sums))
    ((total_cells,),) = totals.agg(zeroifnull(F.max("n_cells"))).collect()

    digits = [f"code DIV {3**index} % 3" for index in range(len(channels))]
    labels = [
        f"decode({digit}, 1, '{c}-', 2, '{c}+')" for digit, c in zip(digits, channels)
    ]
    labelled = totals.withColumn("words", array_compact(array(*map(expr, labels))))
    return labelled.filter(f"code > 0 AND n_cells * {one_in} >= {total_cells}").select(
        array_join("words", " ").alias("phenotype"),
        size("words").cast("bigint").alias("n_channels"),
        "n_cells",
        (col("n_cells") / total_cells).alias("cell_share"),
        "n_samples",
    )
