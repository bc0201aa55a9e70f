"""NumPy interop for numeric columns, for computations too wide for Spark's JVM codegen."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

# The only column of a DataFrame returned by pack_blocks.
_BLOCK_COL = "_block"


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert Arrow columns to a column-major matrix with one row per record; nulls become NaN."""
    return np.vstack([table[name].to_numpy(zero_copy_only=False) for name in columns]).T


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix; nulls become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between two small sets of points."""
    total = np.zeros((len(points), len(other_points)))
    diff = np.empty_like(total)
    for coords, other_coords in zip(points.T, np.ascontiguousarray(other_points.T)):
        np.subtract(coords[:, None], other_coords, out=diff)
        diff *= diff
        total += diff
    return total


def squared_distances_by_centre(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the squared distances from all points to each centre in turn.

    Dimensions are summed in order, so the results are bit-identical to Spark's generated JVM code.
    """
    coords = np.ascontiguousarray(points.T)
    diffs = np.empty_like(coords)
    for centre in centres:
        np.subtract(coords, centre[:, None], out=diffs)
        diffs *= diffs
        yield reduce(np.add, diffs)


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance; ties use the lowest index."""
    nearest_idx = np.zeros(len(points), dtype=np.intp)
    min_sq_dists = np.full(len(points), np.inf)
    for centre_idx, sq_dists in enumerate(squared_distances_by_centre(points, centres)):
        np.putmask(nearest_idx, sq_dists < min_sq_dists, centre_idx)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return nearest_idx, min_sq_dists


def map_matrix(
    kernel: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply ``kernel`` per batch as an ``array<double>`` column; it must preserve the row count."""

    @arrow_udf("array<double>")
    def apply_kernel(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(kernel(list_array_to_matrix(batch)))

    return apply_kernel(array(*columns).cast("array<double>"))


def pack_blocks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack ``columns`` into one binary block per batch, to cache across ``sum_over_batches`` calls.

    A block loads into NumPy with a plain copy, which avoids row-by-row conversion on every pass.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _iter_matrices(batches, columns):
            yield pa.record_batch({_BLOCK_COL: [matrix.T.astype(float).tobytes()]})

    return df.select(*columns).mapInArrow(to_blocks, f"{_BLOCK_COL} binary")


def sum_over_batches(
    df: DataFrame,
    columns: Sequence[str],
    kernel: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape output of ``kernel`` over all batches of ``df``, packed or unpacked.

    Each task emits one partial sum and Spark aggregates them element-wise, so neither the shuffle
    nor the collected result grows with the number of rows per task.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for matrix in _iter_matrices(batches, columns):
            total += kernel(matrix)
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partials_df = _select_input_columns(df, columns).mapInArrow(
        sum_partition, "entry bigint, value double"
    )
    result = np.zeros(shape)
    for flat_idx, value in partials_df.groupBy("entry").sum("value").collect():
        result.flat[flat_idx] = value
    return result


def get_first_point(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return an arbitrary row of ``df``, packed or unpacked, or zeros if it is empty."""
    row = _select_input_columns(df, columns).first()
    if row is None:
        return np.zeros(len(columns))
    return (
        _unpack_block(row[_BLOCK_COL], columns)[0]
        if _BLOCK_COL in row
        else np.array(row, dtype=float)
    )


def _select_input_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df if df.columns == [_BLOCK_COL] else df.select(*columns)


def _unpack_block(block: bytes, columns: Sequence[str]) -> np.ndarray:
    return np.frombuffer(block).reshape(len(columns), -1).T


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.schema.names == [_BLOCK_COL]:
            yield from (
                _unpack_block(block.as_py(), columns) for block in batch[_BLOCK_COL]
            )
        else:
            yield to_matrix(batch, columns)
