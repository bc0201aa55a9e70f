"""Downsampling and aggregation of points into tables small enough to plot."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cytoloom.functions.numbers import require_integer
from cytoloom.model import Model
from cytoloom.operators.assignment import assign, join_cluster_lookup
from cytoloom.operators.ranking import add_row_numbers_in_place, top_n_per_group
from cytoloom.schema import MARKERS

# Plot every 25th point, and increase a centre's bubble size by one for every 25 points.
DEFAULT_SCALE = 25

# A two-axis plot always shows at least this range on both axes.
MIN_VIEW_RANGE = (0.0, 2.0)

# Density grids have 16 bins per marker unit and cover the values from -2 to 5.
BINS_PER_UNIT = 16
BIN_RANGE = (-32, 79)


def label_points(points: DataFrame, model: Model) -> DataFrame:
    """Assign points to clusters and return them in the cluster report schema, each with size 1."""
    size = lit(1).cast("bigint").alias("n_points")
    return assign(points, model).select("cluster_id", size, *model.features)


def number_points(
    points: DataFrame, order_by: Sequence[str], skip: Column | None = None
) -> DataFrame:
    """Add a consecutive, 1-based ``point_no``, which is null for rows matching ``skip``."""
    skip = lit(False) if skip is None else skip
    return add_row_numbers_in_place(points, order_by, "point_no", skip)


def downsample_points(
    numbered: DataFrame, step: int = DEFAULT_SCALE, first: int = 1
) -> DataFrame:
    """Return the points numbered ``first``, ``first + step``, ``first + 2 * step`` and so on."""
    require_integer("step", step)
    offset = col("point_no") - first
    return numbered.filter((offset >= 0) & (offset % step == 0))


def compute_point_bounds(
    points: DataFrame, features: Sequence[str] = MARKERS
) -> DataFrame:
    """Return one row with ``<feature>_min`` and ``<feature>_max`` for every feature."""
    bounds = []
    for name in features:
        bounds += [F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max")]
    return points.agg(*bounds)


def compute_view_range(points: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row of axis limits covering all points and at least ``MIN_VIEW_RANGE``."""
    low, high = (lit(limit) for limit in MIN_VIEW_RANGE)
    return compute_point_bounds(points, (x, y)).select(
        least(low, f"{x}_min").alias("x_low"),
        greatest(high, f"{x}_max").alias("x_high"),
        least(low, f"{y}_min").alias("y_low"),
        greatest(high, f"{y}_max").alias("y_high"),
    )


def add_bubble_sizes(
    summary: DataFrame,
    scale: int = DEFAULT_SCALE,
    size: str = "n_points",
    name: str = "weight",
) -> DataFrame:
    """Add each centre's bubble size: the cluster's ``size`` divided by ``scale``, rounded down."""
    require_integer("scale", scale)
    return summary.withColumn(name, expr(f"`{size}` div {scale}"))


def grid_bin(name: str) -> Column:
    """Return the bin index of a finite channel value, clamped to ``BIN_RANGE``."""
    min_bin, max_bin = (lit(float(limit)) for limit in BIN_RANGE)
    return floor(least(max_bin, greatest(min_bin, col(name) * BINS_PER_UNIT)))


def compute_density_grid(
    assigned: DataFrame, features: Sequence[str] = MARKERS
) -> DataFrame:
    """Count points per cluster and 2D bin for every pair of features."""
    bins = [grid_bin(name).alias(name) for name in features]
    planes = [
        struct(
            lit(f"{x}_{y}").alias("plane"), col(x).alias("x_bin"), col(y).alias("y_bin")
        )
        for x, y in combinations(features, 2)
    ]
    binned = assigned.select("cluster_id", *bins).select(
        "cluster_id", inline(array(*planes))
    )
    grid = binned.groupBy("plane", "cluster_id", "x_bin", "y_bin")
    return grid.agg(count("*").alias("n_points"))


def sample_per_cluster(assigned: DataFrame, per_cluster: int, seed: int) -> DataFrame:
    """Sample ``per_cluster`` events from each cluster, or all of its events if it has fewer.

    Events are ranked by a seeded hash of their id, so the sample is independent of row order. Adds
    ``draw_no``, by ascending id, and ``weight``, the number of events each sampled one represents.
    """
    require_integer("per_cluster", per_cluster)
    sizes = assigned.groupBy("cluster_id").agg(count("*").alias("_n_events"))
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "event_id"), 11) / float(
        1 << 53
    )
    keyed = join_cluster_lookup(assigned, sizes).withColumn("_lot", sample_key)

    # Prefilter to low keys before ranking. The probability that too few pass is below 1e-40.
    candidates = keyed.filter(col("_lot") * col("_n_events") <= 2 * per_cluster + 200)
    sampled = top_n_per_group(
        candidates, ["cluster_id"], ["_lot", "event_id"], per_cluster, "_place"
    )
    draw_no = row_number().over(Window.partitionBy("cluster_id").orderBy("event_id"))
    return sampled.select(
        *assigned.columns,
        draw_no.cast("bigint").alias("draw_no"),
        (col("_n_events") / least("_n_events", lit(per_cluster))).alias("weight"),
    )
