"""Grid-based density clustering: finds populations of any shape as connected dense voxels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, zeroifnull

from cytoloom.schema import MARKERS, columns_ddl
from cytoloom.session import collect_bounded, create_local_df
from cytoloom.workspace import materialise

Voxel = tuple[int, ...]


def find_dense_regions(
    points: DataFrame,
    features: Sequence[str] = MARKERS,
    voxels_per_unit: int = 8,
    min_points: int = 3,
    max_dense_voxels: int = 5_000,
) -> DataFrame:
    """Return the voxel count, point count and feature means for each ``region_no``.

    Regions are numbered from 1 in descending order of size; region 0 holds all sparse voxels.

    A voxel is dense if it has at least ``min_points`` points and at least ``1 / max_dense_voxels``
    of all points. This caps the number of dense voxels at ``max_dense_voxels``, so finding their
    connected components on the driver is cheap.
    """
    index_cols = [f"cube_{name}" for name in features]
    index_exprs = [
        floor(col(name) * voxels_per_unit).alias(c)
        for name, c in zip(features, index_cols)
    ]
    sums = [F.sum(name).alias(name) for name in features]
    voxels = materialise(
        points.groupBy(*index_exprs).agg(count("*").alias("n_points"), *sums)
    )

    ((n_total,),) = voxels.agg(zeroifnull(F.sum("n_points"))).collect()
    dense = voxels.filter(
        (col("n_points") >= min_points)
        & (col("n_points") * max_dense_voxels >= n_total)
    )
    dense = collect_bounded(
        dense.select(*index_cols, "n_points"), max_dense_voxels, "dense cubes"
    )
    sizes = {tuple(position): n_points for *position, n_points in dense}
    regions = sorted(
        _find_connected_regions(set(sizes)),
        key=lambda r: (-sum(map(sizes.get, r)), min(r)),
    )
    labels = [
        (*voxel, region_no)
        for region_no, region in enumerate(regions, start=1)
        for voxel in region
    ]
    labels = create_local_df(
        points.sparkSession, labels, columns_ddl([*index_cols, "region_no"], "bigint")
    )

    labelled = voxels.join(broadcast(labels), index_cols, "left").fillna(
        {"region_no": 0}
    )
    return labelled.groupBy("region_no").agg(
        count("*").alias("n_cubes"),
        F.sum("n_points").alias("n_points"),
        *[(F.sum(name) / F.sum("n_points")).alias(name) for name in features],
    )


def _find_connected_regions(unvisited: set[Voxel]) -> list[list[Voxel]]:
    regions = []
    while unvisited:
        region = [unvisited.pop()]
        for voxel in region:
            neighbours = {
                (*voxel[:axis], position + step, *voxel[axis + 1 :])
                for axis, position in enumerate(voxel)
                for step in (-1, 1)
            }
            region += neighbours & unvisited
            unvisited -= neighbours
        regions.append(region)
    return regions
