"""Vector quantisation: k-means with many small clusters, initialised from the data."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, spark_partition_id

from cytoloom.functions.numbers import require_integer
from cytoloom.model import Model
from cytoloom.operators import skew
from cytoloom.operators.assignment import assign
from cytoloom.operators.kmeans import compute_cluster_summary
from cytoloom.workspace import cached


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    iterations: int = 20,
    seed: int = 0,
) -> Model:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    Uses MLlib's k-means||, which can produce empty clusters. Those are reseeded with the points
    farthest from their assigned centres. Cluster ids are ordered by centre coordinates.
    """
    require_integer("k", k, minimum=2)
    with cached(_repartition_if_oversized(points.select(*features))) as coordinates:
        if coordinates.isEmpty():
            return Model.from_centres([], features)
        vectors = coordinates.select(
            array_to_vector(array(*features)).alias("features")
        )
        # The block solver can fail when there are fewer distinct points than centres.
        mllib_model = KMeans(k=k, maxIter=iterations, seed=seed, solver="row").fit(
            vectors
        )
        centres = [tuple(centre) for centre in mllib_model.clusterCenters()]
        while True:
            model = compute_cluster_summary(
                coordinates, Model.from_centres(sorted(centres), features)
            )
            if len(model) == k or not any(model.errors):
                return model.renumbered()
            centres = [
                *model.centres,
                *_find_farthest_points(coordinates, model, k - len(model)),
            ]


def _repartition_if_oversized(points: DataFrame) -> DataFrame:
    """Repartition if any partition is too large, as MLlib caches several objects per point."""
    partition_sizes = points.groupBy(spark_partition_id()).count()
    n_points, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (max_partition_rows or 0) <= skew.TASK_ROWS:
        return points
    return points.repartition(
        skew.estimate_num_partitions(points.sparkSession, n_points)
    )


def _find_farthest_points(points: DataFrame, model: Model, n: int) -> list[tuple]:
    candidates = assign(points, model).filter("squared_distance > 0").distinct()
    farthest = candidates.orderBy(desc("squared_distance"), *model.features).limit(n)
    return [tuple(row) for row in farthest.select(*model.features).collect()]
