"""Compute and compare the cluster composition of samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from cytoloom.model import Model
from cytoloom.operators.assignment import assign
from cytoloom.operators.neighbours import exact_neighbourhoods
from cytoloom.operators.ranking import top_n_per_group
from cytoloom.operators.skew import join_lookup
from cytoloom.workspace import materialise

# Round distances between compositions to this many decimals so that equal distances tie.
DISTANCE_DECIMALS = 9


def count_clusters_per_sample(points: DataFrame, model: Model) -> DataFrame:
    """Count each non-null sample's points, in total (``n_sample``) and by cluster (``counts``)."""
    assigned = assign(points.filter(isnotnull("sample_id")), model)
    sizes = assigned.groupBy("sample_id", "cluster_id").count()
    return sizes.groupBy("sample_id").agg(
        F.sum("count").alias("n_sample"),
        map_from_entries(collect_list(struct("cluster_id", "count"))).alias("counts"),
    )


def compute_cluster_shares(counts: DataFrame, model: Model) -> DataFrame:
    """Explode ``count_clusters_per_sample`` output into cluster shares, keeping empty clusters."""
    cluster_id = explode(lit(list(model.ids)).cast("array<bigint>"))
    n_points = zeroifnull(col("counts")[col("cluster_id")])
    exploded = counts.withColumn("cluster_id", cluster_id).withColumn(
        "n_points", n_points
    )
    return exploded.withColumn("point_share", col("n_points") / col("n_sample")).drop(
        "counts"
    )


def find_most_similar_samples(counts: DataFrame, model: Model, n: int) -> DataFrame:
    """Find each sample's exact ``n`` nearest neighbours by cluster shares.

    Ties go to the lowest id. Many small samples have identical compositions, so the search runs on
    distinct compositions. Only the ``n + 1`` lowest sample ids per composition can be neighbours.
    """
    features = [f"share_{index}" for index in range(len(model))]
    shares = [
        f"zeroifnull(counts[{cluster_id}L]) / n_sample AS {name}"
        for cluster_id, name in zip(model.ids, features)
    ]
    samples = materialise(counts.selectExpr("sample_id", *shares))
    grouped = top_n_per_group(samples, features, ["sample_id"], n + 1).groupBy(
        *features
    )
    compositions = grouped.agg(
        F.min("sample_id").alias("mix"), collect_list("sample_id").alias("ids")
    )
    compositions = materialise(compositions)

    neighbours = exact_neighbourhoods(
        compositions, "mix", features, n, slack=2 * 10.0**-DISTANCE_DECIMALS
    )
    candidates = neighbours.join(
        compositions.selectExpr("mix AS neighbour_id", "ids"), "neighbour_id"
    ).select(
        "mix",
        F.round("distance", DISTANCE_DECIMALS).alias("distance"),
        explode("ids").alias("neighbour_id"),
    )
    nearest = top_n_per_group(candidates, ["mix"], ["distance", "neighbour_id"], n + 1)
    entries = sort_array(collect_list(struct("distance", "neighbour_id")))
    shortlists = (
        nearest.groupBy("mix").agg(entries.alias("shortlist")).join(compositions, "mix")
    )
    shortlists = materialise(shortlists.select(*features, "shortlist"))

    without_self = F.filter(
        "shortlist", lambda entry: entry["neighbour_id"] != col("sample_id")
    )
    matches = join_lookup(samples, shortlists, features)
    matches = matches.select(
        "sample_id", posexplode(F.slice(without_self, 1, n)).alias("i", "entry")
    )
    return matches.selectExpr(
        "sample_id", "i + 1L AS place", "entry.neighbour_id", "entry.distance"
    )
