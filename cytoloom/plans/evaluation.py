"""Jobs that evaluate saved models against the archive, each other and the analysts' labels."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    row_number,
)

from cytoloom.model import Model
from cytoloom.operators.assignment import assign, compute_cluster_stats
from cytoloom.operators.cluster_scores import (
    adjusted_rand_index,
    davies_bouldin,
    compute_silhouettes,
)
from cytoloom.operators.kmeans import DEFAULT_ITERATIONS
from cytoloom.operators.ranking import top_n_per_group
from cytoloom.operators.stability import refit_on_half_samples
from cytoloom.schema import MARKERS
from cytoloom.session import collect_bounded, create_local_df
from cytoloom.sources.catalog import read_model, read_models
from cytoloom.views import (
    BASELINE_MODEL,
    REVISED_MODEL,
    read_archive_points,
    read_labelled_cells,
)

# Upper bound on the number of cluster id pairs for two models with 1,000 clusters each.
MAX_CLUSTER_PAIRS = 1_000_000


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all saved models by SSE, mean distance and Davies-Bouldin index, in one scan.

    Returns one row per model; empty clusters are ignored. Lower is better for all three metrics,
    but only the index is comparable across models with different numbers of clusters.
    """
    models = read_models(spark, data_dir)
    rows = [
        (
            name,
            len(stats.winners),
            stats.errors.sum(),
            stats.distance_sums.sum() / stats.sizes.sum(),
            davies_bouldin(models[name], stats),
        )
        for name, stats in compute_cluster_stats(
            read_archive_points(spark, data_dir), models
        ).items()
        if len(stats.winners)
    ]
    metrics_ddl = "sse double, mean_distance double, davies_bouldin double"
    return create_local_df(
        spark, rows, f"model_name string, n_clusters bigint, {metrics_ddl}"
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Measure how well each cluster is separated from the others, over all cells.

    Returns one row per cluster. Silhouette scores range from -1 to 1 and use squared distances;
    ``n_negative`` counts cells that are on average closer to another cluster's cells than to their
    own cluster's.
    """
    scores = compute_silhouettes(
        read_archive_points(spark, data_dir), read_model(spark, data_dir, model)
    )
    return scores.groupBy("cluster_id").agg(
        count("*").alias("n_points"),
        avg("silhouette").alias("mean_silhouette"),
        count_if(col("silhouette") < 0).alias("n_negative"),
    )


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    n_halves: int = 16,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Estimate standard errors of a model's centres by refitting on random halves of the samples.

    Cells within a sample are correlated, so whole samples are drawn. The standard deviation across
    halves estimates the standard error of a fit to the full dataset.
    """
    saved_model = read_model(spark, data_dir, model)
    points = read_archive_points(spark, data_dir, keep=["sample_id"])
    rows = []
    if not points.isEmpty():
        fits = refit_on_half_samples(
            points, "sample_id", saved_model, n_halves, iterations, seed
        )
        estimates = zip(fits.mean(axis=0).flat, fits.std(axis=0, ddof=1).flat)
        rows = [
            (*key, *values)
            for key, values in zip(product(saved_model.ids, MARKERS), estimates)
        ]
    schema = "cluster_id bigint, marker string, centre double, standard_error double"
    return create_local_df(spark, rows, schema)


def model_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE_MODEL,
    revised: str = REVISED_MODEL,
) -> DataFrame:
    """Match the clusters of two models, whose ids are unrelated, and measure their agreement.

    Returns one row per pair of overlapping clusters, with their Jaccard index. ``is_best_match``
    marks each baseline cluster's largest overlap, and every row includes the adjusted Rand index.
    """
    points = read_archive_points(spark, data_dir)
    for column, name in (("baseline_id", baseline), ("revised_id", revised)):
        points = _with_cluster_id(points, read_model(spark, data_dir, name), column)
    counts = points.groupBy("baseline_id", "revised_id").count()
    counts = collect_bounded(counts, MAX_CLUSTER_PAIRS, "pairs of clusters")
    adjusted_rand = adjusted_rand_index({(left, right): n for left, right, n in counts})

    pairs = create_local_df(
        spark, counts, "baseline_id bigint, revised_id bigint, n_points bigint"
    )
    n_points = col("n_points")
    baseline_window = Window.partitionBy("baseline_id")
    revised_window = Window.partitionBy("revised_id")
    union_size = (
        F.sum(n_points).over(baseline_window)
        + F.sum(n_points).over(revised_window)
        - n_points
    )
    rank = row_number().over(baseline_window.orderBy(n_points.desc(), "revised_id"))
    return pairs.select(
        "*",
        (n_points / union_size).alias("jaccard"),
        (rank == 1).alias("is_best_match"),
        lit(adjusted_rand).alias("adjusted_rand"),
    )


def clusters_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each saved cluster with its most frequent cell type, and report purity, recall and F1.

    Returns one row per model and cluster with labelled cells, counting each event once. ``purity``
    is the type's share of the cluster, and ``recall`` is the cluster's share of the type.
    """
    models = read_models(spark, data_dir)
    cells = read_labelled_cells(spark, data_dir)
    map_entries = []
    for index, (name, model) in enumerate(models.items()):
        cells = _with_cluster_id(cells, model, f"cluster_{index}")
        map_entries += [lit(name), col(f"cluster_{index}")]
    cluster_by_model = create_map(*map_entries).cast("map<string, bigint>")
    assignments = cells.select(
        "label", explode(cluster_by_model).alias("model_name", "cluster_id")
    )

    cluster_keys = ["model_name", "cluster_id"]
    n_agreeing = col("n_agreeing")
    counts = assignments.groupBy(*cluster_keys, "label").agg(
        count("*").alias("n_agreeing")
    )
    counts = counts.select(
        "*",
        F.sum(n_agreeing)
        .over(Window.partitionBy("model_name", "label"))
        .alias("n_with_label"),
        F.sum(n_agreeing).over(Window.partitionBy(*cluster_keys)).alias("n_labelled"),
    )
    return top_n_per_group(
        counts, cluster_keys, [n_agreeing.desc(), "label"], 1
    ).select(
        *cluster_keys,
        col("label").alias("population"),
        "n_labelled",
        "n_agreeing",
        (n_agreeing / col("n_labelled")).alias("purity"),
        (n_agreeing / col("n_with_label")).alias("recall"),
        (2 * n_agreeing / (col("n_labelled") + col("n_with_label"))).alias("f1"),
    )


def _with_cluster_id(points: DataFrame, model: Model, output_col: str) -> DataFrame:
    return (
        assign(points, model)
        .drop("squared_distance")
        .withColumnRenamed("cluster_id", output_col)
    )
