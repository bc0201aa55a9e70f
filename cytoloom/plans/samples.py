"""Jobs that summarise and compare samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    isnotnull,
    try_divide,
    when,
)

from cytoloom.model import Model
from cytoloom.operators.assignment import join_cluster_lookup
from cytoloom.operators.composition import (
    count_clusters_per_sample,
    compute_cluster_shares,
    find_most_similar_samples,
)
from cytoloom.operators.distributions import compute_ks_distance, compute_robust_summary
from cytoloom.schema import MARKERS
from cytoloom.sources.catalog import read_model, read_table
from cytoloom.views import ARMS, BASELINE_MODEL, read_archive_points, read_sample_arms
from cytoloom.workspace import releases_scratch

# Below this standard error, a difference between two arms is rounding noise.
MIN_STANDARD_ERROR = 1e-6


def sample_cluster_composition(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Compute each sample's cell count, share and enrichment relative to all cells, per cluster.

    Returns one row per model cluster for each sample with valid cells, including zero counts.
    """
    shares = compute_cluster_shares(*_load_counts_and_model(spark, data_dir, model))
    overall = shares.groupBy("cluster_id").agg(
        expr("sum(n_points) / sum(n_sample) AS overall")
    )
    return join_cluster_lookup(shares, overall).select(
        "sample_id",
        "cluster_id",
        "n_points",
        "point_share",
        try_divide("point_share", "overall").alias("enrichment"),
    )


def cluster_time_course(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Compute each cluster's mean share by experiment, subject kind and study day.

    Metadata rows with a non-numeric day are excluded. Returns one row per experiment, kind, day
    and cluster, with samples weighted equally. ``fold_change`` is relative to the first day.
    """
    experiments = read_table(spark, data_dir, "experiments").dropna(
        subset=["experiment", "kind"]
    )
    experiments = experiments.filter(col("study_day").rlike(r"\A[0-9]{1,4}\z"))
    day_no = col("study_day").try_cast("bigint").alias("day_no")
    sample_metadata = experiments.select(
        "sample_id", "experiment", "kind", day_no
    ).distinct()

    counts, saved_model = _load_counts_and_model(spark, data_dir, model)
    shares = compute_cluster_shares(
        counts.join(sample_metadata, "sample_id"), saved_model
    )
    daily_shares = shares.groupBy("experiment", "kind", "day_no", "cluster_id").agg(
        count("*").alias("n_samples"), avg("point_share").alias("mean_share")
    )
    window = Window.partitionBy("experiment", "kind", "cluster_id").orderBy("day_no")
    baseline_share = first("mean_share").over(window)
    return daily_shares.withColumn(
        "fold_change", try_divide("mean_share", baseline_share)
    )


def differential_abundance(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL
) -> DataFrame:
    """Compare cluster abundance between infected and control arms using Welch's t-statistic.

    Each observation is one sample's share of cells in the cluster. Returns one row per cluster
    and experiment with at least two samples in each arm; a positive ``t_value`` means that the
    cluster is more abundant in infected samples.
    """
    arms = read_sample_arms(spark, data_dir, by=["experiment"]).filter(
        isnotnull("experiment")
    )
    counts, saved_model = _load_counts_and_model(spark, data_dir, model)
    shares = compute_cluster_shares(counts.join(arms, "sample_id"), saved_model)
    agg_exprs = [
        expr(f"{function}(point_share) FILTER (WHERE arm = '{arm}') AS {name}_{arm}")
        for name, function in (("n", "count"), ("mean", "avg"), ("var", "var_samp"))
        for arm in ARMS
    ]
    arm_stats = shares.groupBy("experiment", "cluster_id").agg(*agg_exprs)
    std_error = expr("sqrt(var_infected / n_infected + var_control / n_control)")
    t_value = when(
        std_error >= MIN_STANDARD_ERROR,
        expr("mean_infected - mean_control") / std_error,
    )
    results = arm_stats.filter("n_infected >= 2 AND n_control >= 2").withColumn(
        "t_value", t_value
    )
    return results.drop("var_infected", "var_control")


@releases_scratch
def sample_marker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's exact median intensity and robust spread for the three markers.

    Returns one row per sample and marker. ``mad`` is the unscaled median absolute deviation.
    """
    points = read_archive_points(spark, data_dir, keep=["sample_id"]).filter(
        isnotnull("sample_id")
    )
    return compute_robust_summary(points, "sample_id", MARKERS)


@releases_scratch
def sample_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sample's marker distributions with those of the whole archive.

    Returns one row per sample and marker with the exact Kolmogorov-Smirnov distance, from 0 to 1.
    """
    points = read_archive_points(spark, data_dir, keep=["sample_id"])
    return compute_ks_distance(points, "sample_id", MARKERS)


@releases_scratch
def similar_samples(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL, n: int = 5
) -> DataFrame:
    """Find each sample's ``n`` nearest neighbours by cluster composition.

    Returns one row per sample and rank (``place``). The search is exact, using Euclidean distance
    between cluster shares. It is fastest when compositions vary along only a few directions.
    """
    return find_most_similar_samples(*_load_counts_and_model(spark, data_dir, model), n)


def _load_counts_and_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[DataFrame, Model]:
    model = read_model(spark, data_dir, model_name)
    return (
        count_clusters_per_sample(
            read_archive_points(spark, data_dir, keep=["sample_id"]), model
        ),
        model,
    )
