"""Channel thresholds that separate dim from bright cells, using Otsu's method (1979)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cytoloom.operators.plot_data import BINS_PER_UNIT, grid_bin
from cytoloom.operators.ranking import top_n_per_group


def find_otsu_thresholds(values: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Find the bin edge that best splits each group of finite ``value``s spanning multiple bins.

    ``separation`` is the ratio of between-class to total variance of the binned values. It is about
    0.64 for a single normal peak and approaches 1 for two distinct peaks. The windows process one
    row per bin, regardless of the number of values.
    """
    histogram = values.groupBy(*group_by, grid_bin("value").alias("bin")).count()
    window = Window.partitionBy(*group_by)
    n = col("count")
    bin_no = col("bin")
    running_window = window.orderBy("bin")
    candidates = histogram.select(
        *group_by,
        ((bin_no + 1) / BINS_PER_UNIT).alias("threshold"),
        F.sum(n).over(window).alias("n_values"),
        F.sum(n).over(running_window).alias("n_dim"),
        (F.sum(n * bin_no).over(running_window) / F.sum(n).over(running_window)).alias(
            "dim_mean"
        ),
        (F.sum(n * bin_no).over(window) / F.sum(n).over(window)).alias("mean"),
        (F.sum(n * bin_no * bin_no).over(window) / F.sum(n).over(window)).alias(
            "mean_square"
        ),
    ).filter("n_dim < n_values")
    between_class_variance = (
        "(dim_mean - mean) * (dim_mean - mean) * n_dim / (n_values - n_dim)"
    )
    scored = candidates.selectExpr(
        *group_by,
        "n_values",
        "threshold",
        "(n_values - n_dim) / n_values AS bright_share",
        f"{between_class_variance} / (mean_square - mean * mean) AS separation",
    )
    return top_n_per_group(scored, group_by, [desc("separation"), "threshold"], 1).drop(
        "place"
    )
