"""Jobs that train classifiers on the analysts' labels and the sample metadata.

Each holds out some labels as a ``test`` split, so that its predictions can be evaluated.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    exp,
    get,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
    zip_with,
)

from cytoloom.functions.numbers import all_of, finite_or_null
from cytoloom.schema import CHANNELS, MARKERS, OTHER_CHANNELS, SCATTER_COLUMNS
from cytoloom.session import collect_bounded
from cytoloom.views import (
    read_latest_cells,
    read_archive_points,
    read_event_labels,
    read_sample_arms,
)
from cytoloom.workspace import materialise, releases_scratch

MAX_POPULATIONS = 1_000

# On the channels' log-like scale, a cell above this value is positive for the marker.
POSITIVE_THRESHOLD = 1.0

# Small samples have noisy features. A sample with this many cells is shrunk halfway to the mean.
SHRINKAGE_PRIOR_POINTS = 50


@releases_scratch
def population_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cell's type using multinomial logistic regression on scatter and channels.

    Labelled events whose id is divisible by 5 are held out. Returns one row per event, with its
    ``split`` (train, test or unlabelled), the analysts' ``label`` and the ``predicted`` type.
    """
    feature_cols = [*SCATTER_COLUMNS, *CHANNELS]
    cells = read_latest_cells(spark, data_dir, keep=[*SCATTER_COLUMNS, *OTHER_CHANNELS])
    cells = cells.join(read_event_labels(spark, data_dir), "event_id", "left")
    cells = materialise(
        cells.withColumn("split", _assign_split(col("event_id") % 5 == 0))
    )
    train = cells.filter("split = 'train'")
    labels = collect_bounded(
        train.select("label").distinct(), MAX_POPULATIONS, "populations"
    )
    populations = lit(sorted(label for (label,) in labels)).cast("array<string>")

    if len(labels) < 2:
        cells = cells.withColumn("prediction", lit(0))
    else:
        features = _build_feature_vector(train, feature_cols)
        target = array_position(populations, col("label")) - 1
        estimator = LogisticRegression(
            labelCol="target", regParam=1e-3, maxIter=25, tol=1e-4
        )
        model = estimator.fit(train.select(features, target.alias("target")))
        cells = model.transform(cells.select("*", features))
    predicted = get(populations, col("prediction").cast("int")).alias("predicted")
    return cells.select("event_id", "split", "label", predicted)


@releases_scratch
def sample_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's probability of being infected using logistic regression.

    The features are the sample's mean scatter and channel values and the fraction of its cells in
    each of the eight combinations of positive and negative markers. Samples whose minimum event id
    is divisible by 4 are held out. Returns one row per sample, with its ``split``, the ``label``
    from its metadata and a ``score`` from 0 to 1.
    """
    points = read_archive_points(
        spark, data_dir, ["sample_id", "event_id", *SCATTER_COLUMNS, *OTHER_CHANNELS]
    )
    feature_aggs = {
        name: avg(_to_finite_double(name)) for name in (*SCATTER_COLUMNS, *CHANNELS)
    }
    for index, signs in enumerate(product((False, True), repeat=len(MARKERS))):
        conditions = [
            (col(name) > POSITIVE_THRESHOLD) == sign
            for name, sign in zip(MARKERS, signs)
        ]
        feature_aggs[f"phenotype_{index}"] = avg(all_of(conditions).cast("double"))
    samples = points.filter(isnotnull("sample_id")).groupBy("sample_id")
    samples = samples.agg(
        count("*").alias("n_points"),
        F.min("event_id").alias("first_event"),
        *[expr.alias(name) for name, expr in feature_aggs.items()],
    ).join(
        read_sample_arms(spark, data_dir).withColumnRenamed("arm", "label"),
        "sample_id",
        "left",
    )
    samples = materialise(
        samples.withColumn("split", _assign_split(col("first_event") % 4 == 0))
    )

    train = samples.filter("split = 'train'")
    if train.select("label").distinct().count() < 2:
        return samples.select("sample_id", "split", "label", lit(0.5).alias("score"))
    shrinkage_weight = col("n_points") / (col("n_points") + SHRINKAGE_PRIOR_POINTS)
    features = _build_feature_vector(train, list(feature_aggs), shrinkage_weight)
    target = (col("label") == "infected").cast("double").alias("target")
    estimator = LogisticRegression(labelCol="target", regParam=0.02, tol=1e-4)
    model = estimator.fit(train.select(features, target))
    # Score directly from the coefficients: a binary model's summary references the session, which
    # cannot be serialised for tasks once an Observation has been registered on it.
    feature_array = vector_to_array(col("features"))
    terms = zip_with(
        feature_array, lit(model.coefficients.toArray().tolist()), lambda x, w: x * w
    )
    margin = aggregate(terms, lit(0.0), lambda acc, term: acc + term) + model.intercept
    score = (1 - 1 / (1 + exp(margin))).alias("score")
    return samples.select("*", features).select("sample_id", "split", "label", score)


def _to_finite_double(name: str) -> Column:
    return finite_or_null(col(name).cast("double"))


def _assign_split(is_holdout: Column) -> Column:
    return (
        when(isnull("label"), "unlabelled").when(is_holdout, "test").otherwise("train")
    )


def _build_feature_vector(
    train: DataFrame, feature_cols: Sequence[str], weight: Column | float = 1.0
) -> Column:
    """Build an MLlib vector of features centred on their training means and scaled by ``weight``.

    Missing values are imputed with the mean.
    """
    values = [_to_finite_double(name) for name in feature_cols]
    means = train.agg(*map(avg, values)).first()
    centred = [zeroifnull(value - mean) * weight for value, mean in zip(values, means)]
    return array_to_vector(array(*centred)).alias("features")
