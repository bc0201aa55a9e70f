"""Common views of the archive, shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from cytoloom.operators.attribution import count_valid_rows
from cytoloom.operators.gating import current_cells, flag_valid, select_valid_points
from cytoloom.operators.ranking import top_n_per_group
from cytoloom.operators.skew import prefilter_by_bloom_filter
from cytoloom.schema import MARKERS
from cytoloom.sources.catalog import read_table

# Names of the saved models and initialisations that jobs use by default.
BASELINE_MODEL = "baseline"
REVISED_MODEL = "revised"
FINE_MODEL = "fine"
FIRST_START = "first"
REFIT_START = "refit"

# The two arms compared in an infection study.
ARMS = ("infected", "control")


def read_archive_points(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Return all valid rows with finite markers, including duplicates and older event versions."""
    return select_valid_points(
        read_table(spark, data_dir, "measurements"), markers, keep
    )


def read_latest_cells(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Return the latest row for each event, if that row is valid and has finite markers."""
    return current_cells(read_table(spark, data_dir, "measurements"), markers, keep)


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_rows`` and ``n_valid`` for each sample in the archive."""
    return count_valid_rows(flag_valid(read_table(spark, data_dir, "measurements")))


def read_sample_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return each sample's distinct non-null values of an experiment column, such as instrument."""
    experiments = read_table(spark, data_dir, "experiments").select("sample_id", column)
    return experiments.filter(isnotnull("sample_id") & isnotnull(column)).distinct()


def read_sample_arms(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each sample's ``arm``, optionally per ``by``, excluding samples listed in both arms."""
    experiments = read_table(spark, data_dir, "experiments").filter(
        col("kind").isin(*ARMS)
    )
    arms = experiments.groupBy("sample_id", *by)
    arms = arms.agg(F.min("kind").alias("arm"), F.max("kind").alias("other"))
    return arms.filter("arm = other").drop("other")


def read_event_labels(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest non-null ``label`` per event and ``by``, breaking ties alphabetically."""
    labels = read_table(spark, data_dir, "manual_labels").filter(
        isnotnull("population")
    )
    latest = top_n_per_group(
        labels, ["event_id", *by], [desc("labelled_at"), "population"], 1
    )
    return latest.select("event_id", *by, col("population").alias("label"))


def read_labelled_cells(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``read_latest_cells`` that have a ``label``.

    Few events are labelled, so a Bloom filter drops most unlabelled rows before the shuffle.
    """
    measurements = read_table(spark, data_dir, "measurements")
    labelled_ids = read_table(spark, data_dir, "manual_labels").select("event_id")
    measurements = prefilter_by_bloom_filter(measurements, labelled_ids)
    return current_cells(measurements, keep=keep).join(
        read_event_labels(spark, data_dir), "event_id"
    )
