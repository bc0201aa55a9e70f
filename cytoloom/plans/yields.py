"""Jobs that report how many measurements are valid and why the rest are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, isnotnull, lower, when

from cytoloom.functions.text import strip
from cytoloom.operators.gate_tree import count_events_per_gate, resolve_gates
from cytoloom.operators.gating import SCATTER_BOUNDS
from cytoloom.sources.catalog import read_table
from cytoloom.views import sample_counts

GATE_OUTCOMES = ("valid", "missing", "fsc_low", "fsc_high", "ssc_low", "ssc_high")
ROLLUP_LEVELS = ("instrument", "experiment", "kind")


def sample_gate_counts(
    spark: SparkSession, data_dir: str, *, bounds: tuple[int, int] = SCATTER_BOUNDS
) -> DataFrame:
    """Count each sample's rows by gate outcome: valid, or the first failed check.

    Returns one row per sample, including the null id. The checks are, in order: missing scatter,
    forward scatter too low or too high, and side scatter too low or too high.
    """
    low, high = bounds
    fsc, ssc = col("fsc_a"), col("ssc_a")
    outcome = (
        when(fsc.isNull() | ssc.isNull(), "missing")
        .when(fsc < low, "fsc_low")
        .when(fsc > high, "fsc_high")
        .when(ssc < low, "ssc_low")
        .when(ssc > high, "ssc_high")
        .otherwise("valid")
    )
    measurements = read_table(spark, data_dir, "measurements").withColumn(
        "outcome", outcome
    )
    counts = measurements.groupBy("sample_id").agg(
        count("*").alias("n_rows"),
        *[
            count_if(col("outcome") == name).alias(f"n_{name}")
            for name in GATE_OUTCOMES
        ],
    )
    return counts.withColumn("valid_share", col("n_valid") / col("n_rows"))


def gate_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's events in every gate of the facility's gating tree.

    Returns one row per sample and gate, including zero counts. An event is in a gate if it is in
    the parent gate and within the gate's own bounds. ``gate_path`` lists the gates from the root
    down. ``parent_share`` is the count divided by the parent's count, or by the sample's total row
    count for a root gate.
    """
    gates = resolve_gates(read_table(spark, data_dir, "gates"))
    return count_events_per_gate(read_table(spark, data_dir, "measurements"), gates)


def yield_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sample, row and valid row counts by instrument, experiment and kind.

    A sample with conflicting descriptions belongs to several groups but is counted once in each,
    so a subtotal can differ from the sum of its child rows. ``depth`` is the number of grouping
    columns that apply to a row; 0 is the grand total.
    """
    depths = range(len(ROLLUP_LEVELS) + 1)
    grouping_sets = [["sample_id", *ROLLUP_LEVELS[:depth]] for depth in depths]
    depth = len(ROLLUP_LEVELS) - sum(
        grouping(name).cast("bigint") for name in ROLLUP_LEVELS
    )
    memberships = (
        read_table(spark, data_dir, "experiments")
        .groupingSets(grouping_sets, "sample_id", *ROLLUP_LEVELS)
        .agg(depth.alias("depth"))
    )
    joined = memberships.join(sample_counts(spark, data_dir), "sample_id")
    return joined.groupBy("depth", *ROLLUP_LEVELS).agg(
        count("*").alias("n_samples"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_valid").alias("n_valid"),
    )


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples that the leaderboard drops or counts more than once.

    For a sample without a description, ``likely_id`` suggests a described id that differs from it
    only in surrounding whitespace or case. ``problem`` is ``not_described``, ``not_measured`` or
    ``described_repeatedly``.
    """
    experiments = read_table(spark, data_dir, "experiments").filter(
        isnotnull("sample_id")
    )
    described = experiments.groupBy("sample_id").agg(count("*").alias("n_descriptions"))
    measured = sample_counts(spark, data_dir).filter(isnotnull("sample_id"))
    problem = (
        when(col("n_descriptions") == 0, "not_described")
        .when(col("n_rows") == 0, "not_measured")
        .when(col("n_descriptions") > 1, "described_repeatedly")
    )
    normalised_id = lower(strip("sample_id")).alias("loose_id")
    samples = measured.join(described, "sample_id", "full").fillna(0)
    problems = samples.select("*", problem.alias("problem"), normalised_id).filter(
        isnotnull("problem")
    )
    suggestions = experiments.groupBy(normalised_id).agg(
        F.min("sample_id").alias("likely_id")
    )
    return problems.join(suggestions, "loose_id", "left").select(
        "sample_id",
        "problem",
        "n_rows",
        "n_valid",
        "n_descriptions",
        when(col("n_descriptions") == 0, col("likely_id")).alias("likely_id"),
    )
