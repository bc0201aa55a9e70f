"""Jobs that validate annotator labels before they are used for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide

from cytoloom.operators.moments import fill_gaps
from cytoloom.operators.neighbours import approximate_neighbours
from cytoloom.operators.ranking import add_row_numbers, top_n_per_group
from cytoloom.operators.skew import join_lookup
from cytoloom.schema import CHANNELS, OTHER_CHANNELS
from cytoloom.views import read_event_labels, read_labelled_cells
from cytoloom.workspace import materialise, releases_scratch


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each annotator's agreement rate with others who labelled the same events.

    Uses each annotator's latest decided label per event. Aggregating by event and label avoids a
    pairwise self-join.
    """
    labels = read_event_labels(spark, data_dir, by=["annotator"]).filter(
        isnotnull("annotator")
    )
    label_counts = labels.groupBy("event_id", "label").agg(count("*").alias("n_alike"))
    event_counts = labels.groupBy("event_id").agg(count("*").alias("n_all"))
    joined = labels.join(label_counts, ["event_id", "label"]).join(
        event_counts, "event_id"
    )
    counts = joined.groupBy("annotator").agg(
        count("*").alias("n_events"),
        F.sum(col("n_all") - 1).alias("n_second_opinions"),
        F.sum(col("n_alike") - 1).alias("n_agreeing"),
    )
    return counts.withColumn("agreement", try_divide("n_agreeing", "n_second_opinions"))


@releases_scratch
def suspect_labels(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_votes: int = 7
) -> DataFrame:
    """Return labels that disagree with a k-nearest-neighbour vote, for manual review.

    An approximate search on all nine channels finds ``k`` labelled neighbours per cell. A label is
    suspect if at least ``min_votes`` neighbours share a different label, returned as ``suggested``.
    """
    cells, labels, n_labels = _index_labelled_cells(spark, data_dir)
    neighbours = approximate_neighbours(fill_gaps(cells, CHANNELS), "cell", CHANNELS, k)
    votes = neighbours.groupBy("cell", (col("neighbour_id") % n_labels).alias("code"))
    votes = votes.agg(count("*").alias("n_votes")).filter(col("n_votes") >= min_votes)
    suggestions = top_n_per_group(votes, ["cell"], [desc("n_votes"), "code"], 1)
    suggestions = materialise(suggestions.filter(col("code") != col("cell") % n_labels))
    suggestions = join_lookup(
        suggestions, labels.withColumnRenamed("label", "suggested"), ["code"]
    )
    return cells.join(suggestions, "cell").select(
        "event_id", "label", "suggested", "n_votes"
    )


@releases_scratch
def _index_labelled_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the indexed cells, a ``label`` to ``code`` lookup, and the number of labels.

    Codes follow sorted label order. The ``cell`` id is ordered by ``event_id`` and encodes the
    label as ``cell % n_labels``, so looking up a neighbour's label needs no shuffle of the edges.
    """
    cells = materialise(read_labelled_cells(spark, data_dir, keep=OTHER_CHANNELS))
    labels = add_row_numbers(
        materialise(cells.select("label").distinct()), ["label"], "place"
    )
    labels = materialise(labels.selectExpr("label", "place - 1 AS code"))
    n_labels = labels.count()
    cells = add_row_numbers(
        join_lookup(cells, labels, ["label"]), ["event_id"], "place"
    )
    cell_id = (col("place") * n_labels + col("code")).alias("cell")
    return cells.select(cell_id, "event_id", "label", *CHANNELS), labels, n_labels
