"""Train a byte-level document quality classifier on labels and score a corpus with it.

Training uses a sample of bounded size. Scoring reads every byte of every text, without a shuffle;
the weights (about 100 kB) are serialized in the task closure.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, when, xxhash64

from cytoloom.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunks_of, train
from cytoloom.llm.expressions import null_to_empty
from cytoloom.llm.rows import AliasedTable
from cytoloom.operators.skew import join_lookup
from cytoloom.workspace import materialise, releases_scratch

MIN_SCORE = 0.3


@releases_scratch
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    chunks_per_example: int = 8,
    steps: int = 500,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Fit a binary classifier to the documents labelled 0 or 1 in ``labels``.

    Samples at most ``max_examples`` documents by a hash of their ids, and takes at most
    ``chunks_per_example`` evenly spaced chunks from each. The defaults collect 8 MB to the driver.
    The result does not depend on the order or partitioning of the rows.

    Multiple labels for one id are averaged. Null ids, null labels and null or empty texts are
    ignored. With no training examples, the network predicts 0.5 for every text.
    """
    docs = AliasedTable(docs, id=id_col, text=text_col).rows.select(
        "id", null_to_empty("text").alias("text")
    )
    labels = AliasedTable(labels, id=id_col, label=label_col).rows.filter(
        "label IS NOT NULL"
    )
    labels = materialise(
        labels.groupBy("id").agg(avg(col("label").cast("int")).alias("label"))
    )
    sample_key = xxhash64(lit(seed), "id")
    matched_labels = join_lookup(docs.select("id"), labels, ["id"]).distinct()
    sampled_labels = broadcast(
        materialise(matched_labels.orderBy(sample_key).limit(max_examples))
    )

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        excerpts = []
        for chunks in map(chunks_of, texts.to_pylist()):
            n_sampled = min(len(chunks), chunks_per_example)
            midpoints = (np.arange(n_sampled) + 0.5) * len(chunks) / n_sampled
            excerpts.append(chunks[midpoints.astype(int)].tobytes())
        return pa.array(excerpts, pa.binary())

    examples = docs.filter(col("text") != "").join(sampled_labels, "id")
    examples = examples.select(
        "id", "label", sample_chunks(col("text").cast("binary")).alias("chunks")
    )
    # Deduplicate to one example per sampled id.
    examples = examples.groupBy("id", "label").agg(F.min("chunks").alias("chunks"))
    sample = sorted(examples.collect())
    texts = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return train(texts, np.array([row.label for row in sample]), steps, seed)


def score_quality(
    docs: DataFrame, network: ByteNetwork, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that a text would be labelled 1.

    The full text is the only model input. Null and empty texts score 0, since they have no value
    as training data. Other columns pass through, and an existing ``score`` column is replaced.
    """

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities([chunks_of(text.as_py()) for text in texts])
        )

    aliased = AliasedTable(docs, text=text_col)
    text = null_to_empty("text")
    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    score = predict_probability.asNondeterministic()(text.cast("binary"))
    scored = aliased.rows.withColumn("score", when(text == "", 0.0).otherwise(score))
    return aliased.restore(scored, "score")
