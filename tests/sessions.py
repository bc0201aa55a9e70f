"""Helpers to override the shared test session's config and count output rows per plan operator."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def settings(spark, values):
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_rows_by_operator(df):
    """Execute ``df`` and return the output row count per operator type in its physical plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
    row_counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if (
            node.metrics().contains("numOutputRows")
            and node.nodeName() != "ReusedExchange"
        ):
            row_counts[node.nodeName()] += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return row_counts
