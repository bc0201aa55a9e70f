"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cytoloom.operators.skew import choose_lookup_join, join_lookup, salted_join
from cytoloom.workspace import materialise, releases_scratch

PASSES_PER_RESEED = 3


@releases_scratch
def connected_components(
    edges: DataFrame, *, built_ins_only: bool = False
) -> DataFrame:
    """Find the connected components of an undirected graph with columns ``src`` and ``dst``.

    Returns ``vertex`` and ``component`` (a representative vertex) for every vertex that has an
    edge to another. In each pass, vertices get pseudo-random priorities and merge into the nearby
    vertex with the minimum priority, which shrinks the graph by a constant factor. The number of
    passes is therefore logarithmic in the graph's size, regardless of its diameter. With
    ``built_ins_only``, no Python runs on the executors, at the cost of a few more passes.
    """
    choose_labels = (
        _choose_min_priority_neighbours if built_ins_only else _choose_representatives
    )
    contractions, join = [], salted_join
    edges = _normalise_edges(edges)
    for step in count():
        if edges.isEmpty():
            break
        mapping = choose_labels(edges, step)
        if join is salted_join:
            join = choose_lookup_join(mapping)
        contractions.append((mapping, join))
        edges = _normalise_edges(
            relabel(relabel(edges, "src", mapping, join), "dst", mapping, join)
        )
    if not contractions:
        return edges.toDF("vertex", "component")

    # Propagate labels from the smallest graph to the largest to join the full vertex table once.
    labels, join = contractions.pop()
    for mapping, next_join in reversed(contractions):
        labels = materialise(relabel(mapping, "component", labels, join))
        join = next_join
    return labels


def relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    join: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Remap ``column`` using an (old, new) lookup table, leaving unmatched values unchanged."""
    joined = join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return materialise(ordered.filter("src != dst").distinct())


def _choose_min_priority_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each vertex to the minimum-priority vertex among itself and its neighbours.

    Priorities stay fixed for a few passes, so a merged hub has the local minimum and absorbs all
    its remaining neighbours at once. The initial priorities are the vertex ids, so a star centred
    on its smallest vertex contracts in one pass.
    """
    seed = step // PASSES_PER_RESEED
    priorities = [
        xxhash64(lit(seed), name) if seed else col(name) for name in ("src", "dst")
    ]
    candidates = edges.select(
        explode(array("src", "dst")).alias("vertex"),
        when(priorities[0] <= priorities[1], col("src"))
        .otherwise(col("dst"))
        .alias("offer"),
        least(*priorities).alias("lot"),
    )
    return _select_min_priority_candidate(candidates)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the minimum-priority vertex reachable within any single Arrow batch.

    Direct neighbours are always considered. Searching further saves most passes on a small graph.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["src"], batch["dst"]]
            ).dictionary_encode()
            indices = endpoints.indices.to_numpy()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[indices] = np.concatenate([batch["src_lot"], batch["dst_lot"]])
            by_priority = np.argsort(priorities)
            rank = np.argsort(by_priority)
            roots = by_priority[
                _find_local_components(rank[indices].reshape(2, -1), len(priorities))[
                    rank
                ]
            ]
            columns = [
                endpoints.dictionary,
                endpoints.dictionary.take(roots),
                priorities[roots],
            ]
            yield pa.record_batch(columns, ["vertex", "offer", "lot"])

    with_priorities = edges.withColumns(
        {f"{name}_lot": xxhash64(lit(seed), name) for name in ("src", "dst")}
    )
    vertex_type = edges.schema["src"].dataType.simpleString()
    return _select_min_priority_candidate(
        with_priorities.mapInArrow(
            generate_candidates,
            f"vertex {vertex_type}, offer {vertex_type}, lot bigint",
        )
    )


def _select_min_priority_candidate(candidates: DataFrame) -> DataFrame:
    return materialise(
        candidates.groupBy("vertex").agg(min_by("offer", "lot").alias("component"))
    )


def _find_local_components(endpoints: np.ndarray, n_vertices: int) -> np.ndarray:
    """Map each vertex index to the smallest in its component, by hooking and pointer jumping."""
    root = np.arange(n_vertices)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root
