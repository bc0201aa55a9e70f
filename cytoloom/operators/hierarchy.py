"""Hierarchical clustering with bisecting k-means.

All leaves at a level are split in the same scans, so the number of scans grows with tree depth
rather than leaf count. MLlib also implements bisecting k-means, but does not expose internal nodes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cytoloom.functions.matrices import nearest_centres, pack_blocks, sum_over_batches
from cytoloom.functions.numbers import require_integer
from cytoloom.operators.moments import (
    Moments,
    measure_moments,
    principal_axes,
    scatter_matrix,
)
from cytoloom.schema import MARKERS, columns_ddl
from cytoloom.session import create_local_df
from cytoloom.workspace import cached


@dataclass(eq=False)
class _Node:
    centre: np.ndarray
    moments: Moments | None = None
    children: list["_Node"] = field(default_factory=list)

    @property
    def error(self) -> float:
        """The sum of squared distances (SSE) from the node's points to its centre."""
        squared_bias = np.sum((self.moments.mean - self.centre) ** 2)
        return max(
            self.moments.weight * (np.trace(self.moments.covariance) + squared_bias),
            0.0,
        )

    @property
    def gain(self) -> float:
        """The reduction in SSE from splitting the node."""
        return self.error - sum(child.error for child in self.children)


def build_cluster_tree(
    points: DataFrame,
    n_leaves: int,
    features: Sequence[str] = MARKERS,
    iterations: int = 3,
) -> DataFrame:
    """Build a binary cluster tree and return one row per node.

    The tree has ``n_leaves`` leaves, or one per distinct point if there are fewer. Each point is
    assigned to the child with the nearest centre; ties go to the lower ``node_id``.
    """
    require_integer("n_leaves", n_leaves)
    require_integer("iterations", iterations)
    with cached(pack_blocks(points, features)) as blocks:
        overall = measure_moments(blocks, features)
        root = _Node(overall.mean, overall)
        level, leaf_count = [root], 1
        while level and leaf_count < n_leaves:
            level = _split_level(
                level, partial(_update_leaf_moments, blocks, features, root), iterations
            )
            leaf_count += len(level) // 2

    # The last level can overshoot ``n_leaves``, so greedily keep the highest-gain splits top-down.
    nodes, parent_ids = [root], {root: None}
    for _ in range(min(n_leaves, leaf_count) - 1):
        splittable = [
            node
            for node in nodes
            if node.children and node.children[0] not in parent_ids
        ]
        best = max(splittable, key=lambda node: node.gain)
        parent_ids |= dict.fromkeys(best.children, nodes.index(best) + 1)
        nodes += best.children
    rows = [
        (node_id, parent_ids[node], node_id not in parent_ids.values())
        + (round(node.moments.weight), *node.centre, node.error)
        for node_id, node in enumerate(nodes, start=1)
        if node.moments.weight
    ]
    node_ddl = "node_id bigint, parent_id bigint, is_leaf boolean"
    schema = f"{node_ddl}, n_points bigint, {columns_ddl(features)}, sse double"
    return create_local_df(points.sparkSession, rows, schema)


def _split_level(
    level: list[_Node], update_moments: Callable[[list[_Node]], None], iterations: int
) -> list[_Node]:
    """Bisect each node, unless all its points are identical, and return the children."""
    for node in level:
        variances, axes = principal_axes(node.moments.covariance)
        # The mean of each half of a normal distribution is this far from the overall mean.
        offset = axes[0] * np.sqrt(2 / np.pi * variances[0])
        node.children = [
            _Node(node.moments.mean - offset),
            _Node(node.moments.mean + offset),
        ]
    children = [child for node in level for child in node.children]
    update_moments(children)
    for _ in range(iterations):
        for child in children:
            child.centre = child.moments.mean
        update_moments(children)
    for node in level:
        if not all(child.moments.weight for child in node.children):
            node.children = []
    return [child for node in level for child in node.children]


def _update_leaf_moments(
    blocks: DataFrame, features: Sequence[str], root: _Node, leaves: list[_Node]
) -> None:
    """Route all points down the tree in one scan and update the moments of ``leaves`` in place."""

    def compute_scatter_matrices(batch: np.ndarray) -> np.ndarray:
        points_by_leaf = dict(_route_to_leaves(root, batch))
        return np.stack(
            [scatter_matrix(points_by_leaf[leaf], leaf.centre) for leaf in leaves]
        )

    dim = len(features) + 1
    totals = sum_over_batches(
        blocks, features, compute_scatter_matrices, (len(leaves), dim, dim)
    )
    for leaf, total in zip(leaves, totals):
        leaf.moments = Moments.from_scatter(total, leaf.centre)


def _route_to_leaves(
    node: _Node, points: np.ndarray
) -> Iterator[tuple[_Node, np.ndarray]]:
    """Yield each leaf under ``node`` with the points assigned to it."""
    if not node.children:
        yield node, points
        return
    labels, _ = nearest_centres(
        points, np.array([child.centre for child in node.children])
    )
    for position, child in enumerate(node.children):
        yield from _route_to_leaves(
            child, points.T.compress(labels == position, axis=1).T
        )
