"""Event counts for a hierarchy of rectangular gates."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, count, expr, isnotnull, try_divide

from cytoloom.functions.numbers import MAX_DOUBLE, double_sql
from cytoloom.schema import CHANNELS, SCATTER_COLUMNS
from cytoloom.session import collect_bounded, create_local_df

# Gates are drawn by hand, and each one adds a column to the aggregation.
MAX_GATES = 5_000


@dataclass(frozen=True)
class Gate:
    """A gate intersected with its ancestors' bounds, stored as one closed interval per channel."""

    gate_id: int
    parent_id: int | None
    path: str
    intervals: dict[str, tuple[float, float]]

    def condition_sql(self) -> str:
        """Return the gate's SQL predicate. A gate with an unknown channel matches no rows."""
        if not set(self.intervals) <= {*SCATTER_COLUMNS, *CHANNELS}:
            return "false"
        return " AND ".join(
            f"{channel} >= {double_sql(low)} AND {channel} <= {double_sql(high)}"
            for channel, (low, high) in self.intervals.items()
        )


def resolve_gates(gates: DataFrame) -> list[Gate]:
    """Resolve gates breadth-first from the roots, skipping cycles and orphaned subtrees."""
    children = defaultdict(list)
    for row in collect_bounded(gates, MAX_GATES, "gates"):
        children[row.parent_id].append(row)
    resolved, level = [], [_inherit_parent_bounds(row, None) for row in children[None]]
    while level:
        resolved += level
        level = [
            _inherit_parent_bounds(row, parent)
            for parent in level
            for row in children[parent.gate_id]
        ]
    return resolved


def count_events_per_gate(measurements: DataFrame, gates: list[Gate]) -> DataFrame:
    """Return ``n_events`` and its fraction of the parent per sample and gate, including zeros.

    All gates are counted as columns in a single scan; only the per-sample counts are unpivoted.
    """
    count_cols = {gate.gate_id: f"n_{i}" for i, gate in enumerate(gates)} | {
        None: "n_rows"
    }
    by_sample = measurements.filter(isnotnull("sample_id")).groupBy("sample_id")
    counts = by_sample.agg(
        count("*").alias("n_rows"),
        *[
            expr(f"count_if({gate.condition_sql()}) AS {count_cols[gate.gate_id]}")
            for gate in gates
        ],
    )
    entries = ", ".join(
        f"({gate.gate_id}L, {count_cols[gate.gate_id]} AS own, {count_cols[gate.parent_id]} AS parent)"
        for gate in gates
    )
    entry_type = "struct<gate_id: bigint, n_events: bigint, n_parent: bigint>"
    unpivoted = counts.selectExpr(
        "sample_id", f"inline(CAST(array({entries}) AS array<{entry_type}>))"
    )
    paths = [(gate.gate_id, gate.path) for gate in gates]
    paths = create_local_df(
        measurements.sparkSession, paths, "gate_id bigint, gate_path string"
    )
    return unpivoted.join(broadcast(paths), "gate_id").select(
        "sample_id",
        "gate_id",
        "gate_path",
        "n_events",
        try_divide("n_events", "n_parent").alias("parent_share"),
    )


def _inherit_parent_bounds(row: Row, parent: Gate | None) -> Gate:
    # Unbounded sides default to +/-MAX_DOUBLE, which excludes NaN and infinities.
    intervals = dict(parent.intervals) if parent else {}
    axis_bounds = (
        (row.x_channel, row.x_low, row.x_high),
        (row.y_channel, row.y_low, row.y_high),
    )
    for channel, low, high in axis_bounds:
        outer_low, outer_high = intervals.get(channel, (-MAX_DOUBLE, MAX_DOUBLE))
        intervals[channel] = (
            outer_low if low is None else max(low, outer_low),
            outer_high if high is None else min(high, outer_high),
        )
    path = f"{parent.path}/{row.gate_name}" if parent else row.gate_name
    return Gate(row.gate_id, row.parent_id, path, intervals)
