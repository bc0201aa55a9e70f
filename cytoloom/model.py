"""Cluster centres, the only state that k-means keeps on the driver."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cytoloom.schema import MARKERS, columns_ddl
from cytoloom.session import collect_bounded, create_local_df

# Models are sent to every task. This limit makes per-cluster tables safe to broadcast.
MAX_CENTRES = 10_000


@dataclass(frozen=True)
class Model:
    """Centres in ascending id order, with each cluster's size and squared error where known."""

    features: tuple[str, ...]
    ids: tuple[int, ...]
    centres: tuple[tuple[float, ...], ...]
    sizes: tuple[int | None, ...]
    errors: tuple[float | None, ...]

    def __post_init__(self):
        if len(self.ids) > MAX_CENTRES:
            raise ValueError(f"a model may have at most {MAX_CENTRES} centres")
        if list(self.ids) != sorted(set(self.ids)):
            raise ValueError("cluster ids must be distinct and ascending")
        if any(len(centre) != len(self.features) for centre in self.centres):
            raise ValueError(
                f"every centre needs one value for each of {self.features}"
            )
        if not np.isfinite(self.matrix).all():
            raise ValueError("centres must be finite")

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def matrix(self) -> np.ndarray:
        """The centres as a matrix, one per row."""
        return np.array(self.centres, dtype=float).reshape(
            len(self), len(self.features)
        )

    @classmethod
    def from_centres(
        cls, centres: Iterable[Sequence[float]], features: Sequence[str] = MARKERS
    ) -> "Model":
        """Build a model from centres, with cluster ids starting at 1."""
        values = tuple(tuple(map(float, centre)) for centre in centres)
        unknown_stats = (None,) * len(values)
        return cls(
            tuple(features),
            tuple(range(1, len(values) + 1)),
            values,
            unknown_stats,
            unknown_stats,
        )

    @classmethod
    def from_rows(
        cls, rows: Iterable[Row], features: Sequence[str] = MARKERS
    ) -> "Model":
        """Build a model from rows of ``cluster_id``, features and optional ``n_points``/``sse``."""
        records = sorted(
            (row.asDict() for row in rows), key=lambda record: record["cluster_id"]
        )
        return cls(
            features=tuple(features),
            ids=tuple(record["cluster_id"] for record in records),
            centres=tuple(
                tuple(record[name] for name in features) for record in records
            ),
            sizes=tuple(record.get("n_points") for record in records),
            errors=tuple(record.get("sse") for record in records),
        )

    @classmethod
    def from_frame(
        cls, summary: DataFrame, features: Sequence[str] = MARKERS
    ) -> "Model":
        """Build a model from a cluster summary, whose rows may be in any order."""
        return cls.from_rows(collect_bounded(summary, MAX_CENTRES, "centres"), features)

    def renumbered(self) -> "Model":
        """Return a copy with consecutive cluster ids starting at 1."""
        ids = tuple(range(1, len(self) + 1))
        return Model(self.features, ids, self.centres, self.sizes, self.errors)

    def to_frame(self, spark: SparkSession, with_error: bool = False) -> DataFrame:
        """Return ``cluster_id``, ``n_points``, the centre and optionally ``sse``, in id order."""
        clusters = zip(self.ids, self.sizes, self.centres, self.errors)
        rows = [
            (cluster_id, size, *centre, error)
            for cluster_id, size, centre, error in clusters
        ]
        schema = f"cluster_id bigint, n_points bigint, {columns_ddl(self.features)}, sse double"
        summary = create_local_df(spark, rows, schema)
        return summary if with_error else summary.drop("sse")
