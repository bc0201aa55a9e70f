"""Measurement filters: scatter gating, marker validation and event deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from cytoloom.functions.numbers import all_of, is_finite
from cytoloom.operators.ranking import top_n_per_group
from cytoloom.schema import CHANNELS, MARKERS, SCATTER_COLUMNS

# Inclusive bounds on the forward and side scatter of a valid measurement.
SCATTER_BOUNDS = (0, 150_000)


def in_gate(bounds: tuple[int, int] = SCATTER_BOUNDS) -> Column:
    """Check that both scatter values are within ``bounds``. Supports predicate pushdown."""
    return all_of(col(name).between(*bounds) for name in SCATTER_COLUMNS)


def has_finite_markers(markers: Sequence[str] = MARKERS) -> Column:
    """Check that all ``markers`` are finite. Null markers propagate as in SQL ``AND``."""
    return all_of(is_finite(name) for name in markers)


def apply_scatter_gate(
    measurements: DataFrame, bounds: tuple[int, int] = SCATTER_BOUNDS
) -> DataFrame:
    """Return the measurements that pass the scatter gate."""
    return measurements.filter(in_gate(bounds))


def flag_valid(
    measurements: DataFrame, bounds: tuple[int, int] = SCATTER_BOUNDS
) -> DataFrame:
    """Add an ``is_valid`` flag for the scatter gate. It is false where scatter is null."""
    return measurements.withColumn("is_valid", in_gate(bounds).eqNullSafe(True))


def select_markers(
    measurements: DataFrame, markers: Sequence[str] = MARKERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` and ``markers`` columns from rows where every marker is finite."""
    return measurements.filter(has_finite_markers(markers)).select(*keep, *markers)


def select_valid_points(
    measurements: DataFrame, markers: Sequence[str] = MARKERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select valid rows with finite markers for clustering, without deduplicating."""
    return select_markers(apply_scatter_gate(measurements), markers, keep)


def unpivot_channels(measurements: DataFrame, key: str) -> DataFrame:
    """Unpivot channels into ``key``, ``channel`` and ``value``, keeping only finite values."""
    return measurements.unpivot(key, list(CHANNELS), "channel", "value").filter(
        is_finite("value")
    )


def latest_events(measurements: DataFrame) -> DataFrame:
    """Return the latest row per event by ``loaded_at``. Ties are assumed to be duplicates."""
    return _deduplicate_events(measurements, desc("loaded_at"))


def get_earliest_events(measurements: DataFrame) -> DataFrame:
    """Return the earliest row per event by ``loaded_at``. Ties are assumed to be duplicates."""
    return _deduplicate_events(measurements, asc("loaded_at"))


def current_cells(
    measurements: DataFrame, markers: Sequence[str] = MARKERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one valid point per event, using its latest row.

    Gating runs after deduplication, so a correction can move an event out of the gate.
    """
    required_cols = dict.fromkeys(
        ["event_id", "loaded_at", *SCATTER_COLUMNS, *markers, *keep]
    )
    return select_valid_points(
        latest_events(measurements.select(*required_cols)), markers, ["event_id", *keep]
    )


def _deduplicate_events(measurements: DataFrame, order_by: Column) -> DataFrame:
    return top_n_per_group(measurements, ["event_id"], [order_by], 1, "_place").drop(
        "_place"
    )
