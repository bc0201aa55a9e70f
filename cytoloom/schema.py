"""Column groups and table schemas for a cytometry facility's data."""

from collections.abc import Iterable

SCATTER_COLUMNS = ("fsc_a", "ssc_a")

# The markers that cells are clustered on, in axis order.
MARKERS = ("ly6c", "cd11b", "sca1")

# All fluorescence channels, in the order they appear in instrument files.
CHANNELS = ("ch3", "ch4", "ch5", "sca1", "cd11b", "ch8", "ch9", "ch10", "ly6c")
OTHER_CHANNELS = tuple(name for name in CHANNELS if name not in MARKERS)

# Sample description fields, in the order they appear in the experiments CSV.
EXPERIMENT_FIELDS = (
    "sample_id",
    "sample_date",
    "experiment",
    "study_day",
    "subject",
    "kind",
    "instrument",
    "researchers",
)


def columns_ddl(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


TABLE_SCHEMAS = {
    "measurements": (
        f"event_id bigint, sample_id string, fsc_a bigint, ssc_a bigint, {columns_ddl(CHANNELS)}, "
        "acquired_at timestamp, loaded_at timestamp"
    ),
    "experiments": columns_ddl(EXPERIMENT_FIELDS, "string"),
    "measurement_lines": "file_name string, line_no bigint, line_text string, landed_at timestamp",
    "experiment_lines": "line_no bigint, line_text string",
    "point_lines": "line_no bigint, line_text string",
    "manual_labels": "event_id bigint, population string, annotator string, labelled_at timestamp",
    "cluster_models": (
        f"model_name string, cluster_id bigint, n_points bigint, {columns_ddl(MARKERS)}"
    ),
    "start_centres": f"start_name string, cluster_id bigint, {columns_ddl(MARKERS)}",
    "gates": (
        "gate_id bigint, parent_id bigint, gate_name string, "
        "x_channel string, x_low double, x_high double, "
        "y_channel string, y_low double, y_high double"
    ),
}
