"""Single-machine reference implementations for jobs whose results cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from cytoloom.schema import MARKERS

MARKER_COLUMNS = list(MARKERS)


def table(data_dir, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def points(data_dir, finite=MARKERS) -> pd.DataFrame:
    """Return valid rows with finite values in all ``finite`` channels, including duplicates."""
    return _filter_valid(table(data_dir, "measurements"), finite)


def cells(data_dir, finite=MARKERS) -> pd.DataFrame:
    """Return each event's latest row if it is valid and finite, indexed by ascending event id."""
    df = table(data_dir, "measurements").sort_values("loaded_at")
    latest = df.drop_duplicates("event_id", keep="last")
    return _filter_valid(latest, finite).set_index("event_id").sort_index()


def labels(data_dir) -> pd.Series:
    """Return each event's latest non-null label, breaking ties alphabetically."""
    df = table(data_dir, "manual_labels").dropna(subset="population")
    df = df.sort_values(["labelled_at", "population"], ascending=[False, True])
    return df.drop_duplicates("event_id").set_index("event_id").population


def read_saved_centres(data_dir, model_name: str) -> pd.DataFrame:
    """Return a saved model's centres, indexed by ascending cluster id."""
    df = table(data_dir, "cluster_models")
    return (
        df[df.model_name == model_name]
        .set_index("cluster_id")
        .sort_index()[MARKER_COLUMNS]
    )


def squared_distances(left, right) -> np.ndarray:
    left, right = np.asarray(left), np.asarray(right)
    return sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T))


def find_nearest_centres(coordinates, centres) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and its squared distance."""
    sq_distances = squared_distances(coordinates, centres)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def run_lloyd(coordinates, centres, iterations: int = 10) -> np.ndarray:
    """Run Lloyd's algorithm for ``iterations`` steps, dropping empty clusters; return the centres."""
    coordinates = np.asarray(coordinates)
    for _ in range(iterations):
        assignments, _ = find_nearest_centres(coordinates, centres)
        centres = np.array(
            [coordinates[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )
    return centres


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def _filter_valid(df: pd.DataFrame, finite) -> pd.DataFrame:
    in_gate = df.fsc_a.between(0, 150_000) & df.ssc_a.between(0, 150_000)
    return df[in_gate & np.isfinite(df[list(finite)]).all(axis=1)]
