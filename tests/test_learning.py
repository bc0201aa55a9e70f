"""Tests for model-fitting jobs against brute-force results, baselines or held-out labels."""

from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from cytoloom.plans import classifiers, label_checks, outliers
from cytoloom.schema import CHANNELS
from tests import brute_force
from tests.brute_force import MARKER_COLUMNS
from tests.facility import BASE_TIMESTAMP, make_measurement, write_tables

ALL_CHANNELS = list(CHANNELS)


@pytest.fixture(scope="module")
def three_heaps(tmp_path_factory):
    """Write a dataset of three distinct collinear points with heavily skewed duplicate counts."""
    values = [0.1] * 70 + [0.3] * 9 + [7.0]
    rows = [make_measurement(n, ly6c=value) for n, value in enumerate(values)]
    rows.append(make_measurement(99, ly6c=0.1, ch10=nan))
    return write_tables(tmp_path_factory.mktemp("heaps"), measurements=rows)


def octant_error(points: pd.DataFrame) -> float:
    """Return the within-octant sum of squared errors, splitting each marker at its mean."""
    octants = points.groupby(
        [points[name] > points[name].mean() for name in MARKER_COLUMNS]
    )
    return ((points - octants.transform("mean")) ** 2).to_numpy().sum()


def weighted_densities(points, weights, means, covariances) -> np.ndarray:
    densities = []
    for weight, mean, covariance in zip(weights, means, covariances):
        centred = np.asarray(points) - np.asarray(mean)
        exponent = -(centred @ np.linalg.inv(covariance) * centred).sum(axis=1) / 2
        densities.append(
            weight * np.exp(exponent) / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )
    return np.array(densities)


def neighbour_label_agreement(coordinates, labels: pd.Series) -> float:
    """Return the mean fraction of a point's five nearest neighbours that share its label."""
    squared_distances = brute_force.squared_distances(coordinates, coordinates)
    np.fill_diagonal(squared_distances, np.inf)
    label_array = labels.to_numpy()
    return (
        label_array[np.argpartition(squared_distances, 5)[:, :5]]
        == label_array[:, None]
    ).mean()


def test_trim_by_cluster_shape_keeps_nearest_cells_by_mahalanobis_distance(
    spark, any_data
):
    points = brute_force.points(any_data)
    centres = brute_force.read_saved_centres(any_data, "baseline")
    nearest_idx, _ = brute_force.find_nearest_centres(points[MARKER_COLUMNS], centres)

    result = outliers.trim_by_cluster_shape(spark, any_data).toPandas()

    assert len(result) == len(points)
    for cluster_id, members in points.groupby(centres.index[nearest_idx]):
        centred = (members[MARKER_COLUMNS] - members[MARKER_COLUMNS].mean()).to_numpy()
        inv_cov = np.linalg.inv(members[MARKER_COLUMNS].cov(ddof=0))
        ranked = members.assign(
            distance=np.sqrt(np.einsum("ni,ij,nj->n", centred, inv_cov, centred))
        )
        ranked = ranked.sort_values(["distance", *MARKER_COLUMNS, "event_id"])
        actual = result[result.cluster_id == cluster_id]
        np.testing.assert_allclose(np.sort(actual.distance), ranked.distance, atol=1e-9)
        inliers = ranked.head(len(members) * 9 // 10)
        assert sorted(actual.event_id[actual.is_kept]) == sorted(inliers.event_id)


def test_population_classifier_meets_nearest_centroid_baseline_on_test_set(
    spark, any_data
):
    cells = brute_force.cells(any_data).join(brute_force.labels(any_data))

    result = classifiers.population_classifier(spark, any_data).toPandas()

    result = result.set_index("event_id").sort_index()
    assert result.label.fillna("").equals(cells.population.fillna(""))
    split = np.where(cells.index % 5 == 0, "test", "train")
    split = np.where(cells.population.isna(), "unlabelled", split)
    assert result.split.tolist() == split.tolist()
    means = cells[split == "train"].groupby("population")[MARKER_COLUMNS].mean()
    test_set = cells[split == "test"]
    assert set(result.predicted) <= set(means.index)
    baseline_preds = means.index[
        brute_force.find_nearest_centres(test_set[MARKER_COLUMNS], means)[0]
    ]
    accuracy = (result.predicted[split == "test"] == test_set.population).mean()
    assert accuracy >= (
        0.7 if len(test_set) < 200 else (baseline_preds == test_set.population).mean()
    )


def test_suspect_labels_flags_injected_label_errors(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_labels = {n: ("dim", "bright")[n % 2] for n in range(120)}
    rows = [
        make_measurement(n, **dict(zip(CHANNELS, rng.normal(n % 2, 0.1, 9))))
        for n in true_labels
    ]
    rows[7]["ch10"], rows[9]["ly6c"] = None, nan
    noisy_labels = true_labels | {7: "dim", 9: "dim", 40: "bright", 41: None}
    labels = [(n, label, "a1", BASE_TIMESTAMP) for n, label in noisy_labels.items()]
    data_dir = write_tables(
        tmp_path, measurements=rows + rows[:50], manual_labels=labels * 2
    )

    suspects = label_checks.suspect_labels(spark, data_dir).drop("n_votes").collect()

    assert sorted(suspects) == [(7, "dim", "bright"), (40, "bright", "dim")]


def test_sample_classifier_auc_meets_ly6c_baseline_on_test_set(spark, large_data):
    mean_ly6c = brute_force.points(large_data).groupby("sample_id").ly6c.mean()

    result = classifiers.sample_kind_classifier(spark, large_data).toPandas()

    test_set = result[result.split == "test"].join(mean_ly6c, on="sample_id")

    def compute_auc(column: str) -> float:
        infected, control = (
            test_set[column][test_set.label == arm] for arm in ("infected", "control")
        )
        return (infected.to_numpy()[:, None] > control.to_numpy()).mean()

    assert compute_auc("score") >= compute_auc("ly6c")


def test_sample_classifier_scores_every_sample(spark, odd_data):
    min_event_ids = brute_force.points(odd_data).groupby("sample_id").event_id.min()
    experiments = brute_force.table(odd_data, "experiments")

    result = classifiers.sample_kind_classifier(spark, odd_data).collect()

    assert sorted(row.sample_id for row in result) == min_event_ids.index.tolist()
    for row in result:
        kinds = set(experiments.kind[experiments.sample_id == row.sample_id]) & {
            "infected",
            "control",
        }
        split = "train" if min_event_ids[row.sample_id] % 4 else "test"
        expected = (*kinds, split) if len(kinds) == 1 else (None, "unlabelled")
        assert (row.label, row.split) == expected
        assert 0 <= row.score <= 1


def test_sample_classifier_works_after_observation_in_same_session(spark, medium_data):
    spark.range(1).observe(Observation(), count("*")).collect()

    scores = classifiers.sample_kind_classifier(spark, medium_data).toPandas().score

    assert scores.between(0, 1).all() and scores.nunique() > 1
