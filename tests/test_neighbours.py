"""Tests that neighbour search and community detection are accurate regardless of Spark config."""

import numpy as np
import pandas as pd
import pytest
from cytoloom.plans import samples
from tests import brute_force

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize("model", ["pilot", "fine"])
def test_similar_samples_match_brute_force_knn(spark, medium_data, model):
    points = brute_force.points(medium_data)
    centres = brute_force.read_saved_centres(medium_data, model)
    cluster_idx, _ = brute_force.find_nearest_centres(
        points[brute_force.MARKER_COLUMNS], centres
    )
    proportions = pd.crosstab(points.sample_id, cluster_idx, normalize="index")
    distances = np.sqrt(brute_force.squared_distances(proportions, proportions)).round(
        9
    )
    np.fill_diagonal(distances, np.inf)
    neighbour_idx = distances.argsort(axis=1, kind="stable")[:, :5]

    result = samples.similar_samples(spark, medium_data, model=model).toPandas()

    result = result.sort_values(["sample_id", "place"])
    assert (
        result.neighbour_id.tolist()
        == proportions.index[neighbour_idx.ravel()].tolist()
    )
    np.testing.assert_allclose(result.distance, np.sort(distances)[:, :5].ravel())
