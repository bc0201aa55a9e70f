"""Tests comparing sketch-based and sampling jobs with exact results."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cytoloom.operators.stability import half_sample_bitmask
from cytoloom.plans import archive, evaluation, instruments, outliers, plots
from cytoloom.schema import SCATTER_COLUMNS
from cytoloom.sources.catalog import read_table
from tests import brute_force
from tests.brute_force import MARKER_COLUMNS
from tests.facility import make_dirty_tables, write_tables


def assert_near_rank(values, estimate: float, quantile: float) -> None:
    """Assert that the estimate is in ``values`` with a rank error of at most 0.1% plus one rank."""
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 1 + 0.001 * len(values)


def test_channel_quantiles(spark, any_data):
    experiments = brute_force.table(any_data, "experiments")[
        ["sample_id", "instrument"]
    ]
    rows = brute_force.table(any_data, "measurements").merge(
        experiments.dropna().drop_duplicates()
    )
    values = rows.melt("instrument", [*SCATTER_COLUMNS, *MARKER_COLUMNS], "channel")
    groups = values[np.isfinite(values.value)].groupby(["instrument", "channel"]).value

    result = instruments.approx_channel_quantiles(spark, any_data).collect()

    assert len(result) == len(groups) * len(instruments.PERCENTILES)
    for row in result:
        exact = groups.get_group((row.instrument, row.channel))
        assert row.n_values == len(exact)
        assert_near_rank(exact, row.estimate, row.pct / 100)


def test_trim_by_estimated_radius(spark, any_data, tmp_path):
    points = brute_force.points(any_data)[MARKER_COLUMNS]
    centres = brute_force.read_saved_centres(any_data, "baseline")
    nearest_idx, squared_distances = brute_force.find_nearest_centres(points, centres)
    cluster_ids = centres.index[nearest_idx]
    distances = np.sqrt(squared_distances)

    result = outliers.approx_trim(spark, any_data, out_dir=str(tmp_path)).collect()

    assert sorted(row.cluster_id for row in result) == sorted(set(cluster_ids))
    for row in result:
        in_cluster = cluster_ids == row.cluster_id
        inliers = points[in_cluster & (distances <= row.cutoff)]
        assert_near_rank(distances[in_cluster], row.cutoff, 0.9)
        assert (row.n_points, row.n_kept) == (in_cluster.sum(), len(inliers))
        np.testing.assert_allclose(
            [row[name] for name in MARKER_COLUMNS], inliers.mean()
        )
    assert len(pd.read_parquet(tmp_path / "kept")) == sum(row.n_kept for row in result)


def test_approx_distinct_events_across_incremental_runs(spark, any_data, tmp_path):
    valid = brute_force.points(any_data, finite=())
    periods = dict(iter(valid.groupby(valid.loaded_at.dt.strftime("%Y-%m")))) | {
        "all": valid
    }
    first_half_filter = [("loaded_at", "<", valid.loaded_at.median())]
    initial_load = pq.read_table(
        f"{any_data}/measurements.parquet", filters=first_half_filter
    )
    pq.write_table(initial_load, tmp_path / "measurements.parquet")

    archive.approx_distinct_events(spark, str(tmp_path), out_dir=str(tmp_path))
    result = archive.approx_distinct_events(
        spark, any_data, out_dir=str(tmp_path)
    ).collect()

    assert sorted(row.period for row in result) == sorted(periods)
    for row in result:
        exact = periods[row.period]
        assert row.n_rows == len(exact)
        assert row.n_events == pytest.approx(exact.event_id.nunique(), rel=0.05, abs=2)
        assert row.n_samples == pytest.approx(
            exact.sample_id.nunique(), rel=0.05, abs=2
        )


def test_standard_errors_match_separate_half_sample_fits(spark, any_data):
    points = brute_force.points(any_data)
    saved_centres = brute_force.read_saved_centres(any_data, "baseline")
    samples = read_table(spark, any_data, "measurements").select("sample_id").distinct()
    bitmasks = dict(
        samples.select("sample_id", half_sample_bitmask("sample_id", seed=0)).collect()
    )
    fits = []
    for replicate in range(5):
        subsample = points[
            [bool(bitmasks[sample] >> replicate & 1) for sample in points.sample_id]
        ][MARKER_COLUMNS]
        centres = saved_centres.copy()
        for _ in range(3):
            nearest_idx, _ = brute_force.find_nearest_centres(subsample, centres)
            centres.update(subsample.groupby(saved_centres.index[nearest_idx]).mean())
        fits.append(centres.stack())

    result = evaluation.cluster_stability(
        spark, any_data, n_halves=5, iterations=3
    ).toPandas()

    assert list(zip(result.cluster_id, result.marker)) == fits[0].index.tolist()
    np.testing.assert_allclose(result.centre, np.mean(fits, axis=0))
    np.testing.assert_allclose(
        result.standard_error, np.std(fits, axis=0, ddof=1), atol=1e-12
    )


def test_balanced_sample_is_representative_of_every_cluster(spark, medium_data):
    cells = brute_force.cells(medium_data)
    centres = brute_force.read_saved_centres(medium_data, "fine")
    nearest_idx, _ = brute_force.find_nearest_centres(cells[MARKER_COLUMNS], centres)
    clusters = cells.reset_index().groupby(centres.index[nearest_idx])

    result = (
        plots.balanced_plot_sample(spark, medium_data)
        .toPandas()
        .sort_values("event_id")
    )

    assert set(result.cluster_id) == set(clusters.groups)
    for cluster_id, sampled in result.groupby("cluster_id"):
        cluster_cells = clusters.get_group(cluster_id)
        assert sampled.draw_no.tolist() == list(
            range(1, min(200, len(cluster_cells)) + 1)
        )
        assert (
            len(sampled.merge(cluster_cells, on=["event_id", *MARKER_COLUMNS]))
            == sampled.event_id.nunique()
        )
        np.testing.assert_allclose(
            sampled.weight, len(cluster_cells) / sampled.event_id.nunique()
        )
        for name in ("event_id", *MARKER_COLUMNS):
            ecdfs = [
                np.searchsorted(np.sort(rows[name]), cluster_cells[name], "right")
                / len(rows)
                for rows in (sampled, cluster_cells)
            ]
            assert np.abs(np.subtract(*ecdfs)).max() <= 0.2


def test_balanced_sample_depends_on_seed_but_not_row_order(spark, odd_data, tmp_path):
    reversed_dir = write_tables(
        tmp_path, measurements=make_dirty_tables()["measurements"][::-1]
    )

    def draw_sample(data_dir, seed):
        sampled_df = plots.balanced_plot_sample(
            spark, data_dir, per_cluster=5, seed=seed
        )
        return sorted(sampled_df.collect())

    assert (
        draw_sample(odd_data, seed=1)
        == draw_sample(reversed_dir, seed=1)
        != draw_sample(odd_data, seed=2)
    )
