"""Unit tests for individual operators, checked against hand-computed or brute-force results."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
)

from cytoloom.model import MAX_CENTRES, Model
from cytoloom.operators import plot_data, skew, teams
from cytoloom.operators.assignment import (
    assign,
    assign_with_distance,
    assign_with_second_nearest,
)
from cytoloom.operators.cluster_scores import adjusted_rand_index, compute_silhouettes
from cytoloom.operators.components import connected_components
from cytoloom.operators.distributions import profile_distribution
from cytoloom.operators.gating import flag_valid, apply_scatter_gate
from cytoloom.operators.kmeans import (
    fit_and_summarise,
    fit_multiple_starts,
    compute_cluster_summary,
    init_random_centres,
    refine_on_more_features,
)
from cytoloom.operators.ranking import (
    add_row_numbers,
    add_row_numbers_in_place,
    repeat_rows,
    running_total,
)
from cytoloom.operators.trimming import (
    find_cutoff_bands,
    quotas_from_point_counts,
    trim_outliers,
)
from cytoloom.schema import MARKERS
from cytoloom.session import collect_bounded, create_local_df
from tests import brute_force

POINTS_SCHEMA = "ly6c double, cd11b double, sca1 double"


def make_collinear_points(spark, values):
    return create_local_df(
        spark, [(float(value), 0.0, 0.0) for value in values], POINTS_SCHEMA
    )


def make_collinear_model(*values) -> Model:
    return Model.from_centres([(value, 0, 0) for value in values])


def test_scatter_gate_includes_bounds_and_rejects_nulls(spark):
    scatter = [(0, 150_000), (150_000, 0), (-1, 5), (5, 150_001), (None, 5)]
    df = create_local_df(spark, scatter, "fsc_a bigint, ssc_a bigint")
    assert apply_scatter_gate(df).collect() == scatter[:2]
    assert [row.is_valid for row in flag_valid(df).collect()] == [True, True] + [
        False
    ] * 3


@pytest.mark.parametrize("k", [1, 4, 40])
def test_assign_picks_nearest_centre_and_breaks_ties_by_lowest_id(spark, k):
    # Integer coordinates produce frequent ties and some duplicate centres.
    rng = np.random.default_rng(k)
    points, centres = (rng.integers(0, 3, (n, 3)).astype(float) for n in (200, k))
    points_df = create_local_df(spark, points.tolist(), POINTS_SCHEMA)
    model = Model.from_centres(centres)
    squared_distances = brute_force.squared_distances(points, centres)
    ranked_ids = squared_distances.argsort(axis=1, kind="stable") + 1

    assigned_pdf = assign(points_df, model).toPandas()
    scored_pdf = assign_with_second_nearest(points_df, model).toPandas()

    assert (
        assigned_pdf.cluster_id.tolist()
        == scored_pdf.cluster_id.tolist()
        == ranked_ids[:, 0].tolist()
    )
    assert (
        assigned_pdf.squared_distance.tolist() == squared_distances.min(axis=1).tolist()
    )
    if k == 1:
        assert scored_pdf.second_cluster_id.isna().all()
    else:
        assert scored_pdf.second_cluster_id.tolist() == ranked_ids[:, 1].tolist()


def test_cluster_summary_omits_empty_cluster_without_renumbering(spark):
    summary = compute_cluster_summary(
        make_collinear_points(spark, [0, 1, 9]), make_collinear_model(0, 100, 10)
    )
    assert (summary.ids, summary.sizes, summary.errors) == ((1, 3), (2, 1), (1.0, 1.0))


def test_fit_multiple_starts_matches_individual_fits(spark):
    points_df = create_local_df(
        spark, np.random.default_rng(0).random((300, 3)).tolist(), POINTS_SCHEMA
    )
    initial_models = {
        "two": init_random_centres(2, seed=1),
        "far": make_collinear_model(0, 50, 1),
    }
    for name, actual in fit_multiple_starts(
        points_df, initial_models, iterations=3
    ).items():
        expected = fit_and_summarise(points_df, initial_models[name], iterations=3)
        assert (actual.ids, actual.sizes) == (expected.ids, expected.sizes)
        np.testing.assert_allclose(actual.matrix, expected.matrix)


def test_refine_scales_features_and_ignores_constant_feature(spark):
    # Without feature scaling, the point at 480 would stay with the points at 0 and 100.
    rows = [(0.0, 0.0, 0.1), (100.0, 0.0, 0.1), (480.0, 1.0, 0.1), (1000.0, 1.0, 0.1)]
    initial_model = Model.from_centres([(0,), (1000,)], features=["ly6c"])
    refined_model = refine_on_more_features(
        create_local_df(spark, rows, POINTS_SCHEMA), initial_model, MARKERS
    )
    assert (refined_model.sizes, refined_model.centres) == (
        (2, 2),
        ((50.0, 0.0, 0.1), (740.0, 1.0, 0.1)),
    )


def test_init_random_centres_is_deterministic_per_seed():
    assert (
        init_random_centres(5, seed=3)
        == init_random_centres(5, seed=3)
        != init_random_centres(5, seed=4)
    )


@pytest.mark.parametrize(
    "options",
    [{"k": 0}, {"k": 2.0}, {"k": MAX_CENTRES + 1}, {"seed": -1}, {"seed": None}],
)
def test_init_random_centres_rejects_invalid_parameters(options):
    with pytest.raises(ValueError):
        init_random_centres(**options)


def test_trim_rounds_quota_down_and_breaks_ties_by_coordinates(spark, any_limits):
    points_df = make_collinear_points(spark, [*range(1, 10), -9, 101, 102, 103, 200])
    trimmed_df = trim_outliers(
        assign_with_distance(points_df, make_collinear_model(0, 100, 200)),
        quotas_from_point_counts(),
    )
    assert sorted(row.ly6c for row in trimmed_df.collect()) == [
        -9,
        *range(1, 9),
        101,
        102,
    ]


@pytest.mark.parametrize("keep", [0.0, 0.1, 0.35, 0.6, 1.0])
def test_trim_is_exact_for_duplicate_and_near_duplicate_points(
    spark, tight_limits, keep
):
    duplicates = [0.0] * 40 + [-1.0] * 30 + [1.0] * 30
    values = duplicates + [2 + n * 1e-12 for n in range(90)] + [2.001, 1e100]
    trimmed_df = trim_outliers(
        assign_with_distance(
            make_collinear_points(spark, values), make_collinear_model(0)
        ),
        quotas_from_point_counts(keep),
    )
    expected = sorted(values, key=lambda value: (abs(value), value))[
        : int(len(values) * keep)
    ]
    assert Counter(row.ly6c for row in trimmed_df.collect()) == Counter(expected)


def test_cutoff_band_fits_group_limit_and_brackets_quota(spark, tight_limits):
    scored_df = assign_with_distance(
        make_collinear_points(spark, np.linspace(1, 1.001, 5_000)),
        make_collinear_model(0),
    )
    (band,), _ = find_cutoff_bands(scored_df, quotas_from_point_counts())
    assert band.n_inside <= skew.get_max_group_rows(scored_df)
    assert band.n_nearer < band.quota == 4_500 <= band.n_nearer + band.n_inside


def test_plot_tables(spark):
    numbered_df = plot_data.number_points(
        make_collinear_points(spark, range(60, 0, -1)), ["ly6c"]
    )
    assert sorted(
        row.ly6c for row in plot_data.downsample_points(numbered_df).collect()
    ) == [1, 26, 51]

    points_df = create_local_df(
        spark, [(0.0, -1.0, 0.0), (5.0, 1.0, 0.0), (3.0, 0.5, 0.0)], POINTS_SCHEMA
    )
    assert plot_data.compute_view_range(points_df, "ly6c", "cd11b").collect() == [
        (0, 5, -1, 2)
    ]

    sizes_df = create_local_df(spark, [(24,), (25,), (99,)], "n_points bigint")
    assert [row.weight for row in plot_data.add_bubble_sizes(sizes_df).collect()] == [
        0,
        1,
        3,
    ]


def test_row_numbers_and_running_totals_span_range_partitions(spark, any_limits):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), n, rng.randint(0, 3))
        for n in rng.sample(range(500), 500)
    ]
    df = create_local_df(spark, rows, "key string, at bigint, weight bigint")

    numbered_rows = add_row_numbers(df, [desc("at")], "place").collect()
    assert sorted((row.at, row.place) for row in numbered_rows) == [
        (n, 500 - n) for n in range(500)
    ]

    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        totals = list(accumulate(weight for _, _, weight in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    assert sorted(running_total(df, ["key"], ["at"], "weight").collect()) == expected


@pytest.mark.parametrize(
    ("line_no", "n_tables"), [("id", 1), ("299 - id", 1), ("id * 7 % 300", 2)]
)
def test_rows_are_numbered_in_place_unless_partitions_overlap(spark, line_no, n_tables):
    lines_df = spark.range(0, 300, 1, 4).selectExpr(f"{line_no} AS line_no")

    numbered_df = add_row_numbers_in_place(
        lines_df, ["line_no"], "no", skip=col("line_no") % 2 == 1
    )

    assert sorted(numbered_df.collect()) == [
        (n, None if n % 2 else n // 2 + 1) for n in range(300)
    ]
    assert (
        len({path.rsplit("/", 1)[0] for path in numbered_df.inputFiles()}) == n_tables
    )


def test_quantiles_are_exact_for_values_of_any_precision_and_scale(spark, any_limits):
    rng = np.random.default_rng(5)
    groups = {
        "narrow": rng.normal(1, 1e-4, 300),
        "wide": rng.normal(0, 1e6, 50),
        "heaped": np.append(np.zeros(40), rng.normal(0, 1e-3, 62)),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]

    result_df = profile_distribution(
        create_local_df(spark, rows, "key string, value double"),
        ["key"],
        [0, 25, 50, 99],
    )

    assert result_df.count() == len(groups)
    for key, *statistics in result_df.collect():
        values = groups[key]
        expected = [
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 99]),
        ]
        np.testing.assert_allclose(statistics, expected, rtol=1e-10)


def test_repeat_rows_expands_each_row_by_its_count(spark, any_limits):
    counts_df = create_local_df(
        spark, [("a", 0), ("b", 1), ("c", 24), ("d", 25)], "key string, n bigint"
    )
    assert Counter(key for (key,) in repeat_rows(counts_df, "n").collect()) == dict(
        b=1, c=24, d=25
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    keys = ["hot"] * 90 + [None] * 30 + ["unknown"] * 20 + ["cold"]
    facts_df = create_local_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)]
    lookup_df = create_local_df(spark, lookup_rows, "key string, entry int")

    joined_df = skew.join_lookup(facts_df, lookup_df, ["key"], how)

    assert Counter(joined_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, tight_limits):
    facts_df = spark.range(600).withColumn("key", col("id") % 1)
    joined_df = skew.join_lookup(facts_df, spark.range(3).toDF("key"), ["key"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 600 and max(partition_sizes.values()) < 300


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    assert skew.fits_broadcast(spark.range(100_000))
    assert not skew.fits_broadcast(
        spark.range(40).selectExpr("repeat(id, 1000000) AS text")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_connected_components_finds_long_chain_star_and_pair(spark, any_limits):
    expected = [list(range(150)), list(range(200, 260)), [300, 301]]
    edges = (
        [(n, n + 1) for n in range(149)]
        + [(n, 200) for n in expected[1]]
        + [(301, 300)] * 2
    )
    labels_df = connected_components(
        create_local_df(spark, edges + [(7000, 7000)], "src int, dst int")
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("vertex"))).collect()
    )
    assert sorted(vertices for _, vertices in components) == expected


def test_connected_components_with_built_ins_only(spark):
    edges = [(n, n + 1) for n in range(19)] + [(n, 35) for n in range(30, 40)]
    edges_df = create_local_df(spark, edges, "src int, dst int")
    labels_df = connected_components(edges_df, built_ins_only=True)
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("vertex"))).collect()
    )
    assert sorted(vertices for _, vertices in components) == [
        list(range(20)),
        list(range(30, 40)),
    ]


def test_tiled_pairing_returns_all_pairs_for_large_team(spark, monkeypatch):
    monkeypatch.setattr(teams, "TILE_NAMES", 4)
    names = [f"name {n:02}" for n in range(15)]
    members_df = create_local_df(
        spark, product("AB", names), "sample_id string, researcher string"
    )
    counts_df = create_local_df(spark, [("A", 5)], "sample_id string, n_valid bigint")
    pairs = teams.aggregate_researcher_pairs(members_df, counts_df).collect()
    assert sorted(pairs) == [(a, b, 2, 5) for a, b in combinations(names, 2)]


def test_find_name_variants_returns_all_pairs_within_one_edit(spark):
    names = [
        "".join(letters) for n in range(1, 5) for letters in product("abB", repeat=n)
    ]
    names_df = create_local_df(
        spark, [(name, 1) for name in names], "researcher string, n_listings long"
    )
    variants = (
        teams.find_name_variants(names_df)
        .select("name_a", "name_b", "n_edits")
        .collect()
    )
    edit_distances = [
        (a, b, brute_force.edit_distance(a.lower(), b.lower()))
        for a, b in combinations(sorted(names), 2)
    ]
    assert sorted(variants) == [pair for pair in edit_distances if pair[2] <= 1]


def test_silhouettes_match_pairwise_brute_force(spark):
    points = np.vstack([np.random.default_rng(4).random((60, 3)), [(9, 9, 9)]])
    model = Model.from_centres([(0, 0, 0), (1, 1, 1), (9, 9, 9), (-50, 0, 0)])
    labels, _ = brute_force.find_nearest_centres(points, model.matrix)
    expected = [0.0]
    for label, distances in zip(
        labels[:-1], brute_force.squared_distances(points, points)
    ):
        intra_dist = distances[labels == label].sum() / ((labels == label).sum() - 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        expected.append((inter_dist - intra_dist) / max(inter_dist, intra_dist))

    scores = compute_silhouettes(
        create_local_df(spark, points.tolist(), POINTS_SCHEMA), model
    ).collect()

    np.testing.assert_allclose(
        sorted(row.silhouette for row in scores), sorted(expected)
    )


def test_adjusted_rand_index_is_exact_for_trillions_of_points():
    n = 10**12
    assert adjusted_rand_index({(1, 2): n, (2, 1): n}) == 1
    assert abs(adjusted_rand_index(dict.fromkeys(product((1, 2), repeat=2), n))) < 1e-12
