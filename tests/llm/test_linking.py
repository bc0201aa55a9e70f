"""Tests that candidate pair generation and verification match a brute-force comparison."""

from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import levenshtein

from cytoloom.llm import linking
from cytoloom.session import create_local_df
from tests.sessions import count_rows_by_operator

pytestmark = pytest.mark.usefixtures("no_python_on_executors")


@pytest.mark.parametrize("n_tiles", [1, 3])
def test_returns_all_candidates_in_one_row_per_posting_and_tile(
    spark, monkeypatch, n_tiles
):
    def is_candidate(left, right):
        return (left + right) % 5 != 0

    # Bucket 1 has a majority component, bucket 2 has none, and bucket 3 is a single component.
    rows = [(1, n, n if n % 3 == 0 else 31) for n in range(60)]
    rows += [(2, n, n) for n in range(100, 120)] + [
        (3, n, 200) for n in range(200, 220)
    ]
    postings_df = create_local_df(
        spark, rows, "bucket bigint, entry bigint, component bigint"
    )
    monkeypatch.setattr(linking, "TILE_ENTRIES", 60 // n_tiles)

    if n_tiles == 1:
        candidate_rows = linking.find_small_bucket_candidate_pairs(
            postings_df, is_candidate, 2
        ).collect()
    else:
        candidate_rows = linking.find_candidate_pairs(
            postings_df, is_candidate
        ).collect()

    assert len(candidate_rows) <= n_tiles * len(rows)
    assert sorted(
        (a.entry, b.entry) for a, candidates in candidate_rows for b in candidates
    ) == [
        (a, b)
        for (bucket, a, component), (other_bucket, b, other_component) in permutations(
            rows, 2
        )
        if bucket == other_bucket
        and component != other_component
        and is_candidate(a, b)
    ]


def test_verifies_each_candidate_pair_once_across_blocks(
    spark, monkeypatch, any_limits
):
    def is_similar(left, right):
        return levenshtein(left, right) <= 1

    texts = [(n, "a" * (1 + n % 7)) for n in range(40)]
    adjacency_lists = [
        (n, list(range(n + 1, 40, step))) for n in range(40) for step in (2, 3)
    ]
    monkeypatch.setattr(linking, "BLOCK_TEXTS", 9)
    monkeypatch.setattr(linking, "TASK_PAIRS", 50)

    links_df = linking.listed_links(
        create_local_df(spark, adjacency_lists, "src bigint, dsts array<bigint>"),
        create_local_df(spark, texts, "vertex bigint, text string"),
        is_similar,
    )

    candidate_pairs = {(src, dst) for src, dsts in adjacency_lists for dst in dsts}
    similar_pairs = {
        (a, b) for a, b in combinations(range(40), 2) if abs(a % 7 - b % 7) <= 1
    }
    assert sorted(map(tuple, links_df.collect())) == sorted(
        candidate_pairs & similar_pairs
    )


def test_skips_list_aggregation_for_buckets_without_candidates(spark):
    def is_candidate(left, right):
        return left * right == 12 * 13

    rows = [(n // 10, n, n) for n in range(300)]
    postings_df = create_local_df(
        spark, rows, "bucket bigint, entry bigint, component bigint"
    )

    candidates_df = linking.find_small_bucket_candidate_pairs(
        postings_df, is_candidate, 2
    )

    pairs = sorted(
        (a.entry, b.entry)
        for a, candidates in candidates_df.collect()
        for b in candidates
    )
    assert pairs == [(12, 13), (13, 12)]
    # Only one bucket has a candidate pair, giving one partial and one final aggregate row.
    assert count_rows_by_operator(candidates_df)["ObjectHashAggregate"] == 2
