"""Tests that the grouped prefix join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cytoloom.llm import jaccard_join, linking
from cytoloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from cytoloom.llm.jobs import near_duplicates
from cytoloom.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.compare import assert_same_rows
from tests.llm import corpora


def brute_force_groups(texts, threshold: Fraction, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in corpora.split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and a and len(a & b) >= threshold * len(a | b):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def make_edge_case_texts(rng: random.Random) -> list:
    """Generate edge-case texts for near-duplicate detection.

    Includes clusters with and without their source text, a chain of successive edits,
    and pairs at the similarity threshold.
    """
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *corpora.EDGE_CASE_TEXTS,
        "ONE",
        "one two three four",
        "É a",
        "é a",
    ]
    source, omitted_source, chain_text = (
        corpora.random_text(rng, 90) for _ in range(3)
    )
    texts += [source] * 9 + [
        corpora.apply_random_edits(rng, source, n % 4) for n in range(50)
    ]
    texts += [
        corpora.apply_random_edits(rng, omitted_source, 1 + n % 2) for n in range(50)
    ]
    texts += [
        chain_text := corpora.apply_random_edits(rng, chain_text, 1) for _ in range(25)
    ]
    for n_shared in (19, 20):
        words = corpora.random_text(rng, 24).split()
        texts += [" ".join(words), " ".join(words[:n_shared])]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    long_text = corpora.random_text(rng, 150_000)
    texts = make_edge_case_texts(rng)
    expected = brute_force_groups(texts, Fraction(4, 5), 5)
    docs_df = corpora.documents(
        spark, [*texts, long_text, corpora.apply_random_edits(rng, long_text, 500)]
    )

    *rows, long_row, edited_row = sorted(near_duplicate_groups(docs_df).collect())

    assert rows == expected
    assert long_row.component_id == edited_row.component_id == len(texts)


def test_hot_buckets_match_brute_force_with_custom_parameters(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_ENTRIES", 5)
    texts = make_edge_case_texts(random.Random(2))
    rows = near_duplicate_groups(corpora.documents(spark, texts), 0.9, 4).collect()
    assert sorted(rows) == brute_force_groups(texts, Fraction(9, 10), 4)


def test_links_isolated_group_members_that_do_not_match_the_leader(spark):
    def make_passage(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}w{n}" for n in range(n_words))

    # Synthetic templates: three texts share a rare prefix, and two also share a frequent suffix.
    # The group leader is chosen by hash, so rotate the outlier through all three positions many times.
    outlier_suffix = make_passage("x", 69)
    shared_suffix = make_passage("y", 69)
    texts = [
        f"{make_passage(f'p{group}', 30)} own{group}n{index} {outlier_suffix if index == group % 3 else shared_suffix}"
        for group in range(30)
        for index in range(3)
    ]
    expected = brute_force_groups(texts, Fraction(4, 5), 5)
    assert Counter(size for *_, size in expected) == {1: 30, 2: 60}

    assert (
        sorted(near_duplicate_groups(corpora.documents(spark, texts)).collect())
        == expected
    )


def test_large_clusters_need_few_comparisons_per_document(spark, monkeypatch):
    def make_variant(text: str, n_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(5, len(words) - 5, 5), n_edits):
            words[index] = str(rng.random())
        return " ".join(words)

    def count_and_join(pairs_df, shingle_sets_df):
        pair_counts.append(pairs_df.count())
        return linking.with_values(pairs_df, shingle_sets_df)

    # Variants with one edit match each other. With six, they match the source but not each other.
    rng, pair_counts = random.Random(3), []
    dense_source = corpora.random_text(rng, 300)
    sparse_source = corpora.random_text(rng, 300)
    texts = [make_variant(dense_source, 1) for _ in range(500)] + [
        make_variant(sparse_source, 6) for _ in range(300)
    ]
    monkeypatch.setattr(jaccard_join, "with_values", count_and_join)

    rows = near_duplicate_groups(corpora.documents(spark, texts)).collect()

    assert sorted(rows) == brute_force_groups(texts, Fraction(4, 5), 5)
    assert sum(pair_counts) < 5 * len(texts)


def test_near_duplicates_job_matches_reference_sql(spark, medium_data):
    expected = corpora.run_corpus_sql(medium_data, NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(near_duplicates(spark, medium_data).toArrow(), expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    input_rows = [
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (None, "A"),
        (None, "c"),
        (9, "B"),
        (1, None),
        (2, ""),
    ]
    ids, texts = zip(*input_rows)
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, texts, ids))

    rows = drop_near_duplicates(docs_df).collect()

    expected = [(5, "a"), (5, "b"), (None, "c"), (1, None), (2, "")]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    corpora.assert_columns_passed_through(rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpora.documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(corpora.documents(spark, []), 0)
