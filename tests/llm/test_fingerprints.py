"""Tests that compare MinHash estimates with exact Jaccard similarity."""

import random

import numpy as np
import pytest

from cytoloom.llm.fingerprints import MinHash, fingerprint_documents, to_hex
from cytoloom.session import create_local_df
from tests.llm import corpora

pytestmark = pytest.mark.usefixtures("no_python_on_executors")


def jaccard(a: str, b: str) -> float:
    shingles_a, shingles_b = (
        set(zip(*(text.lower().split()[k:] for k in range(5)))) for text in (a, b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimates(spark, pairs, minhash: MinHash = MinHash()) -> np.ndarray:
    df = create_local_df(spark, pairs, "a string, b string")
    df = fingerprint_documents(df, minhash, text_col="a").toDF("a", "b", "first")
    df = fingerprint_documents(df, minhash, text_col="b")
    return np.ravel(df.select(minhash.likeness("first", "fingerprint")).collect())


@pytest.mark.parametrize(("n_words", "bits"), [(20, 4), (600, 4), (600, 1)])
def test_estimates_are_accurate_and_unbiased_even_with_sparse_bins(
    spark, n_words, bits
):
    rng, pairs = random.Random(0), []
    for step in range(100):
        words = corpora.random_text(rng, n_words).split()
        n_shared = n_words * (50 + step // 2) // 100
        variant_words = [
            *words[:n_shared],
            corpora.random_text(rng, n_words - n_shared),
        ]
        pairs.append((" ".join(words), " ".join(variant_words)))

    errors = estimates(spark, pairs, MinHash(bits_per_bin=bits)) - [
        jaccard(*p) for p in pairs
    ]

    assert abs(errors.mean()) < 0.015 and errors.std() < (0.04 if bits > 1 else 0.07)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert estimates(spark, [(f"word{n}", f"other{n}") for n in range(100)]).max() < 0.1


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    prefix = corpora.random_text(rng, 100_000)
    pair = tuple(f"{prefix} {corpora.random_text(rng, 50_000)}" for _ in range(2))
    assert estimates(spark, [pair]) == pytest.approx(0.5, abs=0.12)


def test_identical_texts_have_identical_128_byte_fingerprints(spark):
    docs_df = corpora.documents(
        spark, corpora.EDGE_CASE_TEXTS * 2, [None] * 2 * len(corpora.EDGE_CASE_TEXTS)
    )
    fingerprints_df = fingerprint_documents(corpora.with_conflicting_columns(docs_df))

    rows = fingerprints_df.withColumn("fingerprint", to_hex("fingerprint")).collect()

    pairs = {(tuple(corpora.split_words(row.text)), row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert {len(bytes.fromhex(row.fingerprint)) for row in rows} == {128}
    corpora.assert_columns_passed_through(rows)
    assert fingerprint_documents(corpora.documents(spark, [])).collect() == []
