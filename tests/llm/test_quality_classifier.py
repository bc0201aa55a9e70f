"""Tests for the byte-level network: gradients, chunk coverage and held-out accuracy."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from cytoloom.llm.byte_network import FILTER_BYTES, chunks_of, train
from cytoloom.llm.jobs import quality_scores
from cytoloom.llm.quality_classifier import fit_quality_model, score_quality
from cytoloom.session import create_local_df
from tests.llm import corpora

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("size", [6, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_filter_window(size):
    text = random.Random(size).randbytes(size)
    chunks = [chunk.tobytes() for chunk in chunks_of(text)]
    for start in range(size - FILTER_BYTES + 1):
        assert any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)


def test_gradient_matches_finite_differences():
    rng = random.Random(0)
    texts = [chunks_of(rng.randbytes(300)) for _ in range(6)]
    labels = np.arange(6) % 2
    network = train(texts, labels, steps=3, seed=0)

    def loss(**overrides) -> float:
        probabilities = network._replace(**overrides).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, grad in network.gradient(texts, labels)._asdict().items():
        step = 0.01 * grad / np.linalg.norm(grad)
        weights = getattr(network, name)
        loss_delta = loss(**{name: weights + step}) - loss(**{name: weights - step})
        assert loss_delta / 0.02 == pytest.approx(np.linalg.norm(grad), rel=0.05)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = pd.read_parquet(f"{medium_data}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped = labels.assign(quality=labels.quality ^ held_out)
    flipped.astype({"quality": "int32"}).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    scores, flipped_scores = (
        quality_scores(spark, d).toPandas() for d in (medium_data, tmp_path)
    )

    assert (
        scores.equals(flipped_scores)
        and len(scores) == 1_000
        and scores.score.between(0, 1).all()
    )
    test_set = scores[scores.held_out].merge(labels)
    assert (
        len(test_set) == held_out.sum()
        and (test_set.predicted == test_set.quality).mean() >= 0.97
    )


def test_fits_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    good = [corpora.random_text(rng, 40) for _ in range(20)]
    # Synthetic low-quality text.
    bad = [text.replace(" ", "### ") for text in good]
    long_good = " ".join(good * 100)
    long_bad = " ".join(bad * 300)
    texts = [*good, *bad, *corpora.EDGE_CASE_TEXTS, long_good, long_good + long_bad]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    label_rows = [(n, int(n < 20)) for n in range(40)] * 2 + [
        (None, 0),
        (3, None),
        (40, 1),
        (999, 0),
    ]

    labels = create_local_df(spark, label_rows, LABELS_SCHEMA)
    network = fit_quality_model(docs.union(docs), labels, steps=60)
    rows = sorted(score_quality(docs, network).collect())

    scores = [row.score for row in rows]
    assert min(scores[:20]) > 0.9 > 0.1 > max(scores[20:40]) and scores[40:42] == [0, 0]
    assert scores[-2] > 0.9 > 0.3 > scores[-1] and all(
        0 <= score <= 1 for score in scores
    )
    corpora.assert_columns_passed_through(rows)


def test_score_is_one_half_without_training_data(spark):
    empty_df = corpora.documents(spark, [])
    network = fit_quality_model(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert (
        score_quality(corpora.documents(spark, ["text"]), network).first().score == 0.5
    )
    assert score_quality(empty_df, network).collect() == []
