"""Tests for extendible hashing: shards respect the size limit and split only on overflow."""

import random
from collections import Counter

import pytest

from cytoloom.llm.jobs import document_shards
from cytoloom.llm.sharding import assign_shards, write_shards
from tests.llm import corpora

pytestmark = pytest.mark.usefixtures("no_python_on_executors")


def assert_valid_shard_directory(rows, max_bytes: int) -> None:
    sizes = Counter()
    row_counts = Counter(row.shard_prefix for row in rows)
    for row in rows:
        sizes[row.shard_prefix] += row.n_bytes
    assert all(row.shard_id == int(f"1{row.shard_prefix}", 2) for row in rows)
    assert all(row.shard_bytes == sizes[row.shard_prefix] for row in rows)
    for prefix, size in sizes.items():
        assert size <= max_bytes or row_counts[prefix] == 1
        assert [other for other in sizes if other.startswith(prefix)] == [prefix]
        parent_subtree = [other for other in sizes if other.startswith(prefix[:-1])]
        assert (
            len(parent_subtree) > 1 and sum(map(sizes.get, parent_subtree)) > max_bytes
        )


def test_shards_are_valid_with_edge_case_rows_and_hot_key(spark):
    rng = random.Random(0)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "x" * 1_000_000,
        *(corpora.random_text(rng, n) for n in range(1, 99)),
    ]
    ids = [*range(len(texts)), *[7] * 60, *[None] * 20]
    texts += ["the same row again and again " * 9] * 80
    docs = corpora.with_conflicting_columns(corpora.documents(spark, texts, ids))

    rows = assign_shards(
        docs.selectExpr("*", "'old' AS shard_id"), max_bytes=2_000
    ).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert all(row.n_bytes == len((row.text or "").encode()) for row in rows)
    corpora.assert_columns_passed_through(rows)
    assert_valid_shard_directory(rows, 2_000)


def test_corpus_growth_only_splits_shards_and_writes_one_file_per_shard(
    spark, medium_data, tmp_path
):
    subset_df = spark.read.parquet(f"{medium_data}/documents.parquet").filter(
        "doc_id < 500"
    )
    before = (
        assign_shards(subset_df, 200_000).select("doc_id", "shard_prefix").collect()
    )

    rows = document_shards(
        spark, medium_data, max_bytes=200_000, out_dir=str(tmp_path)
    ).collect()

    assert_valid_shard_directory(rows, 200_000)
    after = {row.doc_id: row.shard_prefix for row in rows}
    assert len(rows) == len(after) == 1_000
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before)
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard_id={row.shard_id}" for row in rows}
    )


def test_empty_table_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(corpora.documents(spark, []))
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
