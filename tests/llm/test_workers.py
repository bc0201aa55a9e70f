"""Tests that limiting Arrow batch size and releasing memory do not change results."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import col, length, lit, repeat

from cytoloom.llm import workers
from cytoloom.llm.jobs import PACKING_TOKENIZER
from cytoloom.llm.tokenizing import WORDS_PER_MERGE, BroadcastTokenizer, tokenizer_path


def test_apply_to_groups_handles_multi_batch_groups_and_empty_results(spark):
    def add_group_size(group: pa.Table) -> pa.Table:
        sizes = pa.array([group.num_rows] * group.num_rows)
        return (
            group.append_column("n", sizes) if group["key"][0].as_py() else pa.table({})
        )

    session = spark.newSession()
    workers.limit_arrow_batches(session)
    text_length = workers.BATCH_BYTES // 3
    text = repeat(lit("x"), text_length).alias("text")
    groups = (
        session.range(30)
        .select("id", (col("id") % 3).alias("key"), text)
        .groupBy("key")
    )

    result = workers.apply_to_groups(
        groups, add_group_size, "id long, key long, text string, n long"
    )

    actual = sorted(result.select("id", length("text"), "n").collect())
    assert actual == [(n, text_length, 10) for n in range(30) if n % 3]


def test_limit_arrow_batches_preserves_session_override(spark):
    session = spark.newSession()
    workers.limit_arrow_batches(session)
    assert session.conf.get(workers.BATCH_BYTES_SETTING) == str(workers.BATCH_BYTES)
    session.conf.set(workers.BATCH_BYTES_SETTING, "9m")
    workers.limit_arrow_batches(session)
    assert session.conf.get(workers.BATCH_BYTES_SETTING) == "9m"


def test_token_ids_match_library_across_multiple_merge_batches(spark):
    rng = random.Random(0)
    words = (
        "".join(rng.choices(string.ascii_letters, k=7))
        for _ in range(3 * WORDS_PER_MERGE)
    )
    text = " ".join([*words, "and 12 more!"])
    broadcast_tokenizer = BroadcastTokenizer(spark, tokenizer_path(PACKING_TOKENIZER))

    ids, empty_ids = broadcast_tokenizer.encode([text.encode(), b""])

    assert (
        ids.tolist()
        == broadcast_tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert len(empty_ids) == 0
