"""Tests that vector bin packing respects limits, needs little padding and is lossless."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, expr, sort_array, struct
from tokenizers import Tokenizer

from cytoloom.llm import packing
from cytoloom.llm.jobs import PACKING_TOKENIZER, packed_pieces
from cytoloom.llm.packing import PackingLimits, pack_examples, pack_pieces
from cytoloom.llm.tokenizing import tokenizer_path
from tests.llm import corpora

END = 2


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_tokens(sequences, limits: PackingLimits) -> Counter:
    """Check the packing limits and count each (example ID, position, token ID, loss mask) tuple."""
    token_counts = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        offset = 0
        assert row.n_tokens == len(ids) == len(row.loss_mask) <= limits.max_tokens
        assert row.n_loss_tokens == sum(row.loss_mask) <= limits.max_loss_tokens
        assert len(row.segments) <= limits.max_segments
        for segment in row.segments:
            assert segment.offset == offset
            for k in range(segment.length):
                token_counts[
                    segment.id, segment.start + k, ids[offset], row.loss_mask[offset]
                ] += 1
                offset += 1
        assert offset == len(ids)
    return token_counts


def test_dot_product_heuristic_pairs_complementary_examples():
    mostly_prompt_mask = np.arange(60) >= 55
    answer_only_mask = np.ones(40, bool)
    limits = PackingLimits(max_tokens=100, max_loss_tokens=45, max_gap=None)
    sequences = list(
        pack_pieces([mostly_prompt_mask] * 20 + [answer_only_mask] * 20, limits)
    )
    assert [sorted(piece.end for piece in pieces) for pieces in sequences] == [
        [40, 60]
    ] * 20


def test_packs_edge_cases_across_pools_regardless_of_partitioning(
    spark, path, encode, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_BYTES", 30_000)
    rng = random.Random(0)
    limits = PackingLimits(128, 4, 128)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        *(corpora.random_text(rng, n) for n in (*range(60), 20_000)),
    ]
    doc_ids = [*range(len(texts)), *[5, None] * 50]
    texts += ["one row, many times"] * 100
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, texts, doc_ids))

    sequences = pack_examples(docs_df, path, END, limits).collect()

    encoded_docs = [(i, [*encode(text), END]) for i, text in zip(doc_ids, texts)]
    assert validate_and_count_tokens(sequences, limits) == Counter(
        (i, *t, 1) for i, ids in encoded_docs for t in enumerate(ids)
    )
    assert len({row.sequence_id >> 32 for row in sequences}) > 5
    repartitioned_sequences = pack_examples(
        docs_df.repartition(7), path, END, limits
    ).collect()
    assert sorted(repartitioned_sequences) == sorted(sequences)
    assert pack_examples(corpora.documents(spark, []), path, END).collect() == []


def test_conversations_mask_prompts_and_split_only_when_over_limits(
    spark, medium_data, path, encode
):
    turn = struct("turn", "text", expr("role = 'assistant' AS trained"))
    conversations = spark.read.parquet(f"{medium_data}/conversations.parquet").groupBy(
        "conv_id"
    )
    conversations = conversations.agg(sort_array(collect_list(turn)).alias("turns"))
    # Add two synthetic conversations: one with null turns and one whose only turn has null fields.
    edge_case_sql = "VALUES (-1L, NULL), (-2L, array(named_struct('turn', 0, 'text', NULL, 'trained', NULL)))"
    conversations = conversations.union(spark.sql(edge_case_sql))
    limits = PackingLimits(4096, 6, 1500, max_gap=None)

    packed = pack_examples(
        conversations, path, END, limits, id_col="conv_id", content_col="turns"
    )
    packed = packed.collect()

    expected = Counter()
    n_pieces = Counter(s.id for row in packed for s in row.segments)
    for conv_id, turns in conversations.collect():
        tokens = [
            (i, bool(turn.trained)) for turn in turns or [] for i in encode(turn.text)
        ]
        tokens.append((END, bool(turns and turns[-1].trained)))
        expected.update((conv_id, k, *token) for k, token in enumerate(tokens))
        within_limits = len(tokens) <= 4096 and sum(loss for _, loss in tokens) <= 1500
        assert (n_pieces[conv_id] == 1) == within_limits
    assert validate_and_count_tokens(packed, limits) == expected


def test_packed_pieces_job_packs_each_token_once_with_little_padding(
    spark, medium_data, encode
):
    docs_pdf = pd.read_parquet(f"{medium_data}/documents.parquet")
    ids_by_doc = {
        doc_id: np.array([*encode(text), END], "<u4")
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    }

    pieces = packed_pieces(spark, medium_data).collect()

    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)
