"""Tests that BPE encoding with shared chunks matches the reference tokenizer on full texts."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from cytoloom.llm import bpe
from cytoloom.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER, token_digests
from cytoloom.llm.rows import identify
from cytoloom.llm.tokenizing import BroadcastTokenizer, tokenizer_path
from cytoloom.session import create_local_df
from tests.llm import corpora

# Fragments whose tokenization may depend on the surrounding context.
FRAGMENTS = (
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u1680",
        "\u2003",
        "\u205f",
    ),
    *(
        "\u3000",
        "\x1c",
        "\0",
        "'",
        "'s",
        "'ll",
        "s",
        "the",
        "ing",
        "A",
        "é",
        "e\u0301",
        "\u0301",
    ),
    *(
        "Σ",
        "İ",
        "ß",
        "語",
        "😀",
        "1",
        "234",
        ".",
        ",",
        "!?",
        "<|endoftext|>",
        "<|",
        "aaaa",
    ),
)


def random_fragment_text(rng: random.Random, n_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=n_fragments))


def reference_token_ids(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(spark, name):
    rng = random.Random(0)
    texts = [
        *corpora.EDGE_CASE_TEXTS[1:],
        *(random_fragment_text(rng, n % 40) for n in range(5_000)),
    ]
    characters = [*map(chr, range(0x530)), *" \nae#" * 100]
    texts += ["".join(rng.choices(characters, k=30)) for _ in range(5_000)]
    encoded = BroadcastTokenizer(spark, tokenizer_path(name)).encode(
        [t.encode() for t in texts]
    )
    assert [ids.tolist() for ids in encoded] == reference_token_ids(
        tokenizer_path(name), texts
    )


def test_chunk_boundaries_are_independent_of_passage_offset():
    def split_chunks(text: str) -> set[bytes]:
        return {
            text.encode()[a:b]
            for a, b in pairwise(bpe.find_chunk_boundaries(text.encode()))
        }

    passage = corpora.random_text(random.Random(1), 3_000)
    assert (
        len(split_chunks(passage) - split_chunks(f"Ünrelated start. {passage}"))
        <= 2
        < len(split_chunks(passage))
    )


def test_joins_token_ids_for_shared_chunks_only(spark):
    passage, unrelated_text = (
        corpora.random_text(random.Random(seed), 1_000) for seed in (2, 3)
    )
    docs_df = corpora.documents(
        spark, [passage, f"Before. {passage} After.", unrelated_text]
    )
    tokenizer = BroadcastTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))

    joined_df = bpe._join_shared_chunks(identify(docs_df.toDF("id", "text")), tokenizer)

    first_chunks, second_chunks, unrelated_chunks = (
        row.known for row in joined_df.orderBy("id").collect()
    )
    assert (
        len(first_chunks) > 3
        and sorted(first_chunks) == sorted(second_chunks)
        and unrelated_chunks is None
    )


def test_edge_case_overlapping_and_long_texts_round_trip(spark, any_limits):
    rng = random.Random(4)
    path = tokenizer_path(BYTE_TOKENIZER)
    passage = random_fragment_text(rng, 3_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        *(random_fragment_text(rng, n) + passage for n in range(30)),
    ]
    texts += [
        random_fragment_text(rng, 100_000),
        "".join(rng.choices("語本ab", k=9_000)),
        " " * 9_000,
    ]
    ids = [None if n % 5 == 0 else n // 2 for n in range(len(texts))]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, texts, ids))

    encoded_df = bpe.encode_documents(docs_df, path)
    rows = encoded_df.withColumn("decoded", bpe.decode_ids("token_ids", path)).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert [row.token_ids for row in rows] == reference_token_ids(
        path, [row.text for row in rows]
    )
    assert all(row.decoded == (row.text or "") for row in rows)
    corpora.assert_columns_passed_through(rows)


def test_window_expansion_handles_tokens_spanning_words(spark, tmp_path):
    # This synthetic vocabulary merges word pairs, so a chunk boundary shifts all later tokens.
    merges = [
        ("Ġ", "a"),
        ("Ġa", "Ġa"),
        ("Ġ", "b"),
        ("Ġb", "Ġb"),
        ("ĠaĠa", "ĠaĠa"),
        ("Ġa", "Ġb"),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.save(path := str(tmp_path / "pairs.json"))
    rng = random.Random(5)
    texts = [
        "".join(rng.choices([" a", " b", " c", " a" * 40], k=3_000)) for _ in range(20)
    ]

    rows = (
        bpe.encode_documents(corpora.documents(spark, texts), path)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.token_ids for row in rows] == reference_token_ids(path, texts)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(6)
    path = tokenizer_path(BYTE_TOKENIZER)
    id_lists = [rng.choices([*range(300), 50_256, 99_999], k=n) for n in range(200)]
    ids_df = create_local_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    decoded = [
        text for (text,) in ids_df.select(bpe.decode_ids(col("ids"), path)).collect()
    ]
    assert decoded == [*Tokenizer.from_file(path).decode_batch(id_lists, False), "", ""]


def test_token_digests_job_matches_reference_checksums(spark, medium_data):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs_pdf = pd.read_parquet(f"{medium_data}/documents.parquet").sort_values("doc_id")
    encoded = zip(
        docs_pdf.doc_id,
        docs_pdf.text,
        reference_token_ids(tokenizer_path(BYTE_TOKENIZER), docs_pdf.text),
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(token_digests(spark, medium_data).collect()) == expected


def test_accepts_empty_input_and_rejects_lossy_tokenizer(spark):
    empty_df = corpora.documents(spark, [])
    assert (
        bpe.encode_documents(empty_df, tokenizer_path(BYTE_TOKENIZER)).collect() == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(empty_df, tokenizer_path(PACKING_TOKENIZER))
