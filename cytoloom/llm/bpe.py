"""Byte-level BPE encoding that encodes text shared across a corpus only once, and decoding.

A rolling hash cuts each text into chunks at places that depend only on the bytes nearby (Xia et
al., 2016), so a shared passage gives equal chunks wherever it stands. Chunks that occur more than
once are encoded once and joined back to their documents. A cut may fall inside a token, so the
text around every join is then encoded again, until it agrees exactly with the ids on both sides.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    struct,
    transform,
)
from tokenizers import Tokenizer, decoders

from cytoloom.llm.expressions import let, to_utf8_bytes
from cytoloom.llm.rows import ROW_ID_COLUMNS, AliasedTable, identify
from cytoloom.llm.tokenizing import (
    BroadcastTokenizer,
    iter_slices_by_size,
    find_word_starts,
)
from cytoloom.operators.skew import fits_broadcast, join_lookup
from cytoloom.workspace import materialise, releases_scratch

# A chunk ends at about one byte in 2^CUT_BITS, once it has the least size.
CHUNK_BOUNDARY_BITS = 9
MIN_CHUNK_BYTES = 128

# The rolling hash's fixed random number for each byte value.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([code])) >> 16 for code in range(256)], np.uint16
)


@releases_scratch
def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids``: exactly the ids that the tokenizer gives each whole text.

    With ``round_trip``, also add ``decoded_text``, as ``decode_ids`` would but without a second
    Python process for each task. The tokenizer must be byte-level and change no text.

    No special token is added, but one that is spelt out in a text gets its id. Null and empty
    texts have no ids. Rows with repeated or null ids are each encoded. Other columns pass through
    unless a result has their name.
    """
    carried = AliasedTable(docs, id=id_col, text=text_col)
    shared = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    table = _build_token_bytes_table(shared.tokenizer)
    token_sizes = pc.binary_length(table).to_numpy()
    fields = {"token_ids": "array<int>"} | (
        {"decoded_text": "string"} if round_trip else {}
    )

    @arrow_udf(", ".join(map(" ".join, fields.items())))
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known in batches:
            for part in iter_slices_by_size(pc.binary_length(texts).to_numpy()):
                digests, packed = (
                    field.to_pylist() for field in known[part].flatten().flatten()
                )
                drafts = _build_draft_encodings(
                    texts[part].to_pylist(), dict(zip(digests, packed)), shared
                )
                ids = pa.array(
                    _reencode_chunk_boundaries(drafts, shared, token_sizes)
                ).cast(pa.list_(pa.int32()))
                columns = [ids, _decode_batch(ids, table)] if round_trip else [ids]
                yield pa.StructArray.from_arrays(columns, list(fields))

    rows = _join_shared_chunks(identify(carried.rows), shared)
    # Declared so, the function is not run a second time for a filter on its result.
    rows = rows.withColumn(
        "result", assemble.asNondeterministic()(to_utf8_bytes("text"), "known")
    )
    return carried.restore(rows.select("*", "result.*"), *fields)


def decode_ids(token_ids: Column | str, tokenizer_file: str) -> Column:
    """The text of an array of ids, special tokens included, as the tokenizer decodes it.

    Null and unknown ids are skipped, a null array gives the empty text, and bytes that are no
    UTF-8 become the replacement character.
    """
    table = _build_token_bytes_table(Tokenizer.from_file(tokenizer_file))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for part in iter_slices_by_size(
                pc.list_value_length(lists).fill_null(0).to_numpy() * 4
            ):
                yield _decode_batch(lists[part], table)

    return decode(token_ids)


def find_chunk_boundaries(text: bytes) -> list[int]:
    """Where a text's chunks start, and its length. No cut falls inside a character."""
    data = np.frombuffer(text, np.uint8)
    # Four doublings give every byte the sum of the last 16 numbers, each shifted by its distance.
    rolling = _GEAR_TABLE.take(data)
    for distance in (1, 2, 4, 8):
        rolling[distance:] += rolling[:-distance] << distance
    edges = [0]
    for cut in np.flatnonzero(rolling < 1 << (16 - CHUNK_BOUNDARY_BITS)).tolist():
        if cut - edges[-1] >= MIN_CHUNK_BYTES and text[cut] & 0xC0 != 0x80:
            edges.append(cut)
    return [*edges, len(text)]


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """The bytes that each id stands for, and one empty entry after the last."""
    adds_text = (
        tokenizer.decode(tokenizer.encode("A", add_special_tokens=False).ids) != "A"
    )
    if (
        tokenizer.normalizer
        or adds_text
        or not isinstance(tokenizer.decoder, decoders.ByteLevel)
    ):
        raise ValueError(
            "expected a byte-level tokenizer that does not change the text"
        )
    # Byte-level tokens spell visible bytes as themselves and number the others from 256.
    hidden = [
        code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
    ]
    to_bytes = dict(enumerate(hidden, start=256))
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    tokens = {
        i: token.translate(to_bytes).encode("latin-1")
        for token, i in vocabulary.items()
    }
    for i, added in tokenizer.get_added_tokens_decoder().items():
        tokens[i] = added.content.encode()
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.binary())


def _decode_batch(lists: pa.ListArray, table: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    tokens = table.take(np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1))
    edges = np.append(0, pc.list_value_length(lists).fill_null(0)).cumsum()
    texts = pc.binary_join(pa.ListArray.from_arrays(edges, tokens), pa.scalar(b""))
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _join_shared_chunks(rows: DataFrame, shared: BroadcastTokenizer) -> DataFrame:
    """Add ``known``: digest and ids of each chunk that the row shares, or null if there is none."""

    @arrow_udf("array<struct<digest: binary, start: bigint, size: bigint>>")
    def find_chunks(texts: pa.Array) -> pa.Array:
        return pa.array([_build_chunk_metadata(text.as_py()) for text in texts])

    @arrow_udf("binary")
    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in shared.encode(chunks.to_pylist())], pa.binary()
        )

    def cut_out(raw: Column) -> Column:
        return transform(
            "chunks", lambda c: struct(c.digest, raw.substr(c.start + 1, c.size))
        )

    uses = rows.select(*ROW_ID_COLUMNS, inline(find_chunks(to_utf8_bytes("text"))))
    uses = materialise(uses.filter(col("size") >= MIN_CHUNK_BYTES))
    holder = F.min(struct(*ROW_ID_COLUMNS, "start", "size")).alias("holder")
    repeated = uses.groupBy("digest").agg(holder, count("*").alias("n")).filter("n > 1")
    repeated = materialise(repeated.select("digest", "holder.*"))

    # One document lends the text of each repeated chunk.
    lent = collect_list(struct("digest", "start", "size")).alias("chunks")
    lenders = materialise(repeated.groupBy(*ROW_ID_COLUMNS).agg(lent))
    chunks = join_lookup(rows.select(*ROW_ID_COLUMNS, "text"), lenders, ROW_ID_COLUMNS)
    chunks = chunks.select(inline(let(to_utf8_bytes("text"), cut_out))).toDF(
        "digest", "chunk"
    )
    encoded = materialise(chunks.select("digest", encode_chunks("chunk").alias("ids")))

    uses = join_lookup(
        uses.select(*ROW_ID_COLUMNS, "digest"),
        repeated.select("digest"),
        ["digest"],
        "semi",
    )
    uses = materialise(uses)
    known = join_lookup(uses, encoded, ["digest"]).groupBy(*ROW_ID_COLUMNS)
    known = known.agg(collect_list(struct("digest", "ids")).alias("known")).hint(
        "merge"
    )
    sharing = materialise(uses.select(*ROW_ID_COLUMNS).distinct())
    if not fits_broadcast(sharing):
        return rows.join(known, list(ROW_ID_COLUMNS), "left")
    # Documents that share nothing then need not move.
    moved, alone = (
        rows.join(broadcast(sharing), list(ROW_ID_COLUMNS), how)
        for how in ("semi", "anti")
    )
    return moved.join(known, list(ROW_ID_COLUMNS)).unionByName(
        alone, allowMissingColumns=True
    )


def _build_chunk_metadata(text: bytes) -> list[dict]:
    return [
        {
            "digest": xxhash.xxh3_128_digest(text[start:end]),
            "start": start,
            "size": end - start,
        }
        for start, end in pairwise(find_chunk_boundaries(text))
    ]


class _DraftEncoding:
    """A text's chunk ids end to end, which are right except near the joins."""

    def __init__(self, text: bytes, joins: list[int], ids: np.ndarray) -> None:
        self.text, self.joins, self.ids = text, joins, ids

    def windows(
        self, token_sizes: np.ndarray, margin: int
    ) -> list[tuple[int, int, bytes]]:
        """Disjoint id ranges, with their text, that reach ``margin`` whole words past the joins."""
        offsets = np.zeros(len(self.ids) + 1, np.int64)
        np.cumsum(token_sizes.take(self.ids), out=offsets[1:])
        starts_word = np.zeros(len(self.text) + 1, bool)
        starts_word[find_word_starts(np.frombuffer(self.text, np.uint8))] = starts_word[
            [0, -1]
        ] = True
        anchors = np.flatnonzero(starts_word[offsets])
        before = np.searchsorted(offsets[anchors], self.joins, "left") - 1
        after = np.searchsorted(offsets[anchors], self.joins, "right")
        lows = anchors.take(before - margin, mode="clip")
        highs = anchors.take(after + margin, mode="clip")
        apart = lows[1:] >= highs[:-1]
        lows, highs = lows[np.append(True, apart)], highs[np.append(apart, True)]
        texts = [
            self.text[a:b]
            for a, b in zip(offsets[lows].tolist(), offsets[highs].tolist())
        ]
        return list(zip(lows.tolist(), highs.tolist(), texts))

    def splice(
        self, windows: list[tuple[int, int, bytes]], fresh: list[np.ndarray]
    ) -> None:
        """Take the windows' fresh ids if each starts and ends with the ids that it replaces."""
        pieces, done = [], 0
        for (low, high, _), ids in zip(windows, fresh):
            if low > 0 and ids[0] != self.ids[low]:
                return
            if high < len(self.ids) and ids[-1] != self.ids[high - 1]:
                return
            pieces += [self.ids[done:low], ids]
            done = high
        self.ids, self.joins = np.concatenate([*pieces, self.ids[done:]]), []


def _build_draft_encodings(
    texts: Sequence[bytes], known: dict[bytes, bytes], shared: BroadcastTokenizer
) -> list[_DraftEncoding]:
    """Line up each text's chunks, encoding only those whose ids are not ``known``."""
    edges = [find_chunk_boundaries(text) for text in texts]
    chunks = [[text[a:b] for a, b in pairwise(own)] for text, own in zip(texts, edges)]
    packed = {c: known.get(xxhash.xxh3_128_digest(c)) for own in chunks for c in own}
    ids = {
        c: np.frombuffer(ids, shared.id_type)
        for c, ids in packed.items()
        if ids is not None
    }
    unknown = [chunk for chunk in packed if chunk not in ids]
    ids.update(zip(unknown, shared.encode(unknown)))
    return [
        _DraftEncoding(
            text, own_edges[1:-1], np.concatenate([ids[chunk] for chunk in own_chunks])
        )
        for text, own_edges, own_chunks in zip(texts, edges, chunks)
    ]


def _reencode_chunk_boundaries(
    drafts: list[_DraftEncoding], shared: BroadcastTokenizer, token_sizes: np.ndarray
) -> list[np.ndarray]:
    """Encode ever wider windows around the joins until all of a text's windows agree.

    Windows start and end between words, where splitting by pattern starts afresh. And BPE ids are
    right exactly if each pair of neighbours is, so agreement at both ends proves the whole.
    """
    margin = 1
    while pending := [draft for draft in drafts if draft.joins]:
        windows = [draft.windows(token_sizes, margin) for draft in pending]
        fresh = iter(shared.encode([text for own in windows for _, _, text in own]))
        for draft, own in zip(pending, windows):
            draft.splice(own, [next(fresh) for _ in own])
        margin *= 2
    return [draft.ids for draft in drafts]
