"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses the dot-product heuristic for vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).
Examples are hash-partitioned into pools of bounded size, each tokenized and packed by one task. Text
is shuffled once, token ids are never shuffled, and the result is independent of input partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cytoloom.llm.expressions import let, array_sum, to_utf8_bytes
from cytoloom.llm.rows import (
    ROW_ID_COLUMNS,
    AliasedTable,
    hash_block_id,
    estimate_num_blocks,
    identify,
)
from cytoloom.llm.tokenizing import BroadcastTokenizer
from cytoloom.llm.workers import apply_to_groups

# Target pool size in bytes. A fixed per-example overhead bounds the number of examples per pool.
POOL_BYTES = 8 << 20
EXAMPLE_BYTES = 512

_SEGMENT_FIELDS = ("start", "length", "example_tokens", "offset")


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one packed sequence.

    An example is always split if it exceeds a whole sequence. It is also split to fill a gap of more
    than ``max_gap`` tokens that no example fits; ``None`` leaves such gaps unfilled.
    """

    max_tokens: int = 4096
    max_segments: int = 256
    max_loss_tokens: int = 4096
    max_gap: int | None = 16

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.max_segments, self.max_loss_tokens) < 1:
            raise ValueError("all limits must be positive")


class Piece(NamedTuple):
    """The token range ``[start, end)`` of one example."""

    example: int
    start: int
    end: int


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: PackingLimits = PackingLimits(),
    *,
    id_col: str = "doc_id",
    content_col: str = "text",
) -> DataFrame:
    """Tokenize the examples, append ``eos_id`` to each, and return one row per packed sequence.

    The content is either a string, whose tokens all contribute to the loss, or for instruction data
    an array of turns with fields ``text`` and ``trained``. EOS inherits the last turn's loss mask.

    Returns ``sequence_id``, ``n_tokens``, ``n_loss_tokens``, ``token_ids`` (little-endian unsigned
    32-bit, unpadded), ``loss_mask`` (a byte per token) and ``segments``. A segment has its
    example's ``id`` and ``example_tokens``, its ``start`` in the example, its ``length`` and its
    ``offset`` in the sequence. Every token belongs to exactly one segment.

    Null or empty content yields only the EOS token, and a null ``trained`` is treated as false. Rows
    with duplicate or null ids are separate examples. Ties are broken by a hash of the id. Other
    columns are ignored, and empty input produces no sequences.
    """
    df = AliasedTable(examples, id=id_col, turns=content_col).rows
    turns = col("turns")
    if not isinstance(df.schema["turns"].dataType, ArrayType):
        turns = array(struct(turns.alias("text"), lit(True).alias("trained")))
    texts = transform(turns, lambda turn: to_utf8_bytes(turn.text)).alias("texts")
    df = identify(df.select("id", texts, turns.trained.alias("trained")), "texts")
    n_bytes = zeroifnull(array_sum(transform("texts", lambda text: length(text))))
    n_pools = estimate_num_blocks(df, n_bytes + EXAMPLE_BYTES, POOL_BYTES)
    tokenizer = BroadcastTokenizer(examples.sparkSession, tokenizer_file)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in ROW_ID_COLUMNS])
        token_ids, masks = _tokenize_examples(pool, tokenizer, eos_id)
        sequences = list(pack_pieces(masks, limits))
        return _build_sequence_table(
            pool["pool"][0].as_py(), sequences, pool["id"], token_ids, masks
        )

    segment_ddl = ", ".join(f"{name} bigint" for name in _SEGMENT_FIELDS)
    schema = (
        "sequence_id bigint, n_tokens bigint, n_loss_tokens bigint, token_ids binary, "
        f"loss_mask binary, segments array<struct<id {dict(df.dtypes)['id']}, {segment_ddl}>>"
    )
    pools = df.withColumn("pool", hash_block_id(n_pools, *ROW_ID_COLUMNS)).groupBy(
        "pool"
    )
    return apply_to_groups(pools, pack_pool, schema)


def list_segments(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per segment, with ``sequence_id`` and its ``token_ids``."""

    def with_token_ids(segment: Column, ids: Column) -> Column:
        segment_token_ids = ids.substr(4 * segment.offset + 1, 4 * segment.length)
        return segment.withField("token_ids", segment_token_ids)

    segments = let(
        col("token_ids"),
        lambda ids: transform("segments", lambda s: with_token_ids(s, ids)),
    )
    return sequences.select("sequence_id", inline(segments))


def pack_pieces(
    masks: Sequence[np.ndarray], limits: PackingLimits
) -> Iterator[list[Piece]]:
    """Greedily pack examples, given as loss masks, and yield the pieces of each sequence.

    Each step picks, among the pieces that fit, the one whose demand vector has the largest dot product
    with the remaining capacity. Each dimension is scaled to its limit and weighted by its mean demand.
    """
    loss_prefix_sums = [
        np.concatenate([[0], np.cumsum(mask)], dtype=np.int32) for mask in masks
    ]

    def compute_demand(piece: Piece) -> tuple[int, int, int]:
        prefix_sum = loss_prefix_sums[piece.example]
        return (
            piece.end - piece.start,
            1,
            int(prefix_sum[piece.end] - prefix_sum[piece.start]),
        )

    def split_piece(
        piece: Piece, n_tokens: int, n_loss_tokens: int
    ) -> tuple[Piece, Piece]:
        """Split a piece into the longest prefix within the given limits and the remainder."""
        prefix_sum = loss_prefix_sums[piece.example]
        loss_cutoff = (
            int(
                np.searchsorted(
                    prefix_sum, prefix_sum[piece.start] + n_loss_tokens, "right"
                )
            )
            - 1
        )
        split_at = min(piece.end, piece.start + n_tokens, loss_cutoff)
        return piece._replace(end=split_at), piece._replace(start=split_at)

    pending = []
    for example_index, mask in enumerate(masks):
        rest = Piece(example_index, 0, len(mask))
        while rest.start < rest.end:
            head, rest = split_piece(rest, limits.max_tokens, limits.max_loss_tokens)
            pending.append(head)
    capacity = np.array(
        [limits.max_tokens, limits.max_segments, limits.max_loss_tokens], float
    )
    demands = (
        np.array([compute_demand(piece) for piece in pending], float)
        .reshape(-1, 3)
        .T.copy()
    )
    weights = demands.sum(axis=1) / capacity**3

    while pending:
        sequence, remaining = [], capacity.copy()
        while pending and remaining[0] and remaining[1]:
            tokens, _, loss_tokens = pending_demands = demands[:, : len(pending)]
            scores = (weights * remaining) @ pending_demands
            fits = (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            best = (scores * fits).argmax()
            if fits[best]:
                piece = pending[best]
                pending[best], demands[:, best] = pending[-1], pending_demands[:, -1]
                pending.pop()
            else:
                best = scores.argmax()
                piece, rest = split_piece(
                    pending[best], int(remaining[0]), int(remaining[2])
                )
                if limits.max_gap is None or piece.end - piece.start <= limits.max_gap:
                    break
                pending[best], demands[:, best] = rest, compute_demand(rest)
            sequence.append(piece)
            remaining -= compute_demand(piece)
        yield sequence


def _tokenize_examples(
    pool: pa.Table, shared: BroadcastTokenizer, eos_id: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the token ids and loss mask of each example in the pool."""
    encoded = iter(shared.encode(pool["texts"].combine_chunks().flatten().to_pylist()))
    eos = np.array([eos_id], "<u4")
    token_ids = []
    masks = []
    for trained in pool["trained"].to_pylist():
        flags = [bool(flag) for flag in trained or []]
        parts = [*(next(encoded) for _ in flags), eos]
        token_ids.append(np.concatenate(parts))
        masks.append(
            np.repeat(flags + (flags[-1:] or [False]), [len(part) for part in parts])
        )
    return token_ids, masks


def _build_sequence_table(
    pool_id: int,
    sequences: list[list[Piece]],
    names: pa.ChunkedArray,
    ids: list[np.ndarray],
    masks: list[np.ndarray],
) -> pa.Table:
    def concat_pieces(arrays: list[np.ndarray]) -> list[bytes]:
        return [
            b"".join(arrays[i][start:end] for i, start, end in seq) for seq in sequences
        ]

    example_indices, starts, ends = np.array(
        [piece for seq in sequences for piece in seq]
    ).T
    boundaries = np.cumsum([0, *map(len, sequences)])
    cumulative_tokens = np.concatenate([[0], np.cumsum(ends - starts)])
    offsets = cumulative_tokens[:-1] - np.repeat(
        cumulative_tokens[boundaries[:-1]], np.diff(boundaries)
    )
    example_lengths = np.array([len(token_ids) for token_ids in ids])[example_indices]
    fields = [
        names.take(example_indices).combine_chunks(),
        starts,
        ends - starts,
        example_lengths,
        offsets,
    ]
    segments = pa.StructArray.from_arrays(fields, ["id", *_SEGMENT_FIELDS])
    loss_masks = concat_pieces(masks)
    return pa.table(
        {
            "sequence_id": (pool_id << 32) + np.arange(len(sequences)),
            "n_tokens": np.diff(cumulative_tokens[boundaries]),
            "n_loss_tokens": [mask.count(1) for mask in loss_masks],
            "token_ids": concat_pieces(ids),
            "loss_mask": loss_masks,
            "segments": pa.ListArray.from_arrays(boundaries, segments),
        }
    )
