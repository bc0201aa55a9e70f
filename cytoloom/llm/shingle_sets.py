"""Build shingle sets for prefix filtering, globally ordered by ascending document frequency.

Distinct texts are hash-partitioned into blocks. Each block counts its shingles locally and sends the
counts as packed arrays to reducers (the ``tally`` column), each of which owns a hash range. Reducers
return counts only for shingles found in multiple texts. This avoids shuffling one row per shingle,
and a shingle that occurs in every text costs only one entry per block.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    inline_outer,
    struct,
)

from cytoloom.llm.rows import hash_block_id
from cytoloom.llm.workers import apply_to_groups

BLOCK_BYTES = 4 << 20
PARITY_WORDS = 8

# Counts are only used for ordering, so they are quantized to one byte on a log scale with this base.
_COUNT_LOG_BASE = 1.1

# The odd number nearest to 2^64 over the golden ratio, a common hash multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PACKET_SCHEMA = "block bigint, tally bigint, keys binary, counts binary"
_SETS_SCHEMA = (
    "text_id bigint, digest binary, size bigint, n_own bigint, "
    "prefix array<bigint>, shared array<bigint>, parity array<bigint>"
)


def build_ordered_shingle_sets(
    texts: DataFrame, n_blocks: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct ``text`` with the shingle data needed for a similarity join.

    - ``text_id``, ``digest`` (the text's MD5) and ``size``, its number of distinct shingles;
    - ``n_own``: the number of shingles unique to this text, which sort first;
    - ``prefix``: the next shingles, one of which must occur in any set with ``threshold`` similarity;
    - ``shared``: all non-unique shingles. Like ``prefix``, it is empty if no match is possible;
    - ``parity``: a bitmap in which each shared shingle flips one bit.

    Counts are keyed by a shingle's leading hash bits. Collisions overestimate the frequency,
    which can lengthen a prefix but never causes a false negative.
    """
    reducer_bits = max(n_blocks // 2 - 1, 0).bit_length()
    shift = np.uint64(32 - reducer_bits)
    # Texts are deduplicated map-side, and both consumers of the blocks reuse the same shuffle.
    blocks = texts.groupBy(hash_block_id(n_blocks, "text").alias("block"))
    blocks = blocks.agg(collect_set("text").alias("texts"))
    # Regrouping needs no shuffle, and passes Python one block at a time, in small batches.
    texts_by_block = blocks.select(
        "block", explode_outer("texts").alias("text")
    ).groupBy("block")
    partial_counts = apply_to_groups(
        texts_by_block, lambda b: _count_block_shingles(b, width, shift), _PACKET_SCHEMA
    )
    global_counts = apply_to_groups(
        partial_counts.groupBy("tally"), _merge_shingle_counts, _PACKET_SCHEMA
    )
    global_counts = global_counts.groupBy("block").agg(
        collect_list(struct("tally", "keys", "counts")).alias("answers")
    )
    # Zip each block's texts with its count packets; the shorter array is padded with nulls.
    packets = coalesce("answers", array()).alias("answer")
    zipped = inline_outer(arrays_zip(col("texts").alias("text"), packets))
    blocks_with_counts = blocks.join(global_counts.hint("merge"), "block", "left")
    blocks_with_counts = blocks_with_counts.select("block", zipped).groupBy("block")
    return apply_to_groups(
        blocks_with_counts,
        lambda b: _build_block_sets(b, width, shift, threshold),
        _SETS_SCHEMA,
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    word_hashes, text_indices = _hash_words(texts)
    # Workers are reused across tasks and would otherwise retain the memory used to split the texts.
    pa.default_memory_pool().release_unused()

    # Zero-pad between texts so that a short text still fills one shingle.
    padding = width - 1
    padded = np.zeros(len(word_hashes) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + padding * text_indices] = word_hashes
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[offset : offset + len(shingles)]

    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(n_words + padding) - (n_words + padding)
    ends = starts + np.maximum(n_words - padding, n_words > 0)
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the index of the text it belongs to."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()], text_indices


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _count_block_shingles(block: pa.Table, width: int, shift: np.uint64) -> pa.Table:
    """Return one packet per reducer with each key's low 32 bits and its frequency in the block."""
    keys = (
        np.concatenate(compute_shingle_sets(block["text"].combine_chunks(), width))
        >> shift
    )
    if not len(keys):
        return pa.table({})
    keys, counts = np.unique(keys, return_counts=True)
    reducer_ids = (keys >> np.uint64(32)).astype(np.int64)
    offsets = np.flatnonzero(np.diff(reducer_ids, prepend=-1, append=-1))
    packets = [
        _pack(keys[start:end], counts[start:end]) for start, end in pairwise(offsets)
    ]
    block_ids = np.full(len(packets), block["block"][0].as_py())
    columns = [block_ids, reducer_ids[offsets[:-1]], *map(list, zip(*packets))]
    return pa.table(columns, ["block", "tally", "keys", "counts"])


def _pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize keys and counts. Most counts are 1, so those are omitted and their keys go last."""
    is_repeated = counts > 1
    keys = np.concatenate([keys[is_repeated], keys[~is_repeated]])
    return (
        keys.astype(np.uint32).tobytes(),
        counts[is_repeated].astype(np.uint32).tobytes(),
    )


def _merge_shingle_counts(packets: pa.Table) -> pa.Table:
    """Return each packet with only the keys found in multiple texts and their quantized totals."""
    keys = [np.frombuffer(blob, np.uint32) for blob in packets["keys"].to_pylist()]
    offsets = np.cumsum([0, *map(len, keys)])
    counts = np.ones(offsets[-1])
    for start, blob in zip(offsets, packets["counts"].to_pylist()):
        counts[start : start + len(blob) // 4] = np.frombuffer(blob, np.uint32)
    key_indices = pa.array(np.concatenate(keys)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, counts)[key_indices]
    log_counts = np.minimum(np.log(totals) / np.log(_COUNT_LOG_BASE), 255).astype(
        np.uint8
    )
    log_counts = np.split(log_counts, offsets[1:-1])
    global_counts = {
        "keys": [
            packet_keys[packet_counts > 0].tobytes()
            for packet_keys, packet_counts in zip(keys, log_counts)
        ],
        "counts": [
            packet_counts[packet_counts > 0].tobytes() for packet_counts in log_counts
        ],
    }
    return pa.table(
        {"block": packets["block"], "tally": packets["tally"], **global_counts}
    )


def _build_block_sets(
    block: pa.Table, width: int, shift: np.uint64, threshold: Fraction
) -> pa.Table:
    # Sort so that text ids are deterministic across task retries.
    texts = block["text"].drop_null().combine_chunks().sort()
    shingle_sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    counts = _lookup_counts(
        np.concatenate(shingle_sets) >> shift, block["answer"].drop_null().to_pylist()
    )
    counts = np.split(counts, np.cumsum(sizes)[:-1])
    n_exclusive, prefix, shared = zip(
        *map(_split_shingle_set, shingle_sets, counts, repeat(threshold))
    )
    array_cols = {
        "prefix": prefix,
        "shared": shared,
        "parity": map(_parity_bitmap, shared),
    }
    return pa.table(
        {
            "text_id": (block["block"][0].as_py() << 32) + np.arange(len(texts)),
            "digest": [hashlib.md5(text.as_buffer()).digest() for text in texts],
            "size": sizes,
            "n_own": np.array(n_exclusive),
            **{
                name: pa.array(values, pa.list_(pa.int64()))
                for name, values in array_cols.items()
            },
        }
    )


def _lookup_counts(keys: np.ndarray, packets: list[dict]) -> np.ndarray:
    """Return the quantized count of each key, or 0 for a key found in only one text."""
    if not packets:
        return np.zeros(len(keys), np.uint8)
    shared_keys = [
        np.frombuffer(p["keys"], np.uint32) + np.uint64([p["tally"] << 32])
        for p in packets
    ]
    counts = pa.array(np.frombuffer(b"".join(p["counts"] for p in packets), np.uint8))
    return (
        counts.take(pc.index_in(keys, pa.array(np.concatenate(shared_keys))))
        .fill_null(0)
        .to_numpy()
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount((shingles >> 32) % n_bits, minlength=n_bits) % 2
    ).view(np.int64)


def _split_shingle_set(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return ``n_own``, ``prefix`` and ``shared`` for one shingle set."""
    shingles = shingles.view(np.int64)
    n_shared = np.count_nonzero(counts)
    min_overlap = -(-len(shingles) * threshold.numerator // threshold.denominator)
    if n_shared < min_overlap:
        return len(shingles) - n_shared, shingles[:0], shingles[:0]
    shared = shingles[np.argsort(counts, kind="stable")[len(shingles) - n_shared :]]
    return len(shingles) - n_shared, shared[: n_shared - min_overlap + 1], shared
