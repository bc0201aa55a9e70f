"""Run a tokenizer file in Spark tasks, encoding each distinct word in a batch only once.

Token ids match the ``tokenizers`` library exactly, without added special tokens, truncation or
padding. Plain words use vectorised merges; everything else falls back to the library.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cytoloom.llm.merges import MergeTables, pre_tokenize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limits on worker memory: bytes of text per slice, words per vectorised merge, and words per
# library call.
SLICE_BYTES = 2 << 20
WORDS_PER_MERGE = 16_384
WORDS_PER_CALL = 256

# Sample text for checking that a tokenizer splits wherever ``find_word_starts`` does.
_PROBE_TEXT = "It's a  test,\nof 12 345 words.\n\n  Über alles!? x \t y; end: 日本 語 "


def _build_byte_mask(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_MASK = _build_byte_mask(b" \n")
_PUNCTUATION_MASK = _build_byte_mask(b".,;:!?#$%&*)")
_LETTER_MASK = _build_byte_mask(
    bytes(code for code in range(128) if chr(code).isalpha())
)
_VISIBLE_ASCII_MASK = _build_byte_mask(range(0x21, 0x7F))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_MASK = _build_byte_mask(b"\xc2\x80\x81\x9a\xa0")


def tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where regex pre-tokenization splits regardless of context.

    A word starts where whitespace follows a word, where punctuation follows a letter, and where a
    letter follows a newline that is itself a word start. The offsets are unsorted.
    """
    offsets = np.flatnonzero((_WHITESPACE_MASK | _PUNCTUATION_MASK).take(data[1:])) + 1
    prev_bytes = data[offsets - 1]
    after_word = _VISIBLE_ASCII_MASK[prev_bytes] | (
        (prev_bytes >= 0x80) & ~_UNICODE_SPACE_MASK[data[offsets - 2]]
    )
    offsets = offsets[
        np.where(_WHITESPACE_MASK[data[offsets]], after_word, _LETTER_MASK[prev_bytes])
    ]
    line_starts = offsets[data[offsets] == ord("\n")] + 1
    return np.append(
        offsets, line_starts[_LETTER_MASK[data.take(line_starts, mode="clip")]]
    )


def iter_slices_by_size(sizes: Sequence[int] | np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices of items, each totalling about ``SLICE_BYTES``."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1, append=-1)
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


class BroadcastTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need its file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._by_word = _splits_at_word_starts(tokenizer)
        self._merges = MergeTables(tokenizer) if self._by_word else None
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``."""
        return self._tokenizer.value

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        sizes = [len(text) for text in texts]
        return [
            ids
            for chunk in iter_slices_by_size(sizes)
            for ids in self._encode_slice(texts[chunk])
        ]

    def _encode_slice(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[find_word_starts(np.frombuffer(data, np.uint8))] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()
        return [
            ids[start:end]
            for start, end in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)].tolist()
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word, in input order."""
        tokenizer, merges = self.tokenizer, self._merges
        is_plain = np.zeros(len(words), bool)
        ids = [np.zeros(0, int)]
        lengths = [[0]]
        if merges and merges.is_exact:
            is_plain = merges.is_plain(words)
            plain_words = words.filter(is_plain)
            for start in range(0, len(plain_words), WORDS_PER_MERGE):
                plain_ids, plain_lengths = merges.encode(
                    plain_words.slice(start, WORDS_PER_MERGE)
                )
                ids.append(plain_ids)
                lengths.append(plain_lengths)
        fallback_words = words.filter(~is_plain).to_pylist()
        # Spark allocates one core per task, so disable the library's multithreading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for start in range(0, len(fallback_words), WORDS_PER_CALL):
            batch = fallback_words[start : start + WORDS_PER_CALL]
            batch_ids = [
                e.ids
                for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), int))
            lengths.append([len(word_ids) for word_ids in batch_ids])
        offsets = np.concatenate(lengths).cumsum()
        values = np.concatenate(ids).astype(self.id_type)
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.LargeListArray.from_arrays(offsets, values).take(indices)


def _splits_at_word_starts(tokenizer: Tokenizer) -> bool:
    """Check that words encode independently: no pre-token or added token spans a word start."""

    def split_words(text: str) -> list[str]:
        data = text.encode()
        word_offsets = [
            0,
            *sorted(find_word_starts(np.frombuffer(data, np.uint8))),
            len(data),
        ]
        return [data[start:end].decode() for start, end in pairwise(word_offsets)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            token.rstrip or len(split_words(token.content)) > 1
            for token in added_tokens
        )
        and pre_tokenize(tokenizer, _PROBE_TEXT)
        == [
            piece
            for word in split_words(_PROBE_TEXT)
            for piece in pre_tokenize(tokenizer, word)
        ]
    )
