"""Vectorized BPE encoding for arrays of plain words.

A plain word is a short run of letters with an optional leading space. It pre-tokenizes to a single
piece through a per-character mapping, so only the BPE merges remain to be applied. Most distinct
words in a corpus are plain, and encoding them one by one with the library is several times slower.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_LETTERS = 24

# The Latin, Greek and Cyrillic letters lie below this code point.
LETTER_CODE_POINT_LIMIT = 0x0500

_WORD_END = "\n"


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class MergeTables:
    """Lookup tables for vectorized BPE, usable only if ``is_exact`` is true for the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        letters = [
            char for char in map(chr, range(LETTER_CODE_POINT_LIMIT)) if char.isalpha()
        ]
        letters = "".join(
            char for char in letters if len(pre_tokenize(tokenizer, f"a{char}a")) == 1
        )
        self._pattern = f"^ ?[{letters}]{{1,{MAX_LETTERS}}}$"
        self._spelling = {
            ord(c): "".join(pre_tokenize(tokenizer, c)) for c in f" {letters}"
        }
        probe = f" {letters}{letters[::-1]}"
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = set("".join(self._spelling.values()))
        vocabulary = model["vocab"]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.is_exact = (
            model["type"] == "BPE"
            and not any(set(token.content) <= set(probe) for token in added_tokens)
            and not any(
                map(
                    model.get, ("dropout", "ignore_merges", "continuing_subword_prefix")
                )
            )
            and pre_tokenize(tokenizer, probe) == [probe.translate(self._spelling)]
            and all(
                char in vocabulary and char + suffix in vocabulary for char in alphabet
            )
        )
        if not self.is_exact:
            return
        # An out-of-vocabulary sentinel id terminates each word and is never merged.
        self._end = max(vocabulary.values()) + 1
        self._first_ids = np.full((2, ord(max(alphabet)) + 1), self._end)
        for char in alphabet:
            self._first_ids[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]
        merges = [
            [vocabulary[token] for token in (a, b, a + b)] for a, b in model["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pa.array(left << 32 | right)

    def is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that ``encode`` supports."""
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of plain words and the token count per word.

        Each iteration merges the leftmost lowest-rank pair in every word, until no merge applies.
        """
        text = _WORD_END.join([*words.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(
            text.translate(self._spelling).encode("utf-32-le"), "<u4"
        )
        ids = self._first_ids[
            (np.roll(code_points, -1) == ord(_WORD_END)).astype(np.intp), code_points
        ]
        positions = np.arange(len(ids))
        result = np.full(len(ids), -1)
        while len(ids):
            ranks = pc.index_in(ids << 32 | np.roll(ids, -1), self._pairs)
            ranks = ranks.fill_null(len(self._pairs)).to_numpy().astype(np.int64)
            offsets = np.append(0, np.flatnonzero(ids == self._end) + 1)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            ) % (1 << 32)
            can_merge = ranks[best] < len(self._pairs)
            is_active = can_merge.repeat(np.diff(offsets))
            best = best[can_merge]
            result[positions[~is_active]] = ids[~is_active]
            ids[best], is_active[best + 1] = self._merged[ranks[best]], False
            ids = ids[is_active]
            positions = positions[is_active]
        result = result[result >= 0]
        is_end = result == self._end
        return result[~is_end], np.diff(np.flatnonzero(is_end), prepend=-1) - 1
