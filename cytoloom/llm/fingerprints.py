"""Compact MinHash fingerprints for estimating the Jaccard similarity of text shingle sets.

Uses one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava,
2017), stored as b-bit values (Li and König, 2010). Both the fingerprint and the estimate are
row-level built-in expressions, so neither needs a shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cytoloom.llm.expressions import (
    hash_elements,
    let,
    null_to_empty,
    array_sum,
    map_sliding_windows,
    with_struct_fields,
    split_words,
)
from cytoloom.llm.rows import AliasedTable

# Number of random bins an empty bin probes before falling back to ranking all non-empty bins.
DIRECT_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if their configurations match.

    With the defaults, a fingerprint takes 128 bytes and the similarity estimate has a standard
    error of at most 0.035 for texts of a few hundred words or more.
    """

    n_bins: int = 256
    bits_per_bin: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_bins < 64 or self.n_bins.bit_count() != 1:
            raise ValueError("n_bins must be a power of two, 64 or more")
        if self.bits_per_bin not in (1, 2, 4, 8, 16):
            raise ValueError("bits_per_bin must be 1, 2, 4, 8 or 16")
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed fingerprint of a text's lowercased word shingles as ``array<bigint>``.

        A text with fewer than ``shingle_words`` words is treated as a single shingle. Null and
        blank texts therefore share one fingerprint, which is dissimilar to all others.
        """
        shingles = let(
            hash_elements(split_words(lower(null_to_empty(text)))), self._shingle_hashes
        )
        return let(let(self._bin_minima(shingles), self._densify), self._pack)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for chance collisions between the b-bit values.
        """
        lowest_bits = sum(1 << bit for bit in range(0, 64, self.bits_per_bin))
        mask = lit(-1 if self.bits_per_bin == 1 else lowest_bits).cast("bigint")

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = [
                shiftright(left_word.bitwiseXOR(right_word), k)
                for k in range(self.bits_per_bin)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mismatch_rate = array_sum(zip_with(left, right, count_mismatches)) / self.n_bins
        corrected = 1 - mismatch_rate / (1 - 0.5**self.bits_per_bin)
        return let(
            corrected,
            lambda similarity: when(similarity < 0, 0.0).otherwise(similarity),
        )

    @property
    def _value_bits(self) -> int:
        """Number of low value bits in a 63-bit hash; the higher bits hold the bin index."""
        return 64 - self.n_bins.bit_length()

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(*shingle: Column) -> Column:
            return shiftrightunsigned(xxhash64(lit(self.seed), *shingle), 1)

        short_text_case = when(
            size(words) < self.shingle_words, array(hash_shingle(words))
        )
        return short_text_case.otherwise(
            map_sliding_windows(words, self.shingle_words, hash_shingle)
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        A sentinel at the end of every bin lets a single sort find all the minima.
        """
        max_value = (1 << self._value_bits) - 1
        sentinels = sequence(lit(max_value), lit((1 << 63) - 1), lit(max_value + 1))

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(max_value) == max_value

        def get_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda _, i: (i == 0) | is_sentinel(get(sorted_hashes, i - 1)),
            )

        first_values = let(sort_array(concat(hashes, sentinels)), get_first_per_bin)
        return transform(first_values, lambda value: when(~is_sentinel(value), value))

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its random probe sequence.

        Each bin has its own sequence, which is the same for all texts. Ranking the non-empty bins
        is equivalent to probing indefinitely, but takes bounded time.
        """
        bin_mask = self.n_bins - 1

        def fill_bin(value: Column, i: Column, filled_bins: Column) -> Column:
            ranks = transform(
                filled_bins, lambda j: xxhash64(i, j).bitwiseAND(~bin_mask).bitwiseOR(j)
            )
            probes = [
                xxhash64(i, lit(-attempt - 1)) for attempt in range(DIRECT_PROBES)
            ]
            source_bins = [
                probe.bitwiseAND(bin_mask).cast("int")
                for probe in (*probes, array_min(ranks))
            ]
            return coalesce(
                value, *(get(minima, source_bin) for source_bin in source_bins)
            )

        filled_bins = transform(
            array_compact(minima), lambda v: shiftright(v, self._value_bits)
        )
        return let(
            filled_bins,
            lambda bins: transform(minima, lambda value, i: fill_bin(value, i, bins)),
        )

    def _pack(self, values: Column) -> Column:
        """Pack the low bits of each value's hash into 64-bit words.

        Hashing in the bin index decorrelates bins that were densified from the same value.
        """
        bins_per_word = 64 // self.bits_per_bin
        mask = (1 << self.bits_per_bin) - 1

        def append_bin(word: Column, i: Column) -> Column:
            low_bits = xxhash64(get(values, i), i).bitwiseAND(mask)
            return shiftleft(word, self.bits_per_bin).bitwiseOR(low_bits)

        def pack_word(start: Column) -> Column:
            return aggregate(
                sequence(start, start + bins_per_word - 1),
                lit(0).cast("long"),
                append_bin,
            )

        return transform(
            sequence(lit(0), lit(self.n_bins - 1), lit(bins_per_word)), pack_word
        )


def fingerprint_documents(
    docs: DataFrame, minhash: MinHash = MinHash(), *, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full text, without truncation.

    Identical texts get identical fingerprints, and null text is treated as empty. An existing
    ``fingerprint`` column is replaced; all other columns pass through.
    """
    aliased = AliasedTable(docs, text=text_col)
    rows = with_struct_fields(
        aliased.rows, struct(minhash.fingerprint("text").alias("fingerprint"))
    )
    return aliased.restore(rows, "fingerprint")


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda w: lpad(F.hex(w), 16, "0")), "")
    )
