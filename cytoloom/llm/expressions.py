"""Column expressions on words, lines and arrays, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    transform,
    xxhash64,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a costly struct. It is computed once, whatever is filtered on them."""
    return rows.select("*", inline(array(fields)))


def null_to_empty(text: Column | str) -> Column:
    """The text, and an empty one for null."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """The bytes of a text, with the replacement character for malformed ones; none for null."""
    return make_valid_utf8(null_to_empty(text)).cast("binary")


def split_words(text: Column) -> Column:
    """The words of a text, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """The pieces between line feeds, empty ones included."""
    return split(text, "\n")


def hash_elements(items: Column) -> Column:
    """The 64-bit hash of each element."""
    return transform(items, lambda item: xxhash64(item))


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """``combine`` applied to each run of ``width`` elements; empty if there are fewer."""

    def combine_runs(bound: Column) -> Column:
        firsts = F.slice(bound, 1, greatest(size(bound) - (width - 1), lit(0)))
        # A slice for each run would copy the whole array every time.
        return transform(
            firsts,
            lambda first, i: combine(
                first, *(get(bound, i + k) for k in range(1, width))
            ),
        )

    return let(items, combine_runs)


def array_sum(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return aggregate(
        numbers, lit(0).cast("bigint"), lambda total, number: total + number
    )
