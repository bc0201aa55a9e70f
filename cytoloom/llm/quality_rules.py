"""Rule-based quality filtering: remove non-prose lines, then flag documents that lost too much text.

The line rules follow C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). All rules are
built-in per-row expressions, so there is no shuffle and runtime is near linear in text length.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from cytoloom.llm.expressions import (
    WORD_PATTERN,
    hash_elements,
    let,
    split_lines,
    null_to_empty,
    array_sum,
    map_sliding_windows,
    with_struct_fields,
    split_words,
)
from cytoloom.llm.rows import AliasedTable

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = rf"{SYMBOL_PATTERN}|[!?][!?]"
SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]{0,3}(?:\s|\z)|[。！？؟।]"""
MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "share",
    "print",
    "subscribe",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
)

# Phrases found in legal notices, cookie banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level rules."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    max_noise_per_word: float = 0.5
    max_menu_item_words: int = 4
    max_notice_chars: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, cleaned text and a ``kept`` flag to each document.

    Computed on the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated n-gram of ``repeat_window`` words;
    - ``base_failed``: too few words, or too many of them repeated.

    Failing lines are removed and counted under the first rule they fail:

    - ``n_navigation_lines``: a link label, or short items between two or more menu separators;
    - ``n_boilerplate_lines``: a short line containing a boilerplate phrase;
    - ``n_punctuation_lines``: no sentence terminator, or too many symbols and ``!!`` per word.

    ``clean_text`` holds the remaining lines, and ``lost_chars`` counts the code points of the
    removed ones. A document is ``kept`` unless ``base_failed`` is true or it lost more than
    ``max_lost_percent`` of its code points.

    A null text is treated as empty: all metrics are 0 and ``kept`` is false. Blank lines are
    preserved. Rows are evaluated independently, so duplicates get identical results. Other columns
    pass through unless replaced by an output column of the same name.
    """
    aliased = AliasedTable(docs, text=text_col)
    text = null_to_empty("text")
    df = with_struct_fields(
        aliased.rows,
        let(split_words(text), lambda w: _compute_document_metrics(text, w, rules)),
    )
    df = with_struct_fields(
        df, let(_apply_line_rules(text, rules), _build_cleaning_result)
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    too_much_removed = 100 * col("lost_chars") > rules.max_lost_percent * length(
        text
    ).cast("bigint")
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    df = df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~too_much_removed}
    )
    return aliased.restore(df, *df.columns[len(docs.columns) :])


def _compute_document_metrics(
    text: Column, words: Column, rules: QualityRules
) -> Column:
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(non_blank_lines, _count_duplicates),
        "n_repeat_words": _count_repeated_ngram_words(words, rules.repeat_window),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts have no repeats, so a cheap hash check runs first to skip the exact comparison.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return array_sum(lengths)

    ngrams = map_sliding_windows(
        words, ngram_size, lambda *window: concat_ws(" ", *window)
    )
    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    n_repeats = let(
        map_sliding_windows(hash_elements(words), ngram_size, xxhash64),
        _count_duplicates,
    )
    return when(n_repeats > 0, n_covered).otherwise(0)


def _apply_line_rules(text: Column, rules: QualityRules) -> Column:
    """Return a struct per ``line``, with ``failed`` set to the first rule it fails, or null."""

    def evaluate_line(line: Column) -> Column:
        n_words = size(split(trim(line), " "))
        failed_rule = let(
            n_words, lambda word_count: _first_failed_rule(line, word_count, rules)
        )
        return struct(line.alias("line"), failed_rule.alias("failed"))

    return transform(split_lines(text), evaluate_line)


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def is_menu(n_separators: Column) -> Column:
        max_words = (n_separators + 1) * rules.max_menu_item_words
        return (n_separators >= 2) & (n_words - n_separators <= max_words)

    is_short = length(line) <= rules.max_notice_chars
    is_nav_label = is_short & line.rlike(
        rf"(?iU)\A\W*+{_build_alternation_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?iU)\b{_build_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    is_noisy = (
        regexp_count(line, lit(NOISE_PATTERN)) > rules.max_noise_per_word * n_words
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_nav_label
            | let(regexp_count(line, lit(MENU_SEPARATOR_PATTERN)), is_menu),
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
    )


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _build_cleaning_result(judged: Column) -> Column:
    def count_failures(rule: str) -> Column:
        failures = F.filter(judged, lambda entry: entry.failed == rule)
        return size(failures).cast("bigint").alias(f"n_{rule}_lines")

    passed = F.filter(judged, lambda entry: entry.failed.isNull())
    failed = F.filter(judged, lambda entry: entry.failed.isNotNull())
    return struct(
        *map(count_failures, LINE_RULES),
        array_sum(transform(failed, lambda entry: length(entry.line))).alias(
            "lost_chars"
        ),
        array_join(passed.line, "\n").alias("clean_text"),
    )
