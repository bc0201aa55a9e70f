"""Tests for line-level cleaning and document filtering. Menus, notices and spam are synthetic."""

import random
from collections import Counter

import pandas as pd
import pytest

from cytoloom.llm.jobs import quality_verdicts
from cytoloom.llm.quality_rules import apply_quality_rules
from cytoloom.llm.statements import BASE_QUALITY_MEASURES_SQL
from tests.compare import assert_same_rows
from tests.llm import corpora

pytestmark = pytest.mark.usefixtures("no_python_on_executors")

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words, text = corpora.split_words(text), text or ""
    lines = [line for line in text.split("\n") if corpora.split_words(line)]
    ngrams = list(zip(*(words[k:] for k in range(8))))
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        *(len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))),
        *(len(lines) - len(set(lines)), len(repeated)),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    passage = corpora.random_text(rng, 9)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \nX",
        "very long " * 50_000,
    ]
    texts += [
        f"{passage} {corpora.random_text(rng, n)}\n{passage}" for n in (41, 42, 100_000)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=n)) for n in range(15, 60)]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts, [None] * len(texts))
    )

    rows = apply_quality_rules(docs.selectExpr("*", "'old' AS KEPT")).collect()

    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(
        tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(row.text)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    corpora.assert_columns_passed_through(rows)
    assert apply_quality_rules(corpora.documents(spark, [])).collect() == []


def test_removes_failing_lines_and_rejects_documents_losing_too_much_text(spark):
    rng = random.Random(1)
    bad_lines = [
        *("Home | News | Sport and leisure | Weather", "» Read more…"),
        *("© 2031 Example. ALL RIGHTS RESERVED.", "This site uses cookies."),
        *("cheap watches best offer", "WIN!! BIG!! NOW!!", "so### many$$$ signs.&&&"),
    ]
    good_lines = [
        corpora.random_text(rng, 70),
        "",
        '"Is 3 > 2 & so on?"',
        "Go home. Then rest",
        "終わり。",
    ]
    texts = [
        "\n".join(bad_lines + good_lines),
        "\n".join([*bad_lines, corpora.random_text(rng, 25)]),
    ]

    cleaned, rejected = sorted(
        apply_quality_rules(corpora.documents(spark, texts)).collect()
    )

    assert cleaned.clean_text == "\n".join(good_lines) and cleaned.lost_chars == len(
        "".join(bad_lines)
    )
    counts = (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    )
    assert counts == (2, 2, 3)
    assert cleaned.kept and not rejected.kept and not rejected.base_failed


def test_quality_verdicts_match_reference_sql_and_labels(spark, medium_data):
    expected = corpora.run_corpus_sql(medium_data, BASE_QUALITY_MEASURES_SQL)

    result = quality_verdicts(spark, medium_data).toArrow()

    assert_same_rows(result.select(expected.schema.names), expected)
    labelled = result.to_pandas().merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    keep_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1
