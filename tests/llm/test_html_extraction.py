"""Tests for maximum-subarray main text extraction. All pages, valid or malformed, are synthetic."""

import html
import random
import re
from collections import Counter

import pandas as pd
import pytest

from cytoloom.llm import html_extraction as extraction
from cytoloom.llm.html_tokens import WORD_KINDS
from cytoloom.llm.jobs import page_texts
from cytoloom.llm.tables import read_pages
from cytoloom.session import create_local_df
from tests.llm import corpora

FIRST, SECOND, OTHER = (
    corpora.random_text(random.Random(seed), 40) for seed in range(3)
)
NAV_MENU_HTML = "<ul>" + "<li><a href='/x'>Some page</a></li>" * 9 + "</ul>"


@pytest.fixture(scope="module")
def weights(spark, medium_data):
    return extraction.fit_weights(
        extraction.label_by_markup(read_pages(spark, medium_data))
    )


def article_of(page: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for size in range(60):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        sums = [sum(scores[a:b]) for b in range(size + 1) for a in range(b + 1)]
        assert sum(scores[extraction.find_max_subarray(scores)]) == max(sums)
    assert extraction.find_max_subarray([2, -9, 2]) == slice(0, 1)


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight > 0) == (kind in WORD_KINDS) for (_, kind), weight in weights.items()
    )
    assert weights["unmarked", "<li>"] < weights["unmarked", "<p>"]


def test_page_texts_job_extracts_exact_article_text(spark, medium_data):
    pages_pdf = pd.read_parquet(f"{medium_data}/pages.parquet").sort_values("page_id")
    texts = pages_pdf.html.map(article_of)
    expected = list(zip(pages_pdf.page_id, pages_pdf.url, texts, texts.str.len()))
    assert sorted(page_texts(spark, medium_data).collect()) == expected


def test_precision_and_recall_on_unseen_pages_without_semantic_markup(
    weights, large_data
):
    n_extracted, n_expected, n_matched = 0, 0, 0
    for page in pd.read_parquet(f"{large_data}/pages.parquet").html:
        plain_html = re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        extracted_words = Counter(
            extraction.extract_page_text(plain_html, weights).split()
        )
        expected_words = Counter(article_of(page).split())
        n_extracted = n_extracted + extracted_words.total()
        n_expected = n_expected + expected_words.total()
        n_matched += (extracted_words & expected_words).total()
    assert n_matched > 0.97 * n_extracted and n_matched > 0.99 * n_expected


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{NAV_MENU_HTML}</header><article><p>{FIRST}<aside>{OTHER}{NAV_MENU_HTML}</aside>"
        f"<div class='ad-slot'>Buy</div><p>{SECOND}<section id=comments>{OTHER * 9}</section>",
        f"<div id=cookie-notice>{OTHER}</div><main class='has-sidebar'><p>{FIRST}<p hidden>No<p>"
        f"{SECOND}</main><div class=sidebar><article>{OTHER * 9}</article></div>",
        f"<div>{NAV_MENU_HTML}</div><div>{FIRST}<br> <br>{SECOND}</div><div><div>Imprint</div></div>",
        f"<form>{NAV_MENU_HTML}<ARTICLE title='a>b'><P>{FIRST}<!-- <p>{OTHER} --><script>'</p>{OTHER}'"
        f"</script></b></div><p>{SECOND}<style>{OTHER}",
    ],
)
def test_removes_boilerplate_across_layouts(weights, page):
    assert extraction.extract_page_text(page, weights) == f"{FIRST}\n\n{SECOND}"


def test_extracts_edge_case_and_long_pages_using_only_priors(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        "no  markup,\n1 < 2": "no markup, 1 < 2",
        "<p>a&amp;lt;b &eacute;&#x41;&nbsp; un<b>bro</b>ken<br>line": "a&lt;b éA unbroken line",
        f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;": "\ufffd A",
        "<div>" * 50_000
        + f"<p>{FIRST}" * 5_000
        + "<a href='": "\n\n".join([FIRST] * 5_000),
    }
    pages_df = create_local_df(
        spark, [(page, "old") for page in cases] * 2, "html string, text string"
    )
    priors = extraction.fit_weights(extraction.label_by_markup(pages_df))

    rows = extraction.extract_main_text(
        corpora.with_conflicting_columns(pages_df), priors
    ).collect()

    assert Counter((row.html, row.text) for row in rows) == Counter(
        [*cases.items()] * 2
    )
    corpora.assert_columns_passed_through(rows)
    assert extraction.extract_main_text(pages_df.limit(0), priors).collect() == []
