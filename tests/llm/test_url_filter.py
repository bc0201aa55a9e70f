"""Tests for URL filtering with site rules and mined token rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from cytoloom.llm import url_filter
from cytoloom.llm.url_filter import judge_urls, mine_token_rules
from cytoloom.session import create_local_df
from tests.llm import corpora

LABELLED_SCHEMA = "url string, blocked boolean"
SITE_RULES_SCHEMA = "host string, path string, verdict string"


def make_labelled_urls(rng: random.Random, sites: list[str], n: int) -> list[tuple]:
    """Generate URLs, labelled blocked if they contain ``casino`` or both ``free`` and ``prize``."""
    rows = []
    for _ in range(n):
        prefix = rng.choice(["free", "daily", "my", "casino"])
        site = rng.choice(sites)
        page = rng.choice(["prize", "news", "help"])
        tokens = {f"host:{prefix}", f"host:{site}", "host:test", f"path:{page}"}
        blocked = prefix == "casino" or (prefix, page) == ("free", "prize")
        rows.append(
            (
                f"https://{prefix}-{site}.test/{page}/{rng.randrange(999)}",
                blocked,
                tokens,
            )
        )
    return rows


def test_mined_rules_match_brute_force_and_generalise_to_unseen_sites(spark):
    rng = random.Random(0)
    train_rows = make_labelled_urls(rng, ["alpha", "beta", "gamma"], 400)
    train_rows = [
        (url, label != (n % 50 == 0), tokens)
        for n, (url, label, tokens) in enumerate(train_rows)
    ]
    n_total, n_blocked = Counter(), Counter()
    for _, blocked, tokens in train_rows:
        for itemset in (
            frozenset(c) for size in range(1, 5) for c in combinations(tokens, size)
        ):
            n_total[itemset] += 1
            n_blocked[itemset] += blocked
    strong_rules = {
        s for s, n in n_blocked.items() if n >= 10 and n / n_total[s] >= 0.9
    }
    expected = {
        s for s in strong_rules if not any(s - {token} in strong_rules for token in s)
    }
    rows = [row[:2] for row in train_rows] + [
        (None, True),
        ("https://casino.test/", None),
    ]

    rules = mine_token_rules(
        create_local_df(spark, rows, LABELLED_SCHEMA), min_count=10
    )

    actual = {
        frozenset(rule.tokens): (rule.n_blocked, rule.confidence)
        for rule in rules.collect()
    }
    assert actual == {s: (n_blocked[s], n_blocked[s] / n_total[s]) for s in expected}
    test_rows = [row[:2] for row in make_labelled_urls(rng, ["delta", "omega"], 100)]
    test_rows += [
        (f"http://free.test/{'a/b/' * 100_000}PRIZE", True),
        ("http://casino.ok/", False),
    ]
    site_rules = create_local_df(spark, [("ok", "/", "allow")], SITE_RULES_SCHEMA)
    result = judge_urls(
        create_local_df(spark, test_rows, LABELLED_SCHEMA), site_rules, rules
    ).collect()
    assert len(result) == len(test_rows)
    assert all((row.verdict == "block") == row.blocked for row in result)


def test_rule_mining_counts_all_tokens_in_long_urls(spark):
    # The URLs share a 40-token prefix, which has too many combinations to enumerate.
    prefix = "https://a.test/" + "/".join(a + b for a in "bcdfg" for b in "hjklmnpq")
    rng = random.Random(1)
    words = ["casino", "free", "prize", "now", "help", "news"]
    rows = []
    n_total = Counter()
    n_blocked = Counter()
    for n in range(600):
        query_words = rng.sample(words, rng.randint(1, 4))
        blocked = (
            "casino" in query_words or {"free", "prize", "now"} <= set(query_words)
        ) != (n % 50 == 0)
        rows.append((f"{prefix}?{'&'.join(query_words)}", blocked))
        for itemset in (
            c for size in range(1, 5) for c in combinations(query_words, size)
        ):
            n_total[tokens := frozenset(f"query:{word}" for word in itemset)] += 1
            n_blocked[tokens] += blocked
    # "offer" occurs early in blocked URLs and equally often late in allowed ones: expect no rule.
    rows += [("https://a.test/offer", True), (f"{prefix}/offer", False)] * 20
    strong_rules = {s for s, n in n_blocked.items() if n >= 5 and n / n_total[s] >= 0.9}
    expected = {
        s for s in strong_rules if not any(s - {token} in strong_rules for token in s)
    }
    assert {len(s) for s in expected} == {1, 3}

    rules = mine_token_rules(
        create_local_df(spark, rows, LABELLED_SCHEMA), min_count=5
    ).collect()

    actual = {
        frozenset(rule.tokens): (rule.n_blocked, rule.confidence) for rule in rules
    }
    assert actual == {s: (n_blocked[s], n_blocked[s] / n_total[s]) for s in expected}


def test_mined_rules_are_identical_with_and_without_fp_growth(spark, monkeypatch):
    rng = random.Random(2)
    paths = ["/".join(rng.sample("bcdefghij", rng.randint(1, 7))) for _ in range(150)]
    rows = [(f"https://a.test/{path}", rng.random() < 0.6) for path in paths]
    labelled_df = create_local_df(spark, rows + rows[:20], LABELLED_SCHEMA)
    expected = sorted(mine_token_rules(labelled_df).collect())
    monkeypatch.setattr(url_filter, "FP_GROWTH_TOKENS", 0)

    assert sorted(mine_token_rules(labelled_df).collect()) == expected != []


def test_longest_matching_site_rule_applies_to_edge_case_urls(spark):
    site_rules = [
        ("net", "/", "block"),
        ("a.net", "/en/", "allow"),
        ("net", "/en/xy", "block"),
    ]
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?u=x://b.net/": ("a.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://É.A.NET/en/1\n2#top/": ("É.a.net", "/en/1\n2", "a.net/en/", "allow"),
        "http://a.net/EN/?q": ("a.net", "/EN/", "net/", "block"),
        "http://aa.net/en/": ("aa.net", "/en/", "net/", "block"),
        "http://a.net/en/xyz": ("a.net", "/en/xyz", "net/en/xy", "block"),
    }
    pages = create_local_df(
        spark, [(url, "old") for url in cases] * 2, "url string, verdict string"
    )
    empty_rules = mine_token_rules(create_local_df(spark, [], LABELLED_SCHEMA))
    site_rules = create_local_df(spark, site_rules, SITE_RULES_SCHEMA)

    rows = judge_urls(
        corpora.with_conflicting_columns(pages), site_rules, empty_rules
    ).collect()

    actual = Counter((r.url, (r.host, r.path, r.rule, r.verdict)) for r in rows)
    assert actual == Counter([*cases.items()] * 2)
    corpora.assert_columns_passed_through(rows)
    assert judge_urls(pages.limit(0), site_rules.limit(0), empty_rules).collect() == []
