"""Classify URLs using hand-written site rules and token rules mined from labelled URLs.

Token rules are class association rules (Liu, Hsu and Ma, 1998), mined with Spark's FP-growth, or
with a level-wise search when URLs have too many tokens for it. Both produce the same rules.
Site and token rules are DataFrames matched with equi-joins, so their number is not limited.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from cytoloom.llm.expressions import null_to_empty, with_struct_fields
from cytoloom.llm.rows import AliasedTable
from cytoloom.operators.skew import join_lookup
from cytoloom.session import get_shuffle_partitions
from cytoloom.workspace import cached, materialise, releases_scratch

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"

# Sentinel item that marks a blocked URL's transaction. It cannot collide with a token.
_BLOCKED_ITEM = "blocked"

# Maximum tokens per URL for FP-growth, which emits up to 2^n itemsets for a frequent n-token URL.
FP_GROWTH_TOKENS = 12


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing only ASCII."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct lowercase alphabetic tokens in order, e.g. ``host:shop`` or ``path:en``."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenize_part, (1, 2, 3), ("host", "path", "query")))
    )


@releases_scratch
def mine_token_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 2,
    min_confidence: float = 0.9,
    url_col: str = "url",
    label_col: str = "blocked",
) -> DataFrame:
    """Mine the token combinations that predict a blocked URL, using all labelled rows.

    Returns ``tokens``, ``n_blocked`` (the number of blocked URLs containing all of them),
    ``confidence`` (the fraction of matching URLs that are blocked) and ``index_token`` (the rarest
    token). A rule must meet ``min_support`` (a fraction of all rows), ``min_count`` and
    ``min_confidence``, and is pruned if it still qualifies with one token removed.

    All tokens of a URL are used, and rule length is unlimited. Rows with a null label are ignored
    and duplicate rows are counted. Input with no blocked URLs produces no rules.
    """
    df = AliasedTable(labelled, url=url_col, label=label_col).rows.filter(
        "label IS NOT NULL"
    )
    tokens = url_tokens("url")
    items = when(col("label").cast("boolean"), array_append(tokens, _BLOCKED_ITEM))
    with cached(df.select(items.otherwise(tokens).alias("items"))) as transactions:
        itemsets = _mine_frequent_itemsets(transactions, min_support, min_count)

    is_blocked = array_contains("items", _BLOCKED_ITEM)
    counts = itemsets.groupBy(
        sort_array(array_remove("items", _BLOCKED_ITEM)).alias("tokens")
    ).agg(
        F.max(when(is_blocked, col("freq"))).alias("n_blocked"),
        F.max(when(~is_blocked, col("freq"))).alias("n_urls"),
    )
    rules = counts.select(
        "tokens", "n_blocked", expr("n_blocked / n_urls AS confidence")
    )
    meets_thresholds = (col("confidence") >= min_confidence) & (
        col("n_blocked") >= min_count
    )
    rules = materialise(rules.filter(meets_thresholds))

    subsets = rules.withColumn("token", explode("tokens"))
    subsets = subsets.withColumn("others", array_remove("tokens", col("token")))
    parent_rules = rules.select(
        col("tokens").alias("others"), lit(True).alias("redundant")
    )
    token_counts = itemsets.filter(size("items") == 1).selectExpr(
        "items[0] AS token", "freq"
    )
    subsets = join_lookup(
        join_lookup(subsets, parent_rules, ["others"], "left"), token_counts, ["token"]
    )
    rules = subsets.groupBy(*rules.columns).agg(
        F.min(struct("freq", "token")).token.alias("index_token"),
        count("redundant").alias("n_shorter"),
    )
    return materialise(rules.filter("n_shorter = 0").drop("n_shorter"))


@releases_scratch
def judge_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    token_rules: DataFrame,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``token_rule`` and ``confidence``.

    A site rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path
    prefix. The longest match sets the verdict and is reported in ``rule``; ties resolve to
    ``block``. If no site rule matches, a URL is blocked if it contains all tokens of a token rule,
    and allowed otherwise. ``token_rule`` is the matching token rule with the highest confidence.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Each distinct
    URL is matched once, without truncation. Other columns pass through unless an output column
    has the same name.
    """
    aliased = AliasedTable(pages, url=url_col)
    df = aliased.rows.withColumn("address", null_to_empty("url"))
    urls = materialise(df.select("address").distinct())
    matches = _match_site_rules(urls, site_rules).unionByName(
        _match_token_rules(urls, token_rules), allowMissingColumns=True
    )
    best_matches = matches.groupBy("address").agg(
        *(F.max(name).alias(name) for name in ("site", "mined"))
    )
    token_verdict = when(isnull("mined"), "allow").otherwise("block")
    output_cols = {
        "host": url_host("address"),
        "path": url_path("address"),
        "rule": col("site.rule"),
        "verdict": coalesce("site.verdict", token_verdict),
        "token_rule": array_join("mined.tokens", " "),
        "confidence": col("mined.confidence"),
    }
    df = join_lookup(df, materialise(best_matches), ["address"], "left").withColumns(
        output_cols
    )
    return aliased.restore(df, *output_cols)


@releases_scratch
def _mine_frequent_itemsets(
    transactions: DataFrame, min_support: float, min_count: int
) -> DataFrame:
    """Return ``items`` and ``freq`` for at least the itemsets needed to build or prune rules."""
    n_rows = transactions.count()
    # Subtract 0.5 so that rounding cannot raise the minimum count that FP-growth derives.
    support = max(min_support, (min_count - 0.5) / max(n_rows, min_count))
    min_freq = math.ceil(support * n_rows)
    urls = transactions.groupBy(array_remove("items", _BLOCKED_ITEM).alias("own")).agg(
        count("*").alias("n_urls"),
        count_if(array_contains("items", _BLOCKED_ITEM)).alias("n_blocked"),
    )
    urls = materialise(urls)
    if not urls.filter(size("own") > FP_GROWTH_TOKENS).isEmpty():
        return _mine_itemsets_levelwise(urls, min_freq)
    fp_growth = FPGrowth(
        minSupport=support, numPartitions=get_shuffle_partitions(urls.sparkSession)
    )
    return materialise(fp_growth.fit(transactions).freqItemsets)


def _mine_itemsets_levelwise(urls: DataFrame, least: int) -> DataFrame:
    """Mine itemsets that occur in ``least`` or more blocked URLs, adding one token per level.

    An itemset is not extended if it occurs only in blocked URLs, or if removing one of its tokens
    leaves its support unchanged (Bastide et al., 2000). Every superset then has the same confidence
    as an itemset one token shorter, and would be pruned. A long, heavily duplicated URL therefore
    generates candidates only up to its token pairs.
    """
    urls = materialise(urls.withColumn("url", monotonically_increasing_id()))
    url_itemsets = urls.select(
        "url", "n_urls", "n_blocked", explode("own").alias("token")
    )
    url_itemsets = url_itemsets.withColumn("tokens", array("token")).drop("token")
    levels = [_count_itemsets(url_itemsets, least)]
    while not (frontier := levels[-1].filter("n_blocked < n_urls")).isEmpty():
        url_itemsets, counts = _extend_itemsets(url_itemsets, frontier, least)
        levels.append(counts)
    counts = reduce(DataFrame.unionByName, levels)
    blocked_counts = counts.select(array_append("tokens", _BLOCKED_ITEM), "n_blocked")
    return materialise(
        counts.select("tokens", "n_urls").union(blocked_counts).toDF("items", "freq")
    )


@releases_scratch
def _extend_itemsets(
    holders: DataFrame, growing: DataFrame, least: int
) -> tuple[DataFrame, DataFrame]:
    """Extend the itemsets in ``growing`` by one token, given the URL-itemset pairs in ``holders``.

    Returns the next level's URL-itemset pairs and the counts of its rule candidates.
    """
    holders = join_lookup(holders, growing.select("tokens"), ["tokens"], "semi")
    prefix = F.slice("tokens", 1, size("tokens") - 1).alias("stem")
    last_tokens = collect_list(element_at("tokens", -1)).alias("ends")
    prefix_groups = materialise(
        holders.groupBy("url", "n_urls", "n_blocked", prefix).agg(last_tokens)
    )
    pairs = prefix_groups.withColumn("a", explode("ends")).withColumn(
        "b", explode("ends")
    )
    extended_tokens = concat("stem", array("a", "b")).alias("tokens")
    holders = pairs.filter("a < b").select(
        "url", "n_urls", "n_blocked", extended_tokens
    )

    counts = _count_itemsets(holders, least)
    subsets = counts.withColumn("token", explode("tokens"))
    subsets = subsets.withColumn("others", array_remove("tokens", col("token")))
    parent_counts = growing.selectExpr("tokens AS others", "n_urls AS n_with_others")
    subsets = join_lookup(subsets, parent_counts, ["others"]).filter(
        "n_urls < n_with_others"
    )
    candidates = subsets.groupBy(*counts.columns).count().filter("count = size(tokens)")
    return holders, materialise(candidates.drop("count"))


def _count_itemsets(holders: DataFrame, least: int) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_urls", "n_blocked")]
    return materialise(
        holders.groupBy("tokens").agg(*sums).filter(col("n_blocked") >= least)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Join URLs to site rules on host suffixes, up to the most domain labels in any rule."""
    rules = site_rules.selectExpr("host AS suffix", "path AS start", "verdict")
    ((max_labels,),) = rules.agg(F.max(size(split("suffix", r"\.")))).collect()
    hosts = with_struct_fields(urls, struct(url_host("address").alias("host")))
    suffixes = [
        substring_index("host", ".", -n) for n in range(1, (max_labels or 1) + 1)
    ]
    hosts = hosts.withColumn("suffix", explode(array_distinct(array(*suffixes))))
    candidates = join_lookup(hosts, rules, ["suffix"]).withColumn(
        "rule", concat("suffix", "start")
    )
    matches = candidates.filter(startswith(url_path("address"), "start"))
    site = struct(length("rule").alias("length"), "verdict", "rule")
    return matches.select("address", site.alias("site"))


def _match_token_rules(urls: DataFrame, token_rules: DataFrame) -> DataFrame:
    """Match token rules via an inverted index, checking only rules indexed by a URL's tokens."""
    tokens = with_struct_fields(urls, struct(url_tokens("address").alias("own")))
    tokens = tokens.withColumn("index_token", explode("own"))
    candidates = join_lookup(tokens, token_rules, ["index_token"])
    matches = candidates.filter(size(array_except("tokens", "own")) == 0)
    return matches.select(
        "address", struct("confidence", "n_blocked", "tokens").alias("mined")
    )
