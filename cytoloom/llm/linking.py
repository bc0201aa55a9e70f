"""Exact connected groups from buckets of candidates, without listing all pairs of a bucket.

Entries that share a bucket may be linked, and a costly check decides. First every entry is checked
against one pivot of its bucket, which connects a family of near copies with about one check per
member. Then only the pairs that still lie in different groups are checked. A pair that is never
looked at is connected anyway, so the groups are those that checking all pairs would give.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cytoloom.llm.expressions import let
from cytoloom.llm.rows import hash_block_id, estimate_num_blocks
from cytoloom.operators.components import connected_components, relabel
from cytoloom.operators.skew import (
    SAMPLES_PER_TASK,
    MAX_SALTED_KEYS,
    choose_lookup_join,
    join_lookup,
    get_max_group_rows,
    salted_join,
)
from cytoloom.workspace import materialise, releases_scratch

# A bucket with more entries is cut into tiles, which different tasks compare.
TILE_ENTRIES = 500

# A block of texts is held in one row and searched from its start, so both of its sizes are bounded.
BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 4096

# A task is given about so many pairs of texts to judge at most.
TASK_PAIRS = 20_000


def add_bucket_pivots(
    postings: DataFrame, *summaries: Column, weight: Column | int = 1
) -> DataFrame:
    """The postings (``bucket``, ``entry``) that share their bucket, with its least as ``pivot``.

    ``summaries`` are further aggregates over the bucket to add. ``weight`` tells for how many
    members a posting stands; one that stands for several shares its bucket even if it is alone.
    """
    buckets = postings.groupBy("bucket").agg(
        F.sum(lit(weight)).alias("_n"), F.min("entry").alias("pivot"), *summaries
    )
    return join_lookup(
        postings, materialise(buckets.filter("_n > 1").drop("_n")), ["bucket"]
    )


@releases_scratch
def followers(postings: DataFrame, n_tasks: int) -> DataFrame:
    """The postings (``bucket``, ``member``) of all but one member of each bucket, its ``pivot``.

    They are ``crowded`` if their bucket has several, and ``large`` if it may outgrow a tile. This
    takes a single shuffle, and so suits postings that are mostly alone. Buckets that stand out in a
    sample bypass it and take their pivot from that sample, so none has to fit one task.
    """
    share = min(1.0, SAMPLES_PER_TASK / get_max_group_rows(postings))
    probes = postings.sample(share, 0).groupBy("bucket")
    hot = probes.agg(F.min("member").alias("pivot"), count("*").alias("n")).filter(
        "n > 2"
    )
    hot = materialise(hot.orderBy(desc("n")).limit(MAX_SALTED_KEYS))

    bucket = Window.partitionBy("bucket")
    others = postings.join(broadcast(hot), "bucket", "anti").repartition(
        n_tasks, "bucket"
    )
    totals = {"pivot": F.min("member").over(bucket), "n": count("*").over(bucket)}
    led = others.withColumns(totals).withColumn("large", col("n") > TILE_ENTRIES)
    if not hot.isEmpty():
        bypassing = postings.join(broadcast(hot), "bucket")
        led = led.unionByName(bypassing.withColumn("large", lit(True)))
    led = led.filter("member != pivot")
    return materialise(
        led.selectExpr("bucket", "member", "pivot", "n > 2 AS crowded", "large")
    )


def find_small_bucket_candidate_pairs(
    postings: DataFrame, may_link: Callable[[Column, Column], Column], n_tasks: int
) -> DataFrame:
    """The ``open_pairs`` of buckets that each fit a tile, with nothing stored."""
    rows = postings.select("bucket", struct("entry", "component").alias("a"))
    paired = _filter_rows_with_candidates(rows, rows, ["bucket"], may_link).repartition(
        n_tasks, "bucket"
    )
    buckets = paired.groupBy("bucket").agg(collect_list("a").alias("postings"))
    everyone = col("postings")

    def pair_all(common: Column, outsiders: Column) -> Column:
        def pair(a: Column) -> Column:
            others = when(a.component == common, outsiders).otherwise(everyone)
            return struct(
                a.alias("a"), _filter_candidates(a, others, may_link).alias("partners")
            )

        return F.filter(
            transform(everyone, pair), lambda found: size(found.partners) > 0
        )

    def around(common: Column) -> Column:
        outsiders = F.filter(everyone, lambda posting: posting.component != common)
        return let(outsiders, lambda bound: pair_all(common, bound))

    # A component that holds most of a bucket is its median.
    median = get(sort_array(everyone.component), shiftright(size(everyone), 1))
    return buckets.select(inline(let(median, around)))


def find_candidate_pairs(
    postings: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Postings ``a`` with ``partners``: those of its ``bucket`` that differ in ``component``.

    Partners also pass ``may_link``, a cheap, symmetric test of two entries, so a pair is listed at
    both of its ends. A posting has one row for each tile in which it has a partner. The postings of
    a bucket's largest component have tiles of their own, and never meet each other.
    """
    parts = postings.groupBy("bucket", "component").count()
    buckets = parts.groupBy("bucket").agg(
        F.max(struct("count", "component")).component.alias("largest"),
        ceil(F.max("count") / TILE_ENTRIES).alias("n_inner"),
        ceil((F.sum("count") - F.max("count")) / TILE_ENTRIES).alias("n_outer"),
    )
    rows = join_lookup(postings, materialise(buckets.filter("n_outer > 0")), ["bucket"])
    a = struct("entry", "component").alias("a")
    in_largest = expr("a.component = largest")
    rows = materialise(rows.select("bucket", "largest", "n_inner", "n_outer", a))

    # The tiles of the largest component are numbered below zero.
    lot = xxhash64("a")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    own_tile = when(in_largest, -1 - pmod(lot, n_inner)).otherwise(pmod(lot, n_outer))
    tiled = rows.select("bucket", own_tile.alias("tile"), "a")
    tiles = tiled.groupBy("bucket", "tile").agg(collect_list("a").alias("others"))
    reach = sequence(when(in_largest, 0).otherwise(-n_inner), n_outer - 1)
    probes = rows.select("bucket", explode(reach).alias("tile"), "a")
    probes = _filter_rows_with_candidates(probes, tiled, ["bucket", "tile"], may_link)
    met = probes.join(tiles.hint("merge"), ["bucket", "tile"])
    found = struct(
        "a", _filter_candidates(col("a"), col("others"), may_link).alias("partners")
    )
    return met.select(
        inline(F.filter(array(found), lambda one: size(one.partners) > 0))
    )


def _filter_rows_with_candidates(
    rows: DataFrame,
    others: DataFrame,
    key: list[str],
    may_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """The ``rows`` whose posting ``a`` has a partner among the ``others`` of the same ``key``.

    In a large corpus, most postings share their bucket only by chance. A semi join rules them out
    in generated code, many times faster than the lambdas that list the partners of the rest.
    """
    a, b = col("own.a"), col("other.a")
    # Reading both postings whole keeps the two sides alike, so that one shuffle can serve both.
    are_partners = (a.component != b.component) & may_link(a.entry, b.entry) & (a != b)
    same_key = [col(f"own.{name}") == col(f"other.{name}") for name in key]
    others = others.hint("merge").alias("other")
    return rows.alias("own").join(others, [*same_key, are_partners], "semi")


def _filter_candidates(
    a: Column, others: Column, may_link: Callable[[Column, Column], Column]
) -> Column:
    return F.filter(
        others, lambda b: (a.component != b.component) & may_link(a.entry, b.entry)
    )


@releases_scratch
def listed_links(
    lists: DataFrame, texts: DataFrame, is_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """The ``src`` and ``dst`` whose texts pass ``is_link``, from rows of ``src`` and its ``dsts``.

    ``texts`` is a table of vertex and text, and is cut into blocks. A text travels once to each
    block that has some of its candidates, where a join would send it once for each of them. A pair
    is judged once, however many lists of its ``src`` repeat it.
    """
    texts = texts.toDF("vertex", "text")
    weight = greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_TEXTS))
    n_blocks = estimate_num_blocks(texts, weight, BLOCK_BYTES)
    held = collect_list(struct("vertex", "text"))
    blocks = texts.groupBy(hash_block_id(n_blocks, "vertex").alias("block"))
    blocks = blocks.agg(held.vertex.alias("vertices"), held.text.alias("texts"))

    merged = array_distinct(flatten(collect_list("dsts"))).alias("dsts")
    lists = lists.filter(size("dsts") > 0).groupBy("src").agg(merged)
    lists = lists.join(texts.toDF("src", "text").hint("merge"), "src")
    visited = array_distinct(
        transform("dsts", lambda dst: hash_block_id(n_blocks, dst))
    )
    here = F.filter("dsts", lambda dst: hash_block_id(n_blocks, dst) == col("block"))
    visits = materialise(
        lists.withColumn("block", explode(visited)).withColumn("dsts", here)
    )

    # A block is repeated for as many tasks as the texts and the pairs of its visitors need.
    n_shares = greatest(
        F.sum(weight) / BLOCK_BYTES,
        F.sum(size("dsts")) / TASK_PAIRS,
        lit(lists.sparkSession.sparkContext.defaultParallelism / n_blocks),
    )
    shares = materialise(visits.groupBy("block").agg(ceil(n_shares).alias("n_shares")))
    join = choose_lookup_join(shares)
    n_tasks = estimate_num_blocks(shares, "n_shares", 1)

    def deal(rows: DataFrame, share: Column) -> DataFrame:
        rows = join(rows, shares, ["block"]).withColumn("share", share).drop("n_shares")
        return rows.repartition(n_tasks, "block", "share")

    def links_of(visitor: Column) -> Column:
        def is_linked(dst: Column) -> Column:
            text = element_at("texts", array_position("vertices", dst).cast("int"))
            return let(text, lambda other: is_link(visitor.text, other))

        linked = F.filter(visitor.dsts, is_linked)
        return transform(
            linked, lambda dst: struct(visitor.src.alias("src"), dst.alias("dst"))
        )

    visits = deal(visits, pmod(xxhash64("block", "src"), "n_shares")).groupBy(
        "block", "share"
    )
    visits = visits.agg(collect_list(struct("src", "text", "dsts")).alias("visitors"))
    blocks = deal(blocks, explode(sequence(lit(0), col("n_shares") - 1)))
    met = visits.join(blocks.hint("merge"), ["block", "share"])
    return materialise(met.select(inline(flatten(transform("visitors", links_of)))))


def with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` from a table of vertex and value; ``src`` may be hot."""
    halves = salted_join(pairs, values.toDF("src", "src_value"), ["src"])
    return halves.join(values.toDF("dst", "dst_value").hint("merge"), "dst")


@releases_scratch
def merge_components(
    labels: DataFrame, links: DataFrame, *, built_ins_only: bool = False
) -> DataFrame:
    """The ``vertex`` and ``component`` table after further ``links`` between vertices."""
    if links.isEmpty():
        return labels
    join = choose_lookup_join(labels)
    between = relabel(relabel(links, "src", labels, join), "dst", labels, join)
    merged = connected_components(between, built_ins_only=built_ins_only)
    return materialise(relabel(labels, "component", merged).union(merged).distinct())
