"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (2012). Texts with the same set size
and prefix form a group, the filters of Xiao et al. (2008) run once per pair of groups, and only
the pairs that pass are expanded into members and verified.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    md5,
    octet_length,
    posexplode,
    size,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from cytoloom.llm.expressions import null_to_empty
from cytoloom.llm.linking import (
    merge_components,
    find_candidate_pairs,
    add_bucket_pivots,
    with_values,
)
from cytoloom.llm.rows import (
    ROW_ID_COLUMNS,
    AliasedTable,
    estimate_num_blocks,
    identify,
)
from cytoloom.llm.shingle_sets import (
    BLOCK_BYTES,
    PARITY_WORDS,
    build_ordered_shingle_sets,
)
from cytoloom.operators.components import connected_components, relabel
from cytoloom.operators.skew import join_lookup
from cytoloom.session import get_shuffle_partitions
from cytoloom.workspace import materialise, releases_scratch

DEFAULT_JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5


@releases_scratch
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``component_size``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct sequences of ``shingle_words`` words, or all its words as one shingle if it has fewer.
    Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id``
    is the minimum id in the connected component. No link is missed; shingles are compared by their
    64-bit hashes.

    Null or blank text has an empty set and is never linked. Long texts are not truncated. Rows with
    the same id are treated as separate documents. Null ids sort last when choosing the minimum.
    Other columns are ignored, and empty input returns an empty result.
    """
    rows = identify(
        AliasedTable(docs, id=id_col, text=text_col).rows.select("id", "text")
    )
    return _rank_rows_with_components(rows, threshold, shingle_words).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        "component_size",
    )


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each component from ``near_duplicate_groups``.

    All columns pass through. If that row is repeated, only one copy is kept.
    """
    aliased = AliasedTable(docs, id=id_col, text=text_col)
    rows = identify(aliased.rows)
    duplicates = (
        _rank_rows_with_components(rows, threshold, shingle_words)
        .filter("rank != first")
        .select(*ROW_ID_COLUMNS)
    )
    return aliased.restore(
        join_lookup(rows, materialise(duplicates), ROW_ID_COLUMNS, "anti")
    )


@releases_scratch
def _rank_rows_with_components(
    rows: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each row's set ``size``, its ``rank`` and its component's minimum rank (``first``).

    ``rows`` must already have the row id columns added by ``identify``.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and shingle_words be positive")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    rows = rows.withColumn("text", null_to_empty("text"))
    metadata_cols = [
        unhex(md5("text")).alias("digest"),
        octet_length("text").alias("n_bytes"),
    ]
    row_metadata = materialise(rows.select(*ROW_ID_COLUMNS, "id", *metadata_cols))
    n_blocks = estimate_num_blocks(row_metadata, "n_bytes", BLOCK_BYTES)
    n_blocks = max(n_blocks, get_shuffle_partitions(rows.sparkSession))
    sets = materialise(
        build_ordered_shingle_sets(
            rows.select("text"), n_blocks, shingle_words, exact_threshold
        )
    )

    texts = sets.filter("size > 0").select(
        "digest", "size", col("text_id").alias("component")
    )
    texts = materialise(
        relabel(texts, "component", _find_set_components(sets, exact_threshold))
    )
    rank = struct(isnull("id").alias("unnamed"), "id", "copy")
    ranked_rows = materialise(
        join_lookup(row_metadata, texts, ["digest"], "left").withColumn("rank", rank)
    )
    components = ranked_rows.filter("size > 0").groupBy("component")
    components = components.agg(
        F.min("rank").alias("first"), count("*").alias("n_rows")
    )
    ranked_rows = join_lookup(
        ranked_rows, materialise(components.filter("n_rows > 1")), ["component"], "left"
    )
    return ranked_rows.withColumns(
        {
            "size": zeroifnull("size"),
            "first": coalesce("first", "rank"),
            "component_size": coalesce("n_rows", lit(1)),
        }
    )


@releases_scratch
def _find_set_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``vertex`` and ``component`` for every text id with at least one link."""
    sets = sets.filter(size("prefix") > 0).withColumn(
        "group", xxhash64("size", "prefix")
    )
    members = materialise(sets.select("group", "text_id", "n_own", "parity"))
    groups = sets.groupBy("group", "size", "n_own", "prefix").agg(
        F.min("text_id").alias("leader"), count("*").alias("n_members")
    )
    groups = materialise(groups)
    postings = materialise(_build_prefix_index(groups, threshold))

    # Compare each member with its group's leader and the leaders of its prefix buckets' pivots.
    leader_pairs = postings.filter(_passes_length_filter(col("pivot"), col("entry")))
    leader_pairs = leader_pairs.select("entry.group", "pivot.leader").union(
        groups.select("group", "leader")
    )
    pairs = join_lookup(members, materialise(leader_pairs.distinct()), ["group"])
    labels = connected_components(
        _verify_candidate_pairs(pairs.select("leader", "text_id"), sets, threshold)
    )

    # A group may now span several components, so pair and expand its subgroups separately.
    members = members.withColumn("component", col("text_id"))
    members = materialise(relabel(members, "component", labels))
    pairs = materialise(_find_candidate_subgroup_pairs(postings, members, threshold))
    if pairs.isEmpty():
        return labels
    for side in "ab":
        side_members = members.select("group", "text_id", "component")
        side_members = side_members.toDF(f"{side}_group", side, f"{side}_part")
        pairs = pairs.join(side_members, [f"{side}_group", f"{side}_part"])
    return merge_components(
        labels, _verify_candidate_pairs(pairs.select("a", "b"), sets, threshold)
    )


def _build_prefix_index(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of group prefixes, pruning entries that cannot match any other.

    The overlap of two sets is at most the number of shingles remaining from their first shared one.
    This gives an upper bound, ``reach``, on the size of a matching set, which combines the length
    and positional filters. A group with several members is also a candidate for itself, because
    two members may match each other without matching the leader.
    """
    numerator, denominator = threshold.as_integer_ratio()
    rows = groups.select("*", posexplode("prefix").alias("position", "bucket"))
    max_match_size = expr(
        f"({numerator + denominator} * (size - n_own - position)) DIV {numerator} - size"
    )
    entry = struct(
        (-max_match_size).alias("order"),
        "group",
        "leader",
        "size",
        max_match_size.alias("reach"),
    )
    bucket_bounds = struct(
        F.min("entry.size").alias("size"), F.max("entry.reach").alias("reach")
    )
    postings = rows.select("bucket", entry.alias("entry"), "n_members")
    postings = add_bucket_pivots(
        postings, bucket_bounds.alias("best"), weight=col("n_members")
    )
    return postings.filter(_passes_length_filter(col("entry"), col("best"))).drop(
        "best", "n_members"
    )


def _passes_length_filter(left: Column, right: Column) -> Column:
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _find_candidate_subgroup_pairs(
    postings: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of subgroups that are in different components and may still contain a link.

    The symmetric difference of two sets includes the shingles unique to each text, plus at least
    one more per differing bitmap bit (Sandes, Teodoro and Melo, 2020). This prunes variants of a
    text that are equally similar to it but not similar enough to each other. For a subgroup, only
    the bits on which all members agree are used.
    """
    numerator, denominator = threshold.as_integer_ratio()
    word_indices = range(PARITY_WORDS)
    parity_words = [col("parity")[k] for k in word_indices]
    in_all = array(*map(bit_and, parity_words))
    in_any = array(*map(bit_or, parity_words))
    bits = struct("n_own", in_all.alias("in_all"), in_any.alias("in_any")).alias("bits")
    subgroups = materialise(members.groupBy("group", "component", "n_own").agg(bits))

    def count_unmatched(left: Column, right: Column) -> Column:
        unmatched_bits = [
            left.in_all[k].bitwiseAND(bitwise_not(right.in_any[k]))
            for k in word_indices
        ]
        return left.n_own + sum(map(bit_count, unmatched_bits))

    def is_candidate(left: Column, right: Column) -> Column:
        min_difference = count_unmatched(left.bits, right.bits) + count_unmatched(
            right.bits, left.bits
        )
        within_bound = (numerator + denominator) * min_difference <= (
            denominator - numerator
        ) * (left["size"] + right["size"])
        return _passes_length_filter(left, right) & within_bound

    postings = postings.select("bucket", "entry", "entry.group").join(
        subgroups, "group"
    )
    postings = postings.withColumn("entry", col("entry").withField("bits", col("bits")))
    pair_cols = [
        f"{side}.{field}" for side in "ab" for field in ("entry.group", "component")
    ]
    pairs = find_candidate_pairs(postings, is_candidate).select(
        "a", explode("partners").alias("b")
    )
    pairs = pairs.filter("a.component < b.component").select(*pair_cols)
    return pairs.toDF("a_group", "a_part", "b_group", "b_part").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the text id pairs whose Jaccard similarity meets the threshold.

    Shingles unique to one text cannot be in an intersection, so only ``shared`` ones are compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    pairs = materialise(pairs.toDF("src", "dst").filter("src != dst"))
    pairs = with_values(pairs, sets.select("text_id", struct("size", "shared")))
    overlap = size(array_intersect("src_value.shared", "dst_value.shared")).cast(
        "bigint"
    )
    meets_threshold = (numerator + denominator) * overlap >= numerator * expr(
        "src_value.size + dst_value.size"
    )
    return materialise(pairs.filter(meets_threshold).select("src", "dst"))
