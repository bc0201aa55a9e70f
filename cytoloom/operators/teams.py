"""Researcher collaboration: teams per sample, pairs, connected components and name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from cytoloom.functions.text import clean_name
from cytoloom.operators.attribution import explode_researchers
from cytoloom.operators.components import connected_components, relabel
from cytoloom.operators.skew import join_lookup
from cytoloom.workspace import materialise

# Approximate names per tile side in the team self-join. Tiling spreads large teams across tasks.
TILE_NAMES = 256


def get_team_members(experiments: DataFrame) -> DataFrame:
    """Return each sample's distinct, non-empty researcher names across all its experiment rows."""
    names = explode_researchers(experiments.select("sample_id", "researchers"))
    return names.filter(isnotnull("sample_id") & (col("researcher") != "")).distinct()


def get_normalised_team_members(experiments: DataFrame) -> DataFrame:
    """Like ``get_team_members``, but split on every semicolon and normalise each name."""
    names = explode_researchers(
        experiments.select("sample_id", "researchers"), separator=";"
    )
    valid_names = names.filter(isnotnull("sample_id") & col("researcher").rlike(r"\S"))
    return valid_names.withColumn("researcher", clean_name("researcher")).distinct()


def aggregate_researcher_pairs(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``n_samples`` and total ``n_valid`` for each pair of researchers sharing samples.

    Every generated pair appears in the result. Samples with the same team are aggregated first,
    so a team's pairs are generated once regardless of how many samples list it.
    """
    signature = struct(
        count("*").alias("size"),
        *[bit_xor(xxhash64(lit(seed), "researcher")) for seed in (1, 2)],
    )
    signatures = members.groupBy("sample_id").agg(signature.alias("signature"))
    teams = signatures.join(counts, "sample_id", "left").groupBy("signature")
    teams = teams.agg(
        F.min("sample_id").alias("sample_id"),
        count("*").alias("n_samples"),
        F.sum(zeroifnull("n_valid")).alias("n_valid"),
    ).withColumn("n_tiles", ceil(col("signature.size") / TILE_NAMES))
    team_members = join_lookup(
        members, materialise(teams.drop("signature")), ["sample_id"]
    )

    member_tile = pmod(xxhash64("researcher"), col("n_tiles"))
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    left = team_members.select("*", member_tile.alias("row"), all_tiles.alias("column"))
    right = team_members.select(
        "sample_id",
        col("researcher").alias("researcher_b"),
        all_tiles.alias("row"),
        member_tile.alias("column"),
    )
    pairs = left.withColumnRenamed("researcher", "researcher_a").join(
        right.hint("merge"), ["sample_id", "row", "column"]
    )
    pairs = pairs.filter("researcher_a < researcher_b").groupBy(
        "researcher_a", "researcher_b"
    )
    return pairs.agg(
        F.sum("n_samples").alias("n_samples"), F.sum("n_valid").alias("n_valid")
    )


def add_connected_components(members: DataFrame) -> DataFrame:
    """Add ``group``, the connected component of researchers linked by shared samples.

    An edge from each name to its team's minimum name connects the team without generating all
    pairs. ``is_leader`` flags the row with that minimum name in each sample.
    """
    leaders = members.groupBy("sample_id").agg(F.min("researcher").alias("group"))
    edges = materialise(join_lookup(members, leaders, ["sample_id"]))
    components = connected_components(
        edges.selectExpr("researcher AS src", "group AS dst")
    )
    edges = edges.withColumn("is_leader", col("researcher") == col("group"))
    return relabel(edges, "group", components)


def find_name_variants(names: DataFrame) -> DataFrame:
    """Return all pairs of names with an edit distance of at most 1 after normalisation.

    ``names`` has one row per ``researcher``, with ``n_listings``.
    """
    spellings = names.filter(col("researcher").rlike(r"\S"))
    spellings = materialise(spellings.withColumn("form", clean_name("researcher")))
    normalised = spellings.select("form").distinct()
    exact_matches = normalised.selectExpr(
        "form AS form_a", "form AS form_b", "0L AS n_edits"
    )
    fuzzy_matches = _find_one_edit_pairs(normalised).selectExpr(
        "form_a", "form_b", "1L AS n_edits"
    )

    spelling = struct("researcher", "n_listings")
    pairs = (
        exact_matches.union(fuzzy_matches)
        .join(
            spellings.select(col("form").alias("form_a"), spelling.alias("a")), "form_a"
        )
        .join(
            spellings.select(col("form").alias("form_b"), spelling.alias("b")), "form_b"
        )
        .filter("n_edits = 1 OR a < b")
    )
    return pairs.selectExpr(
        "least(a, b).researcher AS name_a",
        "greatest(a, b).researcher AS name_b",
        "n_edits",
        "least(a, b).n_listings AS n_listings_a",
        "greatest(a, b).n_listings AS n_listings_b",
    )


def _find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Return the distinct pairs of normalised names with an edit distance of exactly 1.

    Such names share the prefix before the edit and the suffix after it. Using that context as the
    join key pairs only true matches, so the cost scales with the size of the result.
    """
    char_positions = names.withColumn("at", explode(sequence(lit(1), length("form"))))
    gap_positions = names.withColumn(
        "at", explode(sequence(lit(1), length("form") + 1))
    )
    char_contexts = char_positions.select("form", _edit_context_hash(width=1))
    gap_contexts = gap_positions.select("form", _edit_context_hash(width=0))
    # Force a sort-merge join: the planner underestimates exploded rows and would broadcast them.
    candidates = (
        char_contexts.union(gap_contexts).toDF("form_b", "context").hint("merge")
    )
    pairs = char_contexts.toDF("form_a", "context").join(candidates, "context")
    pairs = pairs.filter("(length(form_a), form_a) > (length(form_b), form_b)")
    pairs = pairs.select("form_a", "form_b").distinct()
    return pairs.filter(levenshtein("form_a", "form_b", 1) == 1)


def _edit_context_hash(width: int) -> Column:
    """Hash the prefix and suffix surrounding the ``width`` characters at position ``at``."""
    return expr(
        f"xxhash64(at, left(form, at - 1), substr(form, at + {width})) AS context"
    )
