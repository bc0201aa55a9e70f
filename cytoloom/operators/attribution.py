"""Attribute each sample's valid measurements to the researchers listed on it."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, explode, split

from cytoloom.functions.text import strip
from cytoloom.operators.gating import flag_valid
from cytoloom.operators.ranking import add_row_numbers

# Delimiter between researcher names; a semicolon with no following space is part of a name.
NAME_SEPARATOR = "; "


def split_researchers(separator: str = NAME_SEPARATOR) -> Column:
    """Split ``researchers`` into an array, keeping names verbatim, even if empty or duplicated."""
    return split(strip("researchers"), re.escape(separator))


def explode_researchers(
    experiments: DataFrame, separator: str = NAME_SEPARATOR
) -> DataFrame:
    """Return one row per listed name, in column ``researcher``. A null list produces no rows."""
    names = explode(split_researchers(separator))
    return experiments.withColumn("researcher", names).drop("researchers")


def count_listings(
    experiments: DataFrame, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Count how often each researcher is listed per ``by`` group, as ``n_listings``.

    Pre-aggregating avoids fan-out in the later join when a sample has many experiment rows.
    """
    listings = explode_researchers(experiments.select(*by, "researchers"))
    return listings.groupBy(*by, "researcher").agg(count("*").alias("n_listings"))


def count_valid_rows(
    flagged: DataFrame, by: Sequence[Column | str] = ("sample_id",)
) -> DataFrame:
    """Return ``n_rows`` and ``n_valid`` per group, including groups where ``n_valid`` is 0."""
    return flagged.groupBy(*by).agg(
        count("*").alias("n_rows"), count_if("is_valid").alias("n_valid")
    )


def attribute_counts(listings: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``credit``, the listing count times the valid row count. Drop unmatched samples."""
    credit = col("n_listings") * col("n_valid")
    return listings.join(counts, "sample_id").withColumn("credit", credit)


def sum_by_researcher(attributed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each researcher's credit as ``n_measurements``, optionally per ``by`` group."""
    return attributed.groupBy(*by, "researcher").agg(
        F.sum("credit").alias("n_measurements")
    )


def leaderboard_order() -> list[Column]:
    """Return the sort keys: measurement count descending, then name in code point order."""
    return [desc("n_measurements"), asc("researcher")]


def rank_leaderboard(totals: DataFrame) -> DataFrame:
    """Sort the totals in leaderboard order and add the 1-based rank as ``place``."""
    return add_row_numbers(totals, leaderboard_order(), "place").orderBy("place")


def leaderboard_from_counts(experiments: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the leaderboard from per-sample ``n_valid`` counts."""
    return rank_leaderboard(
        sum_by_researcher(attribute_counts(count_listings(experiments), counts))
    )


def researcher_leaderboard(
    experiments: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Rank researchers by valid measurements.

    Measurements are counted per sample before the join to avoid shuffling individual rows.
    """
    return leaderboard_from_counts(
        experiments, count_valid_rows(flag_valid(measurements))
    )
