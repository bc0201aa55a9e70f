"""Jobs that analyse leaderboard credit, researcher activity and collaboration."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    zeroifnull,
)

from cytoloom.functions.times import utc_date, utc_midnight, utc_month
from cytoloom.operators import teams
from cytoloom.operators.attribution import (
    attribute_counts,
    leaderboard_from_counts,
    leaderboard_order,
    count_listings,
    rank_leaderboard,
    researcher_leaderboard,
    sum_by_researcher,
    count_valid_rows,
)
from cytoloom.operators.gating import flag_valid, in_gate, latest_events
from cytoloom.operators.ranking import top_n_per_group
from cytoloom.operators.skew import join_lookup
from cytoloom.session import create_local_df
from cytoloom.sources.arrivals import file_id, file_id_filter, list_file_ids
from cytoloom.sources.catalog import read_table, table_path
from cytoloom.sources.versioned import AppendTable
from cytoloom.views import sample_counts
from cytoloom.workspace import materialise, resolve_output_folder, releases_scratch

# A row with null n_valid is a per-file watermark: rows loaded before loaded_date have been counted,
# or the whole file if loaded_date is null.
STORED_COUNTS_SCHEMA = (
    "file_id bigint, loaded_date date, sample_id string, n_valid bigint"
)


def count_new_files(
    counts_table: AppendTable,
    measurements: DataFrame,
    current_file_ids: set[int],
    before: date | None = None,
) -> None:
    """Append counts for the files' unprocessed rows, optionally only those loaded before a date.

    Watermarks are committed together with the counts, so reruns and interruptions cannot
    double-count a row. Late-arriving files are counted regardless of the age of their rows.
    """
    progress = counts_table.read().filter("n_valid IS NULL").groupBy("file_id")
    watermarks = dict(
        progress.agg(F.max(coalesce("loaded_date", lit(date.max)))).collect()
    )
    files_by_start = defaultdict(list)
    for fid in current_file_ids:
        if (start := watermarks.get(fid, date.min)) < (before or date.max):
            files_by_start[start].append(fid)
    if not files_by_start:
        return

    loaded_at = col("loaded_at")
    is_pending = lit(False)
    for start, file_ids in files_by_start.items():
        is_pending |= file_id_filter(file_ids) & (loaded_at >= utc_midnight(start))
    if before is not None:
        is_pending &= loaded_at < utc_midnight(before)
    pending_file_ids = [fid for file_ids in files_by_start.values() for fid in file_ids]
    rows = measurements.select("*", file_id()).filter(
        file_id_filter(pending_file_ids) & is_pending
    )
    counts = rows.groupBy(
        "file_id", utc_date("loaded_at").alias("loaded_date"), "sample_id"
    )
    new_watermarks = [(fid, before, None, None) for fid in pending_file_ids]
    new_watermarks = create_local_df(
        counts_table.spark, new_watermarks, STORED_COUNTS_SCHEMA
    )
    counts_table.append(
        counts.agg(count_if(in_gate()).alias("n_valid")).union(new_watermarks)
    )


@releases_scratch
def refresh_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2025, 5, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored per-sample counts and compare the old and new leaderboards.

    The old leaderboard covers rows loaded before the UTC date ``since``. Returns one row per
    researcher with new and old totals and ranks; the old values are null for new researchers.
    Reruns with the same ``out_dir`` read only new or changed files and exclude deleted ones.
    """
    path = (
        f"{resolve_output_folder(spark, out_dir, 'refresh_leaderboard')}/sample_counts"
    )
    counts_table = AppendTable(spark, path, STORED_COUNTS_SCHEMA)
    current_file_ids = list_file_ids(spark, table_path(data_dir, "measurements"))
    measurements = read_table(spark, data_dir, "measurements")
    if counts_table.last_version() < 0:
        count_new_files(counts_table, measurements, current_file_ids, before=since)
    count_new_files(counts_table, measurements, current_file_ids)
    current_counts = counts_table.read().filter(
        isnotnull("n_valid") & file_id_filter(current_file_ids)
    )

    def build_leaderboard(counts: DataFrame) -> DataFrame:
        per_sample = counts.groupBy("sample_id").agg(F.sum("n_valid").alias("n_valid"))
        return leaderboard_from_counts(
            read_table(spark, data_dir, "experiments"), per_sample
        )

    old_leaderboard = build_leaderboard(
        current_counts.filter(col("loaded_date") < since)
    )
    old_leaderboard = old_leaderboard.toDF(
        "researcher", "old_n_measurements", "old_place"
    )
    return build_leaderboard(current_counts).join(old_leaderboard, "researcher", "left")


@releases_scratch
def distinct_event_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank researchers by distinct valid events, to show the effect of duplicates and corrections.

    Events are deduplicated to their latest row. Row-based totals and ranks are also included.
    """
    experiments = read_table(spark, data_dir, "experiments")
    measurements = read_table(spark, data_dir, "measurements")
    counts = count_valid_rows(flag_valid(latest_events(measurements)))
    by_events = sum_by_researcher(attribute_counts(count_listings(experiments), counts))
    by_rows = researcher_leaderboard(experiments, measurements)
    comparison = by_rows.toDF("researcher", "n_rows", "place_by_rows")
    comparison = comparison.join(by_events, "researcher", "left")
    return rank_leaderboard(comparison.fillna({"n_measurements": 0})).selectExpr(
        "researcher", "n_measurements AS n_events", "place", "n_rows", "place_by_rows"
    )


@releases_scratch
def researcher_sample_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each researcher's leaderboard total by sample.

    Returns one row per researcher and measured sample. ``credit`` is the sample's valid row count
    times the name's ``n_listings``, and ``credit_share`` is its fraction of the researcher's total.
    """
    listings = count_listings(read_table(spark, data_dir, "experiments"))
    sample_credits = materialise(
        attribute_counts(listings, sample_counts(spark, data_dir))
    )
    return join_lookup(
        sample_credits, sum_by_researcher(sample_credits), ["researcher"]
    ).select(
        "researcher",
        "sample_id",
        "n_listings",
        "credit",
        try_divide("credit", "n_measurements").alias("credit_share"),
    )


@releases_scratch
def shared_credit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise researcher names and split each sample's valid row count evenly across its team.

    Returns one row per normalised name. ``n_measurements`` counts each measured sample in full,
    while ``shared_credit`` divides each count by the team size, so no row is credited twice.
    """
    members = materialise(
        teams.get_normalised_team_members(read_table(spark, data_dir, "experiments"))
    )
    team_sizes = members.groupBy("sample_id").agg(count("*").alias("team_size"))
    samples = materialise(team_sizes.join(sample_counts(spark, data_dir), "sample_id"))
    researchers = join_lookup(members, samples, ["sample_id"]).groupBy("researcher")
    return researchers.agg(
        count("*").alias("n_samples"),
        F.sum("n_valid").alias("n_measurements"),
        F.sum(col("n_valid") / col("team_size")).alias("shared_credit"),
    )


def monthly_top_researchers(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Find the top researchers for each instrument and UTC acquisition month.

    Returns up to ``top`` rows per group, using the leaderboard's attribution and sort order.
    """
    measurements = read_table(spark, data_dir, "measurements").filter(
        isnotnull("acquired_at")
    )
    month = utc_month("acquired_at").alias("acquired_month")
    counts = count_valid_rows(flag_valid(measurements), by=["sample_id", month]).filter(
        "n_valid > 0"
    )
    experiments = read_table(spark, data_dir, "experiments").filter(
        isnotnull("instrument")
    )
    listings = count_listings(experiments, by=["sample_id", "instrument"])

    group_keys = ["instrument", "acquired_month"]
    totals = sum_by_researcher(attribute_counts(listings, counts), by=group_keys)
    top_researchers = top_n_per_group(totals, group_keys, leaderboard_order(), top)
    return top_researchers.select(*group_keys, "place", "researcher", "n_measurements")


@releases_scratch
def researcher_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find researchers who share samples; ``overlap`` is the Jaccard index of their sample sets.

    Returns one row per pair, with ``researcher_a < researcher_b``, the number of shared samples
    (including unmeasured ones), and the valid row count of those samples.
    """
    members = materialise(
        teams.get_team_members(read_table(spark, data_dir, "experiments"))
    )
    pairs = teams.aggregate_researcher_pairs(members, sample_counts(spark, data_dir))
    samples_per_researcher = materialise(members.groupBy("researcher").count())
    pairs = join_lookup(
        pairs, samples_per_researcher.toDF("researcher_a", "n_a"), ["researcher_a"]
    )
    pairs = join_lookup(
        pairs, samples_per_researcher.toDF("researcher_b", "n_b"), ["researcher_b"]
    )
    return pairs.selectExpr(
        "researcher_a",
        "researcher_b",
        "n_samples",
        "n_valid AS n_measurements",
        "n_samples / (n_a + n_b - n_samples) AS overlap",
    )


@releases_scratch
def researcher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names that split one researcher across several leaderboard rows.

    Returns one row per pair of names within edit distance 1 after normalising whitespace, Unicode
    form and case. The listing counts help identify which spelling is the typo.
    """
    return teams.find_name_variants(
        count_listings(read_table(spark, data_dir, "experiments"), by=())
    )


@releases_scratch
def researcher_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group researchers into connected components linked by shared samples.

    Returns one row per researcher. Each group is named after its first member in sort order. Its
    sample and valid row totals count every sample that lists a member exactly once.
    """
    members = materialise(
        teams.get_team_members(read_table(spark, data_dir, "experiments"))
    )
    components = teams.add_connected_components(members)
    researchers = components.select("researcher", "group").distinct()
    names = researchers.groupBy("group").agg(
        F.min("researcher").alias("group_name"), count("*").alias("n_members")
    )
    samples = components.filter("is_leader").join(
        sample_counts(spark, data_dir), "sample_id", "left"
    )
    totals = samples.groupBy("group").agg(
        count("*").alias("n_samples"),
        F.sum(zeroifnull("n_valid")).alias("n_measurements"),
    )
    return join_lookup(
        researchers, materialise(names.join(totals, "group")), ["group"]
    ).drop("group")
