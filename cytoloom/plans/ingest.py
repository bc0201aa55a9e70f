"""Jobs that validate incoming text files and load them into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    isnotnull,
    lit,
    md5,
    min_by,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cytoloom.operators.attribution import split_researchers
from cytoloom.operators.gating import flag_valid, in_gate
from cytoloom.operators.ranking import running_total
from cytoloom.operators.skew import join_lookup
from cytoloom.schema import EXPERIMENT_FIELDS, MARKERS, SCATTER_COLUMNS, columns_ddl
from cytoloom.sources import delimited
from cytoloom.sources.catalog import table_path
from cytoloom.sources.delimited import (
    QUARANTINE_SCHEMA,
    select_malformed_lines,
    filter_well_formed,
)
from cytoloom.sources.lines import read_lines
from cytoloom.sources.versioned import UpsertTable
from cytoloom.workspace import materialise, resolve_output_folder, releases_scratch

LOADED_MEASUREMENTS_SCHEMA = (
    "file_name string, line_no bigint, sample_id string, fsc_a bigint, ssc_a bigint, "
    f"{columns_ddl(MARKERS)}, is_valid boolean"
)
LOADED_SHEET_SCHEMA = (
    f"file_name string, line_no bigint, {columns_ddl(EXPERIMENT_FIELDS[:-1], 'string')}, "
    "researchers array<string>"
)

# In order of precedence: each measurement line is assigned the first matching class.
LINE_CLASSES = (
    "blank",
    "header",
    "bad_scatter",
    "outside_gate",
    "bad_marker",
    "points",
)


def quarantine_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table of quarantined lines. Reprocessing a file replaces its entries."""
    return UpsertTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA, ["file_name"])


def quarantine_malformed(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine malformed lines and return every distinct ``file_name`` in the batch.

    These are the batch's upsert keys, so a file's old rows are removed even from a table where it
    has no new rows.
    """
    file_names = materialise(parsed.select("file_name").distinct())
    quarantine_table(parsed.sparkSession, out_dir).upsert(
        select_malformed_lines(parsed), keys=file_names
    )
    return file_names


@releases_scratch
def load_measurements(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load measurement files into the typed table in ``out_dir`` and return all its rows.

    Reloading a file replaces its existing rows, so the load is idempotent.
    """
    table = UpsertTable(
        spark, f"{out_dir}/measurements", LOADED_MEASUREMENTS_SCHEMA, ["file_name"]
    )
    parsed = delimited.parse_and_materialise(spark, path, delimited.parse_measurements)
    table.upsert(
        flag_valid(filter_well_formed(parsed)),
        keys=quarantine_malformed(parsed, out_dir),
    )
    return table.read()


def load_sheet(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load an experiments sheet into ``out_dir`` and return its lines, including malformed ones."""
    table = UpsertTable(
        spark, f"{out_dir}/experiments", LOADED_SHEET_SCHEMA, ["file_name"]
    )
    parsed = delimited.parse_and_materialise(spark, path, delimited.parse_experiments)
    parsed = parsed.withColumn("researchers", split_researchers())
    table.upsert(filter_well_formed(parsed), keys=quarantine_malformed(parsed, out_dir))
    return parsed.select("line_no", "n_fields", *EXPERIMENT_FIELDS)


def classify_file_lines(lines: DataFrame) -> DataFrame:
    """Count each measurement file's lines by class, and find its first unparseable line."""
    line_class = (
        when(delimited.is_blank(), "blank")
        .when(delimited.get_field(1) == delimited.MEASUREMENT_HEADER, "header")
        .when(~delimited.all_not_null(SCATTER_COLUMNS), "bad_scatter")
        .when(~in_gate(), "outside_gate")
        .when(~delimited.all_not_null(MARKERS), "bad_marker")
        .otherwise("points")
    )
    classified = delimited.parse_measurement_fields(lines).withColumn(
        "line_class", line_class
    )
    is_bad = col("line_class").isin("bad_scatter", "bad_marker")
    return classified.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *[
            count_if(col("line_class") == name).alias(f"n_{name}")
            for name in LINE_CLASSES
        ],
        F.min(when(is_bad, col("line_no"))).alias("first_bad_line"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same data lines, in the same order, as a file that landed earlier.

    The first pass finds candidates using an order-independent checksum, without shuffling lines.
    Only the candidates' lines are then sorted to compute an order-sensitive fingerprint.
    """
    line_hash = when(isnotnull("data_text"), xxhash64("data_text").cast("decimal(19)"))
    checksums = (
        _with_data_text(lines)
        .groupBy("file_name")
        .agg(F.min("landed_at").alias("landed_at"), F.sum(line_hash).alias("bag"))
    )
    checksums = materialise(checksums.filter(isnotnull("bag")))
    duplicate_checksums = checksums.groupBy("bag").count().filter("count > 1")
    candidates = materialise(
        join_lookup(checksums, duplicate_checksums, ["bag"], "semi")
    )

    candidate_lines = _with_data_text(
        join_lookup(lines, candidates, ["file_name"], "semi")
    )
    fingerprints = materialise(
        _fingerprint_files(candidate_lines).join(candidates, "file_name")
    )
    first_file = min_by("file_name", struct("landed_at", "file_name"))
    originals = fingerprints.groupBy("fingerprint").agg(
        first_file.alias("original_file"), count("*").alias("n_files")
    )
    duplicates = join_lookup(
        fingerprints, originals.filter("n_files > 1"), ["fingerprint"]
    )
    duplicates = duplicates.filter(col("file_name") != col("original_file"))
    return duplicates.select("file_name", "original_file", "n_lines")


@releases_scratch
def load_measurement_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load incoming measurement files with a validity flag, quarantining malformed lines.

    Returns one row per line with integer scatter values, keyed by ``file_name`` and ``line_no``.
    Unparseable markers are null. The ``measurements`` and ``quarantine`` tables are stored in
    ``out_dir``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "load_measurement_files")
    return load_measurements(spark, table_path(data_dir, "measurement_lines"), out_dir)


@releases_scratch
def load_experiment_sheet(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the incoming experiments sheet and split its researcher lists into arrays.

    Returns one row per non-blank, non-header line. Lines without exactly eight fields report only
    ``n_fields`` and are written to the ``quarantine`` table; the rest go to ``experiments``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "load_experiment_sheet")
    return load_sheet(spark, table_path(data_dir, "experiment_lines"), out_dir)


def validate_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every incoming file before a study, and report where a strict run would fail.

    Returns one row per file, counting each line under its first match in ``LINE_CLASSES``.
    ``first_bad_line`` is the first line with bad scatter, or with a bad marker inside the gate.
    """
    return classify_file_lines(
        read_lines(spark, table_path(data_dir, "measurement_lines"))
    )


@releases_scratch
def duplicate_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under another name, which a study would double-count.

    Returns one row per duplicate, with the ``original_file`` that landed first and the number of
    data lines. The comparison ignores headers, blank lines and line endings, but is order- and
    case-sensitive.
    """
    return find_duplicate_files(
        read_lines(spark, table_path(data_dir, "measurement_lines"))
    )


def _with_data_text(lines: DataFrame) -> DataFrame:
    """Add ``data_text``: the stripped line, or null for a blank line or a header."""
    is_header = delimited.get_field(1).eqNullSafe(delimited.MEASUREMENT_HEADER)
    data_text = when(~delimited.is_blank() & ~is_header, array_join("fields", ","))
    return delimited.split_fields(lines, ",", limit=3).withColumn(
        "data_text", data_text
    )


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute a 120-bit digest of each file's data lines, omitting files that have none.

    Each line is hashed together with its position among the data lines. The hashes can then be
    combined in any order, so no file has to be processed by a single task.
    """
    data_lines = lines.filter(isnotnull("data_text"))
    line_hash = unhex(md5("data_text")).alias("line_hash")
    hashed = data_lines.select("file_name", "line_no", line_hash, lit(1).alias("one"))
    numbered = running_total(hashed, ["file_name"], ["line_no"], "one")
    position = col("running_total").cast("string").cast("binary")
    digests = numbered.select(
        "file_name", md5(concat("line_hash", position)).alias("digest")
    )
    halves = [
        conv(substring("digest", start, 15), 16, 10).cast("bigint") for start in (1, 16)
    ]
    return digests.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        concat_ws("-", count("*"), *map(bit_xor, halves)).alias("fingerprint"),
    )
