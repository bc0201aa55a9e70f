"""Jobs that export archived data per experiment, in the study's input format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    sha2,
    split,
    substring,
    when,
)

from cytoloom.functions.numbers import finite_or_null
from cytoloom.operators.gating import latest_events
from cytoloom.operators.skew import join_lookup
from cytoloom.schema import CHANNELS, EXPERIMENT_FIELDS, SCATTER_COLUMNS
from cytoloom.sources import files
from cytoloom.sources.catalog import read_table
from cytoloom.sources.delimited import (
    EXPERIMENT_HEADER,
    MEASUREMENT_HEADER,
    all_not_null,
)
from cytoloom.sources.lines import LINE_FEED
from cytoloom.views import read_sample_values
from cytoloom.workspace import materialise, resolve_output_folder, releases_scratch

MEASUREMENT_HEADER_COLUMNS = (EXPERIMENT_HEADER, MEASUREMENT_HEADER, "SSC-A", *CHANNELS)
DESCRIPTION_HEADER_COLUMNS = (EXPERIMENT_HEADER, *EXPERIMENT_FIELDS[1:])

# Characters that cannot appear in an unquoted CSV field.
SEPARATOR_PATTERN = r"[,\r\n]"

# No field contains a line feed, so using it as the quote and comment character disables quoting.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "quote": LINE_FEED,
    "comment": LINE_FEED,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@releases_scratch
def export_experiment_files(
    spark: SparkSession,
    data_dir: str,
    *,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each experiment's latest events and sample metadata as CSV files.

    An event is exported for every experiment that lists its sample. In ``export-N``,
    ``measurements`` and ``descriptions`` are partitioned by experiment, ``quarantine`` holds rows
    that cannot be exported, and ``index``, written last, maps each folder to its experiment. If a
    completed export exists, raises ``FileExistsError`` unless ``overwrite`` is set, in which case
    the next export number supersedes it. Returns the measurements read back from the export, with
    their ``experiment``; non-finite channel values are null.
    """
    root = _next_export_path(
        spark,
        resolve_output_folder(spark, out_dir, "export_experiment_files"),
        overwrite,
    )
    sample_experiments = read_sample_values(spark, data_dir, "experiment").withColumn(
        "folder", _safe_folder_name()
    )
    sample_experiments = materialise(sample_experiments)

    events = latest_events(read_table(spark, data_dir, "measurements"))
    is_exportable = all_not_null(SCATTER_COLUMNS) & ~col("sample_id").rlike(
        SEPARATOR_PATTERN
    )
    events = events.withColumn("owner", when(is_exportable, col("sample_id")))
    folders = sample_experiments.selectExpr("sample_id AS owner", "folder")
    events = materialise(join_lookup(events, folders, ["owner"], "left").drop("owner"))
    fields = ["sample_id", *SCATTER_COLUMNS, *map(finite_or_null, CHANNELS)]
    _write_csv_or_quarantine(
        events, fields, MEASUREMENT_HEADER_COLUMNS, root, "measurements", "rebalance"
    )

    has_separator = concat_ws("", *EXPERIMENT_FIELDS).rlike(SEPARATOR_PATTERN)
    is_exportable = ~has_separator & ~col("sample_id").eqNullSafe(EXPERIMENT_HEADER)
    sheet = read_table(spark, data_dir, "experiments")
    sheet = sheet.withColumn("folder", when(is_exportable, _safe_folder_name()))
    fields = list(EXPERIMENT_FIELDS)
    _write_csv_or_quarantine(
        sheet, fields, DESCRIPTION_HEADER_COLUMNS, root, "descriptions", "repartition"
    )

    sample_experiments.select("folder", "experiment").distinct().write.parquet(
        f"{root}/index"
    )
    return read_export(spark, root)


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read a completed export's measurements as typed rows, with their ``experiment``."""
    reader = spark.read.schema("value string, folder string")
    lines = reader.text(f"{root}/measurements", lineSep=LINE_FEED)
    lines = lines.select("folder", explode(array(split("value", ","))).alias("fields"))
    lines = lines.filter(col("fields")[1] != MEASUREMENT_HEADER)
    dtypes = dict.fromkeys(SCATTER_COLUMNS, "bigint") | dict.fromkeys(
        CHANNELS, "double"
    )
    casts = [
        f"try_cast(fields[{i}] AS {dtypes[c]}) AS {c}"
        for i, c in enumerate(dtypes, start=1)
    ]
    joined = join_lookup(lines, spark.read.parquet(f"{root}/index"), ["folder"])
    return joined.selectExpr("experiment", "fields[0] AS sample_id", *casts)


def _next_export_path(spark: SparkSession, out_dir: str, overwrite: bool) -> str:
    """Return the first unused export path, skipping incomplete exports (those with no index)."""
    version = 1
    while files.exists(spark, root := f"{out_dir}/export-{version}"):
        if not overwrite and files.exists(spark, f"{root}/index/_SUCCESS"):
            raise FileExistsError(
                f"{root} exists; choose another output folder, or overwrite"
            )
        version += 1
    return root


def _safe_folder_name() -> Column:
    """Build a readable, filesystem-safe experiment folder name, made unique by a hash suffix."""
    slug = regexp_replace(substring("experiment", 1, 40), "[^A-Za-z0-9]", "_")
    return concat(slug, lit("-"), substring(sha2("experiment", 256), 1, 16))


def _write_csv_or_quarantine(
    df: DataFrame,
    fields: list,
    headers: tuple[str, ...],
    root: str,
    name: str,
    partition_hint: str,
) -> None:
    """Write rows that have a ``folder`` as CSV files with headers, and quarantine the rest.

    ``partition_hint`` controls whether a large partition may be split across files and tasks.
    """
    df.filter("folder IS NULL").drop("folder").write.parquet(
        f"{root}/quarantine/{name}"
    )
    exportable = (
        df.filter("folder IS NOT NULL")
        .select(*fields, "folder")
        .toDF(*headers, "folder")
    )
    writer = exportable.hint(partition_hint, "folder").write.options(
        **_VERBATIM_CSV_OPTIONS, maxRecordsPerFile=0
    )
    writer.partitionBy("folder").csv(f"{root}/{name}")
