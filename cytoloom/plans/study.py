"""The standard study pipeline, which builds three reports from raw CSV files.

1. The leaderboard ranks researchers by valid measurements.
2. The clustering fits k-means to the valid cells; its report is also the saved model.
3. The trimmed clustering drops the farthest 10% of each cluster and refits on the rest.

The ``run_*`` functions take paths. They skip and report malformed lines, or with ``strict`` raise
before anything is written. The four jobs at the end run them on a data folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from cytoloom.functions.numbers import require_integer
from cytoloom.model import Model
from cytoloom.operators.attribution import leaderboard_from_counts, count_valid_rows
from cytoloom.operators.gating import flag_valid
from cytoloom.operators.kmeans import (
    DEFAULT_ITERATIONS,
    fit_and_summarise,
    init_random_centres,
)
from cytoloom.operators.plot_data import label_points
from cytoloom.operators.trimming import DEFAULT_KEEP_FRACTION, trim_and_recluster
from cytoloom.schema import MARKERS
from cytoloom.sources.catalog import read_start, table_path
from cytoloom.sources.delimited import (
    LINE_SOURCE_COLUMNS,
    SkippedLines,
    all_not_null,
    log_or_raise_malformed,
    null_unless_malformed,
    malformed_example,
    parse_experiments,
    parse_measurements,
    report_malformed,
    filter_well_formed,
)
from cytoloom.sources.lines import read_lines
from cytoloom.sources.reports import (
    validate_report_path,
    cluster_report_spec,
    leaderboard_report_spec,
    load_model,
    read_clusters,
    save_model,
    write_points,
    write_reports,
)
from cytoloom.views import FIRST_START, REFIT_START
from cytoloom.workspace import (
    cached,
    materialise,
    resolve_output_folder,
    releases_scratch,
)

LEADERBOARD_FILE = "leaderboard.tsv"
CLUSTERS_FILE = "clusters.tsv"
TRIMMED_CLUSTERS_FILE = "trimmed_clusters.tsv"

DEFAULT_START = init_random_centres(seed=0)
DEFAULT_REFIT_START = init_random_centres(seed=1)


@dataclass(frozen=True)
class RunResult:
    """The output rows of a run, and its skipped lines keyed by input path."""

    rows: DataFrame
    skipped: dict[str, SkippedLines]


def run_leaderboard(
    spark: SparkSession,
    experiments_path: str,
    measurements_path: str,
    report_path: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> RunResult:
    """Write the leaderboard, scanning the measurements once and materialising only their counts."""
    validate_report_path(spark, report_path, overwrite)
    experiments, skipped = _read_sheet(spark, experiments_path, strict)

    parsed = parse_measurements(read_lines(spark, measurements_path), markers=())
    # Count malformed lines as one group and observe an example in the scan to avoid shuffling them.
    observation = Observation()
    sample_id = when(~col("is_malformed"), col("sample_id"))
    flagged = flag_valid(parsed.observe(observation, malformed_example())).withColumn(
        "sample_id", sample_id
    )
    counts = materialise(count_valid_rows(flagged, ["sample_id", "is_malformed"]))
    n_malformed = sum(row.n_rows for row in counts.filter("is_malformed").collect())
    example = observation.get["example"] if n_malformed else None
    malformed = SkippedLines(n_malformed, measurements_path, parsed)
    skipped[measurements_path] = log_or_raise_malformed(malformed, example, strict)

    leaderboard = leaderboard_from_counts(experiments, filter_well_formed(counts))
    write_reports(
        leaderboard_report_spec(leaderboard, report_path), overwrite=overwrite
    )
    return RunResult(leaderboard, skipped)


def run_clustering(
    spark: SparkSession,
    measurements_path: str,
    report_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    start: Model = DEFAULT_START,
    strict: bool = False,
    overwrite: bool = False,
) -> RunResult:
    """Cluster the valid cells and write the cluster sizes and centres."""
    require_integer("iterations", iterations)
    validate_report_path(spark, report_path, overwrite)
    cells, skipped = _read_cells(spark, measurements_path, strict)
    model = fit_and_summarise(_select_valid_points(cells), start, iterations)
    save_model(spark, model, report_path, overwrite)
    return RunResult(model.to_frame(spark), skipped)


def run_trimmed_clustering(
    spark: SparkSession,
    measurements_path: str,
    model_path: str,
    report_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    start: Model = DEFAULT_REFIT_START,
    keep: float = DEFAULT_KEEP_FRACTION,
    strict: bool = False,
    overwrite: bool = False,
) -> RunResult:
    """Trim the valid cells using the cluster report at ``model_path`` and recluster the rest."""
    require_integer("iterations", iterations)
    validate_report_path(spark, report_path, overwrite)
    saved_model = load_model(spark, model_path)
    cells, skipped = _read_cells(spark, measurements_path, strict)
    model = trim_and_recluster(
        _select_valid_points(cells), saved_model, start, keep, iterations
    )
    save_model(spark, model, report_path, overwrite)
    return RunResult(model.to_frame(spark), skipped)


def run_study(
    spark: SparkSession,
    experiments_path: str,
    measurements_path: str,
    out_dir: str,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    start: Model = DEFAULT_START,
    refit_start: Model = DEFAULT_REFIT_START,
    keep: float = DEFAULT_KEEP_FRACTION,
    strict: bool = False,
) -> RunResult:
    """Write all three reports to ``out_dir``, overwriting any existing reports.

    The measurement files are parsed once for all three. The result has one row per report line.
    """
    require_integer("iterations", iterations)
    experiments, skipped_in_sheet = _read_sheet(spark, experiments_path, strict)
    cells, skipped = _read_cells(spark, measurements_path, strict, ["sample_id"])
    leaderboard = leaderboard_from_counts(experiments, count_valid_rows(cells))
    with cached(_select_valid_points(cells)) as points:
        model = fit_and_summarise(points, start, iterations)
        refit_model = trim_and_recluster(points, model, refit_start, keep, iterations)

    clusters = model.to_frame(spark)
    trimmed_clusters = refit_model.to_frame(spark)
    write_reports(
        leaderboard_report_spec(leaderboard, f"{out_dir}/{LEADERBOARD_FILE}"),
        cluster_report_spec(clusters, f"{out_dir}/{CLUSTERS_FILE}"),
        cluster_report_spec(trimmed_clusters, f"{out_dir}/{TRIMMED_CLUSTERS_FILE}"),
        overwrite=True,
    )
    report_rows = leaderboard.selectExpr(
        "'leaderboard' AS report",
        "place",
        "researcher AS label",
        "n_measurements AS total",
    )
    for name, fitted_model in (("clusters", model), ("trimmed_clusters", refit_model)):
        report_rows = report_rows.unionByName(
            _build_report_rows(spark, name, fitted_model), allowMissingColumns=True
        )
    return RunResult(report_rows, skipped_in_sheet | skipped)


def run_labelling(
    spark: SparkSession,
    measurements_path: str,
    model_path: str,
    points_folder: str,
    *,
    strict: bool = False,
) -> RunResult:
    """Label valid cells using the cluster report at ``model_path`` and write them for plotting."""
    saved_model = load_model(spark, model_path)
    cells, skipped = _read_cells(spark, measurements_path, strict)
    write_points(label_points(_select_valid_points(cells), saved_model), points_folder)
    return RunResult(read_clusters(spark, points_folder), skipped)


@releases_scratch
def leaderboard_report(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank researchers by valid measurements in the raw files, and write the report.

    Returns one row per ``researcher`` with ``n_measurements`` and ``place``. Each listing of a name
    is credited with the sample's full count. Researchers with only invalid measurements get 0.
    """
    return run_leaderboard(
        spark,
        table_path(data_dir, "experiment_lines"),
        table_path(data_dir, "measurement_lines"),
        f"{resolve_output_folder(spark, out_dir, 'leaderboard_report')}/{LEADERBOARD_FILE}",
        strict=strict,
        overwrite=overwrite,
    ).rows


@releases_scratch
def cluster_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = FIRST_START,
    iterations: int = DEFAULT_ITERATIONS,
    strict: bool = False,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster the valid cells in the raw files from saved initial centres, and write the report.

    Returns one row per cluster with ``n_points`` and its centre. Empty clusters are dropped, so
    there may be fewer clusters than initial centres.
    """
    return run_clustering(
        spark,
        table_path(data_dir, "measurement_lines"),
        f"{resolve_output_folder(spark, out_dir, 'cluster_report')}/{CLUSTERS_FILE}",
        iterations,
        start=read_start(spark, data_dir, start),
        strict=strict,
        overwrite=overwrite,
    ).rows


@releases_scratch
def trimmed_cluster_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    start: str = REFIT_START,
    iterations: int = DEFAULT_ITERATIONS,
    keep: float = DEFAULT_KEEP_FRACTION,
    strict: bool = False,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Trim the input cells using a cluster report, recluster the rest, and write the new report.

    Without ``model_path``, the cluster report is written first, from the same scan of the files.
    The schema matches ``cluster_report``, but sizes count only the kept cells and cluster ids are
    unrelated to those of the first fit.
    """
    out_dir = resolve_output_folder(spark, out_dir, "trimmed_cluster_report")
    measurements_path = table_path(data_dir, "measurement_lines")
    report_path = f"{out_dir}/{TRIMMED_CLUSTERS_FILE}"
    validate_report_path(spark, report_path, overwrite)
    refit_start = read_start(spark, data_dir, start)
    cells, _ = _read_cells(spark, measurements_path, strict)
    with cached(_select_valid_points(cells)) as points:
        if model_path is None:
            model_path = f"{out_dir}/{CLUSTERS_FILE}"
            first_start = read_start(spark, data_dir, FIRST_START)
            save_model(
                spark,
                fit_and_summarise(points, first_start, iterations),
                model_path,
                overwrite,
            )
        saved_model = load_model(spark, model_path)
        refit_model = trim_and_recluster(
            points, saved_model, refit_start, keep, iterations
        )
    save_model(spark, refit_model, report_path, overwrite)
    return refit_model.to_frame(spark)


@releases_scratch
def full_study(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = DEFAULT_ITERATIONS,
    keep: float = DEFAULT_KEEP_FRACTION,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full study on the raw files and return one row per line of its three reports.

    ``report`` and ``place`` identify the report and row position. ``label`` is the researcher or
    cluster id, ``total`` is the count or size, and the marker columns hold a cluster's centre.
    """
    return run_study(
        spark,
        table_path(data_dir, "experiment_lines"),
        table_path(data_dir, "measurement_lines"),
        resolve_output_folder(spark, out_dir, "full_study"),
        iterations,
        start=read_start(spark, data_dir, FIRST_START),
        refit_start=read_start(spark, data_dir, REFIT_START),
        keep=keep,
        strict=strict,
    ).rows


def _read_sheet(spark: SparkSession, path: str, strict: bool) -> tuple[DataFrame, dict]:
    parsed = parse_experiments(read_lines(spark, path))
    return filter_well_formed(parsed), {path: report_malformed(parsed, path, strict)}


def _read_cells(
    spark: SparkSession, path: str, strict: bool, keep: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, SkippedLines]]:
    """Parse the measurements once, materialise the required columns, and report malformed lines.

    For clustering, an in-gate row with an unparseable marker is also malformed. It keeps its
    ``sample_id`` because it still counts on the leaderboard; a row with malformed scatter does not.
    """
    parsed = flag_valid(parse_measurements(read_lines(spark, path)))
    bad_scatter = col("is_malformed")
    bad_marker = col("is_valid") & ~all_not_null(MARKERS)
    sample_id = when(~bad_scatter, col("sample_id"))
    parsed = parsed.withColumns(
        {"sample_id": sample_id, "is_malformed": bad_scatter | bad_marker}
    )
    columns = [
        *keep,
        "is_malformed",
        "is_valid",
        *MARKERS,
        *null_unless_malformed(*LINE_SOURCE_COLUMNS),
    ]
    cells = materialise(parsed.select(*columns))
    return cells, {path: report_malformed(cells, path, strict)}


def _select_valid_points(cells: DataFrame) -> DataFrame:
    return filter_well_formed(cells).filter("is_valid").select(*MARKERS)


def _build_report_rows(
    spark: SparkSession, report_name: str, model: Model
) -> DataFrame:
    position = array_position(
        lit(list(model.ids)).cast("array<bigint>"), col("cluster_id")
    )
    return model.to_frame(spark).select(
        lit(report_name).alias("report"),
        position.alias("place"),
        col("cluster_id").cast("string").alias("label"),
        col("n_points").alias("total"),
        *MARKERS,
    )
