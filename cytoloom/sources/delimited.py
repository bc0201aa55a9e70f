"""Positional parsers for the three text formats: measurements, experiments and clusters.

The formats have no quoting, and headers are detected by value, so files may be concatenated.
Each parser takes the output of ``read_lines``, keeps its columns, and adds the typed fields and
``is_malformed``. Blank lines and headers are dropped unless ``keep_all`` is set, in which case
their ``is_malformed`` is null. The ``read_*`` functions parse a path and return well-formed rows.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    size,
    split,
    struct,
    when,
)

from cytoloom.functions.numbers import all_of
from cytoloom.functions.text import parse_decimal, parse_integer, strip
from cytoloom.schema import EXPERIMENT_FIELDS, MARKERS, SCATTER_COLUMNS
from cytoloom.session import create_local_df
from cytoloom.sources.lines import (
    is_line_table,
    locate_lines,
    read_lines,
    read_numbered_lines,
)
from cytoloom.workspace import materialise, scratch_scope

logger = logging.getLogger(__name__)

# Zero-based field positions in a measurement line.
MEASUREMENT_POSITIONS = {
    "sample_id": 0,
    "fsc_a": 1,
    "ssc_a": 2,
    "sca1": 6,
    "cd11b": 7,
    "ly6c": 11,
}

# Values that identify a header line, in the forward scatter and sample fields respectively.
MEASUREMENT_HEADER = "FSC-A"
EXPERIMENT_HEADER = "sample"

LINE_SOURCE_COLUMNS = ("file_name", "line_no", "line_text")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_text string"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


@dataclass(frozen=True)
class SkippedLines:
    """The malformed lines of the input at ``path``."""

    n_lines: int
    path: str
    parsed: DataFrame

    @property
    def lines(self) -> DataFrame:
        """Return each line's file name, number and text. Text files are numbered on demand."""
        lines = select_malformed_lines(self.parsed)
        return lines if is_line_table(self.path) else locate_lines(lines, self.path)


def get_field(position: int) -> Column:
    """Return the field at ``position`` in a split line, or null if the line is too short."""
    return get("fields", position)


def is_blank() -> Column:
    """Check whether a split line is empty or whitespace-only."""
    return (size("fields") == 1) & (get_field(0) == "")


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all ``columns`` are non-null, meaning they parsed successfully."""
    return all_of(isnotnull(name) for name in columns)


def split_fields(lines: DataFrame, separator: str, limit: int = -1) -> DataFrame:
    """Add ``fields``, the stripped line split on ``separator`` into at most ``limit`` elements."""
    return _with_pushdown_barrier(
        lines, {"fields": split(strip("line_text"), separator, limit)}
    )


def parse_measurement_fields(
    lines: DataFrame,
    markers: Sequence[str] = MARKERS,
    positions: Mapping[str, int] = MEASUREMENT_POSITIONS,
) -> DataFrame:
    """Add sample id, scatter and marker columns to every line; unparseable values become null."""
    field_exprs = {"sample_id": get_field(positions["sample_id"])}
    field_exprs |= {
        name: parse_integer(get_field(positions[name])) for name in SCATTER_COLUMNS
    }
    field_exprs |= {name: parse_decimal(get_field(positions[name])) for name in markers}
    n_required = max(positions[name] for name in field_exprs) + 1
    return _with_pushdown_barrier(
        split_fields(lines, ",", limit=n_required + 1), field_exprs
    )


def parse_measurements(
    lines: DataFrame,
    markers: Sequence[str] = MARKERS,
    positions: Mapping[str, int] = MEASUREMENT_POSITIONS,
    keep_all: bool = False,
) -> DataFrame:
    """Parse measurement lines. A line is malformed unless both scatter values are integers.

    An invalid marker just becomes null, because it matters only to jobs that cluster the line.
    """
    parsed = parse_measurement_fields(lines, markers, positions)
    is_header = get_field(positions["fsc_a"]).eqNullSafe(MEASUREMENT_HEADER)
    return _flag_malformed(parsed, ~all_not_null(SCATTER_COLUMNS), is_header, keep_all)


def parse_experiments(lines: DataFrame, keep_all: bool = False) -> DataFrame:
    """Parse experiment lines. A line is malformed unless ``n_fields`` is exactly eight."""
    is_complete = size("fields") == len(EXPERIMENT_FIELDS)
    parsed = split_fields(lines, ",").select(
        "*",
        size("fields").cast("bigint").alias("n_fields"),
        *[
            when(is_complete, get_field(i)).alias(name)
            for i, name in enumerate(EXPERIMENT_FIELDS)
        ],
    )
    return _flag_malformed(
        parsed, ~is_complete, get_field(0).eqNullSafe(EXPERIMENT_HEADER), keep_all
    )


def parse_clusters(
    lines: DataFrame, features: Sequence[str] = MARKERS, keep_all: bool = False
) -> DataFrame:
    """Parse the tab-separated id, size and coordinates of saved models and labelled points."""
    field_exprs = {
        "cluster_id": parse_integer(get_field(0)),
        "n_points": parse_integer(get_field(1)),
    }
    field_exprs |= {
        name: parse_decimal(get_field(i)) for i, name in enumerate(features, start=2)
    }
    parsed = _with_pushdown_barrier(
        split_fields(lines, "\t", limit=len(field_exprs) + 1), field_exprs
    )
    return _flag_malformed(
        parsed, ~all_not_null(list(field_exprs)), lit(False), keep_all
    )


def parse_with_line_numbers(
    spark: SparkSession, path: str, parse: Callable[..., DataFrame]
) -> DataFrame:
    """Parse the input with ``line_no`` populated. Only malformed rows keep their ``line_text``."""

    def parse_lines(lines: DataFrame) -> DataFrame:
        return parse(lines, keep_all=True).withColumn(
            "line_text", *null_unless_malformed("line_text")
        )

    return read_numbered_lines(spark, path, parse_lines).filter(
        isnotnull("is_malformed")
    )


def parse_and_materialise(
    spark: SparkSession, path: str, parse: Callable[..., DataFrame]
) -> DataFrame:
    """Materialise the result of ``parse_with_line_numbers`` for reuse.

    Text input is already materialised during line numbering.
    """
    parsed = parse_with_line_numbers(spark, path, parse)
    return materialise(parsed) if is_line_table(path) else parsed


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed.filter(~col("is_malformed")).drop("is_malformed")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name, line number and text of the rows that failed to parse."""
    return parsed.filter("is_malformed").select(*LINE_SOURCE_COLUMNS)


def null_unless_malformed(*names: str) -> list[Column]:
    """Null out the given columns for well-formed lines, so they are cheap to store or group by."""
    return [when(col("is_malformed"), col(name)).alias(name) for name in names]


def report_malformed(parsed: DataFrame, path: str, strict: bool) -> SkippedLines:
    """Log the count and an example of any malformed lines, or raise in strict mode."""
    total, example = (
        parsed.filter("is_malformed").agg(count("*"), malformed_example()).first()
    )
    return log_or_raise_malformed(SkippedLines(total, path, parsed), example, strict)


def malformed_example() -> Column:
    """Aggregate to the file, number and text of one malformed line in the first affected file."""
    return F.min(when(col("is_malformed"), struct(*LINE_SOURCE_COLUMNS))).alias(
        "example"
    )


def log_or_raise_malformed(
    skipped: SkippedLines, example: Row | None, strict: bool
) -> SkippedLines:
    """Log or raise like ``report_malformed``, using a precomputed count and example."""
    if not skipped.n_lines:
        return skipped
    if not is_line_table(skipped.path):
        with scratch_scope():
            example_df = create_local_df(
                skipped.parsed.sparkSession, [example], QUARANTINE_SCHEMA
            )
            example = (
                locate_lines(example_df, skipped.path).orderBy("line_no").first()
                or example
            )
    location = f"{example.file_name}, line {example.line_no}: {example.line_text!r}"
    message = (
        f"{skipped.n_lines} malformed line(s) of {skipped.path}, such as {location}"
    )
    if strict:
        raise MalformedLineError(f"stopped by {message}")
    logger.warning("skipped %s", message)
    return skipped


def read_measurements(
    spark: SparkSession,
    path: str,
    positions: Mapping[str, int] = MEASUREMENT_POSITIONS,
    strict: bool = False,
) -> DataFrame:
    """Read a measurement CSV file or folder, with one column per entry in ``positions``."""
    markers = [
        name for name in positions if name not in ("sample_id", *SCATTER_COLUMNS)
    ]
    parsed = parse_measurements(read_lines(spark, path), markers, positions)
    report_malformed(parsed, path, strict)
    return filter_well_formed(parsed).select(*positions)


def read_experiments(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the experiments CSV as eight string columns."""
    parsed = parse_experiments(read_lines(spark, path))
    report_malformed(parsed, path, strict)
    return filter_well_formed(parsed).select(*EXPERIMENT_FIELDS)


def _flag_malformed(
    df: DataFrame, is_invalid: Column, is_header: Column, keep_all: bool
) -> DataFrame:
    """Add ``is_malformed``. Unlike Spark's CSV reader, this allows headers on any line."""
    flagged = df.withColumn("is_malformed", when(~is_blank() & ~is_header, is_invalid))
    return (flagged if keep_all else flagged.filter(isnotnull("is_malformed"))).drop(
        "fields"
    )


def _with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Spark pushes filters through plain projections, so each filter would parse the line again.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))
