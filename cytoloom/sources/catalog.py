"""Readers for the facility's data folder, with one Parquet table per ``TABLE_SCHEMAS`` entry."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytoloom.model import MAX_CENTRES, Model
from cytoloom.schema import TABLE_SCHEMAS
from cytoloom.session import collect_bounded


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_models(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    """Read all saved cluster models, keyed by name."""
    return _load_models_by_name(
        read_table(spark, data_dir, "cluster_models"), "model_name"
    )


def read_starts(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    """Read all saved sets of initial k-means centres, keyed by name."""
    return _load_models_by_name(
        read_table(spark, data_dir, "start_centres"), "start_name"
    )


def read_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Read a saved cluster model, including the cluster sizes from the original study."""
    return _load_named_model(
        read_table(spark, data_dir, "cluster_models"), "model_name", name
    )


def read_start(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Read a saved set of initial k-means centres."""
    return _load_named_model(
        read_table(spark, data_dir, "start_centres"), "start_name", name
    )


def _load_named_model(centres: DataFrame, name_column: str, name: str) -> Model:
    model = Model.from_frame(centres.filter(col(name_column) == name))
    if not model:
        raise ValueError(f"no centres with {name_column} {name!r}")
    return model


def _load_models_by_name(centres: DataFrame, name_column: str) -> dict[str, Model]:
    rows_by_name = defaultdict(list)
    for row in collect_bounded(centres, MAX_CENTRES, "centres"):
        rows_by_name[row[name_column]].append(row)
    return {name: Model.from_rows(rows_by_name[name]) for name in sorted(rows_by_name)}
