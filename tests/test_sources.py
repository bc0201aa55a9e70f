"""Tests for readers, writers and versioned tables. All lines, valid or malformed, are synthetic."""

import gzip
import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from cytoloom.functions.text import clean_name, parse_decimal, parse_integer
from cytoloom.model import Model
from cytoloom.session import create_local_df
from cytoloom.sources import versioned
from cytoloom.sources.delimited import read_experiments, read_measurements
from cytoloom.sources.lines import read_numbered_lines
from cytoloom.sources.reports import load_model, read_clusters, save_model, write_points
from cytoloom.sources.versioned import AppendTable, PartialAggregateTable, UpsertTable
from cytoloom.streaming.runner import make_sum_combiner
from tests.facility import (
    MEASUREMENT_HEADER,
    SHEET_HEADER,
    make_measurement_line,
    make_sheet_line,
    write_lines,
)
from tests.sessions import settings

PAIRS_SCHEMA = "key string, n bigint"


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_integer,
            {"+7": 7, "007": 7, "\t-3 \r": -3, str(2**63 - 1): 2**63 - 1},
            ["", "7.0", "1e3", "1_0", "7L", "٣", "\x1f5", str(2**63)],
        ),
        (
            parse_decimal,
            {"2": 2.0, ".5": 0.5, "5.": 5.0, " 1E-1\t": 0.1},
            ["", ".", "0.5f", "1d", "nan", "Infinity", "0x1p3", "1e999"],
        ),
        (clean_name, {" ZOE\u0308 \t Lu\r": "zoë lu", "A\u00a0B": "a\u00a0b"}, []),
    ],
)
def test_text_functions(spark, parse, readable, unreadable):
    df = create_local_df(
        spark, [(text,) for text in (*readable, *unreadable)], "text string"
    )
    parsed = dict(df.select("text", parse(col("text"))).collect())
    assert parsed == readable | dict.fromkeys(unreadable)


def test_numeric_parsers_match_python_on_short_strings(spark):
    def try_parse(numeric_type, text):
        try:
            value = numeric_type(text)
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    inputs = [
        "".join(chars) for n in range(6) for chars in product("\t+-.e09f", repeat=n)
    ]
    text_col = col("text")
    df = create_local_df(spark, zip(inputs), "text string")

    parsed = df.select(
        text_col, parse_integer(text_col), parse_decimal(text_col)
    ).collect()

    assert parsed == [(s, try_parse(int, s), try_parse(float, s)) for s in inputs]


def test_measurements_are_read_by_position_from_plain_and_compressed_files(
    spark, tmp_path
):
    line = make_measurement_line("A", 1, 2, ly6c=0.25, cd11b=0.5, sca1="bad")
    write_lines(
        tmp_path / "a.csv", [MEASUREMENT_HEADER, f"{line},more\r", MEASUREMENT_HEADER]
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'"B",3,4'))

    df = read_measurements(spark, str(tmp_path), strict=True)

    assert df.columns == ["sample_id", "fsc_a", "ssc_a", "sca1", "cd11b", "ly6c"]
    assert sorted(df.collect()) == [
        ('"B"', 3, 4, None, None, None),
        ("A", 1, 2, None, 0.5, 0.25),
    ]


def test_read_measurements_accepts_custom_column_positions(spark, tmp_path):
    path = write_lines(tmp_path / "m.csv", ["CD4,SSC-A,FSC-A,sample", "0.5,2,1,A"])
    positions = {"sample_id": 3, "fsc_a": 2, "ssc_a": 1, "cd4": 0}
    assert read_measurements(spark, path, positions, strict=True).collect() == [
        ("A", 1, 2, 0.5)
    ]


def test_read_experiments_requires_exactly_eight_fields(spark, tmp_path):
    lines = [
        SHEET_HEADER,
        make_sheet_line("A", "Ada"),
        make_sheet_line("B", "Bo,Cy"),
        "C,1,2",
        "D,,,,,,,",
    ]
    df = read_experiments(spark, write_lines(tmp_path / "e.csv", lines))
    assert df.select("sample_id", "researchers").collect() == [("A", "Ada"), ("D", "")]


def test_line_numbers_are_stable_across_file_splits(spark, tmp_path, any_limits):
    line_counts = {"a b+c%.csv": 300, "ü.csv": 7}
    for name, n_lines in line_counts.items():
        write_lines(
            tmp_path / name, [f"line {line_no}" for line_no in range(1, n_lines + 1)]
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_numbered_lines(spark, str(tmp_path), lambda df: df)
    # A rescan would now use different split boundaries, as it would after executor loss.
    rows = lines_df.drop("landed_at").collect()

    expected = [
        (name, n, f"line {n}")
        for name in line_counts
        for n in range(1, line_counts[name] + 1)
    ]
    assert sorted(rows) == expected


def test_models_and_points_round_trip_losslessly(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, 2**40 + n, rng.random(), -rng.random() * 1e-9, 10.0**n)
        for n in range(1, 30)
    ]
    schema = (
        "cluster_id bigint, n_points bigint, ly6c double, cd11b double, sca1 double"
    )
    summary_df = create_local_df(spark, rows[::-1], schema)
    model = Model.from_frame(summary_df)
    path = tmp_path / "model.tsv"

    save_model(spark, model, str(path))
    write_points(summary_df, str(tmp_path / "points"))

    assert load_model(spark, str(path)) == model
    assert [int(line.split("\t")[0]) for line in path.read_text().splitlines()] == list(
        model.ids
    )
    assert sorted(read_clusters(spark, str(tmp_path / "points")).collect()) == rows


def test_append_is_idempotent_and_uncommitted_versions_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA)
    for version, key in [(0, "a"), (0, "replayed"), (1, "cut short")]:
        table.append(create_local_df(spark, [(key, 1)], PAIRS_SCHEMA), version)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert (table.last_version(), table.read().collect()) == (0, [("a", 1)])

    table.append(create_local_df(spark, [("b", 2)], PAIRS_SCHEMA), 1)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, any_limits):
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    table.upsert(
        create_local_df(
            spark, [("a", 1)] * 40 + [("b", 2), ("c", 3), (None, 4)], PAIRS_SCHEMA
        )
    )
    delete_keys_df = create_local_df(spark, [("a",), ("b",)], "key string")
    table.upsert(
        create_local_df(spark, [("a", 5), ("a", 6), (None, 7)], PAIRS_SCHEMA),
        keys=delete_keys_df,
    )

    expected = [("c", 3), (None, 4), ("a", 5), ("a", 6), (None, 7)]
    assert table.read().orderBy("n").collect() == expected


def test_compaction_merges_small_deltas_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_FOLDERS", 3)
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    base_files = set(table.read().inputFiles())
    for n in range(1, 5):
        delete_keys_df = create_local_df(spark, [(str(n),)], "key string")
        table.upsert(
            create_local_df(spark, [("0", -n)], PAIRS_SCHEMA), keys=delete_keys_df
        )

    df = table.read()
    assert sorted(df.filter("n < 7").collect()) == [("0", -4), ("5", 5), ("6", 6)]
    input_files = {path for path in df.inputFiles() if str(tmp_path) in path}
    assert (
        base_files < input_files
        and len({path.rsplit("/", 1)[0] for path in input_files}) == 3
    )


def test_partial_aggregates_sum_correctly_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_FOLDERS", 2)
    table = PartialAggregateTable(
        spark, str(tmp_path), PAIRS_SCHEMA, make_sum_combiner(["key"])
    )
    for n in range(6):
        table.append(create_local_df(spark, [("a", n), ("b", 1)], PAIRS_SCHEMA))

    assert sorted(table.read().collect()) == [("a", 15), ("b", 6)]
    assert table.last_version() == 5
    # Two active folders, plus the two superseded by the last compaction.
    assert len(list(tmp_path.iterdir())) == 4
