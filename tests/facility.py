"""Builders for small test datasets. All names, samples and corrupted lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cytoloom.schema import CHANNELS, MARKERS, TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
MEASUREMENT_HEADER = "sample,FSC-A,SSC-A,CH3,CH4,CH5,SCA1,CD11b,CH8,CH9,CH10,Ly6C"
SHEET_HEADER = "sample,date,experiment,day,subject,kind,instrument,researchers"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_CELL_TYPES = {
    "lymphocyte": (1.7, 0.2, 0.4, 0.4, 0.2, 0.3, 0.5, 0.3, 0.2),
    "monocyte": (0.8, 0.6, 0.4, 0.4, 1.5, 1.6, 0.5, 1.2, 1.9),
    "macrophage": (0.6, 0.5, 0.3, 0.4, 1.3, 1.5, 1.7, 1.9, 0.4),
    "progenitor": (0.5, 0.3, 1.9, 1.7, 0.2, 0.3, 0.4, 0.5, 0.7),
}
_EDGE_CASE_SAMPLE_IDS = ("", " S1", "s2", "S3\t", "unknown", "\U0001d54a", "Ｓ", None)
_RESEARCHER_LISTS = (
    "Ada; Bo",
    "Bo",
    "Ed; Ed",
    "Flo;Gus",
    " Cy; ada ; ADA\t",
    "Ada;  Bo; ; Di",
    "",
    None,
    "Zoë; Zoe\u0308; Zoe",
    "\U0001d538da; Ａda; Adda; Ad",
    "Hal  Ivy; hal ivy; Hal\u00a0Ivy",
    "Jo; Kim",
    "Kim; Lu",
    "Lu; Max; M; x",
    "Solo",
    "; ".join(f"Member {i}" for i in range(30)),
)
_EDGE_CASE_INTEGERS = (
    *("0", "150000", "150001", "-1", "-0", "+7", "007", " 12\t", "\v5\f"),
    *("7.0", "1e3", "", " ", "+", "1_0", "0x10", "1 2", "12L", "٣", "\u00a05", "\x1f5"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "9",
    ),
)
_EDGE_CASE_DECIMALS = (
    *("2", ".5", "5.", "1E-1", "+1.5e+0", "-0.0", " 0.25\t", "1e-400"),
    *(
        "",
        ".",
        "e1",
        "1e",
        "0.5f",
        "1d",
        "nan",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p1",
        "1_0",
    ),
)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the named table's schema from dicts or tuples in column order."""
    fields = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder, **rows_by_table) -> str:
    """Write Parquet tables. Omitted tables are empty, except models, start centres and gates."""
    tables = {
        "cluster_models": _make_models(),
        "start_centres": _make_starts(),
        "gates": _GATES,
    }
    tables |= rows_by_table
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        if rows is not None:
            pq.write_table(
                make_arrow_table(name, rows),
                f"{folder}/{name}.parquet",
                row_group_size=200,
            )
    return str(folder)


def add_file(data_dir: str, table_name: str, rows) -> None:
    """Append rows to a table directory as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_lines(path, lines) -> str:
    """Write lines to a text file, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def make_measurement(event_id: int, sample_id="A", **overrides) -> dict:
    """Build an archived measurement row from valid defaults and ``overrides``."""
    row = {"event_id": event_id, "sample_id": sample_id, "fsc_a": 10, "ssc_a": 10}
    row |= dict.fromkeys(CHANNELS, 0.0) | {
        "acquired_at": BASE_TIMESTAMP,
        "loaded_at": BASE_TIMESTAMP,
    }
    return row | overrides


def make_measurement_line(
    sample="A", fsc_a=10, ssc_a=10, ly6c=0, cd11b=0, sca1=0
) -> str:
    return f"{sample},{fsc_a},{ssc_a},9,9,9,{sca1},{cd11b},9,9,9,{ly6c}"


def make_sheet_line(sample: str, researchers: str) -> str:
    return f"{sample},2025-01-01,EX1,0,M1,control,Alpha,{researchers}"


def make_dirty_tables(seed: int = 7) -> dict[str, list]:
    """Generate a few hundred rows per table with invalid values, a hot sample and duplicates."""
    rng = random.Random(seed)
    measurements = _make_dirty_measurements(rng)
    tables = {
        "measurements": measurements,
        "experiments": _make_dirty_experiments(rng),
        "measurement_lines": _make_dirty_measurement_lines(rng),
        "experiment_lines": _number_lines_with_gaps(_make_dirty_sheet(rng)),
        "point_lines": _number_lines_with_gaps(_make_dirty_point_lines(rng)),
        "manual_labels": _make_dirty_labels(rng, measurements),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_random_cell(rng) -> dict:
    population = rng.choice(list(_CELL_TYPES))
    values = [round(rng.gauss(mean, 0.2), 3) for mean in _CELL_TYPES[population]]
    return {"population": population, **dict(zip(CHANNELS, values))}


def _make_dirty_measurements(rng) -> list[dict]:
    runs = [("POOL", 70)] * 4 + [(f"S{i}", rng.randint(1, 35)) for i in range(24)]
    rows = []
    for sample, n_events in runs + [(sample, 3) for sample in _EDGE_CASE_SAMPLE_IDS]:
        # Start each run a few minutes before midnight UTC, often at a month boundary.
        acquired_at = BASE_TIMESTAMP + timedelta(
            days=rng.choice([31, 45, 59, 60, 73, 120, 151]), minutes=-4
        )
        n_clogged = 0
        for _ in range(n_events):
            acquired_at += timedelta(
                seconds=rng.choice([0, 0, 0.5, 3, 59, 60, 60.000001])
            )
            delay = timedelta(
                seconds=rng.choice([-500, 0, 90, 90, 86_400, 86_400.000001, 10**6])
            )
            n_clogged = (
                max(n_clogged - 1, 0) if rng.random() > 0.03 else rng.randint(4, 9)
            )
            timestamps = {"acquired_at": acquired_at, "loaded_at": acquired_at + delay}
            rows.append(
                make_measurement(
                    3 * len(rows) - 50, sample, **_make_random_cell(rng), **timestamps
                )
            )
            rows[-1]["fsc_a"] = -5 if n_clogged else rng.randint(0, 150_000)

    edge_cases = [
        {name: v}
        for name in ("fsc_a", "ssc_a")
        for v in (None, -1, 0, 150_000, 150_001)
    ]
    edge_cases += [{name: v} for name in CHANNELS for v in (None, nan, inf, -inf, -0.0)]
    edge_cases += [
        {"acquired_at": None},
        {"acquired_at": datetime(1969, 12, 31, 23, 59, 59, 500, UTC)},
    ]
    edge_cases += [
        {"ly6c": -7.5},
        {"cd11b": 12.0},
        {"loaded_at": datetime(2025, 5, 1, tzinfo=UTC)},
    ]
    edge_cases += [
        dict.fromkeys(CHANNELS, 0.0),
        dict.fromkeys(CHANNELS, 4.5),
        {"ch10": None},
    ] * 40
    for row, overrides in zip(rng.sample(rows, len(edge_cases)), edge_cases):
        row |= overrides

    for row in rng.sample(rows, 45):
        reloaded = {
            "loaded_at": row["loaded_at"] + timedelta(days=rng.choice([1, 7, 40]))
        }
        updates = [
            {},
            reloaded,
            reloaded | _make_random_cell(rng),
            reloaded | {"ssc_a": None, "sample_id": "S1"},
        ]
        rows.append(row | rng.choice(updates))
    rows += [make_measurement(10_000, "S2", **_make_random_cell(rng))] * 30
    return rows + [make_measurement(10_001 + n, "VOID", ssc_a=10**6) for n in range(6)]


def _make_dirty_experiments(rng) -> list[tuple]:
    def make_row(sample, experiment, kind) -> tuple:
        day = rng.choice(["0", "0", "7", "07", "14", "d7", " 7", "12345", "٧", None])
        instrument = rng.choice(["Alpha", "Alpha", "Beta", "alpha", "", None])
        return (
            sample,
            "some day",
            experiment,
            day,
            "M1",
            kind,
            instrument,
            rng.choice(_RESEARCHER_LISTS),
        )

    arms = ("control", "infected")
    rows = [make_row(f"S{n}", f"EX{n % 3}", arms[n % 2]) for n in range(27)]
    rows += [
        make_row(s, "EX0", "pooled") for s in ("POOL", "POOL", "VOID", "", "S3 ", None)
    ]
    rows += [make_row("S0", "EX0", "infected"), make_row("S1", "EX2", "Control")]
    rows += [make_row("S4", None, None), make_row("S5", "", "control"), (None,) * 8]
    rows += [
        ("POOL", None, "EX1", "0", None, "treated", "Beta", names)
        for names in _RESEARCHER_LISTS[:3]
    ]
    rows += [
        (f"N{n}", *(None,) * 6, names) for n, names in enumerate(_RESEARCHER_LISTS)
    ]
    return rows + rows[6:9]


def _make_dirty_measurement_lines(rng) -> list[tuple]:
    def make_lines(samples, n_lines: int) -> list[str]:
        return [
            make_measurement_line(
                rng.choice(samples), rng.randint(-9_000, 160_000), 5, *markers
            )
            for cell in (_make_random_cell(rng) for _ in range(n_lines))
            for markers in [map(cell.get, MARKERS)]
        ]

    body = make_lines(["S1", "S2", "NEW"], 40)
    numeric_cases = [
        make_measurement_line("S3", fsc_a=text) for text in _EDGE_CASE_INTEGERS
    ]
    numeric_cases += [
        make_measurement_line("S3", ssc_a=text) for text in _EDGE_CASE_INTEGERS
    ]
    numeric_cases += [
        make_measurement_line("S4", **{m: text})
        for m in MARKERS
        for text in _EDGE_CASE_DECIMALS
    ]
    csv_cases = [
        "",
        " \t\r",
        "S5",
        "S5,1",
        "S5,1,2",
        "S5;1;2",
        ",,",
        "S6,-1,5,x",
        "x,FSC-A",
    ]
    csv_cases += [
        make_measurement_line(sample)
        for sample in ("", '"S5"', "  S5", "S5 ", "\ufeffS5")
    ]
    csv_cases += [body[0] + ",surplus" * 500, "BAD,1.5,2", "S5, FSC-A,3", "sample,4,5"]
    lines_by_file = {
        "pool.csv": [MEASUREMENT_HEADER, *make_lines(["POOL"], 170)],
        "saturated.csv": [make_measurement_line("POOL", 1, 1, 4.5, 4.5, 4.5)] * 25,
        "b.csv": [MEASUREMENT_HEADER, *body],
        "a copy.csv": [
            *(f"{line}\r" for line in body[:9]),
            "",
            MEASUREMENT_HEADER,
            *body[9:],
        ],
        "B.csv": ["\ufeff" + MEASUREMENT_HEADER, *body],
        "reordered.csv": body[::-1],
        "one twice.csv": [body[0], *body],
        "spellings.csv": numeric_cases,
        "shapes.csv": csv_cases,
        "header.csv": [MEASUREMENT_HEADER],
        "header again.csv": [MEASUREMENT_HEADER, ""],
    }
    return [
        (
            name,
            line_no,
            text,
            BASE_TIMESTAMP + timedelta(days=name.startswith("a"), seconds=line_no),
        )
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_dirty_sheet(rng) -> list[str]:
    samples = [
        "POOL",
        "S1",
        "S2",
        "S3",
        "S4",
        "S5",
        "S6",
        "NEW",
        "BAD",
        "",
        '"S5"',
        "S5 ",
        "x",
    ]
    lines = [
        make_sheet_line(sample, rng.choice(_RESEARCHER_LISTS) or "")
        for sample in samples * 2
    ]
    lines += [
        "S2,,,,,,,",
        make_sheet_line(" S1", " Ada; Bo\r"),
        make_sheet_line("S6", "Idle"),
    ]
    lines += [
        "",
        "\r",
        "S7,1,2,3,4,5,Ada",
        make_sheet_line("S7", '"Ada, Bo"'),
        "sample",
        "S8",
    ]
    return [SHEET_HEADER, *lines[:9], SHEET_HEADER, *lines[9:], "\ufeff" + SHEET_HEADER]


def _make_dirty_point_lines(rng) -> list[str]:
    cells = (_make_random_cell(rng) for _ in range(150))
    lines = [
        f"{rng.randint(1, 4)}\t1\t" + "\t".join(str(c[m]) for m in MARKERS)
        for c in cells
    ]
    lines += [f"{text}\t1\t0.5\t0.5\t0.5" for text in _EDGE_CASE_INTEGERS]
    lines += [f"1\t1\t{text}\t0.5\t0.5" for text in _EDGE_CASE_DECIMALS]
    lines += [f"1\t1\t0.5\t-3\t{text}" for text in _EDGE_CASE_DECIMALS]
    lines += [
        "",
        "1\t1",
        "1 1 2 2 2",
        "\t2\t1\t1\t1\t1\r",
        "2\t1\t1\t1\t1\tmore\t",
        *lines[:5],
    ]
    rng.shuffle(lines)
    return lines


def _make_dirty_labels(rng, measurements) -> list[tuple]:
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    rows = []
    for row in rng.sample(measurements, 300):
        labelled_at = row["loaded_at"] + rng.choice(
            [-week - epsilon, -week, epsilon, epsilon, week, week + epsilon]
        )
        rows.append(
            (
                row["event_id"],
                row.get("population"),
                rng.choice(["a1", "a2", None]),
                labelled_at,
            )
        )
    for event_id, _, _, labelled_at in rows[:40]:
        label = rng.choice([*_CELL_TYPES, None])
        rows.append(
            (
                event_id,
                label,
                "a3",
                labelled_at + rng.choice([-epsilon, timedelta(), epsilon]),
            )
        )
    return rows + rows[35:50] + [(-999, "monocyte", "a1", BASE_TIMESTAMP)]


def _number_lines_with_gaps(lines) -> list[tuple]:
    """Assign non-contiguous line numbers with increasingly large gaps."""
    return [(index**4, text) for index, text in enumerate(lines, start=1)]


def _make_models() -> list[tuple]:
    """Build cluster models with non-contiguous IDs, duplicate centres and outlier centres."""
    rng = random.Random(3)
    fine_centres = [tuple(rng.uniform(0, 2) for _ in MARKERS) for _ in range(24)]
    return [
        ("baseline", 9, 400, 0.7013, 0.2029, 1.7041),
        ("baseline", 1, 100, 0.2017, 0.2043, 0.4051),
        ("baseline", 2, 150, 1.9019, 1.5023, 0.4037),
        ("baseline", 5, 1, 0.4031, 1.3047, 0.4059),
        ("baseline", 7, 30, 0.4031, 1.3047, 0.4059),
        ("revised", 1, 24, 90.0, 90.0, 90.0),
        ("revised", 2, 25, 1.0007, 1.4003, 0.4001),
        ("revised", 3, 99, 0.3009, 0.2011, 1.0013),
        ("pilot", 4, 10, 1.0, 1.0, 1.0),
        *[
            ("fine", 2 * n, 50, *centre)
            for n, centre in enumerate(fine_centres + fine_centres[:3], start=1)
        ],
    ]


def _make_starts() -> list[tuple]:
    rng = random.Random(5)
    points = [tuple(rng.random() for _ in MARKERS) for _ in range(12)]
    initial_centres = {
        "first": [points[0], (50.0, 50.0, 50.0), *points[1:3]],
        "refit": points[3:7],
        "twins": [points[7], points[7], *points[8:10]],
        "pair": points[10:],
        "lone": points[:1],
    }
    return [
        (name, cluster_id, *centre)
        for name, centres in initial_centres.items()
        for cluster_id, centre in enumerate(centres, start=1)
    ]


_GATES = [
    (1, None, "all", "fsc_a", 0.0, 150_000.0, "ssc_a", None, None),
    (2, 9, "bright", "ly6c", 1.0, None, "ch10", None, 4.5),
    (3, 2, "bright", "ly6c", None, 2.0, "ly6c", 1.5, None),
    (4, 1, "empty", "sca1", 2.0, 1.0, "ch3", None, None),
    (5, 4, "under empty", "sca1", None, None, "ch3", None, None),
    (6, 1, "it's no channel", "event_id", None, None, "LY6C", None, None),
    (9, 1, "myeloid", "cd11b", 0.0, None, "fsc_a", 0.5, 99_999.5),
    (10, 11, "in a cycle", "ch3", None, None, "ch4", None, None),
    (11, 10, "in a cycle", "ch3", None, None, "ch4", None, None),
    (12, 77, "orphan", "ch3", None, None, "ch4", None, None),
    (-1, None, "second root", "ch3", None, None, "ch4", None, 0.0),
]
