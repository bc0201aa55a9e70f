"""Builders for small test corpora. All texts are synthetic, including junk and corrupted ones."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from cytoloom.session import create_local_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "One  TWO\tthree\r\nfour",
    "no\u00a0break\u2003space\u0085and\x1cseparator\u3000 here\u2028 \u00a0 now",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301 Ａ 𝔸 😀😀",
    "日本語のテキスト。空白なし！",
    "it's I'LL they've 'quoted' 12 345.6, <|endoftext|> x  <|startoftext|>\n\n\n end  ",
    "nul\0byte \ufffd ### $%& |<> *",
)

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "copy",
    "hash",
    "slot",
    "entry",
    "known",
    "rest",
    "_c1",
    "a.b",
    "`",
)


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a single line of random words grouped into sentences."""
    words = [
        "".join(rng.choices("aeioulnrstdm", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    sentences = [words[start : start + 9] for start in range(0, n_words, 9)]
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [random_text(rng, 1)], [words[index], "also"]]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None):
    """Create a documents DataFrame with three partitions. ``ids`` defaults to 0, 1, 2, ..."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df):
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    literals = [f"'{name}'" for name in CONFLICTING_COLUMN_NAMES]
    return df.selectExpr("*", *literals).toDF(*df.columns, *CONFLICTING_COLUMN_NAMES)


def assert_columns_passed_through(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def run_corpus_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()
