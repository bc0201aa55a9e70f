"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, using weights fitted on labelled pages, and a
linear scan finds the highest-scoring contiguous region of each page. Fitting takes one small
aggregation, and extraction needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size, split, struct

from cytoloom.llm.expressions import null_to_empty, with_struct_fields
from cytoloom.llm.html_tokens import (
    TAG_KINDS,
    TEXT_BLOCK_TAGS,
    WORD_KINDS,
    ZONES,
    tokenize,
)
from cytoloom.llm.rows import AliasedTable

Weights = dict[tuple[str, str], float]

# Pseudo-count of the prior, and bounds on weight magnitudes. Fitting never flips a weight's sign.
PRIOR_TOKENS = 20
MIN_WEIGHT, MAX_WEIGHT = 1e-4, 4.0

# Only words in these zones can be main text. Each always outweighs many minimum-weight tags.
OUTPUT_ZONES = ("article", "unmarked")
MIN_OUTPUT_WORD_WEIGHT = 0.05


def label_by_markup(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Select pages with exactly one ``article`` element and label them with its offsets.

    Returns ``html``, ``content_start`` and ``content_end``. Use for crawls without manual labels.
    """
    parts = split(null_to_empty("html"), r"(?i)</?article(?=[\s>])", 4).alias("parts")
    rows = with_struct_fields(
        AliasedTable(pages, html=html_col).rows.select("html"), struct(parts)
    )
    return rows.filter(size("parts") == 3).selectExpr(
        "html",
        "length(parts[0]) AS content_start",
        "length(html) - length(parts[2]) AS content_end",
    )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit a weight per zone and token kind from its log-likelihood ratio of being main text.

    ``labelled_pages`` has ``html`` and the code point offsets ``content_start`` and ``content_end``
    of its main text. Rows with a null in any of these are dropped. Tokens outside the ``inset``
    zone also count towards ``unmarked``, so pages with semantic markup provide training data for
    pages without it. Empty input returns the priors.
    """
    rows = labelled_pages.dropna(subset=["html", "content_start", "content_end"])
    rows = rows.select(make_valid_utf8("html"), "content_start", "content_end")
    counts = rows.mapInArrow(
        _count_tokens, "zone string, kind string, inside boolean, n bigint"
    )
    # Zones and kinds are fixed lists, so this collects at most a few hundred rows.
    counts = counts.groupBy("zone", "kind", "inside").sum("n").collect()
    counts = Counter({(zone, kind, inside): n for zone, kind, inside, n in counts})
    content_fraction = (sum(n for key, n in counts.items() if key[2]) + 1) / (
        counts.total() + 2
    )

    def compute_weight(zone: str, kind: str) -> float:
        prior_factor = math.exp(_prior_log_ratio(zone, kind) / 2)
        inside = (
            counts[zone, kind, True] / content_fraction + PRIOR_TOKENS * prior_factor
        )
        outside = (
            counts[zone, kind, False] / (1 - content_fraction)
            + PRIOR_TOKENS / prior_factor
        )
        if kind not in WORD_KINDS:
            return -min(max(math.log(outside / inside), MIN_WEIGHT), MAX_WEIGHT)
        min_weight = MIN_OUTPUT_WORD_WEIGHT if zone in OUTPUT_ZONES else MIN_WEIGHT
        return min(max(math.log(inside / outside), min_weight), MAX_WEIGHT)

    return {
        (zone, kind): compute_weight(zone, kind)
        for zone in ZONES
        for kind in WORD_KINDS + TAG_KINDS
    }


def extract_main_text(
    pages: DataFrame, weights: Weights, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's highest-scoring region, minus embedded boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Long and malformed pages are parsed in full. A page that is null or has no main
    text yields an empty string. Ties go to the first region. An existing ``text`` column is
    replaced; all other columns pass through.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), weights) for page in html_batch],
            pa.string(),
        )

    aliased = AliasedTable(pages, html=html_col)
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    text = extract.asNondeterministic()(make_valid_utf8(null_to_empty("html")))
    return aliased.restore(aliased.rows.withColumn("text", text), "text")


def extract_page_text(page: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize(page)
    region = find_max_subarray(
        [token.count * weights[token.zone, token.kind] for token in tokens]
    )
    output_tokens = (
        t for t in tokens[region] if t.zone in OUTPUT_ZONES or t.text == "\n"
    )
    blocks = (
        " ".join(block.split())
        for block in "".join(t.text for t in output_tokens).split("\n")
    )
    return "\n\n".join(filter(None, blocks))


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first slice with the largest positive sum, or an empty slice if there is none."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _prior_log_ratio(zone: str, kind: str) -> float:
    """Return the prior log-likelihood ratio for a zone and token kind."""
    if zone != "unmarked":
        return {"article": 2.0, "inset": 0.0}.get(zone, -MAX_WEIGHT)
    if kind in WORD_KINDS:
        return {"medium": 0.2, "long": 1.0}.get(kind, 0.0)
    return 0.0 if kind == "<inline>" or kind.strip("<>") in TEXT_BLOCK_TAGS else -3.0


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for page, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            for token in tokenize(page):
                counts[
                    token.zone, token.kind, start <= token.position < end
                ] += token.count
    for (zone, kind, inside), n in list(counts.items()):
        if zone not in ("unmarked", "inset"):
            counts["unmarked", kind, inside] += n
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["zone", "kind", "inside", "n"])
