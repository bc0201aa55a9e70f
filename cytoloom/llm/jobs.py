"""Jobs that each run one operator with default settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from cytoloom.llm.bpe import encode_documents
from cytoloom.llm.byte_network import ByteNetwork
from cytoloom.llm.html_extraction import extract_main_text, fit_weights, label_by_markup
from cytoloom.llm.jaccard_join import near_duplicate_groups
from cytoloom.llm.line_dedup import dedup_lines
from cytoloom.llm.packing import list_segments, pack_examples
from cytoloom.llm.quality_classifier import MIN_SCORE, fit_quality_model, score_quality
from cytoloom.llm.quality_rules import apply_quality_rules
from cytoloom.llm.sharding import DEFAULT_SHARD_BYTES, assign_shards, write_shards
from cytoloom.llm.tables import read_documents, read_labels, read_pages
from cytoloom.llm.tokenizing import tokenizer_path
from cytoloom.llm.workers import limit_arrow_batches
from cytoloom.workspace import (
    require_new_output_path,
    resolve_output_folder,
    releases_scratch,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# The labels of one in N_FOLDS documents are held out to evaluate the quality classifier.
N_FOLDS = 5


@releases_scratch
def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    path = require_new_output_path(
        spark, resolve_output_folder(spark, out_dir, "document_shards"), "shards"
    )
    sharded_docs = write_shards(
        assign_shards(read_documents(spark, data_dir), max_bytes), path
    )
    return sharded_docs.select(
        "doc_id", "n_bytes", "shard_id", "shard_prefix", "shard_bytes"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    limit_arrow_batches(spark)
    return near_duplicate_groups(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is kept after line cleaning."""
    return apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on the labels in ``data_dir``, excluding the held-out fold."""
    train_labels = read_labels(spark, data_dir).filter(~_is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), train_labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights fitted on pages with one ``article`` element."""
    pages = read_pages(spark, data_dir).select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    tokenizer_file = tokenizer_file or tokenizer_path(BYTE_TOKENIZER)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, tokenizer_file, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each segment."""
    limit_arrow_batches(spark)
    return pack_documents(read_documents(spark, data_dir), tokenizer_file).drop(
        "token_ids"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per packed document segment, with its position, ``token_ids`` and checksum."""
    tokenizer_file = tokenizer_file or tokenizer_path(PACKING_TOKENIZER)
    return list_segments(
        pack_examples(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    ).select(
        col("id").alias("doc_id"),
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return fold.eqNullSafe(0)
