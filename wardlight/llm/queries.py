"""Queries that run each operator on its full standard table with production parameters.

Each query takes a Spark session and a folder containing the ``documents``, ``embeddings`` and
``pages`` Parquet tables. It returns a summary of the output that is small enough to store and
compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.language import identify_languages, train_language_model
from wardlight.llm.line_dedup import remove_repeated_lines
from wardlight.llm.mixing import plan_mixture
from wardlight.llm.near_duplicates import near_duplicate_groups
from wardlight.llm.neighbours import build_index
from wardlight.llm.packing import pack_documents
from wardlight.llm.resemblance import SimilarityRule
from wardlight.llm.rows import text_or_empty
from wardlight.llm.secret_samples import build_secret_samples
from wardlight.llm.secrets import (
    MODEL_KIND,
    RULE_KINDS,
    find_secrets,
    train_secret_model,
)
from wardlight.llm.segment_search import exact_top_k
from wardlight.llm.site_templates import extract_main_text
from wardlight.llm.suffix_dedup import remove_repeated_substrings
from wardlight.sources.folders import PathLike

# Default mixture: cycle through these weights, target 1.5x the corpus size, allow at most 2 copies.
MIXTURE_CONFIG = {"weights": (3, 1, 2), "scale": 1.5, "max_repeats": 2}
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: PathLike, name: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the vocabulary file path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def secret_scan(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule-based spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    scanned_docs = find_secrets(docs, train_secret_model(build_secret_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        span_strings = F.transform(
            secrets,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return scanned_docs.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(MODEL_KIND)).cast("long").alias(f"n_{MODEL_KIND}"),
    )


def source_mixture(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words sampled."""
    mixture_plan = plan_mixture(
        read_table(spark, folder, "documents"), **MIXTURE_CONFIG
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixture_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_neighbours(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return five approximate nearest neighbours for each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors, k=5).search(vectors.filter("vec_id % 50 = 0"), k=5)


def top_inner_products(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return the top 20 inner products for each id divisible by 20, quantizing in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20, scale=64)


def page_texts(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each page's main text and counts of blocks removed by template and markup filters."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
        "n_marked_blocks",
    )


def repeated_substrings(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Count each document's bytes that repeat an earlier 100-byte substring, and hash the rest."""
    byte_count = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        byte_count.alias("n_bytes"),
        (byte_count - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: PathLike, tokenizer_file: PathLike | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and position in a 2,048-token sequence."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, tokenizer_file or default_tokenizer_path())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Predict each document's language, holding a quarter of the ids out of training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and Jaccard >= 0.8."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, SimilarityRule(words=4, threshold=0.8))


def repeated_lines(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each text without previously seen lines and long passages, plus the removed spans.

    A passage counts as one removed line for every line it overlaps.
    """
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("kept_text").alias("text"),
        F.size("removed").cast("long").alias("n_removed_lines"),
        F.expr(
            "aggregate(removed, 0L, (n, at) -> n + at.end - at.start) AS n_removed_chars"
        ),
        F.arrays_zip("removed.start", "removed.end").alias("removed_spans"),
    )
