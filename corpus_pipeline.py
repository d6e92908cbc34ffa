"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
but the last preserve the ``documents`` schema. See each operator's docstring for how it handles
nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.language import keep_known_languages, train_language_model
from wardlight.llm.mixing import mix_sources
from wardlight.llm.near_duplicates import drop_near_duplicates
from wardlight.llm.packing import pack_documents
from wardlight.llm.queries import MIXTURE_CONFIG, read_table, default_tokenizer_path
from wardlight.llm.resemblance import SimilarityRule
from wardlight.llm.rows import materialize_with_shuffle_cleanup
from wardlight.llm.secret_samples import build_secret_samples
from wardlight.llm.secrets import redact_secrets, train_secret_model
from wardlight.sources.scratch import release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters."""
    return keep_known_languages(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, SimilarityRule(words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs, train_secret_model(build_secret_samples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the default source weights."""
    return mix_sources(docs, **MIXTURE_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy and return its pieces with token IDs and sequence positions."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir), name)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
