"""Generate labelled training tokens for the secret model from an unlabelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.rows import (
    bounded_sample,
    deterministic_uniform,
    materialize_with_shuffle_cleanup,
    text_or_empty,
)
from wardlight.llm.secrets import ACCESS_KEY_PATTERN, ALPHABET, HEX_STRING_PATTERN

# Words common in program, file and setting names, regardless of the document's language.
CODE_WORDS = """
    abstract access account adapter address amazon application array async attribute auth backup
    balance binary block body browser buffer build byte cache callback channel check class client
    column command commit component config connection context controller copy count create customer
    database debug default delete dependency describe directory display document download dynamic
    element empty encoding engine environment equal error event example exception execute export
    factory feature field file filter format framework function generate get github global graph
    group handler header helper html http image import index input instance interface invoice item
    java job json keyword layout length library license link list load local lookup manager mapping
    maximum memory message method model module name network next null number object offset option
    output override package page parameter parser path payment plugin policy prefix process project
    property provider proxy public python query queue quick read record reference registry remove
    request resource response result review runtime schema script search security server service
    session setting size source status storage stream string submit support switch symbol system
    table task template test thread timeout type unknown update user utils validate value version
    view warning web widget window with worker wrapper write zone
""".split()
NUM_CODE_PHRASES = 20_000

_PHRASE_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++(?![0-9])"


def build_secret_samples(
    docs: DataFrame, max_documents: int = 1_000, seed: int = 0
) -> DataFrame:
    """Build ``token`` and ``is_secret`` rows from a sample of at most ``max_documents`` documents.

    Negative examples are three-word phrases from the sample and from ``CODE_WORDS``, formatted as
    identifiers, paths and numbered names, plus separator lines of one repeated character. Positive
    examples are the keys that the regex rules match in the sample, plus a digest of each phrase
    encoded in one of the alphabets that key generators use.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample_df = materialize_with_shuffle_cleanup(
        bounded_sample(
            texts, max_documents, deterministic_uniform(seed, "doc_id", "text")
        ),
        "sample",
    )

    def extract_matches(pattern: str) -> DataFrame:
        return sample_df.select(
            F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
        )

    phrases = (
        extract_matches(_PHRASE_PATTERN)
        .union(_generate_code_phrases(docs.sparkSession))
        .toDF("phrase")
        .distinct()
    )
    phrase = F.lower("phrase")
    labelled_tokens = F.stack(
        F.lit(2),
        _make_identifier(phrase),
        F.lit(False),
        _make_random_token(phrase),
        F.lit(True),
    )
    matched_secrets = (
        extract_matches(f"{ACCESS_KEY_PATTERN}|{HEX_STRING_PATTERN}")
        .distinct()
        .withColumn("is_secret", F.lit(True))
    )
    return phrases.select(labelled_tokens.alias("token", "is_secret")).union(
        matched_secrets
    )


def _generate_code_phrases(spark: SparkSession) -> DataFrame:
    words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    sampled_words = [
        words[F.pmod(F.xxhash64("id", F.lit(n)), len(CODE_WORDS))] for n in range(3)
    ]
    return spark.range(NUM_CODE_PHRASES, numPartitions=1).select(
        F.concat_ws(" ", *sampled_words)
    )


def _make_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    pascal_case = join_words(F.initcap(phrase), "")
    digits = F.crc32(phrase).cast("string")
    variants = [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        *[join_words(F.upper(phrase), separator) for separator in ("", "_")],
        *[join_words(F.initcap(phrase), separator) for separator in ("", "_", "-")],
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        F.concat(pascal_case, F.right(digits, F.lit(2))),
        F.concat_ws("_", join_words(phrase, "_"), digits),
        F.concat_ws(
            "-",
            F.regexp_replace(digits, r"(\d{3})(?=\d)", "$1-"),
            join_words(phrase, "-"),
        ),
        F.repeat(
            F.substring(F.lit(ALPHABET), F.crc32(phrase) % len(ALPHABET) + 1, 1), 24
        ),
    ]
    return _choose_by_hash(variants, phrase)


def _make_random_token(phrase: Column) -> Column:
    digest = F.sha2(phrase, 384)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.lower(base62),
        F.upper(base62),
    ]
    return F.left(_choose_by_hash(encodings, phrase), F.lit(24))


def _choose_by_hash(options: list[Column], phrase: Column) -> Column:
    return F.elt(F.pmod(F.hash(phrase), len(options)) + 1, *options)
