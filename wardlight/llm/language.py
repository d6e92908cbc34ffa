"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
maps to a random bipolar vector. An n-gram vector binds its letter vectors by rotating each
according to its position and multiplying them element-wise. A text profile bundles (sums) its
n-gram vectors, and a language prototype bundles the profiles of its training examples.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import GOLDEN_GAMMA, changes, mix64, iter_chunk_slices
from wardlight.llm.rows import (
    ROW_COLUMN,
    pack_row,
    deterministic_uniform,
    unpack_row,
    text_or_empty,
)

UNDETERMINED = "und"
# Prototypes are serialized with every task, so reject label columns with a higher cardinality.
MAX_LANGUAGES = 4_096

_SPACE = ord(" ")
_TEXT_BATCH_SIZE = 64
_LETTER_BATCH_SIZE = 2**18
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles. Letter vectors are derived from code points, so any script works."""

    dimensions: int = 2_048
    gram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or not 0 < self.gram <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and at least 64 times gram"
            )

    def profiles(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batches of L2-normalized profiles for UTF-8 texts. Texts without letters get zeros."""
        for rows in iter_chunk_slices(texts, _LETTER_BATCH_SIZE, _TEXT_BATCH_SIZE):
            letters, text_indices = self._letters(texts[rows].to_pylist())
            bundles = np.zeros((rows.stop - rows.start, self.dimensions))
            for start in range(0, len(letters) - self.gram + 1, _LETTER_BATCH_SIZE):
                window = slice(start, start + _LETTER_BATCH_SIZE + self.gram - 1)
                bundles += self._bundle(
                    letters[window], text_indices[window], len(bundles)
                )
            yield rows, _l2_normalize(bundles)

    def _letters(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points of all texts and the text index of each.

        Letters and marks are lowercased, and runs of other characters collapse to a single space.
        """
        decoded = (text.decode(errors="replace") for text in texts)
        padded = [
            f" {text} " if any(map(str.isalpha, text)) else "" for text in decoded
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        char_map = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
        char_map[code_points] = _SPACE
        for code_point in np.flatnonzero(char_map):
            if unicodedata.category(chr(code_point))[0] in "LM":
                char_map[code_point] = ord(chr(code_point).lower()[0])
        letters = char_map[code_points]
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint8), [len(text) for text in padded]
        )
        keep_mask = (letters != _SPACE) | changes(letters) | changes(text_indices)
        return letters[keep_mask], text_indices[keep_mask]

    def _bundle(
        self, letters: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of each text, binding each distinct n-gram only once."""
        num_ngrams = len(letters) - self.gram + 1
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(self.gram):
            hashes = hashes * GOLDEN_GAMMA + letters[offset : offset + num_ngrams]
        starts = np.flatnonzero(
            text_indices[:num_ngrams] == text_indices[self.gram - 1 :]
        )
        encoded = pa.array(hashes[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        distinct_starts = np.empty(num_distinct, np.int64)
        distinct_starts[ngram_ids] = starts
        flat_counts = np.bincount(
            ngram_ids * num_texts + text_indices[starts],
            minlength=num_distinct * num_texts,
        )
        counts = flat_counts.reshape(num_distinct, num_texts)
        negative_counts = np.zeros((num_texts, self.dimensions), np.float32)
        for batch_start in range(0, num_distinct, _NGRAM_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _NGRAM_BATCH_SIZE)
            negative_counts += counts[batch].T.astype(np.float32) @ self._bind(
                letters, distinct_starts[batch]
            )
        return counts.sum(axis=0)[:, None] - 2 * negative_counts

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return n-gram vectors as bits, with 1 for a negative sign so that multiplication is XOR."""
        word_seeds = mix64(
            np.arange(self.dimensions // 64, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        ngram_vectors = np.zeros((len(starts), len(word_seeds)), np.uint64)
        for offset in range(self.gram):
            letter_vectors = mix64(
                letters[starts + offset, None].astype(np.uint64) * GOLDEN_GAMMA
                + word_seeds
            )
            ngram_vectors ^= np.roll(letter_vectors, self.gram - 1 - offset, axis=1)
        return np.unpackbits(ngram_vectors.view(np.uint8), axis=1).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one L2-normalized prototype per language, in the order of ``languages``."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the nearest language (``lang_pred``) and cosine similarity (``score``)."""

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for rows, profiles in (
                self.encoder.profiles(texts) if self.languages else ()
            ):
                similarities = (profiles @ self.prototypes.T).round(9)
                best_languages = np.array(self.languages, object)[
                    similarities.argmax(axis=1)
                ]
                predictions[rows] = np.where(
                    profiles.any(axis=1), best_languages, UNDETERMINED
                )
                scores[rows] = similarities.max(axis=1).clip(0, 1)
            fields = [pa.array(predictions, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
        return predict_language.asNondeterministic()(text.cast("binary"))


def train_language_model(
    docs: DataFrame, examples_per_language: int = 5_000, encoder: Encoder = Encoder()
) -> LanguageModel:
    """Train a prototype for each non-null ``lang`` from the ``text`` of its documents.

    Languages with more than ``examples_per_language`` documents are downsampled to about that many.
    Examples are weighted equally regardless of length, and those without letters have no effect.
    Each task pre-aggregates its examples, so only one vector per language and task is shuffled.
    """
    labelled_docs = docs.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    label = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    sample_rates = F.lit(
        [examples_per_language / count for count in doc_counts.values()]
    ).cast("array<double>")
    examples = labelled_docs.filter(
        deterministic_uniform(encoder.seed, "doc_id", "text")
        < F.get(sample_rates, label)
    )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use fixed-point sums so that the result does not depend on row order.
        sums = np.zeros((len(doc_counts), encoder.dimensions), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for rows, profiles in encoder.profiles(batch["text"]):
                for language_index, profile in zip(
                    labels[rows], np.rint(profiles * 2**30)
                ):
                    sums[language_index] += profile.astype(np.int64)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    cell_totals = (
        examples.select(label.alias("label"), F.col("text").cast("binary"))
        .mapInArrow(sum_profiles, "cell long, total long")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    prototypes = np.zeros((len(doc_counts), encoder.dimensions))
    prototypes.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return LanguageModel(encoder, tuple(doc_counts), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its cosine similarity as ``score``.

    The prediction uses the full ``text`` and no other column. A text that is null, empty or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Ties go to
    the language that sorts first, and negative similarities are clipped to 0. Null ids and
    duplicate rows are preserved, as are all columns other than the two outputs. Empty input
    produces an empty result.
    """
    scored_docs = pack_row(docs, found=model.predict(text_or_empty()))
    return unpack_row(
        scored_docs, lang_pred=F.col("found.lang_pred"), score=F.col("found.score")
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.08
) -> DataFrame:
    """Keep rows in a language the model recognizes, filling a null ``lang`` with the prediction.

    Rows predicted as ``und`` or scoring below ``min_score`` are dropped. Unrelated profiles have a
    cosine similarity of about ``dimensions ** -0.5``, and the default threshold is three to four
    times that. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    scored_docs = pack_row(docs, found=model.predict(text_or_empty()))
    language = F.col("found.lang_pred")
    score = F.col("found.score")
    recognized_docs = scored_docs.filter(
        (language != UNDETERMINED) & (score >= min_score)
    )
    return unpack_row(
        recognized_docs, lang=F.coalesce(F.col(ROW_COLUMN)["lang"], language)
    )
