"""Split large candidate groups by their rarest shingles without losing any near-duplicate pairs.

Texts that share a long passage, such as a licence, collide in the same LSH bands even if they
otherwise differ. With shingles sorted globally by ascending frequency, near duplicates overlap so
much that their first shared shingle falls in a short prefix of both texts, while the passage's
frequent shingles sort later. These are the prefix and positional filters of Xiao, Wang, Lin and
Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import lengths_to_offsets, iter_chunk_slices
from wardlight.llm.resemblance import SimilarityRule, shingle_sets
from wardlight.llm.rows import materialize_with_shuffle_cleanup
from wardlight.operators.skew import lookup
from wardlight.sources.scratch import release

_MAX_BATCH_BYTES = 2**20
_METADATA_COLUMNS = ("key", "label", "n_shingles")


def group_by_rare_shingles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign materialized rows of ``key``, ``label``, ``n_shingles`` and ``text`` to groups.

    Returns a materialized DataFrame with the group id, ``pivot``, in place of ``text``. Any two
    near duplicates with different labels share at least one group. A text may belong to zero or
    more groups.
    """
    prefixes = _prefix_shingles(_extract_shingles(texts, rule), rule)
    # The smaller text of a matching pair always passes the positional filter for its own size,
    # so each group needs at least one such text.
    shingle_pivots = materialize_with_shuffle_cleanup(
        prefixes.filter("largest_partner >= n_shingles")
        .groupBy("shingle")
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.xxhash64(F.min("key")).alias("pivot"),
        ),
        "leaders",
    )
    candidates = lookup(prefixes, shingle_pivots, ["shingle"], row_id="key").filter(
        "largest_partner >= smallest"
    )
    groups = materialize_with_shuffle_cleanup(
        candidates.select("pivot", *_METADATA_COLUMNS).distinct(), "groups"
    )
    release(prefixes, shingle_pivots)
    return groups


def _extract_shingles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _MAX_BATCH_BYTES):
                sets = shingle_sets(batch["text"][chunk], rule.words)
                offsets = lengths_to_offsets([len(shingles) for shingles in sets])
                shingle_lists = pa.ListArray.from_arrays(
                    offsets, np.concatenate(sets).view(np.int64)
                )
                yield batch[chunk].select(_METADATA_COLUMNS).append_column(
                    "shingles", shingle_lists
                )

    return (
        texts.withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(
            shingle_batches,
            "key long, label long, n_shingles long, shingles array<long>",
        )
        .select(*_METADATA_COLUMNS, F.explode("shingles").alias("shingle"))
    )


def _prefix_shingles(shingles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each ``shingle`` that could be the first one a text shares with a near duplicate.

    Only that shingle and later ones can then overlap, which gives an upper bound on the size of a
    matching text, ``largest_partner``.
    """
    numerator, denominator = rule.fraction.as_integer_ratio()
    shared_shingles = materialize_with_shuffle_cleanup(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"), F.expr("min(label) != max(label) AS is_common")
        )
        .filter("is_common")
        .drop("is_common"),
        "common-shingles",
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("uses", "shingle")))[
        "shingle"
    ]
    prefix_length_expr = f"int(greatest(0, size(common) - ({numerator} * n_shingles - 1) div {denominator}))"
    max_match_size_expr = f"bigint(n_common - place) * {numerator + denominator} div {numerator} - n_shingles"
    prefixes = materialize_with_shuffle_cleanup(
        lookup(shingles, shared_shingles, ["shingle"], row_id="key")
        .filter("uses IS NOT NULL")
        .groupBy(*_METADATA_COLUMNS)
        .agg(shingles_by_frequency.alias("common"))
        .selectExpr(
            *_METADATA_COLUMNS,
            "size(common) AS n_common",
            f"posexplode(slice(common, 1, {prefix_length_expr})) AS (place, shingle)",
        )
        .selectExpr(
            *_METADATA_COLUMNS, "shingle", f"{max_match_size_expr} AS largest_partner"
        ),
        "prefixes",
    )
    release(shared_shingles)
    return prefixes
