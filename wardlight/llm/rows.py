"""Shared operator helpers for packing, keying, sampling and materializing rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.skew import left_join
from wardlight.session import setting
from wardlight.sources.scratch import materialize

ROW_COLUMN = "row"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNIFORM_BITS = 53


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    aliased_cols = [value.alias(name) for name, value in working_cols.items()]
    return df.select(F.struct("*").alias(ROW_COLUMN), *aliased_cols)


def unpack_row(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``pack_row`` and add ``result_cols``, replacing input columns of the same name."""
    pending = {name.lower(): (name, value) for name, value in result_cols.items()}
    input_names = packed_df.schema[ROW_COLUMN].dataType.names
    columns = [
        pending.pop(name.lower(), (name, F.col(ROW_COLUMN)[name]))
        for name in input_names
    ]
    names, values = zip(*columns, *pending.values())
    # Apply the names last, or Spark would let an input column shadow a working column.
    return packed_df.select(
        *[value.alias(f"_{n}") for n, value in enumerate(values)]
    ).toDF(*names)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def materialize_with_shuffle_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage with shuffle file cleanup enabled."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(df, purpose, compression="zstd")


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seed`` and ``key_cols``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _UNIFORM_BITS)
    return bits / float(2**_UNIFORM_BITS)


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``sample_key``, for fitting a model.

    ``sample_key`` should come from ``deterministic_uniform``. Rows are prefiltered within each
    partition, so the final sort sees about twice ``max_rows`` rows regardless of the task count.
    """
    return (
        df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def with_row_index(df: DataFrame, index_col: str, *sort_cols: Column) -> DataFrame:
    """Add a zero-based row index ordered by ``sort_cols``, avoiding a single-partition sort."""
    helper_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize_with_shuffle_cleanup(
        df.orderBy(*sort_cols).withColumns(helper_cols), "order"
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_part")) - F.col("rows")
    offsets = partition_stats.select(
        "_part", (rows_before - F.col("first")).alias("_shift")
    )
    row_index = F.col("_serial") + F.col("_shift")
    return sorted_df.join(offsets, "_part").select(
        *df.columns, row_index.alias(index_col)
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with an integer join key for attaching results.

    ``rows`` holds the packed ``row``, its ``key`` and its non-null ``text``. If ``doc_id`` is unique
    and non-null, it is used as the key. Otherwise surrogate keys are assigned in order of ``doc_id``
    (nulls last) and then text digest, and rows with the same id and digest share a key.
    """

    rows: DataFrame
    _ids: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        packed_df = pack_row(
            docs, id=F.col("doc_id").cast("long"), text=text_or_empty()
        )
        invalid_ids = packed_df.groupBy("id").count().filter("count > 1 OR id IS NULL")
        if invalid_ids.count() == 0:
            return cls(packed_df.withColumnRenamed("id", "key"))
        packed_df = packed_df.withColumn("digest", F.sha2("text", 256))
        sort_cols = F.col("id").asc_nulls_last(), F.col("digest")
        key_mapping = materialize_with_shuffle_cleanup(
            with_row_index(
                packed_df.select("id", "digest").distinct(), "key", *sort_cols
            ),
            "keys",
        )
        keyed_df = left_join(packed_df, key_mapping, ["id", "digest"], match_nulls=True)
        return cls(
            keyed_df.select(ROW_COLUMN, "key", "text"), key_mapping.select("key", "id")
        )

    @property
    def keys_are_ids(self) -> bool:
        return self._ids is None

    def keys_to_ids(self, df: DataFrame, key_col: str) -> DataFrame:
        """Replace the keys in ``key_col`` with the original document ids."""
        if self._ids is None:
            return df
        joined_df = df.join(self._ids.toDF(key_col, "_id"), key_col, "left")
        return joined_df.withColumn(key_col, F.col("_id")).drop("_id")
