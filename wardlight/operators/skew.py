"""Hot key detection and salted joins for skewed data.

Visit data is inherently skewed: unregistered walk-ins share one patient record, and null ids all
hash to the same partition. Salting spreads these keys across tasks without dropping any rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate, cached

# Rows are counted per hash bucket of their key, which bounds each task's shuffle output
# regardless of key cardinality.
BUCKETS = 2**16
# A bucket is hot if it exceeds both HOT_KEY_ROWS rows and 1 / MAX_HOT_BUCKETS of all rows.
HOT_KEY_ROWS = 2_000
MAX_HOT_BUCKETS = 2**11
MIN_SLICES = BUCKETS // MAX_HOT_BUCKETS
# Regardless of its share, a bucket is also hot if it exceeds the average size by this many rows.
MAX_KEY_ROWS = 4_000_000

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to split across tasks.

    Keys are identified by hash bucket, so null is handled like any other value. A key that collides
    with a hot key is also split, which is harmless. ``sizes`` maps hot buckets to row counts.
    """

    bucket: str
    sizes: Mapping[int, int]
    total_rows: int
    id_span: int

    @property
    def test(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return f"{self.bucket} IN ({', '.join(map(str, sorted(self.sizes)))})"

    @property
    def slices(self) -> int:
        """Number of slices to split into. The square root balances slice size against count."""
        balanced_slices = math.isqrt(self.total_rows // HOT_KEY_ROWS)
        return max(
            MIN_SLICES, balanced_slices, math.ceil(self.total_rows / MAX_KEY_ROWS)
        )

    @property
    def salts(self) -> str:
        """SQL expression for the number of salt values for a row's join key.

        Each salt covers an average bucket's rows, so replication at most doubles the lookup table.
        """
        buckets_by_size = sorted(
            self.sizes.items(), key=lambda item: (-item[1], item[0])
        )
        salt_counts = ", ".join(
            f"{bucket}L, {min(self.slices, math.ceil(size * BUCKETS / self.total_rows))}"
            for bucket, size in buckets_by_size
        )
        return f"IF({self.test}, map({salt_counts})[{self.bucket}], 1)"


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def find_hot_keys(rows: DataFrame, keys: Sequence[str], row_id: str) -> HotKeys | None:
    """Detect hot keys in one full scan of only the keys and the unique integer ``row_id``."""
    bucket_expr = f"({key_hash(keys)} & {BUCKETS - 1})"
    bucket_stats = aggregate(
        rows.selectExpr(f"{bucket_expr} AS bucket", f"{row_id} AS row_id"),
        ["bucket"],
        {"size": "count(*)", "low": "min(row_id)", "high": "max(row_id)"},
    )
    candidate_expr = f"IF(size > {HOT_KEY_ROWS}, struct(bucket, size, low, high), NULL)"
    [(total_rows, candidates)] = bucket_stats.selectExpr(
        "sum(size)", f"collect_list({candidate_expr})"
    ).collect()
    hot_buckets = [
        row
        for row in candidates
        if row.size
        > min(total_rows / MAX_HOT_BUCKETS, total_rows / BUCKETS + MAX_KEY_ROWS)
    ]
    if not hot_buckets:
        return None
    return HotKeys(
        bucket=bucket_expr,
        sizes={row.bucket: row.size for row in hot_buckets},
        total_rows=total_rows,
        id_span=max(row.high for row in hot_buckets)
        - min(row.low for row in hot_buckets)
        + 1,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def left_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left-join, keeping one copy of the join keys. ``match_nulls`` makes the join null-safe."""
    if not match_nulls:
        return rows.join(right_df, list(keys), "left")
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined = rows.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), "left"
    )
    return joined.drop(*key_aliases.values())


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    match_nulls: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join unaggregated ``rows`` to ``lookup_df``, a stored table with one row per key.

    The lookup table is broadcast if it fits the threshold. Otherwise both sides are shuffled: rows
    with hot keys are salted by ``row_id``, and only the lookup rows for those keys are replicated.
    ``counted`` is an optional cheaper DataFrame with the same keys, used for hot key detection.
    """
    if fits_broadcast(lookup_df):
        return left_join(rows, F.broadcast(lookup_df), keys, match_nulls)
    hot = find_hot_keys(rows if counted is None else counted, keys, row_id)
    lookup_df = _align_key_types(rows, lookup_df, keys)
    return _salted_join(_add_salt(rows, hot, row_id), lookup_df, keys, hot, match_nulls)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], row_id: str, sized_like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``lookup`` function for joining the same stored ``rows`` to successive tables.

    Each table must match the key types of ``rows`` and the size of the stored table ``sized_like``.
    If that is too large to broadcast, ``rows`` is salted and shuffled once, then cached until the
    context exits.
    """
    if fits_broadcast(sized_like):
        yield lambda lookup_df: left_join(rows, F.broadcast(lookup_df), keys)
        return
    hot = find_hot_keys(rows, keys, row_id)
    join_keys = [*keys, _SALT] if hot else keys
    with cached(
        _add_salt(rows, hot, row_id)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    ) as salted_df:
        yield lambda lookup_df: _salted_join(
            salted_df, lookup_df, keys, hot, match_nulls=False
        )


def _add_salt(rows: DataFrame, hot: HotKeys | None, row_id: str) -> DataFrame:
    if hot is None:
        return rows
    return rows.withColumn(_SALT, F.expr(f"pmod(hash({row_id}), {hot.salts})"))


def _salted_join(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None,
    match_nulls: bool,
) -> DataFrame:
    if hot is None:
        return left_join(salted_df, lookup_df, keys, match_nulls)
    salt_values = F.expr(f"explode(sequence(0, {hot.salts} - 1))")
    replicated_df = lookup_df.withColumn(_SALT, salt_values)
    return left_join(salted_df, replicated_df, [*keys, _SALT], match_nulls).drop(_SALT)


def _align_key_types(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup keys to their types in ``rows`` so equal keys hash to the same bucket."""
    return lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
