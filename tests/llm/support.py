"""Test helpers for building synthetic documents and vectors and inspecting results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# The operators' intermediate and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = """row key id digest Size lot rate copies copy weight found score secrets removed new
    bytes kept rank cell block host blocks own part start piece component _salt a.b""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from tuples of doc_id, text, and optionally lang and source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def vectors(
    spark: SparkSession, rows: Iterable[Sequence], element_type=pa.float32()
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def clashes_survive(row: dict, but: Sequence[str] = ()) -> bool:
    return all(
        row[name] == name for name in CONFLICTING_COLUMNS if name.lower() not in but
    )


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def table(input_dir: Path, name: str) -> list[dict]:
    return pq.read_table(input_dir / f"{name}.parquet").to_pylist()


def words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def prose(word_count: int, seed: int, **kwargs) -> str:
    return " ".join(words(word_count, seed, **kwargs))


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
