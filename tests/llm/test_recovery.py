"""Test that multi-step operators do not depend on state stored only on executors."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.test_recovery import simulate_executor_loss
from wardlight.llm import queries


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.repeated_substrings]
)
def test_recovers_from_executor_loss_after_each_step(
    spark, small_dir, monkeypatch, query
):
    expected = sorted(query(spark, small_dir).collect())
    original_write = DataFrameWriter.parquet

    def write_then_simulate_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_executor_loss)
    result_df = query(spark, small_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
