"""Tests that jobs recover from executor loss and never depend on executor-local data alone."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_spec, without_broadcasts
from wardlight.registry import named_queries


def simulate_executor_loss(spark):
    """Simulate executor loss in a local session by dropping shuffle outputs and cached blocks."""
    env = spark._jsc.sc().env()
    block_manager = env.blockManager()
    env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name",
    ["care_networks", "provider_flow_rank", "unusual_visit_costs", "merge_patients"],
)
def test_recovers_from_executor_loss_after_every_write(
    spark, small_dir, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    with without_broadcasts(spark):
        result_df = named_queries()[name](spark, small_dir)
        result_df.collect()
        simulate_executor_loss(spark)
        assert_matches_spec(result_df, small_dir, name)
