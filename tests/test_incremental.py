"""Incremental marts equal a full rebuild for any split and order of batches."""

from pyspark.sql import functions as F

from tests.compare import rows_of
from tickguard.operators import contract, marts
from tickguard.operators.incremental import IncrementalMarts


def test_any_split_and_replay_match_full_rebuild(spark, data_dir, scratch):
    valid = spark.read.parquet(f"{data_dir}/odd/lake_valid.parquet")
    stage = contract.stage_events(valid)
    store = IncrementalMarts(spark, f"{scratch}/marts")
    # Three batches cut across dates and bars, applied out of order, the second twice.
    keyed = stage.withColumn("_b", F.abs(F.xxhash64("event_id", "event_ts", "price")) % 3)
    batches = [keyed.where(F.col("_b") == k).drop("_b") for k in range(3)]
    for k in (2, 0, 1, 1):
        store.apply(batches[k], f"batch-{k}")
    full_bars = marts.price_minutely(stage)
    assert rows_of(store.bars().collect()) == rows_of(full_bars.collect())
    assert rows_of(store.coherence().collect()) == rows_of(marts.coherence(full_bars).collect())
