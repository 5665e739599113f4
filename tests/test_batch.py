"""The batch build and the ingest stream, end to end."""

from collections import Counter
from pathlib import Path

import pytest
from tickguard.plans import batch
from tickguard.sources.lake import Lake
from tickguard.streaming.jobs import REPLAY_TRIGGER, await_all


def test_empty_lake_builds_every_mart_empty_and_typed(spark, scratch):
    counts = {r.mart: r.rows for r in batch.lake_to_marts(spark, f"{scratch}/no-lake").collect()}
    assert counts == {name: (1 if name == "ingest_summary" else 0) for name in batch.MART_NAMES}


def test_batch_cycle_is_repeatable_and_publishes_when_clean(spark, data_dir, scratch):
    tables = Lake(spark, f"{data_dir}/sf0.001")
    first = sorted(map(tuple, batch.run_cycle(tables, f"{scratch}/s1", f"{scratch}/serve1").collect()))
    second = sorted(map(tuple, batch.run_cycle(tables, f"{scratch}/s2", f"{scratch}/serve2").collect()))
    assert first == second
    assert {r[0] for r in first} == {"reject_rate", "violations", "agreement"}
    published = batch.read_published(spark, f"{scratch}/serve1", "coherence")
    assert published.count() == spark.read.parquet(f"{scratch}/s1/marts/coherence").count()


def _copy_lake(spark, src, dst, valid=None):
    for name in ("lake_valid", "lake_dlq", "lake_flagged", "market_meta"):
        df = valid if (name == "lake_valid" and valid is not None) else spark.read.parquet(f"{src}/{name}.parquet")
        df.write.parquet(f"{dst}/{name}.parquet")


def test_failed_publishing_leaves_the_last_marts(spark, scratch):
    built, serving = f"{scratch}/built", f"{scratch}/serving"
    reasons = spark.createDataFrame([("negative size", 3)], "reject_reason string, n long")
    reasons.write.parquet(f"{built}/dead_letter_reasons")
    assert [tuple(r) for r in batch.publish(spark, built, serving).collect()] == [("dead_letter_reasons", 1)]
    broken = f"{scratch}/broken/dead_letter_reasons"
    reasons.write.parquet(broken)
    for path in Path(broken).glob("*.parquet"):  # made-up damage to the data behind an intact footer
        path.write_bytes(path.read_bytes()[:4] + b"\xff" * 40 + path.read_bytes()[44:])
    with pytest.raises(Exception):
        batch.publish(spark, f"{scratch}/broken", serving).collect()
    assert [tuple(r) for r in batch.read_published(spark, serving, "dead_letter_reasons").collect()] == [("negative size", 3)]
