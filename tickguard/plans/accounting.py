"""Row accounting along the stream and batch paths: every difference must be zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.operators import contract, marts, windows
from tickguard.plans.common import lake
from tickguard.plans.feed import frames_to_lake
from tickguard.plans.stream import _run, zone_counts
from tickguard.streaming import ingest


def _zone(counts: DataFrame, zone: str):
    return F.sum(F.when(F.col("zone") == zone, F.col("rows")).otherwise(F.lit(0)))


def row_accounting(spark: SparkSession, base: str) -> DataFrame:
    """Four balances: topic split, bar ticks, window ticks and the frame replay split."""
    tables = lake(spark, base)
    stream_zones = zone_counts(spark, _run(spark, base, ("valid", "dlq")))
    feed_zones = frames_to_lake(spark, base)

    topic = tables.topic.agg(F.count(F.lit(1)).alias("n"))
    valid_rows = tables.valid.agg(F.count(F.lit(1)).alias("n"))
    bar_ticks = marts.price_minutely(contract.stage_events(tables.valid)).agg(F.sum("ticks").alias("n"))
    window_ticks = windows.sliding_window_stats(tables.valid).agg(F.sum("tick_count").alias("n"))
    feed = ingest.feed_records(tables.frames).agg(F.count(F.lit(1)).alias("n"))
    streamed = stream_zones.agg((_zone(stream_zones, "valid") + _zone(stream_zones, "dlq")).alias("n"))
    replayed = feed_zones.agg((_zone(feed_zones, "valid") + _zone(feed_zones, "dlq")).alias("n"))

    def row(name: str, left: DataFrame, right: DataFrame, factor: int = 1) -> DataFrame:
        l = left.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("l"))
        r = right.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("r"))
        both = l.unionByName(r, allowMissingColumns=True).agg(F.max("l").alias("l"), F.max("r").alias("r"))
        return both.select(F.lit(name).alias("check"), (F.col("l") * factor - F.col("r")).alias("difference"))

    return (
        row("topic_split", topic, streamed)
        .unionByName(row("bar_ticks", valid_rows, bar_ticks))
        .unionByName(row("window_ticks", valid_rows, window_ticks, factor=2))
        .unionByName(row("feed_split", feed, replayed))
    )
