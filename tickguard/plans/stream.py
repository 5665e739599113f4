"""Stream jobs replayed from the landed event topic.

The stream job reads the landed topic where it lies, oldest file first, and
writes the lake zones with their checkpoints below one run folder in the shared
location.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.operators import contract, redrive, windows
from tickguard.operators.windows import late_against_running_max
from tickguard.plans.common import bars, lake
from tickguard.schemas import (
    BURSTS_SCHEMA,
    DLQ_SCHEMA,
    FLAGGED_SCHEMA,
    TOPIC_SCHEMA,
    VALID_SCHEMA,
    VOLUME_HISTORY_SCHEMA,
    WATERMARK_SECONDS,
)
from tickguard.session import run_folder
from tickguard.sources.lake import Lake, read_zone
from tickguard.sources.topic import landed_stream
from tickguard.sources.versions import build_once
from tickguard.streaming import jobs

def _run(spark: SparkSession, base: str, zones: tuple[str, ...], running: dict | None = None, progress: dict | None = None) -> jobs.LakeLayout:
    run = run_folder(spark, "topic-to-lake")
    layout = jobs.LakeLayout(f"{run}/lake", f"{run}/checkpoints")
    source = landed_stream(spark, lake(spark, base).path("event_topic"), TOPIC_SCHEMA)
    starters = {
        "valid": lambda: jobs.start_valid_sink(source, layout.zone("valid"), layout.checkpoint("valid"), jobs.REPLAY_TRIGGER),
        "dlq": lambda: jobs.start_dlq_sink(source, layout.zone("dlq"), layout.checkpoint("dlq"), jobs.REPLAY_TRIGGER),
        "flagged": lambda: jobs.start_flagged_sink(
            source, layout.zone("flagged"), layout.checkpoint("flagged"), jobs.REPLAY_TRIGGER
        ),
    }
    queries = jobs.start_all([starters[z] for z in zones])
    jobs.await_all(spark, queries, progress)
    if running is not None:
        running.update(zip(zones, queries))
    return layout


def stream_valid_sink(spark: SparkSession, base: str) -> DataFrame:
    """The valid zone as the stream writes it from the topic."""
    layout = _run(spark, base, ("valid",))
    return read_zone(spark, layout.zone("valid"), VALID_SCHEMA).select(
        *contract.EVENT_COLUMNS, "event_date"
    )


def stream_dlq_sink(spark: SparkSession, base: str) -> DataFrame:
    """The dead-letter zone as the stream writes it from the topic."""
    layout = _run(spark, base, ("dlq",))
    return read_zone(spark, layout.zone("dlq"), DLQ_SCHEMA)


def stream_flagged_sink(spark: SparkSession, base: str) -> DataFrame:
    """Closed price-range windows as the stream writes them from the topic."""
    layout = _run(spark, base, ("flagged",))
    return read_zone(spark, layout.zone("flagged"), FLAGGED_SCHEMA)


def run_volume_bursts(tables: Lake, state: str, trigger: dict = jobs.REPLAY_TRIGGER, source: DataFrame | None = None) -> DataFrame:
    """Flag volume bursts in the topic's windows; zone, checkpoint and volume history are kept below ``state``.

    A restart over the same ``state`` goes on where the last run stopped, with the history that one began with.
    """
    spark = tables.spark
    history = build_once(spark, f"{state}/history", VOLUME_HISTORY_SCHEMA, lambda: windows.volume_history(bars(tables)))
    records = landed_stream(spark, tables.path("event_topic"), TOPIC_SCHEMA) if source is None else source
    jobs.await_all(spark, [jobs.start_burst_sink(records, history, f"{state}/bursts", f"{state}/checkpoint", trigger)])
    return read_zone(spark, f"{state}/bursts", BURSTS_SCHEMA)


def stream_volume_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows with far more traded volume than the asset's history in the lake suggests."""
    return run_volume_bursts(lake(spark, base), run_folder(spark, "volume-bursts"))


def redrive_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Read the dead letters again, land those that now pass, and tell for each record what became of it."""
    tables, run = lake(spark, base), run_folder(spark, "redrive")
    letters = landed_stream(spark, tables.path("lake_dlq"), DLQ_SCHEMA)
    jobs.await_all(spark, jobs.start_redrive(letters, jobs.LakeLayout(f"{run}/lake", f"{run}/checkpoints")))
    return redrive.redrive_report(redrive.reread_dead_letters(tables.dlq))


def zone_counts(spark: SparkSession, layout: jobs.LakeLayout) -> DataFrame:
    parts = [
        read_zone(spark, layout.zone(z), schema).select(F.lit(z).alias("zone"))
        for z, schema in (("valid", VALID_SCHEMA), ("dlq", DLQ_SCHEMA), ("flagged", FLAGGED_SCHEMA))
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = union.groupBy("zone").agg(F.count(F.lit(1)).alias("rows"))
    zones = spark.createDataFrame([("valid",), ("dlq",), ("flagged",)], "zone string")
    return zones.join(counts, "zone", "left").select("zone", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def topic_to_lake(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole stream job over the topic; rows per zone once it is processed."""
    layout = _run(spark, base, ("valid", "dlq", "flagged"))
    return zone_counts(spark, layout)


def stream_progress(spark: SparkSession, base: str) -> DataFrame:
    """Replay the topic through the stream job; one row per query and micro-batch with its input rows,
    rows dropped by the watermark and the watermark after the batch."""
    queries: dict = {}
    progress: dict = {}
    _run(spark, base, ("valid", "dlq", "flagged"), queries, progress)
    return jobs.progress_rows(spark, queries, progress)


def late_records(spark: SparkSession, base: str, watermark_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Valid records that the stream's watermark drops from one or both of their flag windows.

    The watermark a record meets is the largest ``event_ts`` of the valid
    records before it on the topic (record order) minus the delay. A record is
    dropped from each window that ends at or behind it, though it still reaches
    the valid zone. The running maximum is computed per block of records, then
    carried across blocks through a small per-block table, so no step puts the
    whole topic in one partition.
    """
    checked = contract.reject_reason(
        contract.decode_events(lake(spark, base).topic, keep=("record_id", "broker_ts"))
    )
    valid = checked.where(F.col("reject_reason").isNull()).select(
        "record_id", "broker_ts", *contract.EVENT_COLUMNS
    )
    return late_against_running_max(valid, "record_id", "event_ts", watermark_seconds)


def flag_latency(spark: SparkSession, base: str, watermark_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """How long after its window ends each price-range flag can be written by the stream.

    Flags are recomputed from the gated topic. A window is closed by the first
    record, in broker time, whose event time is at least the window end plus
    the watermark delay; ``closed_at`` is that record's broker time and
    ``latency_seconds`` its distance from the window end (null when no record
    ever closed the window).
    """
    checked = contract.reject_reason(contract.decode_events(lake(spark, base).topic, keep=("broker_ts",)))
    valid = checked.where(F.col("reject_reason").isNull()).select("broker_ts", *contract.EVENT_COLUMNS)
    flags = windows.price_range_flags(windows.sliding_window_stats(valid)).select(
        "asset_id", "market_id", "window_start", "window_end", "price_range",
        (F.col("window_end") + F.expr(f"INTERVAL {int(watermark_seconds)} SECONDS")).alias("closes_from"),
    )
    # Windows end on multiples of 30 seconds.
    slot = math.gcd(30, int(watermark_seconds))
    closed = windows.first_arrival_from(valid, flags, "event_ts", "broker_ts", "closes_from", slot_seconds=slot)
    return closed.select(
        "asset_id", "market_id", "window_start", "window_end", "price_range",
        F.col("first_arrival").alias("closed_at"),
        ((F.unix_micros("first_arrival") - F.unix_micros("window_end")) / F.lit(1_000_000.0)).alias("latency_seconds"),
    )
