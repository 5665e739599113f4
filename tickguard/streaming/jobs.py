"""The stream job: topic records into the valid, dead-letter and flagged zones.

Three queries read the same source and each keeps its own checkpoint, so each
native file sink is exactly-once on restart:

* ``valid``: gated events appended by ``event_date``. It has no watermark, so
  late events still land.
* ``dlq``: rejected records with their reason and the micro-batch time,
  appended by ``rejected_date``.
* ``flagged``: 60-second windows sliding every 30 seconds whose price range
  reaches the threshold, appended by ``window_date`` once the 2-minute
  watermark has closed them. Window state lives in the state store, sized by
  the watermark rather than by history.

A fourth, optional query compares the volume of the same windows with each
asset's history from the lake.
"""

from __future__ import annotations

import time

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickguard.operators import contract, redrive, windows
from tickguard.schemas import PRICE_RANGE_THRESHOLD, VOLUME_Z_THRESHOLD, WATERMARK_DELAY

LIVE_TRIGGER = {"processingTime": "60 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


def gated(records: DataFrame) -> DataFrame:
    """Decode topic records and attach the gate's reject reason (stream or batch)."""
    return contract.reject_reason(contract.decode_events(records, keep=()))


def window_flags(
    valid: DataFrame, threshold: float = PRICE_RANGE_THRESHOLD, watermark: str = WATERMARK_DELAY
) -> DataFrame:
    """Price-range flags over sliding windows, bounded by an event-time watermark."""
    return windows.price_range_flags(
        windows.sliding_window_stats(valid.withWatermark("event_ts", watermark)), threshold
    )


def _start(df: DataFrame, path: str, checkpoint: str, partition_col: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_col)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_valid_sink(records: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    return _start(contract.valid_events(gated(records)), path, checkpoint, "event_date", trigger)


def start_dlq_sink(
    records: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER, clock: Column | None = None
) -> StreamingQuery:
    return _start(contract.dead_letters(gated(records), clock), path, checkpoint, "rejected_date", trigger)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep window state in RocksDB (off-heap, spills to disk) for feeds with many assets.

    Applies to queries started afterwards with a new checkpoint; a checkpoint
    keeps the provider it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start_flagged_sink(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    threshold: float = PRICE_RANGE_THRESHOLD,
    watermark: str = WATERMARK_DELAY,
) -> StreamingQuery:
    flags = window_flags(contract.valid_events(gated(records)), threshold, watermark)
    return _start(flags, path, checkpoint, "window_date", trigger)


def start_burst_sink(
    records: DataFrame,
    history: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    z_threshold: float = VOLUME_Z_THRESHOLD,
    watermark: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Write closed windows whose volume is a burst against ``history`` (see ``windows.volume_history``), each once.

    Windows are aggregated first and joined to the history afterwards, so the join sees a row per closed window. ``history``
    should be a stored table: it then stays the same over restarts.
    """
    stats = windows.sliding_window_stats(contract.valid_events(gated(records)).withWatermark("event_ts", watermark))
    return _start(windows.volume_bursts(stats, history, z_threshold), path, checkpoint, "window_date", trigger)


@dataclass(frozen=True)
class LakeLayout:
    """Where the stream job writes: a lake folder with one sub-folder per zone, and checkpoints."""

    lake: str
    checkpoints: str

    def zone(self, name: str) -> str:
        return f"{self.lake}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def start_redrive(dead_letters: DataFrame, layout: LakeLayout, trigger: dict = REPLAY_TRIGGER) -> list[StreamingQuery]:
    """Read a dead-letter zone again and land what now passes in a valid zone, the rest in a dead-letter zone.

    The checkpoints remember which files of dead letters were read, so a later run lands only new ones and none twice, while
    letters that repeat in the zone all land. ``layout`` must be the redrive's own: a stream's folder shows
    readers the files of that stream only.
    """
    reread = redrive.reread_dead_letters(dead_letters)
    return start_all([
        lambda: _start(redrive.landing_events(reread), layout.zone("valid"), layout.checkpoint("valid"), "event_date", trigger),
        lambda: _start(redrive.still_dead(reread), layout.zone("dlq"), layout.checkpoint("dlq"), "rejected_date", trigger),
    ])


def start_topic_to_lake(
    records: DataFrame,
    layout: LakeLayout,
    trigger: dict = LIVE_TRIGGER,
    threshold: float = PRICE_RANGE_THRESHOLD,
    clock: Column | None = None,
) -> list[StreamingQuery]:
    """Start the three zone queries over one source definition; if one cannot start, none keeps running."""
    return start_all([
        lambda: start_valid_sink(records, layout.zone("valid"), layout.checkpoint("valid"), trigger),
        lambda: start_dlq_sink(records, layout.zone("dlq"), layout.checkpoint("dlq"), trigger, clock),
        lambda: start_flagged_sink(records, layout.zone("flagged"), layout.checkpoint("flagged"), trigger, threshold),
    ])


def start_all(starters) -> list[StreamingQuery]:
    """Start queries in order; when one fails to start, stop those already running and raise."""
    started: list[StreamingQuery] = []
    try:
        for start in starters:
            started.append(start())
    except Exception:
        for q in started:
            q.stop()
        raise
    return started


def await_all(
    spark: SparkSession, queries: list[StreamingQuery], progress: dict[str, dict[int, dict]] | None = None, poll_seconds: float = 0.2
) -> None:
    """Wait until every query has ended; when one has failed, stop the others and raise its error.

    Only the given queries count, whatever else ran in the session before. ``progress`` collects
    their reports by query and batch while they run, as Spark itself keeps only the last hundred.
    """

    def look() -> bool:
        active = [q for q in queries if q.isActive]
        for q in queries:
            if progress is not None:
                progress.setdefault(str(q.id), {}).update((int(p["batchId"]), p) for p in q.recentProgress)
            if not q.isActive and q.exception() is not None:
                raise q.exception()
        return bool(active)

    try:
        while look():
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def watermark_report(query: StreamingQuery) -> dict[str, int | str | None]:
    """Rows a windowed query took in and rows its watermark dropped, over the progress it still keeps.

    Spark keeps the last ``spark.sql.streaming.numRecentProgresses`` reports
    (100 by default); a long-running query should be sampled at least that often.
    """
    inputs = dropped = 0
    watermark = None
    for progress in query.recentProgress:
        inputs += int(progress.get("numInputRows", 0) or 0)
        for op in progress.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
        watermark = (progress.get("eventTime") or {}).get("watermark", watermark)
    return {"input_rows": inputs, "rows_dropped_by_watermark": dropped, "watermark": watermark}


def progress_rows(spark: SparkSession, queries: dict[str, StreamingQuery], progress: dict[str, dict[int, dict]]) -> DataFrame:
    """One row per query and micro-batch from the reports ``await_all`` collected: inputs, watermark drops, watermark."""
    rows = []
    for name, q in queries.items():
        for _, p in sorted(progress.get(str(q.id), {}).items()):
            dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in p.get("stateOperators", []) or [])
            rows.append((name, int(p["batchId"]), int(p.get("numInputRows", 0) or 0), dropped,
                         (p.get("eventTime") or {}).get("watermark")))
    schema = "query string, batch_id bigint, input_rows bigint, rows_dropped_by_watermark bigint, watermark string"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("watermark", F.to_timestamp("watermark"))
