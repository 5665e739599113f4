"""Ingest jobs that carry landed frames to the topic or straight into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickguard.operators import contract
from tickguard.plans.common import lake
from tickguard.schemas import DLQ_SCHEMA, FRAMES_SCHEMA, INGEST_DLQ_SCHEMA, VALID_SCHEMA
from tickguard.session import run_folder
from tickguard.sources.lake import read_zone
from tickguard.sources.sinks import append_table
from tickguard.sources.topic import landed_stream
from tickguard.streaming import ingest
from tickguard.streaming.jobs import REPLAY_TRIGGER, await_all

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("msg_pos", T.IntegerType()),
        T.StructField("ev_pos", T.IntegerType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
    ]
)


def feed_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed frames into topic records and ingest dead letters.

    Returns the records written to the topic output.
    """
    run = run_folder(spark, "feed-to-topic")
    frames = landed_stream(spark, lake(spark, base).path("ws_frames"), FRAMES_SCHEMA)
    await_all(spark, ingest.start_feed(frames, f"{run}/topic", f"{run}/ingest_dlq", f"{run}/checkpoints", REPLAY_TRIGGER))
    return read_zone(spark, f"{run}/topic", RECORD_SCHEMA)


def frames_to_lake(spark: SparkSession, base: str) -> DataFrame:
    """Gate the records of the landed frames as topic records would be, and land the zones.

    Valid rows are written by ``event_date``, rejected rows by ``rejected_date``
    and ingest dead letters beside them. Returns rows per zone.
    """
    run = run_folder(spark, "frames-to-lake")
    frames = lake(spark, base).frames
    # Normalise once: the records are written, then both zones are cut from that table.
    append_table(ingest.feed_records(frames), f"{run}/records")
    records = read_zone(spark, f"{run}/records", RECORD_SCHEMA)
    checked = contract.reject_reason(contract.decode_events(records, keep=()))
    append_table(contract.valid_events(checked), f"{run}/valid", "event_date")
    append_table(contract.dead_letters(checked), f"{run}/dlq", "rejected_date")
    append_table(ingest.dead_letter_records(frames), f"{run}/ingest_dlq")
    parts = [
        read_zone(spark, f"{run}/valid", VALID_SCHEMA).select(F.lit("valid").alias("zone")),
        read_zone(spark, f"{run}/dlq", DLQ_SCHEMA).select(F.lit("dlq").alias("zone")),
        read_zone(spark, f"{run}/ingest_dlq", INGEST_DLQ_SCHEMA).select(F.lit("ingest_dlq").alias("zone")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = union.groupBy("zone").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    zones = spark.createDataFrame([("valid",), ("dlq",), ("ingest_dlq",)], "zone string")
    return zones.join(counts, "zone", "left").select("zone", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
