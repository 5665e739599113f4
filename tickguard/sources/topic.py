"""Stream sources for the event topic and landed frames.

In production the event topic is a Kafka topic; the options below are the
connector's own. Landed tables (a topic dump, collected frames) are replayed
through the same stream code from Parquet files, in their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def kafka_records(spark: SparkSession, bootstrap: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Topic records from Kafka with the columns of a landed topic dump.

    Needs the spark-sql-kafka connector on the class path.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        # Offsets repeat across partitions: the partition takes the upper bits.
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def kafka_sink_options(bootstrap: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options for writing ``key``/``value`` rows to Kafka with full acknowledgement."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "topic": topic,
        "kafka.acks": "all",
        "checkpointLocation": checkpoint,
    }


def replay_source(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1
) -> DataFrame:
    """A stream over Parquet files landed at ``path``, oldest file first, ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


# Parquet read by one micro-batch of a catch-up; at least one file.
CATCH_UP_BYTES = 16 << 30


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = CATCH_UP_BYTES) -> DataFrame:
    """A stream over a landed table where it lies, a file or a folder, oldest file first.

    Files that were landed in arrival order are so replayed in that order; within one
    micro-batch order does not matter, as the watermark only moves between batches.
    """
    # A file source takes folders and patterns but no single file, so the name is written as a pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(pattern)


def land_in_order(table: DataFrame, order_col: str, out: str, chunks: int = 4) -> int:
    """Write ``table`` as ``chunks`` folders of consecutive ``order_col`` ranges, one range after the other.

    A file stream source takes files oldest first, so writing the ranges in
    sequence lets a replay see them in ``order_col`` order. Each range is
    written in parallel; returns the largest number of files in one range, the
    ``files_per_batch`` that makes one range one micro-batch. Only the range
    bounds reach the driver.
    """
    bounds = table.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds["lo"] is None:
        table.limit(0).write.mode("errorifexists").parquet(f"{out}/chunk=00000")
        return 1
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, -(-(hi - lo + 1) // chunks))
    widest = 1
    for i, start in enumerate(range(lo, hi + 1, step)):
        folder = f"{out}/chunk={i:05d}"
        part = table.where((F.col(order_col) >= start) & (F.col(order_col) < start + step))
        part.sortWithinPartitions(order_col).write.mode("errorifexists").parquet(folder)
        widest = max(widest, len(table.sparkSession.read.parquet(folder).inputFiles()))
    return widest
