"""Incremental upkeep of the minute-bar and coherence marts on plain Parquet.

Newly landed events arrive in batches. Each batch is reduced to mergeable
partial bars (count, max, min, volume, latest-first key), stored by batch and
day. The days a batch touches are then rebuilt from the partials of every batch
and replace just those days of the stored marts.

Every step overwrites what an earlier attempt at the same batch left, and the
marts are never their own input, so a batch can be applied again after a
failure at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickguard.operators import marts
from tickguard.operators.marts import latest_first_key
from tickguard.operators.windows import traded_volume
from tickguard.schemas import BARS_SCHEMA, COHERENCE_SCHEMA
from tickguard.sources.lake import read_zone
from tickguard.sources.sinks import replace_partitions

BAR_KEYS = ["market_id", "asset_id", "minute"]

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("ticks", T.LongType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField(
            "last",
            T.StructType(
                [
                    T.StructField("t", T.LongType()),
                    T.StructField("id", T.StringType()),
                    T.StructField("p", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("bar_day", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def bar_day(minute: str = "minute") -> Column:
    """The UTC day that partitions partials and marts; bars without a time share one partition."""
    return F.coalesce(F.date_format(minute, "yyyy-MM-dd"), F.lit("undated")).alias("bar_day")


def partial_bars(events: DataFrame, batch_id: str) -> DataFrame:
    """Mergeable per-bar aggregates of one batch of events."""
    minute = F.date_trunc("minute", "event_ts")
    return (
        events.groupBy("market_id", "asset_id", minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            traded_volume().alias("volume"),
            F.min(latest_first_key()).alias("last"),
        )
        .withColumn("bar_day", bar_day())
        .withColumn("batch_id", F.lit(batch_id))
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Bars from partial aggregates; equal to ``price_minutely`` over the union of their events."""
    return partials.groupBy(*BAR_KEYS).agg(
        F.sum("ticks").alias("ticks"),
        (F.max("max_price") - F.min("min_price")).alias("price_range"),
        F.sum("volume").alias("volume"),
        F.min("last").getField("p").alias("last_price"),
    )


class IncrementalMarts:
    """Minute bars and coherence kept current batch by batch under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials_path = f"{root}/partials"
        self.bars_path = f"{root}/price_minutely"
        self.coherence_path = f"{root}/coherence"

    def bars(self) -> DataFrame:
        return read_zone(self.spark, self.bars_path, BARS_SCHEMA)

    def coherence(self) -> DataFrame:
        return read_zone(self.spark, self.coherence_path, COHERENCE_SCHEMA)

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Apply one landed batch, or apply it again: its partials, then the bars and market minutes of its days.

        Only the names of the batch's days reach the driver.
        """
        replace_partitions(partial_bars(events, batch_id), self.partials_path, "batch_id", "bar_day")
        partials = read_zone(self.spark, self.partials_path, PARTIAL_SCHEMA)
        days = [r["bar_day"] for r in partials.where(F.col("batch_id") == batch_id).select("bar_day").distinct().collect()]
        if not days:
            return
        bars = merge_partials(partials.where(F.col("bar_day").isin(days)))
        replace_partitions(bars.select("*", bar_day()), self.bars_path, "bar_day")
        dated = T.StructType([*BARS_SCHEMA.fields, T.StructField("bar_day", T.StringType())])
        current = read_zone(self.spark, self.bars_path, dated).where(F.col("bar_day").isin(days))
        coherence = marts.coherence(current.select(*BARS_SCHEMA.fieldNames()))
        replace_partitions(coherence.select("*", bar_day()), self.coherence_path, "bar_day")
