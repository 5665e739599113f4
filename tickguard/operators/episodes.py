"""Spells of incoherence: how long a market's latest outcome prices, taken together, stayed away from one.

Prices are carried forward over minutes in which an outcome did not trade. Minutes are handled day by
day, so no window spans a market's whole history of minutes: what a day needs of earlier days is one price per
token, and what it hands on is one row per change between coherent and incoherent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickguard.functions.numeric import round_half_away
from tickguard.operators.marts import outcome_sum
from tickguard.schemas import COHERENCE_TOLERANCE


def _per_token(ticks: DataFrame, tokens: DataFrame, *keys: str) -> DataFrame:
    """A row for every token of the market at each of the keys; ``price`` is null where it did not tick.

    ``ticks`` has one price per key and token, so the map of a key holds no more entries than its market has tokens.
    """
    at_key = ticks.groupBy("market_id", *keys).agg(F.map_from_entries(F.collect_list(F.struct("asset_id", "price"))).alias("_prices"))
    listed = at_key.join(tokens.groupBy("market_id").agg(F.collect_set("asset_id").alias("_tokens")), "market_id")
    return listed.select("market_id", *keys, F.size("_tokens").alias("n_tokens"), "_prices", F.explode("_tokens").alias("asset_id")).select(
        "market_id", *keys, "n_tokens", "asset_id", F.try_element_at("_prices", F.col("asset_id")).alias("price")
    )


def market_deviations(bars: DataFrame, tokens: DataFrame) -> DataFrame:
    """How far each market's latest prices are from adding up to one: ``market_id, minute, deviation``.

    There is a row for each minute with a bar of one of the market's ``tokens`` (market_id, asset_id), from
    the first minute by which all of them have had one. Markets with a single token are left out.
    """
    several = tokens.groupBy("market_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("market_id")
    tokens = tokens.join(several, "market_id", "left_semi")
    ticks = bars.join(tokens, ["market_id", "asset_id"], "left_semi").select(
        "market_id", "asset_id", F.to_date("minute").alias("day"), "minute", F.col("last_price").alias("price")
    )
    closing = ticks.groupBy("market_id", "asset_id", "day").agg(F.max_by("price", "minute").alias("price"))
    earlier_days = Window.partitionBy("market_id", "asset_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = _per_token(closing, tokens, "day").withColumn("price", F.last("price", ignorenulls=True).over(earlier_days))
    # The opening price has no minute and so comes first in its day.
    minutes = _per_token(ticks, tokens, "day", "minute").unionByName(opening.withColumn("minute", F.lit(None).cast("timestamp")))
    so_far = Window.partitionBy("market_id", "day", "asset_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    carried = minutes.repartition("market_id", "day").withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    return (
        carried.where(F.col("minute").isNotNull())
        .groupBy("market_id", "day", "minute")
        .agg(F.count("price").alias("_known"), F.max("n_tokens").alias("_n"), outcome_sum("asset_id", "price").alias("_sum"))
        .where(F.col("_known") == F.col("_n"))
        .select("market_id", "minute", round_half_away(F.col("_sum") - 1, 4).alias("deviation"))
    )


def incoherence_episodes(bars: DataFrame, tokens: DataFrame, tolerance: float = COHERENCE_TOLERANCE) -> DataFrame:
    """Unbroken runs of minutes in which a market's latest prices deviate by more than ``tolerance``.

    ``started_at`` is a run's first minute, ``ended_at`` the coherent minute after it (null while it lasts),
    ``peak_deviation`` the largest deviation either way, the earliest on ties. Minutes without bars do not break a run.
    """
    minutes = market_deviations(bars, tokens).select(
        "market_id", F.to_date("minute").alias("day"), "minute", "deviation", (F.abs("deviation") > F.lit(tolerance)).alias("incoherent")
    )
    # Stretches of one kind within a day: few rows, however many minutes.
    in_day = Window.partitionBy("market_id", "day").orderBy("minute")
    changed = F.coalesce((F.lag("incoherent").over(in_day) != F.col("incoherent")).cast("int"), F.lit(1))
    numbered = minutes.withColumn("_changed", changed).withColumn("_stretch", F.sum("_changed").over(in_day))
    furthest = F.struct(F.abs("deviation").alias("size"), (-F.unix_micros("minute")).alias("earliest"))
    stretches = numbered.groupBy("market_id", "day", "_stretch", "incoherent").agg(
        F.min("minute").alias("from"), F.max(F.struct(furthest.alias("rank"), "deviation")).alias("peak")
    )
    # A run goes on over midnight; the first coherent stretch after it, on whatever day, ends it.
    in_market = Window.partitionBy("market_id").orderBy("from")
    begins = F.col("incoherent") & ~F.coalesce(F.lag("incoherent").over(in_market), F.lit(False))
    runs = stretches.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(in_market)).where("_run > 0")
    inside = F.col("incoherent")
    return (
        runs.groupBy("market_id", "_run")
        .agg(
            F.min(F.when(inside, F.col("from"))).alias("started_at"),
            F.min(F.when(~inside, F.col("from"))).alias("ended_at"),
            F.max(F.when(inside, F.col("peak"))).alias("_peak"),
        )
        .select(
            "market_id",
            "started_at",
            "ended_at",
            F.floor((F.unix_seconds("ended_at") - F.unix_seconds("started_at")) / 60).cast("bigint").alias("lasted_minutes"),
            F.col("_peak.deviation").alias("peak_deviation"),
        )
    )
