"""How well prices forecast outcomes some time before markets closed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.operators.marts import latest_first_key

FORECAST_LEAD_HOURS = 24


def forecast_instants(listings: DataFrame, resolutions: DataFrame, lead_hours: float = FORECAST_LEAD_HOURS) -> DataFrame:
    """Each resolution row with ``asked_at``: ``lead_hours`` before the first listing that called its market closed."""
    closing = listings.where("closed").groupBy("market_id").agg(F.min("fetched_at").alias("_closed_at"))
    lead = F.expr(f"INTERVAL {round(lead_hours * 3600)} SECONDS")
    return resolutions.join(closing, "market_id").select(*resolutions.columns, (F.col("_closed_at") - lead).alias("asked_at"))


def price_as_of(events: DataFrame, asked: DataFrame) -> DataFrame:
    """The latest price of each asset at or before each instant: ``asset_id, asked_at, price`` for ``asked`` (asset_id, asked_at).

    Later events never count. Ties are settled as for latest prices. Instants before an asset's first event give no row.
    Only the latest event per instant is kept on either side of the shuffle.
    """
    wanted = asked.select("asset_id", "asked_at").distinct()
    known = events.select("asset_id", "event_ts", "event_id", "price").join(wanted, "asset_id").where(F.col("event_ts") <= F.col("asked_at"))
    return known.groupBy("asset_id", "asked_at").agg(F.min_by("price", latest_first_key()).alias("price"))


def price_band(price: Column) -> Column:
    """Tenths: band b holds prices from b/10 up to but not including (b+1)/10, and the last one 1 as well."""
    return reduce(lambda a, b: a + b, [(price >= F.lit(b / 10)).cast("int") for b in range(1, 10)])


def calibration_curve(asked: DataFrame, prices: DataFrame) -> DataFrame:
    """Per price band of the resolution rows: their number, mean price, share of winners and Brier score, unrounded."""
    error = F.col("price") - F.col("won")
    return (
        asked.join(prices, ["asset_id", "asked_at"])
        .groupBy(price_band(F.col("price")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("price").alias("mean_price"),
            F.avg("won").alias("win_rate"),
            F.avg(error * error).alias("brier"),
        )
    )
