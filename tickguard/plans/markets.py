"""Jobs that judge markets over their life: incoherence episodes, forecast quality, evidence on the feed, order books.

Bars, and tables that large joins need, are written first: each is computed once, and Spark knows its size
before it chooses how to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickguard.operators import books, episodes, forecasts, marts, normalize
from tickguard.operators.trust import market_trust as trust
from tickguard.plans.common import bars, lake, resolutions
from tickguard.session import run_folder


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def incoherence_episodes(spark: SparkSession, base: str) -> DataFrame:
    """How long each market's latest outcome prices stayed away from adding up to one."""
    tables = lake(spark, base)
    run = run_folder(spark, "incoherence")
    tokens = _stored(normalize.market_tokens(tables.meta), f"{run}/tokens")
    return episodes.incoherence_episodes(_stored(bars(tables), f"{run}/bars"), tokens)


def calibration_curve(spark: SparkSession, base: str, lead_hours: float = forecasts.FORECAST_LEAD_HOURS) -> DataFrame:
    """The share of winners per price band, a day before markets closed."""
    tables = lake(spark, base)
    asked = forecasts.forecast_instants(normalize.listings(tables.meta), resolutions(tables), lead_hours)
    asked = _stored(asked, f"{run_folder(spark, 'calibration-curve')}/asked")
    return forecasts.calibration_curve(asked, forecasts.price_as_of(tables.valid, asked))


def book_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Best prices, spread and depth of every order book received."""
    return books.book_quotes(normalize.split_frames(lake(spark, base).frames))


def market_trust(spark: SparkSession, base: str) -> DataFrame:
    """Per market: rejects, flags, anomalies, incoherence and calibration, to tell whether its feed can be trusted."""
    tables = lake(spark, base)
    minute_bars = _stored(bars(tables), f"{run_folder(spark, 'market-trust')}/bars")
    return trust(
        tables.valid,
        tables.dlq,
        tables.flagged,
        marts.volume_anomalies(minute_bars),
        marts.coherence(minute_bars),
        marts.calibration(resolutions(tables), minute_bars),
        normalize.listings(tables.meta),
    )
