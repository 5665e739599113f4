"""Detector jobs over the valid zone and its minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickguard.operators import detectors
from tickguard.plans.common import bars, lake


def trailing_price_range(spark: SparkSession, base: str) -> DataFrame:
    return detectors.trailing_price_range(lake(spark, base).valid)


def price_range_at(spark: SparkSession, base: str) -> DataFrame:
    """Each asset judged at its own latest tick."""
    return detectors.price_range_at(lake(spark, base).valid)


def prior_volume_zscore(spark: SparkSession, base: str) -> DataFrame:
    return detectors.prior_volume_zscore(bars(lake(spark, base)))


def latest_volume_zscore(spark: SparkSession, base: str) -> DataFrame:
    return detectors.latest_volume_zscore(bars(lake(spark, base)))


def latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return detectors.latest_prices(lake(spark, base).valid)


def snapshot_coherence(spark: SparkSession, base: str) -> DataFrame:
    return detectors.snapshot_coherence(detectors.latest_prices(lake(spark, base).valid))
