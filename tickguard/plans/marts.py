"""Mart jobs over the landed lake: bars, coherence, anomalies, calibration, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickguard.operators import contract, marts, windows
from tickguard.plans.common import bars, lake, resolutions


def stage_events(spark: SparkSession, base: str) -> DataFrame:
    """The typed staging view of the valid zone."""
    return contract.stage_events(lake(spark, base).valid)


def price_minutely(spark: SparkSession, base: str) -> DataFrame:
    """Per-asset minute bars."""
    return bars(lake(spark, base))


def coherence(spark: SparkSession, base: str) -> DataFrame:
    """Do the last prices of the outcomes that ticked in a minute sum to one?"""
    return marts.coherence(bars(lake(spark, base)))


def volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Minute bars whose volume is a z >= 3 outlier against the asset's whole history."""
    return marts.volume_anomalies(bars(lake(spark, base)))


def calibration(spark: SparkSession, base: str) -> DataFrame:
    """Brier score of each resolved outcome's last observed price."""
    tables = lake(spark, base)
    return marts.calibration(resolutions(tables), bars(tables))


def reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stream flags against the batch recomputation, per asset and minute."""
    tables = lake(spark, base)
    return marts.reconciliation(tables.flagged, bars(tables))


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    tables = lake(spark, base)
    return marts.ingest_summary(tables.valid, tables.dlq)


def dead_letter_reasons(spark: SparkSession, base: str) -> DataFrame:
    return marts.dead_letter_reasons(lake(spark, base).dlq)


def flagged_recent(spark: SparkSession, base: str) -> DataFrame:
    return marts.flagged_recent(lake(spark, base).flagged)


def sliding_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """60-second windows every 30 seconds over the valid zone, recomputed in batch."""
    return windows.sliding_window_stats(lake(spark, base).valid)


def price_range_flags(spark: SparkSession, base: str) -> DataFrame:
    """Batch recomputation of the stream's price-range flags over every window."""
    return windows.price_range_flags(windows.sliding_window_stats(lake(spark, base).valid))


def window_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stream flags against batch flags, window by window."""
    tables = lake(spark, base)
    batch = windows.price_range_flags(windows.sliding_window_stats(tables.valid))
    return marts.window_reconciliation(tables.flagged, batch)
