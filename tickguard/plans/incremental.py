"""Incremental mart upkeep as the valid zone lands, one date partition per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.operators.contract import stage_events
from tickguard.operators.incremental import IncrementalMarts
from tickguard.plans.common import lake
from tickguard.session import run_folder


def apply_landed(spark: SparkSession, base: str) -> IncrementalMarts:
    """Apply every date partition of the valid zone as a batch, newest first, then re-apply the oldest.

    Newest-first order mimics back-filled history; the repeated batch stands for
    a retry after a failure and must leave both marts unchanged.
    """
    valid = lake(spark, base).valid
    store = IncrementalMarts(spark, run_folder(spark, "incremental-marts"))
    dates = sorted((r["event_date"] for r in valid.select("event_date").distinct().collect()), key=str)
    batches = [(d, stage_events(valid.where(F.col("event_date").eqNullSafe(F.lit(d))))) for d in dates]
    for d, events in reversed(batches):
        store.apply(events, f"event_date={d}")
    if batches:
        d, events = batches[0]
        store.apply(events, f"event_date={d}")
    return store


def incremental_price_minutely(spark: SparkSession, base: str) -> DataFrame:
    return apply_landed(spark, base).bars()


def incremental_coherence(spark: SparkSession, base: str) -> DataFrame:
    return apply_landed(spark, base).coherence()
