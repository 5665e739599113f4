"""Zone reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickguard.plans.common import lake


def zone_scan(spark: SparkSession, base: str) -> DataFrame:
    """The valid zone read with its declared schema (empty and typed when nothing has landed)."""
    return lake(spark, base).valid
