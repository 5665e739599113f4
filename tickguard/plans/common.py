"""Shared set-up for the jobs: UTC session time and the deployment's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickguard.operators import contract, marts, normalize
from tickguard.session import use_utc
from tickguard.sources.lake import Lake


def lake(spark: SparkSession, base: str) -> Lake:
    use_utc(spark)
    return Lake(spark, base)


def bars(tables: Lake) -> DataFrame:
    return marts.price_minutely(contract.stage_events(tables.valid))


def resolutions(tables: Lake) -> DataFrame:
    return normalize.resolutions(normalize.flatten_resolutions(tables.meta))


def checked_topic(tables: Lake) -> DataFrame:
    return contract.reject_reason(contract.decode_events(tables.topic))
