"""Upkeep of the landed zones of a lake folder: fewer files, and no dates beyond their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.schemas import RETENTION_DAYS, ZONE_PARTITION, ZONE_SCHEMAS
from tickguard.session import use_utc
from tickguard.sources.zone_files import TARGET_FILE_BYTES, compact_zone, expire_dates

#: Zones of the lake folder that the stream job writes, by the name of their table.
ZONES = {"valid": "lake_valid", "dlq": "lake_dlq", "flagged": "lake_flagged"}


def _each(zones, run) -> DataFrame:
    first, *others = [run(zone, ZONE_SCHEMAS[ZONES[zone]], ZONE_PARTITION[ZONES[zone]]).select(F.lit(zone).alias("zone"), "*") for zone in zones]
    for other in others:
        first = first.unionByName(other)
    return first


def compact_lake(spark: SparkSession, lake: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the small files of every zone, date by date; rows and files per date, before and after."""
    use_utc(spark)
    return _each(ZONES, lambda zone, schema, date: compact_zone(spark, f"{lake}/{zone}", schema, date, target_bytes))


def expire_lake(spark: SparkSession, lake: str, as_of: dt.date | None = None, days: int = RETENTION_DAYS) -> DataFrame:
    """Take dates more than ``days`` before ``as_of`` (default: today, UTC) out of the valid and dead-letter zones; flags stay."""
    use_utc(spark)
    oldest = (as_of or dt.datetime.now(dt.timezone.utc).date()) - dt.timedelta(days=days)
    return _each(("valid", "dlq"), lambda zone, schema, date: expire_dates(spark, f"{lake}/{zone}", schema, date, oldest))
