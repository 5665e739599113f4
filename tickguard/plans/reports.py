"""Dashboard and operations report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.operators import marts, normalize, quality, reports
from tickguard.operators.contract import stage_events
from tickguard.plans.common import bars, lake, resolutions
from tickguard.schemas import RETENTION_DAYS, ZONE_PARTITION
from tickguard.session import use_utc
from tickguard.sources.lake import zone_scan


def live_health(spark: SparkSession, base: str) -> DataFrame:
    tables = lake(spark, base)
    return reports.live_health(tables.valid, tables.dlq)


def _coherence(tables):
    return marts.coherence(bars(tables))


def _reconciliation(tables):
    return marts.reconciliation(tables.flagged, bars(tables))


def _calibration(tables):
    return marts.calibration(resolutions(tables), bars(tables))


def dead_letter_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.dead_letter_trend(lake(spark, base).dlq)


def recent_violations(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_violations(_coherence(lake(spark, base)))


def violation_series(spark: SparkSession, base: str) -> DataFrame:
    return reports.violation_series(_coherence(lake(spark, base)))


def reconciliation_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.reconciliation_counts(_reconciliation(lake(spark, base)))


def agreement_rate(spark: SparkSession, base: str) -> DataFrame:
    return reports.agreement_rate(_reconciliation(lake(spark, base)))


def mean_brier(spark: SparkSession, base: str) -> DataFrame:
    return reports.mean_brier(_calibration(lake(spark, base)))


def worst_calibrated(spark: SparkSession, base: str) -> DataFrame:
    return reports.worst_calibrated(_calibration(lake(spark, base)))


def health_scorecard(spark: SparkSession, base: str) -> DataFrame:
    tables = lake(spark, base)
    shared_bars = bars(tables)
    return reports.health_scorecard(
        marts.ingest_summary(tables.valid, tables.dlq),
        marts.coherence(shared_bars),
        reports.agreement_rate(marts.reconciliation(tables.flagged, shared_bars)),
    )


def data_tests(spark: SparkSession, base: str) -> DataFrame:
    tables = lake(spark, base)
    stage = stage_events(tables.valid)
    shared_bars = marts.price_minutely(stage)
    return quality.data_tests(
        stage,
        shared_bars,
        marts.coherence(shared_bars),
        marts.reconciliation(tables.flagged, shared_bars),
        marts.calibration(resolutions(tables), shared_bars),
    )


def freshness(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Staleness of each landed table at ``now`` (default: the current time)."""
    tables = lake(spark, base)
    at = F.current_timestamp() if now is None else F.lit(now)
    return reports.freshness(
        {
            "lake_valid": (tables.valid, "event_ts"),
            "lake_dlq": (tables.dlq, "rejected_at"),
            "lake_flagged": (tables.flagged, "window_end"),
            "market_meta": (tables.meta, "fetched_at"),
        },
        at,
    )


def retention(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Kept and expired date partitions of the valid and dead-letter zones at ``as_of`` (default: today)."""
    tables = lake(spark, base)
    day = F.current_date() if as_of is None else F.lit(as_of)
    return reports.retention(
        {"valid": (tables.valid, "event_date"), "dlq": (tables.dlq, "rejected_date")}, day
    )


def total_reject_rate(spark: SparkSession, base: str) -> DataFrame:
    tables = lake(spark, base)
    return reports.total_reject_rate(normalize.ingest_dead_letters(tables.frames), tables.dlq, tables.valid)


def prune_zone(
    spark: SparkSession, zone_path: str, zone: str, out: str, as_of=None, days: int = RETENTION_DAYS
) -> DataFrame:
    """Write the partitions of a date-partitioned zone that retention keeps to ``out``, which must not exist yet.

    The date filter prunes expired partitions at the scan. Nothing is deleted:
    the pruned copy replaces the zone once a deployment points its readers at it.
    """
    use_utc(spark)
    date_col = ZONE_PARTITION[zone]
    day = F.current_date() if as_of is None else F.lit(as_of)
    kept = reports.kept_rows(zone_scan(spark, zone_path, zone), date_col, day, days)
    kept.write.mode("errorifexists").partitionBy(date_col).parquet(out)
    return zone_scan(spark, out, zone)
