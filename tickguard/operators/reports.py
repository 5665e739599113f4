"""Dashboard and operations reports over the marts and zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.functions.numeric import round_half_away
from tickguard.functions.times import seconds_between
from tickguard.schemas import (
    AGREEMENT_GOOD_FROM,
    DASHBOARD_LIMIT,
    REJECT_RATE_GOOD_BELOW,
    RETENTION_DAYS,
    STALE_AFTER_SECONDS,
)


def _zone_counts(**zones: DataFrame) -> DataFrame:
    """Row counts of several tables in one aggregate over their union."""
    names = list(zones)
    parts = [
        df.select(*[F.lit(1 if n == name else 0).alias(f"_{n}") for n in names]) for name, df in zones.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.coalesce(F.sum(f"_{n}"), F.lit(0)).cast("bigint").alias(n) for n in names])


def live_health(valid: DataFrame, dlq: DataFrame) -> DataFrame:
    """Valid and dead-letter counts and the reject percentage, null for an empty lake."""
    counts = _zone_counts(valid_count=valid, dlq_count=dlq)
    pct = F.try_divide(F.lit(100.0) * F.col("dlq_count"), F.col("valid_count") + F.col("dlq_count"))
    return counts.select("valid_count", "dlq_count", pct.alias("reject_pct"))


def total_reject_rate(ingest_rejects: DataFrame, stream_rejects: DataFrame, valid: DataFrame) -> DataFrame:
    """Reject rate over both dead-letter paths, the collector's and the stream gate's."""
    counts = _zone_counts(ingest_rejects=ingest_rejects, stream_rejects=stream_rejects, valid_count=valid)
    bad = F.col("ingest_rejects") + F.col("stream_rejects")
    rate = F.try_divide(bad.cast("double"), bad + F.col("valid_count"))
    return counts.select(
        "ingest_rejects", "stream_rejects", "valid_count",
        F.coalesce(round_half_away(rate, 4), F.lit(0.0)).alias("reject_rate"),
    )


def recent_violations(coherence: DataFrame, n: int = DASHBOARD_LIMIT) -> DataFrame:
    """The ``n`` newest incoherent market minutes, newest first."""
    return (
        coherence.where(F.col("is_incoherent"))
        .select("market_id", "minute", "outcome_sum", "deviation")
        .orderBy(F.col("minute").desc(), F.col("market_id").asc())
        .limit(n)
    )


def violation_series(coherence: DataFrame) -> DataFrame:
    """Every incoherent market minute with its signed and absolute deviation."""
    return coherence.where(F.col("is_incoherent")).select(
        "market_id", "minute", "deviation", F.abs("deviation").alias("abs_deviation")
    )


def dead_letter_trend(dlq: DataFrame) -> DataFrame:
    """Dead-lettered records per reject reason and UTC hour of processing: a format change shows as a new spike."""
    return dlq.groupBy(F.date_trunc("hour", "rejected_at").alias("hour"), "reject_reason").agg(
        F.count(F.lit(1)).alias("n")
    )


def reconciliation_counts(reconciliation: DataFrame) -> DataFrame:
    return reconciliation.groupBy("reconciliation_status").agg(F.count(F.lit(1)).alias("n"))


def agreement_rate(reconciliation: DataFrame) -> DataFrame:
    """Share of reconciliation rows where stream and batch agree; null when there are none."""
    return reconciliation.agg(
        F.try_divide(
            F.count_if(F.col("reconciliation_status") == "BOTH").cast("double"), F.count(F.lit(1))
        ).alias("agreement"),
        F.count(F.lit(1)).alias("n"),
    )


def mean_brier(calibration: DataFrame) -> DataFrame:
    """Mean of the 4-place Brier scores, taken exactly and rounded half away from zero to 4 places.

    Scores are summed as whole ten-thousandths, so the mean and its rounding
    are exact integer arithmetic: round(s / n) = (2s + n) div 2n for s >= 0.
    """
    agg = calibration.agg(
        F.sum(F.round(F.col("brier_score") * 10000, 0).cast("bigint")).alias("_units"),
        F.count(F.lit(1)).alias("n"),
    )
    units = F.expr("(2 * _units + n) div (2 * n)")
    mean = F.when(F.col("n") > 0, units / F.lit(10000.0))
    return agg.select(mean.cast("double").alias("mean_brier"), "n")


def worst_calibrated(calibration: DataFrame, n: int = DASHBOARD_LIMIT) -> DataFrame:
    """The ``n`` highest Brier scores, ties by market, outcome (nulls last) and won."""
    return (
        calibration.select("market_id", "outcome", "final_price", "won", "brier_score")
        .orderBy(
            F.col("brier_score").desc(),
            F.col("market_id").asc(),
            F.col("outcome").asc_nulls_last(),
            F.col("won").asc(),
        )
        .limit(n)
    )


def health_scorecard(summary: DataFrame, coherence: DataFrame, agreement: DataFrame) -> DataFrame:
    """Three graded metrics: reject rate, coherence violations and stream-batch agreement."""
    reject = summary.select(
        F.lit("reject_rate").alias("metric"),
        F.col("reject_rate").cast("double").alias("value"),
        F.when(F.col("reject_rate") < REJECT_RATE_GOOD_BELOW, "good").otherwise("warn").alias("status"),
    )
    violations = coherence.agg(F.count_if(F.col("is_incoherent")).alias("_v")).select(
        F.lit("violations").alias("metric"),
        F.col("_v").cast("double").alias("value"),
        F.when(F.col("_v") == 0, "good").otherwise("bad").alias("status"),
    )
    agree = agreement.select(
        F.lit("agreement").alias("metric"),
        F.col("agreement").cast("double").alias("value"),
        F.when(F.col("agreement") >= AGREEMENT_GOOD_FROM, "good").otherwise("warn").alias("status"),
    )
    return reject.unionByName(violations).unionByName(agree)


def dashboard_figures(marts: dict[str, DataFrame]) -> DataFrame:
    """All figures of the public dashboard, from its published marts alone: ``panel, item, value``.

    Panel ``kpi`` always has its six figures, ``reject_reasons`` and ``reconciliation`` a row per reason and status. An empty
    summary counts as 0 events; shares and means over nothing are null.
    """
    summary = marts["ingest_summary"].agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("double").alias(c) for c in ("valid_count", "dlq_count", "reject_rate")]
    )
    kpis = [
        summary.select(F.stack(F.lit(3), F.lit("valid_events"), "valid_count", F.lit("dead_lettered"), "dlq_count", F.lit("reject_rate"), "reject_rate").alias("item", "value")),
        marts["coherence"].agg(F.count_if("is_incoherent").alias("value")).select(F.lit("violations").alias("item"), "value"),
        agreement_rate(marts["reconciliation"]).select(F.lit("agreement").alias("item"), F.col("agreement").alias("value")),
        mean_brier(marts["calibration"]).select(F.lit("mean_brier").alias("item"), F.col("mean_brier").alias("value")),
    ]
    statuses = reconciliation_counts(marts["reconciliation"]).toDF("item", "value")
    reasons = marts["dead_letter_reasons"].select(F.col("reject_reason").alias("item"), F.col("n").alias("value"))
    panels = [("kpi", kpi) for kpi in kpis] + [("reject_reasons", reasons), ("reconciliation", statuses)]
    first, *others = [df.select(F.lit(panel).alias("panel"), "item", F.col("value").cast("double").alias("value")) for panel, df in panels]
    for other in others:
        first = first.unionByName(other)
    return first


def freshness(tables: dict[str, tuple[DataFrame, str]], now: Column, max_age: float = STALE_AFTER_SECONDS) -> DataFrame:
    """Per table: newest time, its age at ``now`` in seconds and whether it is older than ``max_age``.

    An empty table has no newest time and counts as stale.
    """
    parts = [
        df.agg(F.max(col).cast("timestamp").alias("last_at")).select(F.lit(name).alias("table_name"), "last_at")
        for name, (df, col) in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    age = seconds_between(now.cast("timestamp"), F.col("last_at"))
    return union.select(
        "table_name", "last_at", age.alias("age_seconds"),
        F.coalesce(age > F.lit(float(max_age)), F.lit(True)).alias("stale"),
    )


def file_freshness(tables: dict[str, DataFrame], now: Column, max_age: float = STALE_AFTER_SECONDS) -> DataFrame:
    """Staleness by the newest file modification time of each table's files, as a file-age probe does."""
    return freshness(
        {name: (df.select(F.col("_metadata.file_modification_time").alias("_mtime")), "_mtime") for name, df in tables.items()},
        now,
        max_age,
    )


def retention(zones: dict[str, tuple[DataFrame, str]], as_of: Column, days: int = RETENTION_DAYS) -> DataFrame:
    """Per zone and partition date: row count and whether the partition has expired at ``as_of``."""
    parts = [
        df.groupBy(F.col(col).alias("partition_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(zone).alias("zone"), "partition_date", "rows")
        for zone, (df, col) in zones.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("partition_date").isNotNull()).withColumn(
        "expired", F.datediff(as_of.cast("date"), F.col("partition_date")) > F.lit(days)
    )


def kept_rows(zone: DataFrame, date_col: str, as_of: Column, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows of a date-partitioned zone that retention keeps; the filter prunes partitions at the scan."""
    return zone.where(F.col(date_col) >= F.date_sub(as_of.cast("date"), days))
