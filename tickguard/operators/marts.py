"""Batch marts rebuilt from the landed lake.

``price_minutely`` is the base: per-asset minute bars that ``coherence``,
``volume_anomalies``, ``calibration`` and ``reconciliation`` all read. Every
aggregate here is a ``groupBy`` that Spark evaluates partially before the
shuffle, and small per-key statistics are joined back, which adaptive
execution broadcasts once it has measured them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickguard.functions.numeric import round_half_away
from tickguard.operators.windows import price_range, traded_volume
from tickguard.schemas import (
    COHERENCE_TOLERANCE,
    FLAGGED_RECENT_LIMIT,
    MIN_ANOMALY_BARS,
    PRICE_RANGE_THRESHOLD,
    VOLUME_Z_THRESHOLD,
)


def latest_first_key():
    """Ordering key whose minimum is the latest row: latest time, then smallest id, then smallest price."""
    return F.struct(
        (-F.unix_micros("event_ts")).alias("t"), F.col("event_id").alias("id"), F.col("price").alias("p")
    )


def price_minutely(events: DataFrame) -> DataFrame:
    """Minute bars per (market_id, asset_id, minute): ``ticks``, ``price_range``, ``volume``, ``last_price``.

    ``last_price`` is taken in the same aggregate with ``min_by`` over the
    latest-first key, so no window or self-join is needed.
    """
    return events.groupBy("market_id", "asset_id", F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("ticks"),
        price_range().alias("price_range"),
        traded_volume().alias("volume"),
        F.min_by("price", latest_first_key()).alias("last_price"),
    )


def outcome_sum(key: str, value: str):
    """Sum of ``value`` over a market's outcomes, added in ``key`` order.

    A market has a handful of outcome tokens, so the list per group is small;
    adding in a fixed order makes the double result, and every threshold test
    on it, independent of how rows were partitioned.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + item["v"])


def coherence(bars: DataFrame, tolerance: float = COHERENCE_TOLERANCE) -> DataFrame:
    """Per market and minute with 2+ ticking outcomes: do their last prices sum to one?"""
    total = F.col("_sum")
    return (
        bars.groupBy("market_id", "minute")
        .agg(F.count(F.lit(1)).alias("n_outcomes"), outcome_sum("asset_id", "last_price").alias("_sum"))
        .where(F.col("n_outcomes") >= 2)
        .select(
            "market_id",
            "minute",
            "n_outcomes",
            round_half_away(total, 4).alias("outcome_sum"),
            round_half_away(total - 1, 4).alias("deviation"),
            (F.abs(total - 1) > F.lit(tolerance)).alias("is_incoherent"),
        )
    )


def volume_anomalies(
    bars: DataFrame, z_threshold: float = VOLUME_Z_THRESHOLD, min_bars: int = MIN_ANOMALY_BARS
) -> DataFrame:
    """Bars whose volume is a z-score outlier against all bars of the asset, the bar itself included."""
    stats = bars.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("volume").alias("_mu"),
        F.stddev_pop("volume").alias("_sigma"),
    )
    z = F.try_divide(F.col("volume") - F.col("_mu"), F.col("_sigma"))
    return (
        bars.select("market_id", "asset_id", "minute", "volume")
        .where(F.col("volume").isNotNull())
        .join(stats.where((F.col("_n") >= min_bars) & (F.col("_sigma") > 0)), "asset_id")
        .withColumn("_z", z)
        .where(F.col("_z") >= F.lit(z_threshold))
        .select(
            "market_id",
            "asset_id",
            "minute",
            "volume",
            round_half_away(F.col("_z"), 2).alias("volume_z"),
            F.lit("volume_zscore").alias("rule"),
        )
    )


def latest_bar_price(bars: DataFrame) -> DataFrame:
    """Each asset's last price from its latest bar: greatest minute, then greatest market_id."""
    return bars.groupBy("asset_id").agg(
        F.max_by("last_price", F.struct("minute", "market_id")).alias("final_price")
    )


def calibration(resolutions: DataFrame, bars: DataFrame) -> DataFrame:
    """Brier score of each resolved outcome's last observed price; assets never seen are dropped."""
    diff = F.col("final_price") - F.col("won")
    return resolutions.join(latest_bar_price(bars), "asset_id").select(
        "market_id",
        "asset_id",
        "outcome",
        "won",
        "final_price",
        round_half_away(diff * diff, 4).alias("brier_score"),
    )


def _status(in_stream: str, in_batch: str):
    return (
        F.when(F.col(in_stream) & F.col(in_batch), "BOTH")
        .when(F.col(in_stream), "STREAM_ONLY")
        .otherwise("BATCH_ONLY")
    )


def _full_match(stream: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    joined = stream.withColumn("_s", F.lit(True)).join(batch.withColumn("_b", F.lit(True)), keys, "full_outer")
    return joined.select(
        *keys,
        F.coalesce("_s", F.lit(False)).alias("in_stream"),
        F.coalesce("_b", F.lit(False)).alias("in_batch"),
    )


def reconciliation(
    flagged: DataFrame, bars: DataFrame, threshold: float = PRICE_RANGE_THRESHOLD, minute_windows_only: bool = False
) -> DataFrame:
    """Stream flags against batch bars per asset and minute: BOTH, STREAM_ONLY or BATCH_ONLY.

    Stream pairs are distinct (asset, minute of window start); batch entries are
    bars whose range reaches ``threshold``, one per bar, so an asset flagged in
    two markets in one minute gives two rows. A sliding window that starts on
    the half minute spans two bars, so a swing across a minute boundary is
    ``STREAM_ONLY`` without any late data; ``minute_windows_only`` keeps only
    windows that start on the minute, which line up with one bar each.
    """
    if minute_windows_only:
        flagged = flagged.where(F.second("window_start") == 0)
    stream = flagged.select("asset_id", F.date_trunc("minute", "window_start").alias("minute")).distinct()
    batch = bars.where(F.col("price_range") >= F.lit(threshold)).select("asset_id", "minute")
    return _full_match(stream, batch, ["asset_id", "minute"]).withColumn(
        "reconciliation_status", _status("in_stream", "in_batch")
    )


def window_reconciliation(flagged: DataFrame, batch_flags: DataFrame) -> DataFrame:
    """Stream flags against batch window flags, window by window."""
    keys = ["asset_id", "market_id", "window_start"]
    return _full_match(
        flagged.select(*keys).distinct(), batch_flags.select(*keys).distinct(), keys
    ).withColumn("status", _status("in_stream", "in_batch"))


def ingest_summary(valid: DataFrame, dlq: DataFrame) -> DataFrame:
    """One row: valid and dead-letter counts and the reject rate (0 when both are empty).

    Both zones are counted in one aggregate over their union, a single pass
    with no join.
    """
    counts = (
        valid.select(F.lit(1).alias("_v"), F.lit(0).alias("_d"))
        .unionByName(dlq.select(F.lit(0).alias("_v"), F.lit(1).alias("_d")))
        .agg(
            F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("valid_count"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("dlq_count"),
        )
    )
    rate = F.try_divide(F.col("dlq_count").cast("double"), F.col("valid_count") + F.col("dlq_count"))
    return counts.select(
        "valid_count", "dlq_count", F.coalesce(round_half_away(rate, 4), F.lit(0.0)).alias("reject_rate")
    )


def dead_letter_reasons(dlq: DataFrame) -> DataFrame:
    """Rows per reject reason, largest first, ties by reason."""
    return (
        dlq.groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("reject_reason").asc())
    )


def flagged_recent(flagged: DataFrame, n: int = FLAGGED_RECENT_LIMIT) -> DataFrame:
    """The ``n`` newest stream flags, newest first, with key tie-breakers."""
    return (
        flagged.select("asset_id", "market_id", "window_start", "price_range", "volume")
        .orderBy(
            F.col("window_start").desc(),
            F.col("asset_id").asc(),
            F.col("market_id").asc(),
            F.col("price_range").desc(),
            F.col("volume").desc_nulls_last(),
        )
        .limit(n)
    )
