"""The evidence on each market's feed, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickguard.operators.contract import decode_events


def _counted(rows: DataFrame, **counts) -> DataFrame:
    return rows.groupBy("market_id").agg(*[count.alias(name) for name, count in counts.items()])


def market_trust(
    valid: DataFrame,
    dlq: DataFrame,
    flagged: DataFrame,
    anomalies: DataFrame,
    coherence: DataFrame,
    calibration: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """One row per market that the lake knows, the unknown (null) market of dead letters included.

    Every source is first counted by market. The counts, a few rows per market, are put below each other and added up, so
    null markets meet without a join and no event is shuffled. ``question`` is that of the market's latest listing.
    """
    one = F.count(F.lit(1))
    dead = decode_events(dlq, "raw_json", keep=()).select("market_id")
    in_lake = [
        _counted(valid, events=one),
        _counted(dead, dead_letters=one),
        _counted(flagged.select("market_id", "asset_id", "window_start").distinct(), flagged_windows=one),
    ]
    derived = [
        _counted(anomalies, volume_outliers=one),
        _counted(coherence, checked_minutes=one, incoherent_minutes=F.count_if("is_incoherent")),
        _counted(calibration, _brier=F.sum("brier_score"), _scores=F.count("brier_score")),
        _counted(listings, _question=F.max_by("question", F.struct("fetched_at", "listing_id"))).where(F.col("market_id").isNotNull()),
    ]
    together, *others = [p.withColumn("_known", F.lit(True)) for p in in_lake] + [p.withColumn("_known", F.lit(False)) for p in derived]
    for part in others:
        together = together.unionByName(part, allowMissingColumns=True)
    counts = ("events", "dead_letters", "flagged_windows", "volume_outliers", "checked_minutes", "incoherent_minutes")
    total = together.groupBy("market_id").agg(
        F.max("_known").alias("_known"),
        F.max("_question").alias("question"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        F.try_divide(F.sum("_brier"), F.sum("_scores")).alias("mean_brier"),
    )
    rate = F.try_divide(F.col("dead_letters").cast("double"), F.col("events") + F.col("dead_letters"))
    return total.where("_known").select(
        "market_id", "question", "events", "dead_letters", rate.alias("reject_rate"), *counts[2:], "mean_brier"
    )
