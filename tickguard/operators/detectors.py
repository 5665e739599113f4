"""Detectors evaluated over every key of a table, each giving ``rule``, ``score`` and ``detail``.

* ``trailing_price_range``: at every tick, the asset's price range over the
  trailing window.
* ``price_range_at``: the same rule at one instant for every asset.
* ``prior_volume_zscore`` / ``latest_volume_zscore``: a bar's volume against
  the asset's earlier bars only.
* ``latest_prices`` / ``snapshot_coherence``: whether a market's latest
  outcome prices sum to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickguard.functions.numeric import fixed, round_half_away
from tickguard.operators.marts import latest_first_key, outcome_sum
from tickguard.schemas import (
    COHERENCE_TOLERANCE,
    MIN_VOLUME_HISTORY,
    PRICE_RANGE_THRESHOLD,
    VOLUME_Z_THRESHOLD,
    WINDOW_SECONDS,
)

_MICROS = 1_000_000
# Granules per partition of the per-granule table; a bucket re-reads the last
# window of the bucket before it (60 of 600 granules with the defaults).
DEFAULT_BUCKET_SECONDS = 600


def _range_detail(rng: Column, window_seconds: int) -> Column:
    return F.concat(F.lit("price moved "), fixed(rng, 3), F.lit(f" in {window_seconds}s"))


def _floor_div(col: Column, unit: int) -> Column:
    """Exact floor division of a long column by a positive whole ``unit``."""
    return ((col - F.pmod(col, F.lit(unit))) / F.lit(unit)).cast("long")


def _range_stats(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}_n"), F.col(f"{prefix}_max"), F.col(f"{prefix}_min")]


def trailing_price_range(
    ticks: DataFrame,
    max_range: float = PRICE_RANGE_THRESHOLD,
    window_seconds: int = WINDOW_SECONDS,
    granule_seconds: int = 1,
    bucket_granules: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """At each tick, flag the asset when its prices over the trailing window span ``max_range``.

    The window holds the asset's rows from ``window_seconds`` before the tick up
    to the tick, both ends and same-instant rows included. A sliding frame
    would recompute the maximum over every row in the window for each tick, so
    the cost would grow with ticks per window; instead the window of a tick at
    time t in granule g is split into three parts, each found in time linear in
    the rows:

    * the rows of granule g up to t: a running aggregate within the granule;
    * the whole granules in between: a per-granule table with a frame of at
      most ``window_seconds / granule_seconds`` entries;
    * the rows of the first granule from t - window on: a running aggregate in
      reverse time order, read at a probe row placed at t - window.

    Partitions are (asset, granule) for the rows and (asset, bucket of
    granules) for the granule table, so a hot asset spreads over many tasks.
    The parts are combined per (asset, instant) and joined back to the ticks
    that qualify.
    """
    if window_seconds % granule_seconds:
        raise ValueError("window_seconds must be a whole number of granules")
    unit = granule_seconds * _MICROS
    span = window_seconds * _MICROS
    m = window_seconds // granule_seconds

    t = F.unix_micros("event_ts")
    data = ticks.select("asset_id", t.alias("_t"), "price")
    rows = data.select(
        "asset_id", "_t", "price", _floor_div(F.col("_t"), unit).alias("_g"), F.lit(None).cast("long").alias("_for")
    )
    probes = data.select(
        "asset_id",
        (F.col("_t") - F.lit(span)).alias("_t"),
        F.lit(None).cast("double").alias("price"),
        _floor_div(F.col("_t") - F.lit(span), unit).alias("_g"),
        F.col("_t").alias("_for"),
    )
    both = rows.unionByName(probes)
    up = Window.partitionBy("asset_id", "_g").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    down = (
        Window.partitionBy("asset_id", "_g")
        .orderBy(F.col("_t").desc())
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    edges = both.select(
        "asset_id",
        "_t",
        "_g",
        "_for",
        F.count("price").over(up).alias("a_n"),
        F.max("price").over(up).alias("a_max"),
        F.min("price").over(up).alias("a_min"),
        F.count("price").over(down).alias("c_n"),
        F.max("price").over(down).alias("c_max"),
        F.min("price").over(down).alias("c_min"),
    )
    # Prefix of the tick's own granule (data rows) and suffix of the first granule (probe rows), per instant.
    def nulls(prefix: str) -> list[Column]:
        return [
            F.lit(None).cast("long").alias(f"{prefix}_n"),
            F.lit(None).cast("double").alias(f"{prefix}_max"),
            F.lit(None).cast("double").alias(f"{prefix}_min"),
        ]

    own = edges.where(F.col("_for").isNull()).select(
        "asset_id", F.col("_t").alias("_at"), "_g", *_range_stats("a"), *nulls("c")
    )
    first = edges.where(F.col("_for").isNotNull()).select(
        "asset_id", F.col("_for").alias("_at"), F.lit(None).cast("long").alias("_g"), *nulls("a"), *_range_stats("c")
    )
    instants = (
        own.unionByName(first)
        .groupBy("asset_id", "_at")
        .agg(
            F.max("_g").alias("_g"),
            F.max("a_n").alias("a_n"), F.max("a_max").alias("a_max"), F.min("a_min").alias("a_min"),
            F.max("c_n").alias("c_n"), F.max("c_max").alias("c_max"), F.min("c_min").alias("c_min"),
        )
    )

    # Whole granules strictly between the two edge granules.
    granules = rows.groupBy("asset_id", "_g").agg(
        F.count("price").alias("_gn"), F.max("price").alias("_gmax"), F.min("price").alias("_gmin")
    )
    if m > 1:
        home = _floor_div(F.col("_g"), bucket_granules)
        reach = _floor_div(F.col("_g") + F.lit(m - 1), bucket_granules)
        spread = granules.select(
            "*", home.alias("_home"), F.explode(F.sequence(home, reach)).alias("_bucket")
        )
        between = Window.partitionBy("asset_id", "_bucket").orderBy("_g").rangeBetween(-(m - 1), -1)
        middle = spread.select(
            "asset_id",
            "_g",
            "_home",
            "_bucket",
            F.sum("_gn").over(between).alias("b_n"),
            F.max("_gmax").over(between).alias("b_max"),
            F.min("_gmin").over(between).alias("b_min"),
        ).where(F.col("_bucket") == F.col("_home")).select("asset_id", "_g", "b_n", "b_max", "b_min")
    else:
        middle = granules.select(
            "asset_id", "_g", F.lit(0).cast("long").alias("b_n"),
            F.lit(None).cast("double").alias("b_max"), F.lit(None).cast("double").alias("b_min"),
        )

    stats = instants.join(middle, ["asset_id", "_g"], "left").select(
        "asset_id",
        "_at",
        (F.coalesce("a_n", F.lit(0)) + F.coalesce("b_n", F.lit(0)) + F.coalesce("c_n", F.lit(0))).alias("_n"),
        F.greatest("a_max", "b_max", "c_max").alias("_max"),
        F.least("a_min", "b_min", "c_min").alias("_min"),
    )
    rng = F.col("_max") - F.col("_min")
    flagged = stats.where((F.col("_n") >= 2) & (rng >= F.lit(max_range))).select(
        "asset_id", "_at", rng.alias("_range")
    )
    return (
        ticks.select("asset_id", "event_ts", "event_id", F.unix_micros("event_ts").alias("_at"))
        .join(flagged, ["asset_id", "_at"])
        .select(
            "asset_id",
            "event_ts",
            "event_id",
            F.lit("price_range").alias("rule"),
            round_half_away(F.col("_range"), 4).alias("score"),
            _range_detail(F.col("_range"), window_seconds).alias("detail"),
        )
    )


def price_range_at(
    ticks: DataFrame,
    now: Column | None = None,
    max_range: float = PRICE_RANGE_THRESHOLD,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Flag assets whose prices from ``now - window`` on span ``max_range``.

    Rows after ``now`` still count: the cut-off has no upper bound. Without
    ``now`` each asset is judged at its own latest tick.
    """
    span = F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    if now is None:
        latest = ticks.groupBy("asset_id").agg(F.max("event_ts").alias("_ref"))
        recent = ticks.join(latest, "asset_id").where(F.col("event_ts") >= F.col("_ref") - span)
    else:
        cutoff = now.cast("timestamp") - span
        recent = ticks.where(F.col("event_ts") >= cutoff)
        if "event_date" in ticks.columns:
            # The same bound on the date partitions lets the scan skip every earlier day.
            recent = recent.where(F.col("event_date") >= F.to_date(cutoff))
    rng = F.col("_max") - F.col("_min")
    return (
        recent.groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("price").alias("_max"), F.min("price").alias("_min"))
        .where((F.col("_n") >= 2) & (rng >= F.lit(max_range)))
        .select(
            "asset_id",
            F.lit("price_range").alias("rule"),
            round_half_away(rng, 4).alias("score"),
            _range_detail(rng, window_seconds).alias("detail"),
        )
    )


def scoreable_bars(bars: DataFrame) -> DataFrame:
    """Bars with a usable volume: not null and not NaN."""
    return bars.where(F.col("volume").isNotNull() & ~F.isnan("volume"))


def _zscore_flags(scored: DataFrame, z_threshold: float) -> DataFrame:
    z = F.col("_z")
    detail = F.concat(
        F.lit("volume "), fixed(F.col("volume"), 0), F.lit(" is "), fixed(z, 1),
        F.lit("σ above mean "), fixed(F.col("_mu"), 0),
    )
    return (
        scored.withColumn("_z", F.try_divide(F.col("volume") - F.col("_mu"), F.col("_sigma")))
        .where((F.col("_sigma") > 0) & (z >= F.lit(z_threshold)))
        .select(
            "market_id",
            "asset_id",
            "minute",
            F.lit("volume_zscore").alias("rule"),
            round_half_away(z, 2).alias("score"),
            detail.alias("detail"),
        )
    )


def prior_volume_zscore(
    bars: DataFrame, z_threshold: float = VOLUME_Z_THRESHOLD, min_history: int = MIN_VOLUME_HISTORY
) -> DataFrame:
    """Score each bar's volume against the mean and population deviation of the asset's earlier bars.

    Bars are ordered by minute, then market_id. The window runs over bars, at
    most one per asset, market and minute, so a partition's size is bounded by
    the covered time span rather than by the event count.
    """
    w = Window.partitionBy("asset_id").orderBy("minute", "market_id").rowsBetween(Window.unboundedPreceding, -1)
    scored = scoreable_bars(bars).select(
        "market_id",
        "asset_id",
        "minute",
        "volume",
        F.count("volume").over(w).alias("_k"),
        F.avg("volume").over(w).alias("_mu"),
        F.stddev_pop("volume").over(w).alias("_sigma"),
    )
    return _zscore_flags(scored.where(F.col("_k") >= min_history), z_threshold)


def latest_volume_zscore(
    bars: DataFrame, z_threshold: float = VOLUME_Z_THRESHOLD, min_history: int = MIN_VOLUME_HISTORY
) -> DataFrame:
    """Score only each asset's last bar (greatest minute, then market_id) against all its earlier bars.

    Everything is a grouped aggregate: the last bar per asset, then the mean and
    deviation of the asset's other bars, joined back on the asset.
    """
    usable = scoreable_bars(bars).select("market_id", "asset_id", "minute", "volume")
    last = usable.groupBy("asset_id").agg(F.max(F.struct("minute", "market_id", "volume")).alias("_last"))
    last = last.select(
        "asset_id",
        F.col("_last.minute").alias("_lm"),
        F.col("_last.market_id").alias("_lmk"),
        F.col("_last.volume").alias("_lv"),
    )
    earlier = (
        usable.join(last, "asset_id")
        .where((F.col("minute") != F.col("_lm")) | (F.col("market_id") != F.col("_lmk")))
        .groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.avg("volume").alias("_mu"),
            F.stddev_pop("volume").alias("_sigma"),
        )
    )
    scored = last.join(earlier, "asset_id").where(F.col("_k") >= min_history).select(
        F.col("_lmk").alias("market_id"),
        "asset_id",
        F.col("_lm").alias("minute"),
        F.col("_lv").alias("volume"),
        "_mu",
        "_sigma",
    )
    return _zscore_flags(scored, z_threshold)


def latest_prices(events: DataFrame) -> DataFrame:
    """The latest price of every asset in every market (ties: smallest event_id, then price)."""
    return (
        events.groupBy("market_id", "asset_id")
        .agg(F.min_by(F.struct("event_ts", "price"), latest_first_key()).alias("_l"))
        .select("market_id", "asset_id", F.col("_l.event_ts").alias("last_ts"), F.col("_l.price").alias("price"))
    )


def snapshot_coherence(latest: DataFrame, tolerance: float = COHERENCE_TOLERANCE) -> DataFrame:
    """Markets whose outcomes' latest prices do not sum to one within ``tolerance``."""
    dev = F.col("_total") - 1
    detail = F.concat(
        F.lit("outcomes sum to "), fixed(F.col("_total"), 3), F.lit(" (off by "), fixed(dev, 3, signed=True), F.lit(")")
    )
    return (
        latest.where(F.col("price").isNotNull())
        .groupBy("market_id")
        .agg(F.count(F.lit(1)).alias("_n"), outcome_sum("asset_id", "price").alias("_total"))
        .where((F.col("_n") >= 2) & (F.abs(dev) > F.lit(tolerance)))
        .select(
            "market_id",
            F.lit("coherence").alias("rule"),
            round_half_away(dev, 4).alias("score"),
            detail.alias("detail"),
        )
    )
