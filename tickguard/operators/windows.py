"""Sliding-window price statistics, the same definition for batch and stream input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickguard.schemas import MIN_VOLUME_HISTORY, PRICE_RANGE_THRESHOLD, VOLUME_Z_THRESHOLD, WINDOW_DURATION, WINDOW_SLIDE


def traded_volume(event_type: str = "event_type", size: str = "size") -> Column:
    """Sum of trade sizes: other rows (null types too) add 0, null sizes are skipped.

    The sum is null only when every row is a trade without a size; a NaN size
    makes it NaN.
    """
    return F.sum(F.when(F.col(event_type) == "trade", F.col(size)).otherwise(F.lit(0.0)))


def price_range() -> Column:
    return F.max("price") - F.min("price")


def sliding_window_stats(
    events: DataFrame, duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Per window, asset and market: ``price_range``, traded ``volume`` and ``tick_count``.

    Windows are half-open, start at every multiple of ``slide`` since the epoch
    and last ``duration``, so with the defaults each event lies in two windows.
    The aggregate is partial per task before the shuffle, so a hot asset costs
    one row per window per task, not one per event.
    """
    return (
        events.groupBy(F.window("event_ts", duration, slide).alias("w"), "asset_id", "market_id")
        .agg(
            price_range().alias("price_range"),
            traded_volume().alias("volume"),
            F.count(F.lit(1)).alias("tick_count"),
        )
        .select(
            "asset_id",
            "market_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "price_range",
            "volume",
            "tick_count",
        )
    )


def price_range_flags(stats: DataFrame, threshold: float = PRICE_RANGE_THRESHOLD) -> DataFrame:
    """Windows whose unrounded price range reaches ``threshold``, with ``rule`` and ``window_date``."""
    return stats.where(F.col("price_range") >= F.lit(threshold)).select(
        *stats.columns,
        F.lit("price_range").alias("rule"),
        F.to_date("window_start").alias("window_date"),
    )


def volume_history(bars: DataFrame, min_bars: int = MIN_VOLUME_HISTORY) -> DataFrame:
    """Mean and population deviation of each asset's bar volumes, over all markets: ``asset_id, mu, sigma``.

    Bars without a volume, or with NaN, do not count. Assets with fewer than ``min_bars`` or no deviation are left out.
    """
    known = bars.where(F.col("volume").isNotNull() & ~F.isnan("volume"))
    stats = known.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("volume").alias("mu"), F.stddev_pop("volume").alias("sigma"))
    return stats.where((F.col("_n") >= min_bars) & (F.col("sigma") > 0)).select("asset_id", "mu", "sigma")


def volume_bursts(stats: DataFrame, history: DataFrame, z_threshold: float = VOLUME_Z_THRESHOLD) -> DataFrame:
    """Windows whose traded volume lies ``z_threshold`` deviations or more above the asset's ``history``.

    Windows without a volume, or with NaN, never qualify.
    """
    scored = stats.join(history, "asset_id").withColumn("volume_z", (F.col("volume") - F.col("mu")) / F.col("sigma"))
    return scored.where((F.col("volume_z") >= F.lit(z_threshold)) & ~F.isnan("volume_z")).select(
        "asset_id", "market_id", "window_start", "window_end", "volume", "volume_z",
        F.lit("volume_zscore").alias("rule"),
        F.to_date("window_start").alias("window_date"),
    )


# Block size for running maxima over an ordered stream of records.
RUNNING_BLOCK = 1 << 20


def late_against_running_max(
    rows: DataFrame,
    order_col: str,
    time_col: str,
    delay_seconds: int,
    block: int = RUNNING_BLOCK,
    window_seconds: int = 60,
    slide_seconds: int = 30,
) -> DataFrame:
    """Rows that come after at least one of their sliding windows has closed.

    A window closes once its end is at or behind the watermark: the running
    maximum of earlier rows' times minus the delay. A row behind the watermark
    whose windows all end later still counts everywhere and is not returned.

    Rows are cut into blocks of consecutive ``order_col`` values. Within a block
    the running maximum is a window over that block only; the maximum of all
    earlier blocks comes from a table with one row per block. Adds
    ``watermark``, ``behind_seconds`` (how far the row is behind the running
    maximum) and ``missed_windows`` (how many of its windows had closed).
    """
    b = F.floor(F.col(order_col) / F.lit(block)).alias("_block")
    blocked = rows.select("*", b)
    per_block = blocked.groupBy("_block").agg(F.max(time_col).alias("_bmax"))
    carried = per_block.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    seen = blocked.withColumn("_inmax", F.max(time_col).over(within)).join(carried, "_block")
    running = F.greatest("_inmax", "_before")
    behind = (F.unix_micros(running) - F.unix_micros(time_col)) / F.lit(1_000_000.0)
    # The windows of a row end one slide apart, the first at the next multiple of the slide.
    slide = slide_seconds * 1_000_000
    slot = F.unix_micros(time_col) - F.pmod(F.unix_micros(time_col), F.lit(slide))
    closed = F.floor((F.unix_micros("watermark") - slot) / F.lit(slide))
    return (
        seen.withColumn("watermark", running - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
        .where(closed > 0)  # no watermark before the first row: null
        .withColumn("missed_windows", F.least(closed, F.lit(window_seconds // slide_seconds)).cast("int"))
        .select(*rows.columns, "watermark", behind.alias("behind_seconds"), "missed_windows")
    )


def first_arrival_from(
    events: DataFrame,
    probes: DataFrame,
    event_time: str,
    arrival: str,
    probe_time: str,
    block_seconds: int = 3600,
    slot_seconds: int = 30,
) -> DataFrame:
    """For each probe, the earliest ``arrival`` among events whose ``event_time`` is at or after ``probe_time``.

    Probe times must be multiples of ``slot_seconds`` since the epoch. Events are first reduced to the earliest
    arrival per slot, so the windows below run over a table that does not grow with the event rate.
    Slots and probes are cut into blocks of event time. Within a block, a
    running minimum in descending time order reaches each probe; the minimum of
    all later blocks comes from a table with one row per block. Adds
    ``first_arrival`` to the probe rows (null when no event is that late).
    """
    unit = block_seconds * 1_000_000
    micros = F.unix_micros(event_time)
    slot = micros - F.pmod(micros, F.lit(slot_seconds * 1_000_000))
    ev = events.groupBy(slot.alias("_t")).agg(F.min(arrival).alias("_arr"))
    ev = ev.withColumn("_block", F.floor(F.col("_t") / F.lit(unit)))
    pr = probes.withColumn("_t", F.unix_micros(probe_time)).withColumn("_block", F.floor(F.col("_t") / F.lit(unit)))
    probe_cols = probes.columns
    both = ev.select(
        "_block", "_t", "_arr", F.lit(0).alias("_kind"), *[F.lit(None).alias(c) for c in probe_cols]
    ).unionByName(
        pr.select("_block", "_t", F.lit(None).cast("timestamp").alias("_arr"), F.lit(1).alias("_kind"), *probe_cols),
        allowMissingColumns=True,
    )
    down = (
        Window.partitionBy("_block")
        .orderBy(F.col("_t").desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within = both.withColumn("_in", F.min("_arr").over(down)).where(F.col("_kind") == 1)
    blocks = ev.groupBy("_block").agg(F.min("_arr").alias("_bmin")).unionByName(
        pr.select("_block").distinct().withColumn("_bmin", F.lit(None).cast("timestamp"))
    ).groupBy("_block").agg(F.min("_bmin").alias("_bmin"))
    later = blocks.select(
        "_block",
        F.min("_bmin").over(Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"),
    )
    return within.join(later, "_block", "left").select(
        *probe_cols, F.least("_in", "_later").alias("first_arrival")
    )
