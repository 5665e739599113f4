"""Whole order books: best prices, spread and depth of each book message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.functions import jsonvals as J
from tickguard.functions.numeric import round_half_away
from tickguard.operators.normalize import to_number, with_events


def _levels(msg: Column, *names: str) -> Column:
    """Levels of one side as ``price`` and ``size``, from the first of the named lists that has any; those without a price are left out."""
    lists = [J.elements(J.member(msg, name)) for name in names]
    given = F.coalesce(*[F.when(F.size(levels) > 0, levels) for levels in lists], F.array().cast("array<variant>"))
    number = lambda level, key: to_number(J.as_text(J.member(level, key)))
    read = F.transform(given, lambda level: F.struct(number(level, "price").alias("price"), F.coalesce(number(level, "size"), F.lit(0.0)).alias("size")))
    return F.filter(read, lambda level: level["price"].isNotNull())


def _depth(levels: str) -> Column:
    return F.aggregate(F.col(levels), F.lit(0.0), lambda total, level: total + level["size"])


def book_quotes(messages: DataFrame, keep=("frame_id", "msg_pos")) -> DataFrame:
    """One row per ``book`` message of split frames: best bid and ask, spread (negative when they cross) and depth per side.

    All levels count, in any order and however often a price repeats; a size that is no number adds nothing.
    Everything is worked out within the message's row, so no level is shuffled.
    """
    books = with_events(messages).where(F.col("msg_kind") == "book")
    sides = books.select(
        *keep,
        F.col("_market").alias("market_id"),
        J.as_text(J.member(F.col("msg"), "asset_id")).alias("asset_id"),
        "event_ts",
        _levels(F.col("msg"), "bids", "buys").alias("_bids"),
        _levels(F.col("msg"), "asks", "sells").alias("_asks"),
    )
    best = sides.select("*", F.array_max("_bids.price").alias("best_bid"), F.array_min("_asks.price").alias("best_ask"))
    return best.select(
        *keep,
        "market_id",
        "asset_id",
        "event_ts",
        "best_bid",
        "best_ask",
        round_half_away(F.col("best_ask") - F.col("best_bid"), 4).alias("spread"),
        _depth("_bids").alias("bid_depth"),
        _depth("_asks").alias("ask_depth"),
    )
