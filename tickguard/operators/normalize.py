"""Venue frames to canonical events, dead letters, token lists and resolutions.

A collector lands every websocket frame it receives. These operators replay that
work as Spark jobs: frames are split into messages, messages are mapped to zero
or more canonical events by their ``event_type``, and anything that yields no
event is routed to the ingest dead-letter output with a reason. Each frame is
parsed once into a ``VARIANT``; every later step reads fields from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.functions import jsonvals as J
from tickguard.functions.times import iso_utc_text
from tickguard.schemas import EVENT_COLUMNS, WINNING_PRICE, WS_SOURCE

# Decimal text that reads as a number; anything else reads as null.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A whole number of epoch milliseconds.
_WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"
# Millisecond range of years 1 to 9999, outside which no calendar time exists.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999

def to_number(text: Column) -> Column:
    """Decimal text as a double; null for anything else (empty, 'abc', missing)."""
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))


def event_time_text(raw_ts: Column, ingest_ts: Column) -> Column:
    """Event time text from a venue timestamp.

    Missing or empty gives the ingest time; a whole number is epoch milliseconds;
    any other text passes through unchanged. Times are written as ISO-8601 UTC.
    """
    millis = F.trim(raw_ts).try_cast("bigint")
    in_range = millis.between(_MIN_MILLIS, _MAX_MILLIS)
    return (
        F.when(raw_ts.isNull() | (raw_ts == ""), iso_utc_text(ingest_ts))
        .when(raw_ts.rlike(_WHOLE_NUMBER) & in_range, iso_utc_text(F.timestamp_millis(millis)))
        .otherwise(raw_ts)
    )


def frame_messages(frames: DataFrame, text_col: str = "raw", keep=("frame_id", "received_at")) -> DataFrame:
    """Every frame as messages, parsed once; a frame that is not JSON gives one row flagged ``bad_frame``.

    An array frame gives one row per element, any other JSON value one row, an
    empty array none. Adds ``msg_pos``, ``message`` (JSON text; the frame text
    for a bad frame) and ``msg`` (the parsed variant, null for a bad frame).
    """
    parsed = frames.select(*keep, F.col(text_col).alias("_raw"), J.parse(F.col(text_col)).alias("_v"))
    elems = J.elements(F.col("_v"))
    items = (
        F.when(F.col("_v").isNull(), F.array(F.lit(None).cast("variant")))
        .when(elems.isNotNull(), elems)
        .otherwise(F.array(F.col("_v")))
    )
    return parsed.select(
        *keep,
        "_raw",
        F.col("_v").isNull().alias("bad_frame"),
        elems.isNotNull().alias("_array"),
        F.posexplode(items).alias("msg_pos", "msg"),
    ).select(
        *keep,
        "bad_frame",
        F.col("msg_pos").cast("int").alias("msg_pos"),
        F.when(F.col("_array"), F.to_json("msg")).otherwise(F.col("_raw")).alias("message"),
        "msg",
    )


def split_frames(frames: DataFrame, text_col: str = "raw", keep=("frame_id", "received_at")) -> DataFrame:
    """One row per venue message: an array frame gives one per element, any other JSON value one.

    Adds ``msg_pos``, ``message`` (the message's JSON text) and ``msg`` (its
    parsed variant, for the next step). Frames that are not JSON give no row.
    """
    return frame_messages(frames, text_col, keep).where(~F.col("bad_frame")).drop("bad_frame")


def _text(v: Column, key: str) -> Column:
    return J.as_text(J.member(v, key))


KIND_TO_TYPE = {"last_trade_price": "trade", "price_change": "quote", "book": "book"}


def with_events(messages: DataFrame, ingest_col: str = "received_at", best_bid: str = "first") -> DataFrame:
    """Add per-message facts: ``msg_kind``, ``event_ts`` text, market, the event sources and their count.

    A book is priced at its first listed bid level (``best_bid="first"``, what
    the venue feed means by best) or, with ``best_bid="highest"``, at the
    highest bid price it lists.

    ``_items`` holds one variant per event the message gives: the message itself
    for ``last_trade_price`` and ``book``; each element of ``price_changes``, or
    of ``changes`` when ``price_changes`` is absent, for ``price_change``;
    nothing for any other message. Facts are computed in stages, each once per
    message, so every later step only reads columns.
    """
    msg = F.col("msg")
    first = messages.select(
        "*",
        # A key lookup on anything but an object is null, so non-objects have no kind.
        _text(msg, "event_type").alias("msg_kind"),
        _text(msg, "timestamp").alias("_raw_ts"),
        F.coalesce(F.nullif(_text(msg, "market"), F.lit("")), _text(msg, "condition_id")).alias("_market"),
        J.member(msg, "price_changes").alias("_pc"),
        J.member(msg, "changes").alias("_ch"),
        J.elements(J.member(msg, "bids")).alias("_bids"),
        J.elements(J.member(msg, "buys")).alias("_buys"),
    )
    kind = F.col("msg_kind")
    none = F.array().cast("array<variant>")
    changes = J.elements(F.when(F.col("_pc").isNotNull(), F.col("_pc")).otherwise(F.col("_ch")))
    items = (
        F.when(kind.isin("last_trade_price", "book"), F.array(msg))
        .when(kind == "price_change", F.coalesce(changes, none))
        .otherwise(none)
    )
    levels = F.when(F.size("_bids") > 0, F.col("_bids")).otherwise(F.col("_buys"))
    if best_bid == "first":
        book_price = _text(F.get(levels, 0), "price")
    elif best_bid == "highest":
        prices = F.transform(levels, lambda lvl: to_number(_text(lvl, "price")))
        book_price = F.array_max(prices).cast("string")
    else:
        raise ValueError("best_bid is 'first' or 'highest'")
    second = first.select(
        *messages.columns,
        "msg_kind",
        "_raw_ts",
        "_market",
        event_time_text(F.col("_raw_ts"), F.col(ingest_col)).alias("event_ts"),
        F.when(kind == "book", book_price).alias("_book_price"),
        items.alias("_items"),
    )
    return second.withColumn("n_events", F.size("_items"))


def normalize_messages(messages: DataFrame, keep=("frame_id", "msg_pos")) -> DataFrame:
    """One row per canonical event, numbered within its message by ``ev_pos``.

    ``posexplode_outer`` followed by a filter on its output keeps Spark from
    inferring a filter that would evaluate the item list a second time.
    """
    facts = messages if "_items" in messages.columns else with_events(messages)
    exploded = facts.select(
        *keep, "msg_kind", "_raw_ts", "_market", "event_ts", "_book_price",
        F.posexplode_outer("_items").alias("ev_pos", "_it"),
    ).where(F.col("_it").isNotNull())
    it = F.col("_it")
    fields = exploded.select(
        *keep, "msg_kind", "_raw_ts", "_market", "event_ts", "_book_price", "ev_pos",
        _text(it, "asset_id").alias("_asset"),
        _text(it, "outcome").alias("_outcome"),
        _text(it, "price").alias("_price"),
        _text(it, "size").alias("_size"),
        _text(it, "side").alias("_side"),
    )
    kind = F.col("msg_kind")
    book = kind == "book"
    etype = F.when(kind == "last_trade_price", "trade").when(kind == "price_change", "quote").otherwise("book")
    third_part = F.when(book, F.lit("book")).otherwise(F.col("_price"))
    size_part = F.when(kind == "last_trade_price", F.coalesce(F.col("_size"), F.lit("None")))
    eid = F.substring(
        F.sha1(
            F.concat_ws(
                "|",
                F.coalesce(F.col("_asset"), F.lit("None")),
                F.coalesce(F.col("_raw_ts"), F.lit("None")),
                F.coalesce(third_part, F.lit("None")),
                size_part,
            )
        ),
        1,
        16,
    )
    return fields.select(
        *keep,
        F.col("ev_pos").cast("int").alias("ev_pos"),
        F.lit(WS_SOURCE).alias("source"),
        etype.alias("event_type"),
        eid.alias("event_id"),
        "event_ts",
        F.col("_market").alias("market_id"),
        F.col("_asset").alias("asset_id"),
        F.col("_outcome").alias("outcome"),
        to_number(F.when(book, F.col("_book_price")).otherwise(F.col("_price"))).alias("price"),
        F.when(~book, to_number(F.col("_size"))).alias("size"),
        F.when(~book, F.nullif(F.lower(F.col("_side")), F.lit(""))).alias("side"),
    )


def event_times(messages: DataFrame, keep=("frame_id", "msg_pos")) -> DataFrame:
    """The event time text of each message that gives events."""
    facts = messages if "_items" in messages.columns else with_events(messages)
    return facts.where(F.col("n_events") > 0).select(*keep, "event_ts")


def ingest_dead_letters(frames: DataFrame, text_col: str = "raw", keep=("frame_id",)) -> DataFrame:
    """Frames and messages the collector cannot use, with ``msg_pos``, ``raw`` and ``reject_reason``.

    A frame that is not JSON gives one row with a null ``msg_pos``. A message
    that gives no event gives one row with its JSON text and
    ``unknown event_type=<type>`` (``None`` without a type or for a non-object).
    The frames are read and parsed once for both kinds.
    """
    keep_all = tuple(dict.fromkeys((*keep, "received_at")))
    msgs = with_events(frame_messages(frames, text_col, keep=keep_all))
    bad = F.col("bad_frame")
    return msgs.where(bad | (F.col("n_events") == 0)).select(
        *keep,
        F.when(~bad, F.col("msg_pos")).alias("msg_pos"),
        F.col("message").alias("raw"),
        F.when(bad, F.lit("non-json frame"))
        .otherwise(F.concat(F.lit("unknown event_type="), F.coalesce("msg_kind", F.lit("None"))))
        .alias("reject_reason"),
    )


def topic_records(events: DataFrame, keep=("frame_id", "msg_pos", "ev_pos")) -> DataFrame:
    """Canonical events as topic records: key = asset id ('' when null), value = JSON with all ten keys."""
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    return events.select(
        *keep, F.coalesce(F.col("asset_id"), F.lit("")).alias("record_key"), value.alias("record_value")
    )


# Market listings -------------------------------------------------------------

def _truthy(v: Column) -> Column:
    """Whether a JSON value counts as given: present, not null, not '' and not an empty array."""
    return (
        v.isNotNull()
        & ~F.is_variant_null(v)
        & ~(J.is_string(v) & (J.as_text(v) == ""))
        & F.coalesce(F.size(J.elements(v)) != 0, F.lit(True))
    )


def json_list(v: Column) -> Column:
    """A list given either as a JSON array or as a string holding one, as variant elements."""
    return F.when(J.is_string(v), J.elements(J.parse(J.as_text(v)))).otherwise(J.elements(v))


def _first_given(v: Column, *keys: str) -> Column:
    out = J.member(v, keys[-1])
    for key in reversed(keys[:-1]):
        m = J.member(v, key)
        out = F.when(_truthy(m), m).otherwise(out)
    return out


def _flag(v: Column, key: str, value: bool = True) -> Column:
    """Whether ``key`` holds the JSON boolean ``value``."""
    m = J.member(v, key)
    return F.coalesce(
        (J.kind(m) == "BOOLEAN") & (F.try_variant_get(m, "$", "boolean") == F.lit(value)), F.lit(False)
    )


def token_ids(payload: Column) -> Column:
    """Token ids of a listing: ``clobTokenIds``, else ``clob_token_ids``; array or JSON text."""
    return json_list(_first_given(payload, "clobTokenIds", "clob_token_ids"))


def listed_market(payload: Column) -> Column:
    """The market a listing is about: ``conditionId``, else ``condition_id``."""
    return J.as_text(_first_given(payload, "conditionId", "condition_id"))


def listings(meta: DataFrame, payload_col: str = "payload") -> DataFrame:
    """What each listing says of its market: ``listing_id, fetched_at, market_id, question, closed`` and its ``tokens``."""
    p = F.col("_p")
    return meta.select("listing_id", "fetched_at", J.parse(F.col(payload_col)).alias("_p")).select(
        "listing_id",
        "fetched_at",
        listed_market(p).alias("market_id"),
        J.as_text(J.member(p, "question")).alias("question"),
        _flag(p, "closed").alias("closed"),
        F.transform(token_ids(p), J.as_text).alias("tokens"),
    )


def market_tokens(meta: DataFrame) -> DataFrame:
    """The distinct tokens of every market, open or closed: ``market_id, asset_id``."""
    tokens = listings(meta).select("market_id", F.explode("tokens").alias("asset_id"))
    return tokens.where(F.col("market_id").isNotNull() & F.col("asset_id").isNotNull()).distinct()


def active_tokens(meta: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Token ids of listings that are active and not closed, for the feed subscription."""
    p = J.parse(F.col(payload_col))
    return (
        meta.select("listing_id", p.alias("_p"))
        .where(_flag(F.col("_p"), "active") & _flag(F.col("_p"), "closed", False))
        .select("listing_id", F.posexplode(token_ids(F.col("_p"))).alias("token_pos", "_tok"))
        .select("listing_id", F.col("token_pos").cast("int").alias("token_pos"), J.as_text(F.col("_tok")).alias("asset_id"))
    )


def flatten_resolutions(meta: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One resolution row per token of a closed listing: outcome by position, ``won`` when priced >= 0.99."""
    p = J.parse(F.col(payload_col))
    closed = meta.select("listing_id", p.alias("_p")).where(_flag(F.col("_p"), "closed"))
    shaped = closed.select(
        "listing_id",
        listed_market(F.col("_p")).alias("market_id"),
        json_list(J.member(F.col("_p"), "outcomes")).alias("_outcomes"),
        json_list(J.member(F.col("_p"), "outcomePrices")).alias("_prices"),
        token_ids(F.col("_p")).alias("_tokens"),
    )
    flat = shaped.select(
        "listing_id", "market_id", "_outcomes", "_prices", F.posexplode("_tokens").alias("token_pos", "_tok")
    )
    price = to_number(J.as_text(F.get(F.col("_prices"), F.col("token_pos"))))
    return flat.select(
        "listing_id",
        F.col("token_pos").cast("int").alias("token_pos"),
        "market_id",
        J.as_text(F.col("_tok")).alias("asset_id"),
        J.as_text(F.get(F.col("_outcomes"), F.col("token_pos"))).alias("outcome"),
        F.when(price >= WINNING_PRICE, 1).otherwise(0).cast("bigint").alias("won"),
    )


def resolutions(flat: DataFrame) -> DataFrame:
    """The resolutions snapshot: distinct (market_id, asset_id, outcome, won) rows."""
    return flat.select("market_id", "asset_id", "outcome", "won").distinct()
