"""Frames to events: the documented cases, and a row-by-row check over whole tables."""

import datetime as dt
import hashlib
import json
from collections import Counter

import pytest
from tickguard.operators import normalize
from tickguard.schemas import FRAMES_SCHEMA, META_SCHEMA

# Venue messages below are made up for the tests.
RECEIVED = dt.datetime(2026, 5, 5, 12, 0, 0, 123456)


def frames(spark, raws):
    return spark.createDataFrame([(i, 1, RECEIVED, r) for i, r in enumerate(raws)], FRAMES_SCHEMA)


def events_of(spark, raws):
    msgs = normalize.with_events(normalize.split_frames(frames(spark, raws)))
    return [r.asDict() for r in normalize.normalize_messages(msgs).orderBy("frame_id", "msg_pos", "ev_pos").collect()]


def fields(event, *names):
    return tuple(event[name] for name in names)


def short_id(*parts):
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def test_every_change_gives_a_quote_whatever_it_lacks(spark):
    changes = [
        {"asset_id": "north", "price": ".5", "size": "1e3", "side": "Sell", "outcome": "Snow"},
        {"asset_id": "north", "price": "half", "size": ""},
        {"price": 0.125, "side": ""},
        "no object",
    ]
    quotes = events_of(spark, [json.dumps({"event_type": "price_change", "condition_id": "pool", "timestamp": "5", "changes": changes})])
    assert [fields(q, "ev_pos", "asset_id", "price", "size", "side", "outcome") for q in quotes] == [
        (0, "north", 0.5, 1000.0, "sell", "Snow"),
        (1, "north", None, None, None, None),
        (2, None, 0.125, None, None, None),
        (3, None, None, None, None, None),
    ]
    assert {fields(q, "event_type", "market_id", "event_ts") for q in quotes} == {("quote", "pool", "1970-01-01T00:00:00.005000+00:00")}
    ids = [("north", "5", ".5"), ("north", "5", "half"), ("None", "5", "0.125"), ("None", "5", "None")]
    assert [q["event_id"] for q in quotes] == [short_id(*parts) for parts in ids]


@pytest.mark.parametrize("lists,prices", [
    ({"price_changes": [], "changes": [{"price": "0.9"}]}, []),
    ({"price_changes": None, "changes": [{"price": "0.9"}]}, []),
    ({"changes": [{"price": "0.9"}, {"price": "0.8"}]}, [0.9, 0.8]),
    ({"price_changes": [{"price": "0.7"}], "changes": [{"price": "0.9"}]}, [0.7]),
])
def test_other_list_of_changes_counts_only_if_the_first_is_absent(spark, lists, prices):
    assert [e["price"] for e in events_of(spark, [json.dumps({"event_type": "price_change", **lists})])] == prices


@pytest.mark.parametrize("levels,price", [
    ({"bids": [{"price": "0.05"}, {"price": "0.31"}], "buys": [{"price": "0.6"}]}, 0.05),
    ({"bids": None, "buys": [{"price": "0.6"}]}, 0.6),
    ({"bids": [], "asks": [{"price": "0.7"}]}, None),
    ({"bids": [{"size": "4"}, {"price": "0.31"}]}, None),
])
def test_book_is_priced_at_the_bid_listed_first(spark, levels, price):
    message = {"event_type": "book", "market": "pool", "asset_id": "south", "size": "4", "side": "BUY", **levels}
    [book] = events_of(spark, [json.dumps(message)])
    assert fields(book, "event_type", "price", "size", "side") == ("book", price, None, None)
    assert book["event_id"] == short_id("south", "None", "book")


def test_trade_id_holds_the_size_as_written(spark):
    sizes = ["2", "2.0", None]
    trades = events_of(spark, [json.dumps([{"event_type": "last_trade_price", "asset_id": "s", "price": "1", "size": size, "timestamp": 7} for size in sizes])])
    assert [fields(t, "msg_pos", "size", "event_id") for t in trades] == [
        (0, 2.0, short_id("s", "7", "1", "2")), (1, 2.0, short_id("s", "7", "1", "2.0")), (2, None, short_id("s", "7", "1", "None")),
    ]


@pytest.mark.parametrize("stamp,expected", [
    (None, "2026-05-05T12:00:00.123456+00:00"),
    ("", "2026-05-05T12:00:00.123456+00:00"),
    ("-1", "1969-12-31T23:59:59.999000+00:00"),
    ("next week", "next week"),
    ("1.5", "1.5"),
])
def test_event_time_of_odd_stamps(spark, stamp, expected):
    [event] = events_of(spark, [json.dumps({"event_type": "book", "timestamp": stamp})])
    assert event["event_ts"] == expected


def test_empty_market_gives_way_to_the_condition(spark):
    markets = [{"market": "", "condition_id": "pool"}, {"market": None, "condition_id": "pool"}, {"market": " ", "condition_id": "pool"}, {"market": ""}]
    got = events_of(spark, [json.dumps([{"event_type": "book", **m} for m in markets])])
    assert [e["market_id"] for e in got] == ["pool", "pool", " ", None]


def test_dead_letters(spark):
    # Made-up frames covering each kind of unusable input.
    raws = ["PONG", "", "[]", '"subscribed"', '{"event_type":"tick_size_change"}', '{"no_type":1}',
            '{"event_type":"price_change","market":"m","changes":[]}', '[{"event_type":"book","asset_id":"a"}, 5]',
            '{"event_type":"last_trade_pr']
    dl = normalize.ingest_dead_letters(frames(spark, raws)).collect()
    got = sorted((r.frame_id, r.msg_pos, r.reject_reason) for r in dl)
    assert got == sorted([
        (0, None, "non-json frame"), (1, None, "non-json frame"), (3, 0, "unknown event_type=None"),
        (4, 0, "unknown event_type=tick_size_change"), (5, 0, "unknown event_type=None"),
        (6, 0, "unknown event_type=price_change"), (7, 1, "unknown event_type=None"),
        (8, None, "non-json frame"),
    ])


def test_resolutions_pair_by_position(spark):
    payload = {"conditionId": "0xm", "clobTokenIds": json.dumps(["a", "b", "c"]), "outcomes": ["Yes", "No"],
               "outcomePrices": json.dumps(["0.99", "x"]), "closed": True, "active": False}
    meta = spark.createDataFrame([(1, RECEIVED, json.dumps(payload))], META_SCHEMA)
    got = [(r.asset_id, r.outcome, r.won) for r in normalize.flatten_resolutions(meta).orderBy("token_pos").collect()]
    assert got == [("a", "Yes", 1), ("b", "No", 0), ("c", None, 0)]


def test_active_tokens_need_open_listing(spark):
    rows = [
        (1, RECEIVED, json.dumps({"clobTokenIds": "", "clob_token_ids": ["t1", "t2"], "active": True, "closed": False})),
        (2, RECEIVED, json.dumps({"clobTokenIds": json.dumps(["t3"]), "active": True, "closed": True})),
        (3, RECEIVED, json.dumps({"clobTokenIds": ["t4"], "active": "true", "closed": False})),
    ]
    meta = spark.createDataFrame(rows, META_SCHEMA)
    got = [(r.listing_id, r.token_pos, r.asset_id) for r in normalize.active_tokens(meta).collect()]
    assert sorted(got) == [(1, 0, "t1"), (1, 1, "t2")]


def test_book_priced_at_highest_bid_on_request(spark):
    levels = [{"price": p} for p in ("0.05", "none", "0.31", "0.3")]
    parsed = normalize.split_frames(frames(spark, [json.dumps({"event_type": "book", "buys": levels})]))
    [event] = normalize.normalize_messages(normalize.with_events(parsed, best_bid="highest")).collect()
    assert event.price == 0.31
