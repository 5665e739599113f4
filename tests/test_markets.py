"""Episodes, forecasts, order books and the evidence per market, on small cases worked out by hand."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.events import T0, ev, valid
from tickguard.operators import books, episodes, forecasts, marts, normalize, trust
from tickguard.schemas import BARS_SCHEMA, FLAGGED_SCHEMA, META_SCHEMA

MIN = dt.timedelta(minutes=1)


def bar(market, asset, minute, price):
    return (market, asset, T0 + minute * MIN, 1, 0.0, 0.0, price)


def spells(spark, bars, tokens):
    rows = episodes.incoherence_episodes(
        spark.createDataFrame(bars, BARS_SCHEMA).repartition(3), spark.createDataFrame(tokens, "market_id string, asset_id string")
    ).collect()
    at = lambda t: None if t is None else int((t - T0) / MIN)
    return sorted((r.market_id, at(r.started_at), at(r.ended_at), r.lasted_minutes, r.peak_deviation) for r in rows)


def test_prices_are_carried_forward_and_runs_joined(spark):
    tokens = [("m", "yes"), ("m", "no")]
    bars = [
        bar("m", "yes", 0, 0.9),  # the other token is not known yet: not checked
        bar("m", "no", 3, 0.2),  # 0.9 + 0.2: incoherent
        bar("m", "yes", 9, 0.6),  # 0.6 + 0.2: further off, still the same run; minutes without bars do not end it
        bar("m", "no", 12, 0.4),  # adds up
        bar("m", "other", 13, 0.9),  # not a token of the market
        bar("m", "yes", 15, 0.64),  # 1.04: a new run, still open
    ]
    assert spells(spark, bars, tokens) == [("m", 3, 12, 9, -0.2), ("m", 15, None, None, 0.04)]


def test_runs_cross_midnight_and_days_without_bars(spark):
    day = 24 * 60
    bars = [bar("m", "a", 0, 0.5), bar("m", "b", 0, 0.6), bar("m", "a", 2 * day, 0.5), bar("m", "a", 5 * day, 0.3), bar("m", "b", 5 * day + 1, 0.7)]
    assert spells(spark, bars, [("m", "a"), ("m", "b")]) == [("m", 0, 5 * day + 1, 5 * day + 1, 0.1)]


def test_tolerance_counts_after_rounding_and_single_tokens_are_left_out(spark):
    bars = [bar("m", "a", 0, 0.5), bar("m", "b", 0, 0.53004), bar("m", "b", 1, 0.53006), bar("one", "c", 0, 0.2)]
    assert spells(spark, bars, [("m", "a"), ("m", "b"), ("one", "c")]) == [("m", 1, None, None, 0.0301)]


def test_episodes_equal_a_walk_over_all_minutes(spark):
    rng = random.Random(4)
    tokens = [(m, f"{m}{i}") for m, n in (("x", 2), ("y", 3), ("z", 5)) for i in range(n)]
    bars = [bar(m, a, t * 97, rng.choice([0.5, 0.5, 0.5, 0.2, 1 / 3])) for m, a in tokens for t in range(120) if rng.random() < 0.4]
    expected = []
    for market in "xyz":
        latest, run = {}, None
        for at in sorted({b[2] for b in bars if b[0] == market}):
            latest |= {b[1]: b[6] for b in bars if b[0] == market and b[2] == at}
            if len(latest) < sum(m == market for m, _ in tokens):
                continue
            off = round(sum(latest[a] for a in sorted(latest)) - 1, 4)
            if abs(off) > 0.03:
                run = run or [at, None, off]
                run[2] = off if abs(off) > abs(run[2]) else run[2]
            elif run:
                expected.append((market, run[0], at, run[2]))
                run = None
        if run:
            expected.append((market, run[0], None, run[2]))
    minutes = lambda t: None if t is None else int((t - T0) / MIN)
    got = spells(spark, bars, tokens)
    assert [(m, s, e, p) for m, s, e, _, p in got] == sorted((m, minutes(s), minutes(e), p) for m, s, e, p in expected)
    assert len(got) > 10


def test_later_prices_never_count_in_a_forecast(spark):
    events = valid(spark, [
        ev("a", 0, 0.2), ev("a", 10, 0.3, event_id="tie-2"), ev("a", 10, 0.7, event_id="tie-1", market="other"), ev("a", 10.001, 0.9), ev("b", 11, 0.5),
    ])
    asked = spark.createDataFrame([("a", T0 + dt.timedelta(seconds=s)) for s in (-1, 9, 10, 10)] + [("b", T0)], "asset_id string, asked_at timestamp")
    got = {(r.asset_id, (r.asked_at - T0).total_seconds()): r.price for r in forecasts.price_as_of(events, asked).collect()}
    assert got == {("a", 9): 0.2, ("a", 10): 0.7}


def test_forecast_is_asked_a_day_before_the_first_closed_listing(spark):
    listings = spark.createDataFrame(
        [("m", T0, False), ("m", T0 + 5 * MIN, True), ("m", T0 + 9 * MIN, True), ("open", T0, False)], "market_id string, fetched_at timestamp, closed boolean"
    )
    won = spark.createDataFrame([("m", "a", "Yes", 1), ("open", "b", "Yes", 0), (None, "c", "Yes", 0)], "market_id string, asset_id string, outcome string, won long")
    rows = forecasts.forecast_instants(listings, won).collect()
    assert [(r.asset_id, r.asked_at) for r in rows] == [("a", T0 + 5 * MIN - dt.timedelta(days=1))]


def test_bands_and_their_scores(spark):
    prices = {"a": 0.3, "b": 0.39, "c": 0.29999999999999993, "d": 1.0, "e": 0.0, "f": 0.9}
    won = spark.createDataFrame([(k, T0, int(k in "bd")) for k in prices] + [("a", T0, 1)], "asset_id string, asked_at timestamp, won long")
    known = spark.createDataFrame([(k, T0, p) for k, p in prices.items()], "asset_id string, asked_at timestamp, price double")
    got = {r.band: (r.n, r.mean_price, r.win_rate, r.brier) for r in forecasts.calibration_curve(won, known).collect()}
    assert got == {
        0: (1, 0.0, 0.0, 0.0),
        2: (1, pytest.approx(0.3), 0.0, pytest.approx(0.09)),
        3: (3, pytest.approx(0.33), pytest.approx(2 / 3), pytest.approx((0.09 + 0.49 + 0.61**2) / 3)),
        9: (2, pytest.approx(0.95), 0.5, pytest.approx(0.405)),
    }


# Made-up book messages.
BOOKS = [
    ({"bids": [{"price": "0.40", "size": "10"}, {"price": "0.44", "size": "5"}], "asks": [{"price": "0.47", "size": "2"}, {"price": "0.46", "size": "1"}]}, (0.44, 0.46, 0.02, 15.0, 3.0)),
    ({"bids": [{"price": "0.6", "size": "1"}, {"price": "0.6", "size": "2"}], "sells": [{"price": 0.5, "size": 4}]}, (0.6, 0.5, -0.1, 3.0, 4.0)),
    ({"bids": [], "buys": [{"price": "0.2", "size": "n/a"}, {"price": "?", "size": "7"}, {"size": "7"}], "asks": None}, (0.2, None, None, 0.0, 0.0)),
    ({}, (None, None, None, 0.0, 0.0)),
]


def test_books_are_read_whole(spark):
    message = lambda i, sides: {"event_type": "book", "market": "m", "asset_id": f"a{i}", "timestamp": "1000", **sides}
    others = [{"event_type": "BOOK", "bids": []}, {"event_type": "last_trade_price", "price": "0.5"}, "book"]
    raw = json.dumps([message(i, sides) for i, (sides, _) in enumerate(BOOKS)] + others)
    frames = spark.createDataFrame([(1, T0, raw), (2, T0, raw), (3, T0, "PONG")], "frame_id long, received_at timestamp, raw string")
    rows = books.book_quotes(normalize.split_frames(frames)).collect()
    assert len(rows) == 2 * len(BOOKS)
    for r in rows:
        assert tuple(r)[5:] == BOOKS[r.msg_pos][1]
        assert tuple(r)[2:5] == ("m", f"a{r.msg_pos}", "1970-01-01T00:00:01+00:00")


def test_evidence_per_market(spark):
    events = valid(spark, [ev("a", s, 0.5) for s in range(3)] + [ev("b", 0, 0.7), ev("c", 0, 0.5, market="quiet")])
    dead = [json.dumps({"market_id": "m"}), json.dumps({"market_id": "m"}), "cut off {", json.dumps({"market_id": "only dead"})]
    dlq = spark.createDataFrame([(t,) for t in dead], "raw_json string")
    flag = lambda seconds: ("a", "m", T0 + dt.timedelta(seconds=seconds), T0, 0.2, None, 2, "price_range", T0.date())
    flagged = spark.createDataFrame([flag(0), flag(0), flag(30)], FLAGGED_SCHEMA)
    bars = marts.price_minutely(events)
    won = spark.createDataFrame([("m", "a", "Yes", 1), ("m", "b", "No", 0)], "market_id string, asset_id string, outcome string, won long")
    listing = lambda i, minute, question, market="m": (i, T0 + minute * MIN, json.dumps({"conditionId": market, "question": question}))
    meta = spark.createDataFrame([listing(1, 0, "Old?"), listing(2, 5, "New?"), listing(3, 5, "Newest?"), listing(4, 0, "Unseen?", "unseen")], META_SCHEMA)
    rows = trust.market_trust(events, dlq, flagged, marts.volume_anomalies(bars), marts.coherence(bars), marts.calibration(won, bars), normalize.listings(meta))
    got = {r.market_id: tuple(r)[1:] for r in rows.collect()}
    assert got == {
        "m": ("Newest?", 4, 2, pytest.approx(1 / 3), 2, 0, 1, 1, pytest.approx((0.25 + 0.49) / 2)),
        "quiet": (None, 1, 0, 0.0, 0, 0, 0, 0, None),
        "only dead": (None, 0, 1, 1.0, 0, 0, 0, 0, None),
        None: (None, 0, 1, 1.0, 0, 0, 0, 0, None),
    }


def test_evidence_accounts_for_every_landed_row(spark, data_dir):
    from tickguard.plans.markets import market_trust

    total = market_trust(spark, f"{data_dir}/sf0.01").agg(F.sum("events"), F.sum("dead_letters")).first()
    assert tuple(total) == tuple(spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet").count() for t in ("lake_valid", "lake_dlq"))
