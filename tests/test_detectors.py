"""Detector rules at their edges, and the trailing range against a plain scan."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.events import T0, ev, valid
from tickguard.operators import detectors, marts
from tickguard.schemas import BARS_SCHEMA

# Ticks, bars and prices below are made up for the tests.


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_each_tick_is_judged_by_what_came_before_it(spark):
    # Two ticks share an instant and see each other; the swing back is over a minute after the low price.
    rows = [ev("x", 0, 0.25), ev("x", 20, 0.375, market="other"), ev("x", 20, 0.5), ev("x", 75, 0.375), ev("x", 81, 0.25), ev("alone", 5, 1.0)]
    got = detectors.trailing_price_range(valid(spark, rows)).collect()
    assert sorted((r.event_ts, r.score, r.detail) for r in got) == [
        (at(20), 0.25, "price moved 0.250 in 60s"), (at(20), 0.25, "price moved 0.250 in 60s"),
    ]
    lower = detectors.trailing_price_range(valid(spark, rows), max_range=0.125).collect()
    assert collections.Counter(r.event_ts for r in lower) == {at(20): 2, at(75): 1, at(81): 1}


def test_trailing_range_window_edges_and_buckets(spark):
    # 60 s back is inside, 60.001 s back is not; ticks straddle an hour bucket edge.
    rows = [ev("a", 3590, 0.10), ev("a", 3650, 0.40), ev("b", 3589.999, 0.10), ev("b", 3650, 0.40)]
    got = {(r.asset_id, r.event_ts) for r in detectors.trailing_price_range(valid(spark, rows)).collect()}
    assert got == {("a", T0 + dt.timedelta(seconds=3650))}
    for granule, bucket in ((1, 61), (1, 600), (5, 13), (60, 2), (20, 3)):
        same = detectors.trailing_price_range(valid(spark, rows), granule_seconds=granule, bucket_granules=bucket)
        assert {(r.asset_id, r.event_ts) for r in same.collect()} == got


def test_instant_has_no_upper_bound_and_needs_two_recent_rows(spark):
    ticks = valid(spark, [ev("x", 0, 0.0), ev("x", 61, 0.5), ev("x", 9000, 0.75), ev("y", 0, 0.0), ev("y", 61, 0.5)])
    assert [(r.asset_id, r.score) for r in detectors.price_range_at(ticks, F.lit(at(120))).collect()] == [("x", 0.25)]
    # Without an instant, each asset's own last row counts: one recent row each.
    assert detectors.price_range_at(ticks).collect() == []
    assert {r.asset_id for r in detectors.price_range_at(ticks, F.lit(at(60))).collect()} == {"x", "y"}


def bars(spark, volumes, market="m"):
    return spark.createDataFrame([(market, "x", at(60 * i), 1, 0.0, v, 0.5) for i, v in enumerate(volumes)], BARS_SCHEMA)


@pytest.mark.parametrize("volumes,scores", [
    ([0.0, 8.0, 0.0, 8.0, 4.0, 4.0, 14.0], [3.06]),  # 10 above a mean of 4, in deviations of the square root of 32/3
    ([2.0, 2.0, 2.0, 2.0, 2.0, 90.0], []),  # no deviation, no score
    ([0.0, 8.0, 0.0, 8.0, 90.0], []),  # four earlier bars
    ([0.0, 8.0, None, float("nan"), 0.0, 8.0, 90.0], []),  # unusable bars are no history
    ([0.0, 8.0, 0.0, 8.0, 0.0, 8.0, 16.0, 4.0], [3.0]),  # exactly three deviations; the last bar is quiet
])
def test_volume_against_earlier_bars(spark, volumes, scores):
    table = bars(spark, volumes)
    assert [r.score for r in detectors.prior_volume_zscore(table).collect()] == scores
    last_fires = bool(scores) and volumes[-1] == max(volumes)
    assert [r.score for r in detectors.latest_volume_zscore(table).collect()] == (scores if last_fires else [])


def test_earlier_bars_are_ordered_by_minute_then_market(spark):
    both = bars(spark, [0.0, 8.0, 0.0, 8.0, 0.0, 8.0]).unionByName(bars(spark, [None] * 5 + [40.0], market="z"))
    assert [(r.market_id, r.score, r.detail) for r in detectors.prior_volume_zscore(both).collect()] == [("z", 9.0, "volume 40 is 9.0σ above mean 4")]


def test_outlier_inflates_its_own_deviation_over_the_whole_history(spark):
    # Of n equal bars and one outlier, the outlier's score is the square root of n.
    assert marts.volume_anomalies(bars(spark, [1.0] * 8 + [50.0])).collect() == []
    assert [(r.volume, r.volume_z) for r in marts.volume_anomalies(bars(spark, [1.0] * 16 + [50.0])).collect()] == [(50.0, 4.0)]


@pytest.mark.parametrize("prices,scores", [
    ([0.5, 0.25], [-0.25]),
    ([0.5, 0.515625], []),  # within the tolerance
    ([0.5, 0.5, 0.0, 0.0625], [0.0625]),
    ([0.125], []),  # nothing to compare with
])
def test_latest_prices_of_a_market_add_up(spark, prices, scores):
    rows = [ev(f"o{i}", 7 * i, p) for i, p in enumerate(prices)] + [ev("o0", -9, 0.99)]
    got = detectors.snapshot_coherence(detectors.latest_prices(valid(spark, rows))).collect()
    assert [r.score for r in got] == scores


def test_latest_price_settles_ties_by_id_then_price(spark):
    rows = [ev("x", 3, p, event_id=i) for i, p in (("bb", 0.1), ("ab", 0.9), ("ab", 0.8))] + [ev("x", 3, 0.4, market="other"), ev("x", 2, 0.0, event_id="aa")]
    got = {r.market_id: (r.last_ts, r.price) for r in detectors.latest_prices(valid(spark, rows)).collect()}
    assert got == {"m": (at(3), 0.8), "other": (at(3), 0.4)}


def test_trailing_range_matches_a_brute_force_scan(spark, data_dir):
    rng = random.Random(7)
    rows = []
    for k in range(600):
        asset = rng.choice(["a", "b", "c"])
        # Made-up ticks: clustered times with repeats, so windows hold many rows and shared instants.
        sec = rng.choice([0, 0.5, 1, 59, 59.999, 60, 60.001, 61, 119, 120, 121]) + rng.randrange(0, 400) * 0.25
        rows.append(ev(asset, sec, round(rng.random(), 2), event_id=f"e{k:04d}"))
    rows += rows[:40]
    df = valid(spark, rows)
    want = collections.Counter()
    for r in rows:
        t = r[3]
        prices = [q[7] for q in rows if q[5] == r[5] and t - dt.timedelta(seconds=60) <= q[3] <= t]
        spread = max(prices) - min(prices)
        if len(prices) >= 2 and spread >= 0.15:
            want[(r[5], t, r[0], round(spread + 1e-12, 4))] += 1
    for granule, bucket in ((1, 600), (3, 7), (60, 1)):
        got = collections.Counter(
            (x.asset_id, x.event_ts, x.event_id, round(x.score + 1e-12, 4))
            for x in detectors.trailing_price_range(df, granule_seconds=granule, bucket_granules=bucket).collect()
        )
        assert got == want
