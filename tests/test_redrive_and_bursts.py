"""Dead letters landed again exactly once, and volume bursts over a restart."""

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import functions as F

from tests.events import T0
from tickguard.operators import redrive, windows
from tickguard.schemas import DLQ_SCHEMA, VALID_SCHEMA
from tickguard.sources.lake import read_zone
from tickguard.sources.topic import replay_source
from tickguard.streaming import jobs

AT = dt.datetime(2031, 3, 2, 13, 0)


# Made-up dead letters for the tests.
def event(**changes):
    good = {"source": "s", "event_type": "trade", "event_id": "abcdef", "event_ts": "2031-03-02T12:00:00+00:00",
            "market_id": "m", "asset_id": "a", "outcome": None, "price": 0.5, "size": 1, "side": "buy"}
    return {k: v for k, v in (good | changes).items() if v != "absent"}


def letters(spark, texts):
    rows = [(t if isinstance(t, str) else json.dumps(t), "bad event_id", AT, AT.date()) for t in texts]
    return spark.createDataFrame(rows, DLQ_SCHEMA)


def test_only_number_texts_and_unreadable_times_are_repaired(spark):
    cases = [
        (event(price="0.25", size="7"), (None, T0, 0.25, 7.0)),
        (event(event_ts="yesterday"), (None, AT, 0.5, 1.0)),
        (event(event_ts="absent", size="big"), (None, AT, 0.5, None)),
        (event(price="1.7"), ("price outside [0,1]", None, None, None)),
        (event(price="NaN"), ("price outside [0,1]", None, None, None)),
        (event(size="-3"), ("negative size", None, None, None)),
        (event(event_type="TRADE"), ("bad event_type", None, None, None)),
        (event(market_id=" "), ("blank market_id", None, None, None)),
        (event(asset_id="absent"), ("blank asset_id", None, None, None)),
        ('{"event_id": "cut o', ("bad event_id", None, None, None)),
    ]
    report = redrive.redrive_report(redrive.reread_dead_letters(letters(spark, [text for text, _ in cases])))
    got = {r.raw_json: tuple(r)[4:] for r in report.collect()}
    assert got == {t if isinstance(t, str) else json.dumps(t): expected for t, expected in cases}


def test_arrays_stand_for_their_elements(spark):
    texts = [[event(), event(price=3), "text", None, json.dumps(event())], [], [event(price="0.5")], "[1] and more", '[{"event_id": "one", "event_id": "two"}]']
    rows = redrive.redrive_report(redrive.reread_dead_letters(letters(spark, texts))).collect()
    key = lambda i: texts[i] if isinstance(texts[i], str) else json.dumps(texts[i])
    bad = "bad event_id"
    assert Counter((r.raw_json, r.record_pos, r.new_reason) for r in rows) == Counter(
        [(key(0), 0, None), (key(0), 1, "price outside [0,1]"), (key(0), 2, bad), (key(0), 3, bad), (key(0), 4, bad)]
        + [(key(2), 0, None), (key(3), 0, bad), (key(4), 0, bad)]
    )


def test_a_second_run_lands_only_new_letters(spark, scratch):
    zone = f"{scratch}/dead"
    repeated = event(price="0.5")
    letters(spark, [repeated, repeated, event(price=2)]).write.partitionBy("rejected_date").parquet(zone)
    layout = jobs.LakeLayout(f"{scratch}/lake", f"{scratch}/checkpoints")

    def landed():
        source = replay_source(spark, zone, DLQ_SCHEMA, None)
        jobs.await_all(spark, jobs.start_redrive(source, layout))
        return read_zone(spark, layout.zone("valid"), VALID_SCHEMA).count(), read_zone(spark, layout.zone("dlq"), DLQ_SCHEMA).count()

    assert landed() == (2, 1)
    assert landed() == (2, 1)
    letters(spark, [repeated, "not json"]).write.mode("append").partitionBy("rejected_date").parquet(zone)
    assert landed() == (3, 2)
    assert read_zone(spark, layout.zone("valid"), VALID_SCHEMA).where("event_date = '2031-03-02' and price = 0.5").count() == 3


def test_history_leaves_out_unknown_volumes_and_flat_assets(spark):
    bars = [("a", v) for v in (1.0, 2.0, 3.0, 4.0, 5.0, None, math.nan)] + [("few", float(v)) for v in range(4)] + [("flat", 2.0)] * 9
    history = windows.volume_history(spark.createDataFrame(bars, "asset_id string, volume double")).collect()
    assert [tuple(r) for r in history] == [("a", 3.0, math.sqrt(2))]
    stats = [("a", v) for v in (3 + 3 * math.sqrt(2), 7.2, None, math.nan)] + [("few", 100.0)]
    table = spark.createDataFrame(stats, "asset_id string, volume double").select(
        "*", F.lit("m").alias("market_id"), F.lit(T0).alias("window_start"), F.lit(T0).alias("window_end")
    )
    known = spark.createDataFrame(history)
    assert [round(r.volume_z, 9) for r in windows.volume_bursts(table, known).collect()] == [3.0]
