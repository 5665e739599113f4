"""The stream job over replayed files: zones, closed windows, late rows and restart."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from tickguard.operators import contract, windows
from tickguard.schemas import DLQ_SCHEMA, FLAGGED_SCHEMA, TOPIC_SCHEMA, VALID_SCHEMA
from tickguard.sources.lake import read_zone
from tickguard.sources.topic import land_in_order, replay_source
from tickguard.streaming import jobs

T0 = dt.datetime(2031, 3, 2, 12, 0, 0)


# Made-up topic records for the tests.
def rec(i, seconds, price, asset="a"):
    ts = (T0 + dt.timedelta(seconds=seconds)).isoformat() + "+00:00"
    value = {"source": "ws", "event_type": "quote", "event_id": f"evt{i:05d}", "event_ts": ts, "market_id": "m",
             "asset_id": asset, "outcome": None, "price": price, "size": 1.0, "side": None}
    return (i, 0, i, asset, json.dumps(value), None)


def write_batches(spark, folder, batches):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk={k:05d}")


def run(spark, src, out):
    layout = jobs.LakeLayout(f"{out}/lake", f"{out}/ck")
    source = replay_source(spark, src, TOPIC_SCHEMA)
    jobs.await_all(spark, jobs.start_topic_to_lake(source, layout, jobs.REPLAY_TRIGGER))
    return layout


def zone(spark, layout, name, schema):
    return read_zone(spark, layout.zone(name), schema)


def test_closed_windows_late_rows_and_restart(spark, scratch):
    src = f"{scratch}/topic"
    first = [rec(0, 50, 0.50), rec(1, 70, 0.70), rec(2, 400, 0.5), rec(3, 600, 0.5)]
    # Rows for a new asset at 12:00:05, after the stream's event time has reached 12:10.
    late = [rec(4, 5, 0.50, asset="late"), rec(5, 6, 0.90, asset="late"), rec(6, 700, 0.5), rec(7, 1.5, 2.0)]
    write_batches(spark, src, [first])
    layout = run(spark, src, f"{scratch}/out")
    flagged = zone(spark, layout, "flagged", FLAGGED_SCHEMA).collect()
    assert [(r.asset_id, str(r.window_start)) for r in flagged] == [("a", "2031-03-02 12:00:30")]

    write_batches(spark, src + "_more", [late])
    spark.read.parquet(src + "_more").coalesce(1).write.parquet(f"{src}/chunk=00001")
    run(spark, src, f"{scratch}/out")
    valid = zone(spark, layout, "valid", VALID_SCHEMA)
    assert valid.count() == 7
    assert valid.where(F.col("asset_id") == "late").count() == 2
    assert zone(spark, layout, "dlq", DLQ_SCHEMA).count() == 1
    flagged = zone(spark, layout, "flagged", FLAGGED_SCHEMA).collect()
    assert {r.asset_id for r in flagged} == {"a"}


def test_restart_gives_the_same_zones_as_one_run(spark, data_dir, scratch):
    topic = spark.read.parquet(f"{data_dir}/sf0.001/event_topic.parquet")
    per_batch = land_in_order(topic, "record_id", f"{scratch}/replay", 3)
    one = run(spark, f"{scratch}/replay", f"{scratch}/one")

    layout = jobs.LakeLayout(f"{scratch}/two/lake", f"{scratch}/two/ck")
    source = replay_source(spark, f"{scratch}/replay", TOPIC_SCHEMA, per_batch)
    q = jobs.start_valid_sink(source, layout.zone("valid"), layout.checkpoint("valid"), {"once": True})
    q.awaitTermination()
    jobs.await_all(spark, jobs.start_topic_to_lake(source, layout, jobs.REPLAY_TRIGGER))

    for name, schema in (("valid", VALID_SCHEMA), ("flagged", FLAGGED_SCHEMA)):
        a = sorted(map(tuple, zone(spark, one, name, schema).collect()))
        b = sorted(map(tuple, zone(spark, layout, name, schema).collect()))
        assert a == b
    dlq_a = zone(spark, one, "dlq", DLQ_SCHEMA).select("raw_json", "reject_reason").collect()
    dlq_b = zone(spark, layout, "dlq", DLQ_SCHEMA).select("raw_json", "reject_reason").collect()
    assert sorted(map(tuple, dlq_a)) == sorted(map(tuple, dlq_b))

    # Every record is in exactly one zone, and closed stream windows equal the batch flags.
    assert zone(spark, one, "valid", VALID_SCHEMA).count() + len(dlq_a) == topic.count()
    valid = contract.valid_events(contract.reject_reason(contract.decode_events(topic)))
    horizon = valid.agg(F.max("event_ts")).first()[0] - dt.timedelta(minutes=2)
    batch = windows.price_range_flags(windows.sliding_window_stats(valid)).where(F.col("window_end") <= F.lit(horizon))
    stream_flags = sorted(map(tuple, zone(spark, one, "flagged", FLAGGED_SCHEMA).collect()))
    assert stream_flags == sorted(map(tuple, batch.select(*FLAGGED_SCHEMA.fieldNames()).collect()))


def test_watermark_drops_are_reported_and_bounded_by_late_records(spark, data_dir, scratch):
    from tickguard.operators.windows import late_against_running_max

    topic = spark.read.parquet(f"{data_dir}/sf0.01/event_topic.parquet")
    per_batch = land_in_order(topic, "record_id", f"{scratch}/replay", 6)
    layout = jobs.LakeLayout(f"{scratch}/lake", f"{scratch}/ck")
    source = replay_source(spark, f"{scratch}/replay", TOPIC_SCHEMA, per_batch)
    q = jobs.start_flagged_sink(source, layout.zone("flagged"), layout.checkpoint("flagged"), jobs.REPLAY_TRIGGER)
    jobs.await_all(spark, [q])
    report = jobs.watermark_report(q)
    assert report["input_rows"] == topic.count()

    checked = contract.reject_reason(contract.decode_events(topic, keep=("record_id",)))
    valid = checked.where(F.col("reject_reason").isNull()).select("record_id", *contract.EVENT_COLUMNS)
    late = late_against_running_max(valid, "record_id", "event_ts", 120)
    missed = late.agg(F.sum("missed_windows")).first()[0]
    # A micro-batch raises the watermark only between batches, so the stream drops at most the per-record count.
    assert 0 <= report["rows_dropped_by_watermark"] <= missed
    assert missed > 0


def test_late_records_count_the_closed_windows(spark):
    from tickguard.operators.windows import late_against_running_max

    # Watermark after the first row: 12:08:00. Windows of a row end at the next two half minutes.
    times = ["12:10:00", "12:08:00", "12:07:45", "12:07:30", "12:07:29", "12:07:00", "12:10:30"]
    rows = spark.createDataFrame(list(enumerate(times)), "record_id bigint, t string").select(
        "record_id", F.concat(F.lit("2031-02-03 "), "t").cast("timestamp").alias("event_ts")
    )
    late = late_against_running_max(rows, "record_id", "event_ts", 120, block=3)
    assert {r.record_id: r.missed_windows for r in late.collect()} == {2: 1, 3: 1, 4: 2, 5: 2}


def test_flags_with_rocksdb_state_match_the_default_store(spark, data_dir, scratch):
    topic = spark.read.parquet(f"{data_dir}/sf0.001/event_topic.parquet")
    per_batch = land_in_order(topic, "record_id", f"{scratch}/replay", 2)
    source = replay_source(spark, f"{scratch}/replay", TOPIC_SCHEMA, per_batch)
    default = jobs.start_flagged_sink(source, f"{scratch}/a", f"{scratch}/ck-a", jobs.REPLAY_TRIGGER)
    jobs.await_all(spark, [default])
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    jobs.use_rocksdb_state(spark)
    try:
        rocks = jobs.start_flagged_sink(source, f"{scratch}/b", f"{scratch}/ck-b", jobs.REPLAY_TRIGGER)
        jobs.await_all(spark, [rocks])
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    a = sorted(map(tuple, read_zone(spark, f"{scratch}/a", FLAGGED_SCHEMA).collect()))
    b = sorted(map(tuple, read_zone(spark, f"{scratch}/b", FLAGGED_SCHEMA).collect()))
    assert a == b


def test_one_failing_query_stops_the_others(spark, data_dir, scratch):
    import pytest

    topic = spark.read.parquet(f"{data_dir}/sf0.001/event_topic.parquet")
    per_batch = land_in_order(topic, "record_id", f"{scratch}/replay", 2)
    source = replay_source(spark, f"{scratch}/replay", TOPIC_SCHEMA, per_batch)
    layout = jobs.LakeLayout(f"{scratch}/lake", f"{scratch}/ck")
    # A plain file where the dead-letter zone should be: that sink cannot write.
    import os
    os.makedirs(f"{scratch}/lake", exist_ok=True)
    with open(layout.zone("dlq"), "w") as fh:
        fh.write("not a folder")
    active_before = {q.id for q in spark.streams.active}
    with pytest.raises(Exception):
        jobs.await_all(spark, jobs.start_topic_to_lake(source, layout, {"processingTime": "1 second"}))
    assert {q.id for q in spark.streams.active} == active_before


def test_stream_progress_accounts_for_every_record(spark, data_dir):
    from tickguard.plans.stream import stream_progress

    base = f"{data_dir}/sf0.001"
    rows = stream_progress(spark, base).collect()
    topic_rows = spark.read.parquet(f"{base}/event_topic.parquet").count()
    by_query = {}
    for r in rows:
        by_query[r.query] = by_query.get(r.query, 0) + r.input_rows
    assert by_query == {"valid": topic_rows, "dlq": topic_rows, "flagged": topic_rows}


def test_flag_latency_matches_a_brute_force_search(spark, data_dir):
    from tickguard.plans.stream import flag_latency

    base = f"{data_dir}/sf0.01"
    got = {(r.asset_id, r.market_id, r.window_start): r.closed_at for r in flag_latency(spark, base).collect()}
    topic = spark.read.parquet(f"{base}/event_topic.parquet")
    checked = contract.reject_reason(contract.decode_events(topic, keep=("broker_ts",)))
    valid = [(r.event_ts, r.broker_ts) for r in checked.where(F.col("reject_reason").isNull()).collect()]
    assert got
    for key, closed in got.items():
        window_end = key[2] + dt.timedelta(seconds=60)
        later = [b for e, b in valid if e >= window_end + dt.timedelta(minutes=2)]
        assert closed == (min(later) if later else None), key


def _query(spark, scratch, name, fail):
    """A stream over one made-up file of numbers that ends well or fails."""
    from pyspark.sql import functions as F

    spark.range(5).write.mode("overwrite").parquet(f"{scratch}/{name}/in")
    numbers = spark.readStream.schema("id long").parquet(f"{scratch}/{name}/in")
    out = numbers.select(F.when(F.col("id") >= (0 if fail else 9), F.raise_error(F.lit("made to fail"))).cast("long").alias("x"), "id")
    return out.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/{name}/ck").trigger(availableNow=True).start(f"{scratch}/{name}/out")


def test_waiting_sees_earlier_failures_and_only_its_own(spark, scratch):
    failed = _query(spark, scratch, "failed", True)
    while failed.isActive:
        time.sleep(0.1)
    with pytest.raises(Exception, match="made to fail"):
        jobs.await_all(spark, [failed])
    healthy, progress = _query(spark, scratch, "healthy", False), {}
    jobs.await_all(spark, [healthy], progress)
    assert spark.read.parquet(f"{scratch}/healthy/out").count() == 5
    assert sum(p["numInputRows"] for p in progress[str(healthy.id)].values()) == 5
