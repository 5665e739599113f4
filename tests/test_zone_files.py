"""Compaction and retention of a zone: the same rows for every reader, whatever was interrupted."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickguard.plans import upkeep
from tickguard.schemas import VALID_SCHEMA, ZONE_PARTITION
from tickguard.sources import zone_files
from tickguard.sources.zone_files import compact_zone, expire_dates, read_live, superseded_files


@pytest.fixture()
def zone(spark, data_dir, scratch):
    """A zone of small files with repeated rows, nulls and NaN, and what it holds."""
    rows = spark.read.parquet(f"{data_dir}/odd/lake_valid.parquet")
    rows = rows.unionByName(rows.limit(20)).unionByName(rows.limit(5).withColumn("size", F.lit(float("nan"))))
    rows.repartition(5).write.partitionBy("event_date").parquet(f"{scratch}/zone")
    return f"{scratch}/zone"


def contents(df):
    return Counter(str(tuple(r)) for r in df.select(VALID_SCHEMA.fieldNames()).collect())


def test_few_files_hold_the_same_rows_and_a_second_run_changes_nothing(spark, zone):
    before = contents(spark.read.parquet(zone))
    first = compact_zone(spark, zone, VALID_SCHEMA, "event_date").collect()
    assert all((r.files_before, r.files_after) == (5, 1) for r in first)
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == contents(spark.read.parquet(zone)) == before
    files = set(read_live(spark, zone, VALID_SCHEMA).inputFiles())
    second = compact_zone(spark, zone, VALID_SCHEMA, "event_date").collect()
    assert {(r.partition_date, r.rows, r.files_before, r.files_after) for r in second} == {(r.partition_date, r.rows, 1, 1) for r in first}
    assert set(read_live(spark, zone, VALID_SCHEMA).inputFiles()) == files
    assert superseded_files(spark, zone).count() == 5 * len(first)


def test_small_targets_leave_several_files_but_never_more(spark, zone):
    before = contents(spark.read.parquet(zone))
    report = compact_zone(spark, zone, VALID_SCHEMA, "event_date", target_bytes=20_000).collect()
    assert all(r.files_after <= r.files_before for r in report) and any(r.files_after > 1 for r in report)
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == before


@pytest.mark.parametrize("step", ["_per_date", "_log"])
def test_an_interrupted_run_does_not_count(spark, zone, monkeypatch, step):
    before = contents(spark.read.parquet(zone))
    calls, real = [], getattr(zone_files, step)

    def stops(*args):
        calls.append(args)
        if step == "_log" or len(calls) == 2:  # the new files are written by then
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(zone_files, step, stops)
        compact_zone(spark, zone, VALID_SCHEMA, "event_date")
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == contents(spark.read.parquet(zone)) == before
    compact_zone(spark, zone, VALID_SCHEMA, "event_date")
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == before


def test_late_rows_count_at_once_and_join_at_the_next_run(spark, zone):
    compact_zone(spark, zone, VALID_SCHEMA, "event_date")
    late = spark.read.parquet(zone).where("event_date = '2026-05-05'").limit(3)
    late.coalesce(1).write.mode("append").partitionBy("event_date").parquet(zone)
    everything = contents(spark.read.parquet(zone))
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == everything
    report = {str(r.partition_date): (r.files_before, r.files_after) for r in compact_zone(spark, zone, VALID_SCHEMA, "event_date").collect()}
    assert report.pop("2026-05-05") == (2, 1) and set(report.values()) == {(1, 1)}
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == everything


def test_expired_dates_go_and_all_other_rows_stay(spark, zone):
    compact_zone(spark, zone, VALID_SCHEMA, "event_date")
    rows = spark.read.parquet(zone)
    oldest = dt.date(2026, 5, 7)
    expire_dates(spark, zone, VALID_SCHEMA, "event_date", oldest)
    assert contents(read_live(spark, zone, VALID_SCHEMA)) == contents(rows.where(F.col("event_date") >= F.lit(oldest)))
    again = expire_dates(spark, zone, VALID_SCHEMA, "event_date", oldest).collect()
    assert again and not any(r.expired for r in again)


def test_whole_lake(spark, data_dir, scratch):
    for name, table in upkeep.ZONES.items():
        spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").repartition(3).write.partitionBy(ZONE_PARTITION[table]).parquet(f"{scratch}/{name}")
    rows = upkeep.compact_lake(spark, scratch).collect()
    counts = {zone: sum(r.rows for r in rows if r.zone == zone) for zone in upkeep.ZONES}
    assert counts == {zone: spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet").count() for zone, t in upkeep.ZONES.items()}
    kept = upkeep.expire_lake(spark, scratch, dt.date(2026, 5, 11)).where("not expired").collect()
    assert {r.zone for r in kept} == {"valid", "dlq"} and min(r.partition_date for r in kept) == dt.date(2026, 5, 6)
    assert upkeep.expire_lake(spark, f"{scratch}/nothing", dt.date(2026, 5, 11)).count() == 0
    assert upkeep.compact_lake(spark, f"{scratch}/nothing").count() == 0
