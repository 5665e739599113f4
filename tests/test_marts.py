"""Mart cases: boundaries, ties, rounding and the empty lake."""

from tests.events import ev, valid
from tickguard.operators import marts, reports, windows
from tickguard.schemas import DLQ_SCHEMA, FLAGGED_SCHEMA, RESOLUTIONS_SCHEMA, VALID_SCHEMA


def test_last_price_tie_goes_to_smallest_id(spark):
    rows = [ev("a", 5, 0.3, event_id="aaaaaa"), ev("a", 5, 0.2, event_id="bbbbbb")]
    [bar] = marts.price_minutely(valid(spark, rows)).collect()
    assert bar.last_price == 0.3 and bar.ticks == 2


def test_volume_counts_trades_and_keeps_nulls(spark):
    rows = [ev("a", 1, 0.5, event_type="trade", size=None), ev("b", 1, 0.5, event_type="trade", size=None),
            ev("b", 2, 0.5, event_type="quote", size=7), ev("c", 1, 0.5, event_type="trade", size=3),
            ev("c", 2, 0.5, event_type="book")]
    vols = {r.asset_id: r.volume for r in marts.price_minutely(valid(spark, rows)).collect()}
    assert vols == {"a": None, "b": 0.0, "c": 3.0}


def test_float_boundary_of_price_range(spark):
    rows = [ev("x", 1, 0.20), ev("x", 2, 0.35), ev("y", 1, 0.50), ev("y", 2, 0.65)]
    flags = windows.price_range_flags(windows.sliding_window_stats(valid(spark, rows))).collect()
    assert {r.asset_id for r in flags} == {"y"}


def test_boundary_swing_is_stream_only_for_its_minute(spark):
    rows = [ev("a", 50, 0.50, market="m"), ev("a", 70, 0.70, market="m")]
    events = valid(spark, rows)
    flags = windows.price_range_flags(windows.sliding_window_stats(events))
    assert [str(r.window_start) for r in flags.collect()] == ["2031-03-02 12:00:30"]
    rec = marts.reconciliation(flags.select(*FLAGGED_SCHEMA.fieldNames()), marts.price_minutely(events)).collect()
    assert [(str(r.minute), r.reconciliation_status) for r in rec] == [("2031-03-02 12:00:00", "STREAM_ONLY")]


def test_brier_score(spark):
    bars = marts.price_minutely(valid(spark, [ev("a", 1, 0.8, market="m")]))
    res = spark.createDataFrame([("m", "a", "Yes", 1), ("m", "z", "No", 0)], RESOLUTIONS_SCHEMA)
    [row] = marts.calibration(res, bars).collect()
    assert row.brier_score == 0.04 and row.final_price == 0.8


def test_coherence_boundary_is_decided_in_doubles_and_coherent_rows_stay(spark):
    # 0.52 + 0.51 - 1 is 0.030000000000000027 in doubles: strictly above the tolerance.
    rows = [ev("y", 1, 0.52, market="m"), ev("n", 1, 0.51, market="m"),
            ev("y", 61, 0.50, market="m"), ev("n", 61, 0.50, market="m"),
            ev("y", 121, 0.52, market="m"), ev("n", 121, 0.50, market="m")]
    got = sorted((str(r.minute), r.outcome_sum, r.deviation, r.is_incoherent)
                 for r in marts.coherence(marts.price_minutely(valid(spark, rows))).collect())
    assert got == [("2031-03-02 12:00:00", 1.03, 0.03, True), ("2031-03-02 12:01:00", 1.0, 0.0, False),
                   ("2031-03-02 12:02:00", 1.02, 0.02, False)]


def test_empty_lake(spark):
    empty_valid = spark.createDataFrame([], VALID_SCHEMA)
    empty_dlq = spark.createDataFrame([], DLQ_SCHEMA)
    assert [tuple(r) for r in marts.ingest_summary(empty_valid, empty_dlq).collect()] == [(0, 0, 0.0)]
    assert [tuple(r) for r in reports.live_health(empty_valid, empty_dlq).collect()] == [(0, 0, None)]
    bars = marts.price_minutely(empty_valid)
    assert bars.count() == 0 and marts.coherence(bars).count() == 0
    assert [tuple(r) for r in reports.mean_brier(spark.createDataFrame([], "brier_score double")).collect()] == [(None, 0)]


def test_minute_windows_only_removes_boundary_disagreement(spark):
    rows = [ev("a", 50, 0.50, market="m"), ev("a", 70, 0.70, market="m")]
    events = valid(spark, rows)
    flags = windows.price_range_flags(windows.sliding_window_stats(events)).select(*FLAGGED_SCHEMA.fieldNames())
    rec = marts.reconciliation(flags, marts.price_minutely(events), minute_windows_only=True).collect()
    assert rec == []


def test_file_freshness_uses_file_times(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/t")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(hours=1)
    [row] = reports.file_freshness({"t": spark.read.parquet(f"{scratch}/t")}, F.lit(now)).collect()
    assert row.table_name == "t" and row.stale is True and 3000 < row.age_seconds < 4000
