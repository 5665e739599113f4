"""Plan shape: no Python evaluation, pruned scans, one shuffle for the bars."""

from tests.plan_registry import job


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_read_only_needed_columns_in_one_shuffle(spark, data_dir):
    p = plan(job("price_minutely")(spark, f"{data_dir}/sf0.001"))
    assert p.count("Exchange hashpartitioning") == 1
    assert "outcome" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_retention_prunes_partitions_at_the_scan(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from tickguard.operators.reports import kept_rows
    from tickguard.sources.lake import zone_scan

    rows = [(f"e{d}", dt.date(2026, 5, d)) for d in range(1, 10)]
    spark.createDataFrame(rows, "event_id string, event_date date").write.partitionBy("event_date").parquet(f"{scratch}/v")
    kept = kept_rows(zone_scan(spark, f"{scratch}/v", "lake_valid"), "event_date", F.lit(dt.date(2026, 5, 9)), 5)
    assert kept.count() == 6
    assert "PartitionFilters: [isnotnull(event_date" in plan(kept)


def test_prune_zone_copies_kept_partitions_only(spark, scratch):
    import datetime as dt

    from tickguard.plans.reports import prune_zone

    rows = [(f"e{d}", dt.date(2026, 5, d)) for d in range(1, 10)]
    spark.createDataFrame(rows, "event_id string, event_date date").write.partitionBy("event_date").parquet(f"{scratch}/v")
    kept = prune_zone(spark, f"{scratch}/v", "lake_valid", f"{scratch}/kept", as_of=dt.date(2026, 5, 9), days=5)
    assert sorted(r.event_id for r in kept.collect()) == [f"e{d}" for d in range(4, 10)]
    assert spark.read.parquet(f"{scratch}/v").count() == 9


def test_price_range_at_an_instant_prunes_date_partitions(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from tickguard.operators.detectors import price_range_at
    from tickguard.sources.lake import zone_scan

    rows = [("e1", "q", dt.datetime(2026, 5, d, 0, 0, 30), "m", "a", round(0.2 * d, 1), dt.date(2026, 5, d)) for d in range(1, 6)]
    spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp, market_id string, "
                          "asset_id string, price double, event_date date").write.partitionBy("event_date").parquet(f"{scratch}/v")
    ticks = zone_scan(spark, f"{scratch}/v", "lake_valid")
    df = price_range_at(ticks, F.lit(dt.datetime(2026, 5, 4, 0, 0, 50)))
    assert "PartitionFilters: [isnotnull(event_date" in plan(df)
    assert [(r.asset_id, r.score) for r in df.collect()] == [("a", 0.2)]
