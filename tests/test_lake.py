"""Zone reads: declared schema, union by name, empty when missing."""

import pytest
from pyspark.errors import AnalysisException

from tickguard.schemas import VALID_SCHEMA
from tickguard.sources.lake import read_zone, zone_scan


def test_missing_zone_is_empty_and_typed(spark, scratch):
    df = zone_scan(spark, f"{scratch}/nothing-here", "lake_valid")
    assert df.count() == 0 and df.schema == VALID_SCHEMA


def test_files_are_combined_by_name(spark, scratch):
    spark.createDataFrame([("e1", "a", 0.5, "x")], "event_id string, asset_id string, price double, extra string") \
        .write.parquet(f"{scratch}/zone/part=1")
    spark.createDataFrame([("m", "e2")], "market_id string, event_id string").write.parquet(f"{scratch}/zone/part=2")
    rows = sorted(read_zone(spark, f"{scratch}/zone", VALID_SCHEMA).collect(), key=lambda r: r.event_id)
    assert [(r.event_id, r.asset_id, r.market_id, r.price) for r in rows] == [("e1", "a", None, 0.5), ("e2", None, "m", None)]
    assert "extra" not in read_zone(spark, f"{scratch}/zone", VALID_SCHEMA).columns


def test_other_failures_are_raised(spark, scratch):
    spark.createDataFrame([("x",)], "price string").write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_zone(spark, f"{scratch}/bad", VALID_SCHEMA).collect()
    with pytest.raises(AnalysisException):
        read_zone(spark, f"{scratch}/bad", VALID_SCHEMA).select("no_such_column")
