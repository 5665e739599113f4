"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (long columns ``a`` and ``b``).

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its smallest neighbour, then
    its smaller ones are. Both keep components whole and shorten paths, so a few rounds do. Each
    round is written below ``folder``. A node with very many neighbours is aggregated before the shuffle and its rows can be split in the join.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs.write.parquet(f"{folder}/round-0")
    pairs, before, number = spark.read.parquet(f"{folder}/round-0"), None, 0
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        number += 1
        small.where("u <> v").distinct().write.parquet(f"{folder}/round-{number}")
        pairs = spark.read.parquet(f"{folder}/round-{number}")
        state = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return members.unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
