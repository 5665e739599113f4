"""Exact duplicates by grouping, with an extendible-hash index of the groups on shared files.

Rows are grouped by a 64-bit hash and the text itself, so different texts of one hash stay
apart. Copies are counted before the shuffle, so a text that makes up a third of all rows
costs one row per task. The groups are then filed in buckets: the index directory doubles until
no bucket holds more than ``capacity`` keys, and only overfull buckets split, so a bucket is a range of key prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickguard.llm.text import lower_ascii, text_or_empty
from tickguard.session import run_folder

#: Prefix bits by which keys are counted; the directory has at most 2**14 entries.
MAX_DEPTH = 14


def split_directory(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """``(first prefix, depth)`` of each bucket, in key order, from key counts per ``max_depth``-bit prefix.

    Starts with one bucket and splits overfull ones in two, which doubles the
    directory whenever a split goes deeper than it. Buckets of a single prefix stay whole.
    """
    sums = [0]
    for prefix in range(1 << max_depth):
        sums.append(sums[-1] + counts.get(prefix, 0))
    buckets, todo = [], [(0, 0)]
    while todo:
        first, depth = todo.pop()
        width = 1 << (max_depth - depth)
        if sums[first + width] - sums[first] <= capacity or depth == max_depth:
            buckets.append((first, depth))
        else:
            todo += [(first + width // 2, depth + 1), (first, depth + 1)]
    return buckets


def _prefix(key) -> F.Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def exact_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000
) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text is an
    empty one. The row with the largest id stays (null is the smallest); of rows that
    repeat that id and text one stays. An empty table gives an empty result, and other
    columns are not read.
    """
    folder = run_folder(spark, "exact-dedup")
    source = docs.select(F.col(id_col).alias("id"), text_or_empty(F.col(text_col)).alias("text"))
    # Equal after lower-casing A-Z implies equal after lower-casing everything, so this key files copies together.
    source = source.withColumn("key", F.xxhash64(F.lower("text")))

    source.select(
        "id", "key", F.sha2(lower_ascii(F.col("text")), 256).alias("sha"), F.monotonically_increasing_id().alias("row")
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    keys = rows.select("key").distinct()
    counts = {r.prefix: r.n for r in keys.groupBy(_prefix(F.col("key")).alias("prefix")).agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = split_directory(counts, capacity)
    directory = spark.createDataFrame(
        [(p, i) for i, (first, depth) in enumerate(buckets) for p in range(first, first + (1 << (MAX_DEPTH - depth)))],
        "prefix int, bucket int",
    )

    links = (
        source.select("key", "id", lower_ascii(F.col("text")).alias("text"))
        .groupBy("key", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("sha"), "keep_id", "group_size")
        .withColumn("prefix", _prefix(F.col("key")))
        .join(F.broadcast(directory), "prefix")  # at most 2**MAX_DEPTH rows
        .drop("prefix")
    )
    links.repartitionByRange(max(1, len(buckets)), "bucket", "key").sortWithinPartitions("bucket", "key").write.partitionBy(
        "bucket"
    ).parquet(f"{folder}/index")
    index = spark.read.schema("key long, sha string, keep_id " + docs.schema[id_col].dataType.simpleString() + ", group_size long").parquet(
        f"{folder}/index"
    )

    first = F.row_number().over(Window.partitionBy("id", "sha").orderBy("row")) == 1
    return rows.join(index, ["key", "sha"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & first).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
