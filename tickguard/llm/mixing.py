"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words. A document of a source then stands
in the mix ``target / size of the source`` times on average: the whole part is certain,
the fractional part is a copy probability. Rounding pairs a document with the next ones in turn and
moves probability between them, by chance and weighted by their words, until it is zero or one.
Expected copies stay what they were, and the words of a source keep their sum up to the
one document left over, a short one as the longest are settled first. Groups of bounded size
round on their own; what each leaves over is rounded with its neighbours' in a reduction tree.
"""

from __future__ import annotations

import hashlib
import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickguard.llm.text import text_or_empty, words
from tickguard.llm.workers import ship_package
from tickguard.session import run_folder

#: Probabilities this close to 0 or 1 count as whole.
WHOLE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source: ``source_size`` and ``target`` in words.

    Sources by code point, null last, take ``weights`` in turn and share ``share``
    times all words. No target exceeds ``most`` times its source's size; the rest is shared again by weight. That ends
    where target = min(most * size, level * weight) for one common level: sources are full in the order
    of size per weight, so running sums find it. The table has one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The first source that stays below its cap sets the level for itself and all after it.
    per = per.withColumn("level", left / open_weight)
    per = per.withColumn("at", F.row_number().over(order))
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("at", "level"))).over(everyone)
    level = level["level"]
    return per.select("source", "source_size", F.coalesce(F.least("cap", level * F.col("weight")), "cap").alias("target"))


def round_pairs(p: list[float], size: list[int], seed: str) -> list[float]:
    """Round all probabilities but one to 0 or 1, keeping each expectation and the sum of ``p * size``."""
    rng = random.Random(hashlib.sha256(seed.encode()).digest())
    p = list(p)
    todo = sorted(range(len(p)), key=lambda i: (size[i], -i))  # the longest is taken first
    while len(todo) > 1:
        i = todo.pop()
        # i rises to 1 with probability p[i] or else falls to 0; each partner j bears a share of the words
        # moved, small enough to stay between 0 and 1 either way.
        rise, fall = (1 - p[i]) * size[i], p[i] * size[i]
        shares, left = [], 1.0
        for j in reversed(todo):
            share = min(left, p[j] * size[j] / rise, (1 - p[j]) * size[j] / fall)
            shares.append((j, share))
            left -= share
            if left <= WHOLE:
                break
        up = rng.random() < p[i]
        moved = (rise if up else -fall) * (1.0 if left <= WHOLE else 1.0 - left)
        for j, share in shares:
            p[j] -= share * (rise if up else -fall) / size[j]
        p[i] += moved / size[i]
        touched = {i, *(j for j, _ in shares)}
        for k in touched:
            p[k] = 0.0 if p[k] < WHOLE else 1.0 if p[k] > 1 - WHOLE else p[k]
        kept = [j for j in todo[len(todo) - len(shares) :] if 0 < p[j] < 1]
        todo[len(todo) - len(shares) :] = kept
        if 0 < p[i] < 1:  # its partners together were too short to settle it
            todo.append(i)
    return p


def _round_group(seed: int, level: int):
    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "row"], kind="stable").reset_index(drop=True)
        key = f"{seed}|{level}|{group.source_key[0]}|{group['group'][0]}"
        group["p"] = round_pairs(group.p.tolist(), group["size"].tolist(), key)
        return group

    return rounded


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    group_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``source_size``, ``target``, ``copies``, ``taken`` (words).

    ``most`` must be whole, so that no document is taken more than ``most`` times.
    A null source is a source; null and empty texts have size 0 and are taken
    0 times. The same rows give the same copies however they are partitioned; rows that
    repeat an id and size are alike, so which of them is taken is not defined. An empty table gives an empty result.
    ``row_col`` names a column of unique whole numbers that the result keeps, to tell rows of one id apart.
    """
    ship_package(spark)
    folder = run_folder(spark, "mixing")
    docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.size(words(text_or_empty(F.col(text_col)))).cast("long").alias("size"),
        (F.col(row_col).cast("long") if row_col else F.monotonically_increasing_id()).alias("row"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes, weights, share, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    per_source = targets.withColumn("rate", rate).withColumn("source_key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n")))
    rated = sizes.join(per_source, sizes.source.eqNullSafe(per_source.source)).drop(per_source.source)
    rated = rated.withColumn("p", F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0))
    fractional = (F.col("p") > WHOLE) & (F.col("p") < 1 - WHOLE)
    columns = ["row", "source_key", "size", "p", "order"]
    open_rows = rated.where(fractional).withColumn("order", F.xxhash64(F.lit(seed), F.col("id").cast("string"), "size")).select(*columns)

    rows = open_rows.groupBy("source_key").count().agg(F.max("count")).first()[0] or 0
    settled = []
    level = 0
    while rows > 0:
        groups = -(-rows // group_rows)
        schema = "row long, source_key string, size long, p double, order long, group long"
        path = f"{folder}/level-{level}"
        open_rows.withColumn("group", F.pmod(F.xxhash64(F.lit(level), "order"), F.lit(groups))).groupBy("source_key", "group").applyInPandas(
            _round_group(seed, level), schema
        ).select(*columns).write.parquet(path)
        done = spark.read.parquet(path)
        open_rows = done.where(fractional)
        # One row a group stays open at most; the root's last one is rounded by its own chance.
        rows = groups if groups > 1 else 0
        settled.append(done.where(~fractional) if rows else done)
        level += 1

    chance = F.pmod(F.xxhash64(F.lit(seed + 1), "order"), F.lit(1 << 30)) / float(1 << 30)
    result = rated.select("id", "row", "size", "source_size", "target", F.floor(F.col("rate") + F.when(F.col("p") >= 1 - WHOLE, 0.5).otherwise(0.0)).alias("sure"))
    if settled:
        rounded = settled[0]
        for more in settled[1:]:
            rounded = rounded.unionByName(more)
        result = result.join(rounded.select("row", (chance < F.col("p")).cast("long").alias("extra")), "row", "left")
    else:
        result = result.withColumn("extra", F.lit(0))
    copies = F.when(F.col("size") > 0, F.col("sure") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    return result.withColumn("copies", copies).select(
        F.col("id").alias(id_col),
        *([F.col("row").alias(row_col)] if row_col else []),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
