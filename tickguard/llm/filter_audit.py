"""Shows how five document filters interact: what each removes in every order, alone, and on average.

All that is asked follows from how many documents any set of filters removes together. Each range of
rows keeps, per part of the corpus and filter, a posting list: the sorted row numbers that fail. Unions of lists are built from
smaller unions; the entries of the shorter list are looked up in the longer one, which skips over stretches
that hold none of them. Sizes are added up over all ranges, and the orders are worked out from the sums.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.text import UPPER, text_or_empty
from tickguard.llm.workers import ship_package
from tickguard.session import run_folder

FILTERS = "ABCDE"
#: Rows whose lists are merged together.
RANGE = 1 << 16
_MARKUP = re.compile(rb"[#$%&*|]")
_CONTINUATION = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """Bits of the filters that the text fails by itself, the lowest for A.

    A: under 100 words. B: under 80 % of its words differ. C: over 10 % of its characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER.encode()))
    characters = len(text.translate(None, _CONTINUATION))
    failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * characters, _MARKUP.search(text) is not None)
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for text in batch.column("text").cast(pa.binary()):
            failed.append(failed_filters(text.as_py()))
            digests.append(hashlib.sha256(text.as_py()).digest())
        columns = {c: batch.column(c) for c in ("row", "id", "part")}
        yield pa.RecordBatch.from_pydict(columns | {"failed": pa.array(failed, pa.int32()), "digest": pa.array(digests, pa.binary())})


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both sorted lists as one, without repeats."""
    if len(a) < len(b):
        a, b = b, a
    at = np.searchsorted(a, b)
    new = np.append(a, -1)[at] != b
    return np.insert(a, at[new], b[new])


def union_sizes(lists: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Every set of lists, as bits, with the union of its lists."""
    unions = [np.zeros(0, np.int64)]
    for rows in lists:
        unions += [union(smaller, rows) for smaller in unions]
    return enumerate(unions)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part and set of filters, how many rows fail any of them: all, good and toxic ones. Rows come sorted."""
    totals = defaultdict(lambda: np.zeros((1 << len(FILTERS), 3), np.int64))

    def add(rows: pa.Table) -> None:
        row, failed, good, toxic = (rows.column(c).to_numpy() for c in ("row", "failed", "good", "toxic"))
        parts = rows.column("part").combine_chunks().dictionary_encode()
        if isinstance(parts, pa.ChunkedArray):
            parts = parts.combine_chunks()
        for number, part in enumerate(parts.dictionary.to_pylist()):
            inside = parts.indices.to_numpy() == number
            postings = [row[inside & (failed >> bit & 1 == 1)] for bit in range(len(FILTERS))]
            marked = row[inside & good], row[inside & toxic]
            for filters, removed in union_sizes(postings):
                # The part common to two lists is what their union lacks of both lengths.
                common = (len(removed) + len(ids) - len(union(removed, ids)) for ids in marked)
                totals[part][filters] += (len(removed), *common)

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= RANGE:
            add(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size:
        add(pa.Table.from_batches(waiting))
    for part, sizes in totals.items():
        columns = {"part": pa.array([part] * len(sizes), pa.string()), "filters": pa.array(range(len(sizes)), pa.int32())}
        yield pa.RecordBatch.from_pydict(columns | {name: sizes[:, i] for i, name in enumerate(("removed", "good", "toxic"))})


ALL_ROWS = -1


def _orders(sizes: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from what each set of filters removes there."""
    counts = np.zeros((1 << len(FILTERS), 3), np.int64)
    sets = sizes[sizes.filters != ALL_ROWS]
    counts[sets.filters] = sets[["removed", "good", "toxic"]]
    rows = int(sizes.removed[sizes.filters == ALL_ROWS].iloc[0])
    steps, everything, by_filter = [], len(counts) - 1, [0] * len(FILTERS)
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            removed, good, toxic = (counts[after] - counts[before]).tolist()
            by_filter[bit] += removed
            redundant = counts[1 << bit, 0] - removed
            alone = counts[everything, 0] - counts[everything ^ 1 << bit, 0]
            steps.append(("".join(FILTERS[b] for b in order), step, rows - counts[after, 0], removed, redundant, alone, good, toxic, bit))
            before = after
    out = pd.DataFrame(steps, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "bit"])
    out.insert(0, "part", sizes.part.iloc[0])
    return out.assign(shapley=np.array(by_filter)[out.bit]).drop(columns="bit")


def audit_filters(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """Per part of the corpus, order of the filters A to E and step: what that step's filter does there.

    Filters A to D judge a text by itself (see ``failed_filters``); E removes texts identical to that of a smaller id
    anywhere in the table. Columns: ``part``, ``filter_order``, ``step``; ``kept`` after the step, ``removed`` in it, ``redundant``
    (fails, but was removed before), ``unique_fails`` (fails this filter only), ``good_lost`` and ``toxic_lost`` (removed
    here though labelled ``quality`` 1, and labelled ``toxic`` 1), ``shapley`` (removed by this filter, summed over all orders).

    A null part counts as the empty one, a null text as an empty text. Rows are counted one by one: of rows that
    repeat an id and text none is smaller, so E keeps them all; null ids come after all others. A document has a
    label if any row of ``labels`` with its id says so. An empty table gives an empty result.
    """
    ship_package(spark)
    folder = run_folder(spark, "filter-audit")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text_or_empty(F.col(text_col)).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_judged, f"row long, id {id_type}, part string, failed int, digest binary").write.parquet(f"{folder}/rows")
    judged = spark.read.parquet(f"{folder}/rows")

    # Both tables are written first, so that Spark knows their sizes before it chooses how to join.
    copies = judged.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    copies.select("digest", "first").write.parquet(f"{folder}/copies")
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    marked.where("good or toxic").write.parquet(f"{folder}/labels")
    is_copy = F.col("first").isNotNull() & F.coalesce(F.col("id") > F.col("first"), F.lit(True))
    known = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    whole = judged.join(spark.read.parquet(f"{folder}/copies"), "digest", "left").join(spark.read.parquet(f"{folder}/labels"), "id", "left")
    facts = whole.select("part", "row", (F.col("failed") + F.when(is_copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"), known("good"), known("toxic"))

    failing = facts.where("failed > 0").repartitionByRange("row").sortWithinPartitions("row")
    sizes = failing.mapInArrow(_sizes, "part string, filters int, removed long, good long, toxic long")
    totals = judged.groupBy("part").agg(F.count(F.lit(1)).alias("removed")).select("part", F.lit(ALL_ROWS).alias("filters"), "removed", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    # A part has one row per set of filters here, so a group is never large.
    per_part = sizes.unionByName(totals).groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("removed", "good", "toxic")])
    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return per_part.groupBy("part").applyInPandas(_orders, f"part string, filter_order string, step int, {counts}")
