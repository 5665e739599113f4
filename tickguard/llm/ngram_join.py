"""Joins documents whose sets of word n-grams have a high Jaccard similarity, without missing a pair.

Two sets of similarity ``t`` or more differ in at most ``(1 - t) / (1 + t)`` of their joint size. Hashes
are dealt into that many segments and some spare ones, by size band, so similar sets
agree on more segments than there are spare. Each set is filed under the content of its segments; those with
fewer than ``MIN_TOKENS`` hashes say little and are skipped. A set with more such short segments than spare ones could
lose a partner, so it pays for the dearer way too: half as many segments, each filed with every one-deletion
neighbour, which finds partners that differ by one hash there. Sets filed together form families, and inside a family
all similarities are counted exactly. Equal sets are joined beforehand. A large
family is first split by the rarest tokens of its sets; what is still large is spread over many tasks, block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickguard.llm.components import connected_components
from tickguard.llm.text import LOWER_BYTES, text_or_empty
from tickguard.llm.workers import ship_package, shuffles_freed
from tickguard.session import run_folder

MIN_TOKENS = 2
#: Sets that are compared with each other in one task; two such blocks at most.
BLOCK = 800
REMEMBERED = 500_000
#: Bytes of text that are cut into words at once; a longer text is cut alone.
PART = 1 << 18
#: Bytes up to which words are hashed side by side; longer ones are hashed one by one.
LONG = 64
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = bytes(b not in b" \t\n\v\f\r" for b in range(256))
#: By number of bytes: the mask that keeps so many of eight.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(joined: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that lie between ``edges`` in ``joined``; the number of each text's first word, and the end."""
    inside = np.frombuffer(joined.translate(_IN_WORD) + b"\0", bool)
    before = np.concatenate([[False], inside[:-1]])
    # A text's end parts words as white space does.
    apart = np.zeros(len(inside), bool)
    apart[edges] = True
    starts, ends = np.flatnonzero(inside & (apart | ~before)), np.flatnonzero(before & (apart | ~inside))
    lengths = ends - starts
    lowered = joined.translate(LOWER_BYTES) + bytes(8)
    eight = np.ndarray(len(joined) + 1, "<u8", lowered, strides=(1,))  # the eight bytes from each position on
    hashes = lengths.astype(np.uint64) * _PRIME
    hashes = _mix(hashes ^ (eight[starts] & _FIRST[np.minimum(lengths, 8)]))
    for done in range(8, LONG, 8):
        more = np.flatnonzero((lengths > done) & (lengths <= LONG))
        if not len(more):
            break
        hashes[more] = _mix(hashes[more] * _PRIME ^ (eight[starts[more] + done] & _FIRST[np.minimum(lengths[more] - done, 8)]))
    for at in np.flatnonzero(lengths > LONG):
        hashes[at] = xxhash.xxh3_64_intdigest(lowered[starts[at] : ends[at]])
    return hashes, np.searchsorted(starts, edges)


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs * _PRIME + hashes[k : len(hashes) - width + 1 + k])
    return runs


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct ``n``-word runs; of a text with fewer words, one hash of all its words."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART, "right")) - 1)
        joined = data[offsets[at] : offsets[end]].to_pybytes() if data else b""
        hashes, first = _word_hashes(joined, offsets[at : end + 1] - offsets[at])
        runs = _runs(hashes, n) if len(hashes) >= n else hashes[:0]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= n:
                own = np.sort(runs[a : b - n + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield _runs(hashes[a:b], b - a) if b > a else hashes[:0]
        at = end


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """The set of one text; that of a null is empty."""
    return next(ngram_sets(pa.array([(text or "").encode("utf-8", "replace")]), n))


def nodes(digests: pa.Array) -> pa.Array:
    """The first 64 bits of each 128-bit digest."""
    return pa.array(np.frombuffer(b"".join(digests.to_pylist()), np.int64)[::2])


def band_of(size: int, percent: int) -> int:
    """Size bands grow by ``100 / percent``, so that partners lie in the same or the next band."""
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


@lru_cache(maxsize=4096)
def segments(band: int, percent: int) -> tuple[int, int, int]:
    """For pairs whose smaller set lies in ``band``: segments, spare ones among them, and coarse segments."""
    largest = math.ceil((100 / percent) ** (band + 1) * (1 + 1e-9))
    joint = largest + largest * 100 // percent
    differ = joint * (100 - percent) // (100 + percent)
    # Enough spare segments for the short ones of most sets; any number is right, more cost more keys.
    for spare in range(differ + 1):
        mean = largest * percent / 100 / (differ + 1 + spare)
        short = (differ + 1 + spare) * math.exp(-mean) * (1 + mean)
        if spare >= short + 1.5 * math.sqrt(short):
            break
    return differ + 1 + spare, spare, differ // 2 + 1


@lru_cache(maxsize=128)
def _ranges(count: int, band: int, coarse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``count`` equal ranges of hash values but the first begins, and a number for each range."""
    edges = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
    names = np.arange(count, dtype=np.uint64) * np.uint64(64) + np.uint64(band * 2 + coarse) * np.uint64(1 << 40)
    return edges, _mix(names)


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set is filed; different sets of similarity ``percent`` or more share at least one."""
    own, keys = band_of(len(hashes), percent), []
    lowest = band_of(max(1, -(-len(hashes) * percent // 100)), percent)
    mixed = _mix(hashes)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed, out=sums[1:])

    def cut(count: int, band: int, coarse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Size, sum and number of each range."""
        edges, names = _ranges(count, band, coarse)
        cuts = np.zeros(count + 1, np.int64)
        cuts[1:-1], cuts[-1] = np.searchsorted(hashes, edges), len(hashes)
        upto = sums[cuts]
        return cuts[1:] - cuts[:-1], upto[1:] - upto[:-1], names

    for band in range(min(lowest, own), own + 1):
        count, spare, coarse = segments(band, percent)
        if count == 1:  # partners would be equal sets
            continue
        held, whole, names = cut(count, band, False)
        long_enough = held >= MIN_TOKENS
        keys.append(_mix((whole ^ names)[long_enough]))
        if count - len(keys[-1]) > spare:
            held, whole, names = cut(coarse, band, True)
            of = np.repeat(np.arange(coarse), held)
            keys += [_mix(whole ^ names), _mix((whole[of] - mixed) ^ names[of])]
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A forest over positions of ``sets`` that connects what pairs of similarity ``percent`` or more connect."""
    sizes = np.array([len(s) for s in sets])
    tokens, inverse, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[inverse]
    row = np.repeat(np.arange(len(sets)), sizes)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 2048
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((len(sets), step), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        present = np.unique(row[a:b])
        common[np.ix_(present, present)] += part[present] @ part[present].T
    common = common.astype(np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    forest, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], front = False, [root]
        while front:
            at = front.pop()
            found = np.flatnonzero(similar[at] & waiting)
            waiting[found] = False
            front += found.tolist()
            forest += [(at, int(k)) for k in found]
    return forest


def similar_documents(
    spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id (long), ``n_shingles``, ``component_id``.

    Documents are linked when ``100 * shared n-grams >= percent * all n-grams`` of the two, after lower-casing A-Z; the
    component is the smallest id reachable by links. A text of fewer than ``words`` words is one n-gram; without words, or null, it has
    none and stands alone. Rows that repeat an id are linked to each other's partners. A null id stays null and
    alone. Other columns are not read.
    """
    ship_package(spark)
    folder = run_folder(spark, "ngram-join")
    source = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(F.col(text_col)).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and digest of each set."""
        for batch in batches:
            sets = [(len(s), xxhash.xxh3_128_digest(s)) for s in ngram_sets(batch.column("text"), words)]
            digests = pa.array([digest for _, digest in sets], pa.binary())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n": pa.array([n for n, _ in sets], pa.int64()), "content": digests, "node": nodes(digests)})

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys of each set. One met before in the same task needs none again."""
        seen = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                keys, owners = [], []
                for hashes in ngram_sets(batch.column("text").slice(at, 256), words):
                    content = xxhash.xxh3_128_digest(hashes)
                    if len(hashes) and content not in seen:
                        keys.append(signatures(hashes, percent).view(np.int64))
                        owners.append(content)
                        if len(seen) < REMEMBERED:
                            seen.add(content)
                if keys:
                    node = np.repeat(nodes(pa.array(owners, pa.binary())).to_numpy(), [len(k) for k in keys])
                    yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys), "node": node})

    source.mapInArrow(described, "id long, n long, content binary, node long").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    usable = sets.where("n > 0 and id is not null")
    usable.groupBy("content", "n", "node").agg(F.min("id").alias("first"), F.max("id").alias("last")).write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    copies = usable.select("id", "content").join(contents.where("first < last"), "content").where("id > first").select("id", "first")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")

    def filed_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each set with the first one under its key. Rows come sorted by key, so one row is remembered."""
        last_key, last_first = None, None
        for batch in batches:
            key, member = batch["key"].to_numpy(), batch["node"].to_numpy()
            starts = np.r_[True, key[1:] != key[:-1]]
            first = member[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))]
            if key[0] == last_key:
                first = np.where(key == last_key, last_first, first)
            last_key, last_first = key[-1], first[-1]
            pairs = np.unique(np.stack([first, member], axis=1)[first != member], axis=0)
            yield pd.DataFrame(pairs, columns=["a", "b"])

    # Sets are filed by content, so that copies need no join here. Keys are by far the most data of this join: they go from the texts
    # straight into their one shuffle and are written nowhere else, at the price of cutting the texts into runs twice.
    keys = source.where("id is not null").mapInArrow(filed, "key long, node long")
    together = keys.repartition("key").sortWithinPartitions("key", "node").mapInPandas(filed_together, "a long, b long")
    with shuffles_freed(spark):
        families = connected_components(spark, together, f"{folder}/families")

    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9).cast("int")
    members = contents.select(F.col("first").alias("id"), "n", band.alias("band"), "node").join(families, "node").drop("node").distinct()
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                hashes = pa.array([s.tobytes() for s in ngram_sets(part.column("text"), words)], pa.binary())
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "hashes": hashes})

    # All texts move here, and only here: what follows reads the sets of those that have a family. The members grow with the
    # documents: never broadcast, so that small inputs foretell what large ones cost.
    with shuffles_freed(spark):
        wanted = source.join(members.select("id").hint("merge"), "id", "left_semi")
        wanted.mapInArrow(hashed, "id long, hashes binary").write.parquet(f"{folder}/hashes")
    gathered = spark.read.parquet(f"{folder}/hashes")

    # Texts that share a common passage can chain up to huge families of unlike sets. In those, sets stay together only if they share one
    # of their rarest tokens: of a set's n tokens, partners hold all but n - ceil(percent * n), so one more than that many must meet one.
    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = part.column("hashes").to_pylist()
                columns = {c: part.column(c).to_numpy().repeat([len(s) // 8 for s in sets]) for c in ("id", "component", "n")}
                yield pa.RecordBatch.from_pydict(columns | {"token": np.frombuffer(b"".join(sets), np.int64)})

    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("all"))
    chained = members.join(sizes.where(F.col("all") > BLOCK), "component", "left_semi")
    tokens = gathered.join(chained.select("id", "component", "n"), "id").mapInArrow(exploded, "id long, component long, n long, token long")
    holders = F.count(F.lit(1)).over(Window.partitionBy("component", "token")).alias("holders")
    shared = tokens.select("id", "n", F.xxhash64("component", "token").alias("key"), holders).where("holders > 1")
    rarest = shared.groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "key"))).alias("shared"))
    # Tokens that no other set holds are the rarest of all and take the first places.
    places = F.expr(f"n - ceil(n * {percent} / 100.0) + 1 - (n - size(shared))").cast("int")
    meeting = rarest.where(places > 0).select(F.explode(F.slice("shared.key", F.lit(1), places)).alias("key"), F.col("id").alias("node"))
    with shuffles_freed(spark):
        near = meeting.repartition("key").sortWithinPartitions("key", "node").mapInPandas(filed_together, "a long, b long")
        split = connected_components(spark, near, f"{folder}/split").select(F.col("node").alias("id"), F.xxhash64(F.lit("split"), "component").alias("component"))
    members = members.join(sizes.where(F.col("all") <= BLOCK), "component", "left_semi").select("id", "band", "component").unionByName(
        chained.select("id", "band").join(split, "id")
    )

    # A family that is still larger than a block is split by size band and hash; blocks of bands that can hold partners meet.
    counts = members.groupBy("component", "band").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("component").agg(F.sum("c").alias("all"), F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("c") / BLOCK).cast("int")))).alias("parts"))
    parts = lambda b: F.coalesce(F.element_at("parts", b), F.lit(0))
    mine = F.pmod(F.xxhash64("id"), parts(F.col("band"))).cast("int")
    # A tile is two blocks: of one band (both orders are one tile), or of a band and the next.
    every = lambda count, tile: F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)), tile)
    text = lambda *x: F.concat_ws("-", *x)
    within = every(parts(F.col("band")), lambda j: text(F.col("band"), F.least("mine", j), F.greatest("mine", j)))
    above = every(parts(F.col("band") + 1), lambda j: text(F.col("band"), F.lit("up"), F.col("mine"), j))
    below = every(parts(F.col("band") - 1), lambda j: text(F.col("band") - 1, F.lit("up"), j, F.col("mine")))
    no_tiles = F.array().cast("array<string>")
    tiles = F.when(F.col("all") <= BLOCK, F.array(F.lit(""))).otherwise(F.concat(*[F.coalesce(t, no_tiles) for t in (within, above, below)]))
    members.join(totals, "component").withColumn("mine", mine).select("id", "component", tiles.alias("tiles")).write.parquet(f"{folder}/tiles")
    placed = spark.read.parquet(f"{folder}/tiles")

    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["id"].to_numpy()
        found = links([np.frombuffer(h, np.uint64) for h in tile["hashes"]], percent) if len(tile) > 1 else []
        return pd.DataFrame({"a": ids[[i for i, _ in found]], "b": ids[[j for _, j in found]]}) if found else pd.DataFrame({"a": ids[:0], "b": ids[:0]})

    similar = (
        gathered.join(placed.hint("merge"), "id")
        .select("id", "component", F.explode("tiles").alias("tile"), "hashes")
        .groupBy("component", "tile")
        .applyInPandas(linked, "a long, b long")
    )
    pairs = similar.unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b")))
    with shuffles_freed(spark):
        found = connected_components(spark, pairs, f"{folder}/components")
    return sets.select("id", "n").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
