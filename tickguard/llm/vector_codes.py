"""Compresses vectors to one byte per part, with a small codebook for each part position.

Components are whole numbers, so the codebooks are exactly the same however the
vectors are partitioned. Vectors are packed once: for each part position, the parts of some thousand
vectors are sorted along a Hilbert curve and cut into blocks, each with its box (smallest and largest
component at each place) and its sum. In every round, the distances from a block's box to the codebook's
entries leave a short list of those that can be nearest to any part inside. Where one entry is left, the block's sum
is all that counts; else the parts are compared with the listed entries only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.workers import ship_package
from tickguard.session import run_folder

#: Parts in one block.
BLOCK = 64
#: Bytes of components that are packed, sorted and compared together.
PACK_BYTES = 4 << 20
#: Components are kept within this bound, so that sums of squares fit 64 bits.
LARGEST = 1 << 26


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of the points (rows of whole numbers) along a Hilbert curve through a grid over their range.

    The curve runs through the first 16 dimensions at most, with up to 8 bits each and 63 together.
    """
    axes = points[:, :16].T.astype(np.int64)
    bits = min(8, 63 // len(axes))
    low = axes.min(axis=1, keepdims=True)
    x = (axes - low) * ((1 << bits) - 1) // np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            # Where this axis is in its upper half, the first one is mirrored; elsewhere both change places.
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap if axis else 0
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return np.argsort(key, kind="stable")


def whole_parts(values: np.ndarray, rows: int, parts: int, scale: int) -> np.ndarray:
    """Scaled components, rounded down, as (part, row, place); a last part that is short is filled up with zeros."""
    whole = np.clip(np.floor(values.reshape(rows, -1).astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // parts)
    whole = np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1])))
    return whole.reshape(rows, parts, width).transpose(1, 0, 2)


def pack(parts: np.ndarray) -> dict[str, bytes]:
    """Sorted parts with the box and sum of each block."""
    order = np.stack([hilbert_order(p) for p in parts])
    parts = np.take_along_axis(parts, order[:, :, None], axis=1)
    starts = np.arange(0, parts.shape[1], BLOCK)
    small = np.int16 if np.abs(parts).max(initial=0) < 1 << 15 else np.int32
    return {
        "place": order.astype(np.int32).tobytes(),
        "low": np.minimum.reduceat(parts, starts, axis=1).tobytes(),
        "high": np.maximum.reduceat(parts, starts, axis=1).tobytes(),
        "total": np.add.reduceat(parts, starts, axis=1).tobytes(),
        "parts": parts.astype(small).tobytes(),
    }


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry can be nearest to a point in the box, ties included."""
    under, over = low[:, None, :] - entries, entries - high[:, None, :]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    furthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
    return nearest <= furthest.min(axis=1, keepdims=True)


class Pack:
    """One packed row, read back."""

    def __init__(self, row: dict, shape: tuple[int, int]):
        count, width = shape
        self.order = np.frombuffer(row["place"], np.int32).reshape(count, -1)
        n = self.order.shape[1]
        self.parts = np.frombuffer(row["parts"], np.int16 if len(row["parts"]) == 2 * count * n * width else np.int32).reshape(count, n, width)
        self.low, self.high, self.total = (np.frombuffer(row[c], np.int64).reshape(count, -1, width) for c in ("low", "high", "total"))

    def blocks(self, part: int, entries: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Number, rows and short list of each block of one part position."""
        for b, near in enumerate(short_lists(self.low[part], self.high[part], entries)):
            yield b, slice(b * BLOCK, (b + 1) * BLOCK), np.flatnonzero(near)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, the first on ties, and its squared distance, in whole numbers."""
    parts = parts.astype(np.int64)
    distance = (entries**2).sum(axis=1) - 2 * (parts @ entries.T)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best] + (parts**2).sum(axis=1)


def _packed(batches: Iterator[pa.RecordBatch], parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    def packs(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids, labels, vectors = (table.column(c).chunk(0) for c in ("id", "label", "vector"))
        packed = pack(whole_parts(vectors.flatten().to_numpy(zero_copy_only=False), len(ids), parts, scale))
        ends = pa.array([0, len(ids)], pa.int32())
        columns = {"ids": pa.ListArray.from_arrays(ends, ids), "labels": pa.ListArray.from_arrays(ends, labels)}
        return pa.RecordBatch.from_pydict(columns | {name: pa.array([data], pa.binary()) for name, data in packed.items()})

    waiting, rows, limit = [], 0, None
    for batch in batches:
        if batch.num_rows:
            limit = limit or max(BLOCK, PACK_BYTES // (4 * len(batch.column("vector")[0])))
        while batch.num_rows:
            taken = batch.slice(0, limit - rows)
            batch = batch.slice(taken.num_rows)
            waiting.append(taken)
            rows += taken.num_rows
            if rows == limit:
                yield packs(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
    if rows:
        yield packs(pa.Table.from_batches(waiting))


def _sums(batches: Iterator[pa.RecordBatch], book: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and sum of the parts nearest to each entry, over all packs of a task."""
    parts, size, width = book.shape
    sums, counts = np.zeros(book.shape, np.int64), np.zeros((parts, size), np.int64)
    for row in (row for batch in batches for row in batch.to_pylist()):
        packed = Pack(row, (parts, width))
        for part, entries in enumerate(book):
            for b, rows, near in packed.blocks(part, entries):
                inside = packed.parts[part, rows]
                if len(near) == 1:
                    sums[part, near[0]] += packed.total[part, b]
                    counts[part, near[0]] += len(inside)
                else:
                    best = near[nearest_entries(inside, entries[near])[0]]
                    np.add.at(sums[part], best, inside)
                    counts[part] += np.bincount(best, minlength=size)
    if counts.any():
        part, entry, place = (axis.ravel() for axis in np.indices(book.shape))
        columns = {"part": part, "entry": entry, "place": place, "total": sums.ravel(), "n": np.repeat(counts.ravel(), width)}
        yield pa.RecordBatch.from_pydict(columns)


def _codes(batches: Iterator[pa.RecordBatch], book: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Id, label, code and error of every vector."""
    parts, _, width = book.shape
    for batch in batches:
        for i, row in enumerate(batch.select(["place", "low", "high", "total", "parts"]).to_pylist()):
            packed = Pack(row, (parts, width))
            n = packed.order.shape[1]
            codes, errors = np.empty((n, parts), np.uint8), np.zeros(n, np.int64)
            for part, entries in enumerate(book):
                for _, rows, near in packed.blocks(part, entries):
                    best, error = nearest_entries(packed.parts[part, rows], entries[near])
                    at = packed.order[part, rows]
                    codes[at, part] = near[best]
                    errors[at] += error
            text = pa.StringArray.from_buffers(n, pa.py_buffer(np.arange(0, 2 * parts * n + 1, 2 * parts, dtype=np.int32)), pa.py_buffer(codes.tobytes().hex().encode()))
            columns = {"id": batch.column("ids").slice(i, 1).flatten(), "label": batch.column("labels").slice(i, 1).flatten()}
            yield pa.RecordBatch.from_pydict(columns | {"code": text, "error": pa.array(errors)})


def _first_vectors(kept: DataFrame, entries: int) -> list:
    """Vectors with the smallest ids, all as long as the first of them."""
    ordered = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector")
    first = [row[0] for row in ordered.limit(entries).collect()]
    if any(len(v) != len(first[0]) for v in first):
        first = [row[0] for row in ordered.where(F.size("vector") == len(first[0])).limit(entries).collect()]
    return first


def vector_codes(
    spark: SparkSession,
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per usable vector: id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components become ``floor(scale * x)``. Each part position starts with the parts of the vectors with the smallest ids and
    takes ``rounds`` steps of k-means, with means rounded down; an entry that is nearest to nothing stays. ``code`` gives the nearest
    entry of each part in two hex digits, ``error`` the squared distance over all parts, ``label_error`` its sum over the
    vectors with that label, and the digest covers all components of all entries.

    Vectors that are null or empty, or hold null, NaN or infinite components, are left out, as are those of another length than the first.
    Null ids come last, equal ids in the order of their vectors; repeated rows each count. Components beyond 2**26 after
    scaling are taken as 2**26. With fewer vectors than ``entries`` the codebooks are smaller. An empty table gives an empty result.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256, as a code has one byte per part")
    ship_package(spark)
    folder = run_folder(spark, "vector-codes")
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(
        finite & (F.size(vector_col) > 0)
    )
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("id", "label"))
    first = _first_vectors(kept, entries)
    length = len(first[0]) if first else 0
    book = whole_parts(np.array(first, np.float64), len(first), parts, scale) if first else np.zeros((parts, 1, 1), np.int64)

    packs = f"ids array<{id_type}>, labels array<{label_type}>, place binary, low binary, high binary, total binary, parts binary"
    # Small row groups, as a reader takes a whole one at once.
    kept.where(F.size("vector") == length).mapInArrow(lambda batches: _packed(batches, parts, scale), packs).write.option(
        "parquet.block.size", 8 * PACK_BYTES
    ).parquet(f"{folder}/packs")
    packed = spark.read.schema(packs).parquet(f"{folder}/packs")
    for _ in range(rounds):
        sums = packed.drop("ids", "labels").mapInArrow(lambda batches, book=book: _sums(batches, book), "part long, entry long, place long, total long, n long")
        book = book.copy()
        for part, entry, place, total, n in sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n").alias("n")).where("n > 0").collect():
            book[part, entry, place] = total // n

    packed.mapInArrow(lambda batches: _codes(batches, book), f"id {id_type}, label {label_type}, code string, error long").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # Written first, so that Spark knows the size before it chooses how to join.
    codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return codes.join(spark.read.parquet(f"{folder}/labels"), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
