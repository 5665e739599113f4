"""Quality classifier: a factorisation machine over hashed words and structure statistics.

A text is a vector of hashed word counts, statistics of its structure (symbols,
capitals, repeated lines, ...) and its length. The score adds to a linear
part the interactions of every two entries, with a weight for each pair given by the product of two
short factor vectors. Their sum over all pairs is half the difference between the square of the
sum and the sum of the squares, so scoring takes time linear in the entries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.labelled import held_out, training_rows
from tickguard.llm.text import id_text, text_or_empty
from tickguard.llm.workers import ship_package

BUCKETS = 2048
#: Classes of ASCII characters whose share in a text is a statistic.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".", "comma": b",;:", "mark": b"!?", "symbol": b"#*$%&<>@^_~=+\\/", "bar": b"|", "bracket": b"()[]{}"}
STATISTICS = len(CLASSES) + 7


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of the text's structure and length, each roughly between 0 and 1."""
    n, lines = max(1, len(words)), [line for line in text.split(b"\n") if line.strip()]
    shares = [min(1.0, (len(text) - len(text.translate(None, chars))) / n) for chars in CLASSES.values()]
    return shares + [
        len(set(words)) / n,
        min(1.0, sum(map(len, words)) / n / 20),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, len(lines) / n),
        np.log1p(len(words)) / 12,
        float(len(words) < 20),
        1.0,
    ]


def features(texts: Iterator[str]) -> np.ndarray:
    """One row per text: hashed words scaled to length 1, then the statistics."""
    rows = []
    for text in texts:
        raw = text.encode("utf-8", "replace")
        words = raw.lower().split()
        hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS
        counts = np.log1p(np.bincount(hashed, minlength=BUCKETS))
        rows.append(np.concatenate([counts / max(1.0, np.sqrt(counts @ counts)), structure(raw, words)]))
    return np.array(rows, np.float32).reshape(-1, BUCKETS + STATISTICS)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x**2) @ (self.factors**2)
        return self.bias + x @ self.linear + 0.5 * pairs.sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 30, rate: float = 0.02, decay: float = 1e-4, seed: int = 0) -> FactorisationMachine:
    """Fit by logistic loss with Adam steps. Labels of one kind, or none, give their smoothed share as every score."""
    share = (y.sum() + 1) / (len(y) + 2)
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(width, np.float32), rng.normal(0, 0.01, (width, rank)).astype(np.float32))
    if len(set(y.tolist())) < 2:
        model.factors[:] = 0
        return model
    parts = [model.linear, model.factors]
    first, second, step = [np.zeros_like(a) for a in parts], [np.zeros_like(a) for a in parts], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            batch = x[rows]
            error = (model.score(batch) - y[rows]).astype(np.float32) / len(rows)
            sums = batch @ model.factors
            slopes = [error @ batch, batch.T @ (error[:, None] * sums) - ((error @ batch**2)[:, None] * model.factors)]
            step += 1
            model.bias -= rate * float(error.sum())
            for part, slope, m, v in zip(parts, slopes, first, second):
                slope = slope + decay * part
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    threshold: float = 0.3,
    max_rows: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1, high is good), ``predicted`` (score >= ``threshold``).

    ``row_col`` names a column of whole numbers, never null, that the result keeps, to tell rows of one id apart.

    Trains on at most ``max_rows`` labelled texts outside the held-out fifth of ids. Only the text enters a score;
    a null text counts as empty. Without labels every score is 0.5.
    """
    ship_package(spark)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [row.tobytes() for row in features(batch["text"])], "label": batch["label"]})

    sample = training_rows(docs, labels, label, max_rows, id_col, text_col).mapInPandas(vectors, "x binary, label int").toPandas()
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, BUCKETS + STATISTICS)
    model = fit(x, sample["label"].to_numpy(np.float32))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.score(features(batch["text"][i : i + 512])) for i in range(0, len(batch), 512)]
            score = np.concatenate(parts) if parts else np.zeros(0)
            yield batch.drop(columns="text").assign(score=score.astype(float), predicted=(score >= threshold).astype("i4"))

    row = [F.col(row_col).cast("long").alias("row")] if row_col else []
    source = docs.select(id_text(id_col), *row, held_out(F.col(id_col)).alias("held_out"), text_or_empty(F.col(text_col)).alias("text"))
    schema = f"id string, {'row long, ' if row_col else ''}held_out boolean, score double, predicted int"
    found = source.mapInPandas(scored, schema).withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
    return found.withColumnsRenamed({"id": id_col, "row": row_col or "row"})
