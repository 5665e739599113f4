"""Toxicity by weak supervision: many voters, a label model over them, and a linear classifier.

Voters are word beginnings: those of a general lexicon of insults, and patterns found in
labelled texts, in any language. Each votes "toxic" where a word begins so and
abstains elsewhere, which tells nothing: most voters know one language only. One more
voter says "clean" where none of them fires. A generative model of the votes estimates how often each fires on toxic and
on clean texts and which voters fire together beyond that, so that voters that say the same thing count
once. Its posteriors, not the labels, train a linear classifier over the votes and hashed words,
which scores every text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.labelled import held_out, training_rows
from tickguard.llm.text import id_text, let, text_or_empty, words
from tickguard.llm.workers import ship_package
from tickguard.session import run_folder

LEXICON = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "imbecile", "bastard", "retard", "vermin")
#: Lengths of the word beginnings that are tried as patterns.
PATTERN_CHARS = (4, 5, 6, 8, 10)
#: About how many different patterns a sample holds.
TRIED = 100_000
#: Correlations within a class below this count as chance.
DEPENDENT = 0.5
BUCKETS = 4096


def beginnings(text: str) -> set[str]:
    words = set(text.lower().split())
    return {w[:n] for w in words for n in PATTERN_CHARS if len(w) >= n}


def find_patterns(counts: pd.DataFrame, toxic: int, clean: int, most: int, min_lift: float = 8.0) -> list[str]:
    """The ``most`` strongest patterns among ``counts`` (pattern, toxic, clean): rows in which each occurs.

    A pattern must be ``min_lift`` times as common in toxic as in clean texts, and more so than chance would make any
    of all the patterns tried. One that extends a chosen pattern adds nothing and is left out.
    """
    share = (toxic + 1) / (toxic + clean + 2)
    rows = counts.toxic + counts.clean
    own = counts.toxic / rows.clip(lower=1)
    surprise = counts.toxic * np.log(own.clip(lower=1e-9) / share) + counts.clean * np.log((1 - own).clip(lower=1e-9) / (1 - share))
    lift = ((counts.toxic + 0.5) / (toxic + 1)) / ((counts.clean + 0.5) / (clean + 1))
    found = counts.assign(surprise=surprise, size=counts.pattern.str.len())[(lift >= min_lift) & (surprise > np.log(TRIED) + 3)]
    chosen: list[str] = []
    for pattern in found.sort_values(["surprise", "size", "pattern"], ascending=[False, True, True]).pattern:
        if len(chosen) < most and not any(pattern.startswith(c) or c.startswith(pattern) for c in chosen):
            chosen.append(pattern)
    return chosen


def unlike_texts(sample: DataFrame) -> DataFrame:
    """``sample`` without most near copies, whose chance words would look like patterns.

    Near copies mostly agree on the smallest or the largest hash of their three-word windows.
    """
    windows = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    hashes = let(words(F.col("text")), windows)
    keyed = sample.withColumns({"low": F.coalesce(F.array_min(hashes), F.lit(0)), "high": F.coalesce(F.array_max(hashes), F.lit(0))})
    return keyed.dropDuplicates(["low"]).dropDuplicates(["high"]).select("text", "label")


@dataclass
class LabelModel:
    """Rates at which each voter fires on clean and toxic texts, and its weight among the voters it depends on."""

    prior: float
    rates: np.ndarray
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (self.weights * np.log(self.rates[1] / self.rates[0]))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> LabelModel:
    """Fit by expectation and maximisation; the last column votes "clean".

    The class of a text is believed to be halfway between its given label, which may be wrong, and what the votes say.
    Without the label the voters of the largest language would make up the toxic class alone. Votes that stay
    strongly correlated within a class share one voice: a voter's weight is one over the sum of its squared correlations.
    """
    prior = min(max((labels.sum() + 1) / (len(labels) + 10), 1e-3), 0.5)
    belief = labels.astype(float)
    for _ in range(rounds):
        mass = np.stack([1 - belief, belief])
        rates = (mass @ votes + [[0.05], [0.5]]) / (mass.sum(axis=1, keepdims=True) + 1)
        rest = votes - mass.T @ rates
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        correlation = (rest.T @ rest) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1.0)
        correlation[np.abs(correlation) < DEPENDENT] = 0
        weights = np.append(1 / (correlation[:-1, :-1] ** 2).sum(axis=1), 1.0)
        model = LabelModel(prior, np.clip(rates, 1e-4, 1 - 1e-4), weights)
        belief = (labels + model.posterior(votes)) / 2
    return model


class Features:
    """Votes and hashed word beginnings of texts."""

    def __init__(self, voters: list[str]):
        self.voters = voters
        self.automaton = None

    def __getstate__(self):
        return {"voters": self.voters, "automaton": None}

    def votes(self, text: str) -> np.ndarray:
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for i, voter in enumerate(self.voters):
                self.automaton.add_word(f" {voter}", i)
            self.automaton.make_automaton()
        fired = np.zeros(len(self.voters), np.float32)
        if self.voters:
            fired[[i for _, i in self.automaton.iter(text)]] = 1
        return fired

    def __call__(self, texts: Iterator[str]) -> np.ndarray:
        rows = []
        for text in texts:
            words = text.lower().split()
            hashed = np.zeros(BUCKETS, np.float32)
            hashed[np.fromiter((zlib.crc32(w[:5].encode("utf-8", "replace")) for w in set(words)), np.uint32) % BUCKETS] = 1
            rows.append(np.concatenate([self.votes(" " + " ".join(words)), hashed / max(1.0, np.sqrt(hashed.sum()))]))
        return np.array(rows, np.float32).reshape(-1, len(self.voters) + BUCKETS)


def fit_linear(x: np.ndarray, target: np.ndarray, epochs: int = 40, rate: float = 0.05, decay: float = 1e-5, seed: int = 0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Adam steps."""
    rng = np.random.default_rng(seed)
    w, m, v = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)) if len(x) else []:
            error = (1 / (1 + np.exp(-np.clip(x[rows] @ w[1:] + w[0], -30, 30))) - target[rows]) / len(rows)
            slope = np.concatenate([[error.sum()], error @ x[rows] + decay * w[1:]]).astype(np.float32)
            step += 1
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[1:], float(w[0])


def _pattern_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label > 0)].update(beginnings(text))
    patterns = list(counts[0] | counts[1])
    yield pd.DataFrame({"pattern": pd.Series(patterns, dtype=object), "toxic": [counts[1][p] for p in patterns], "clean": [counts[0][p] for p in patterns]})


def score_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    threshold: float = 0.5,
    max_rows: int = 8000,
    max_patterns: int = 200,
    lexicon: tuple[str, ...] = LEXICON,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1, high is toxic), ``predicted`` (score >= ``threshold``).

    Trains on at most ``max_rows`` labelled texts outside the held-out fifth of ids, with the lexicon and at most ``max_patterns``
    patterns as voters. Only the text enters a score; a null text counts as empty. Without labels the lexicon votes alone.
    """
    ship_package(spark)
    sample = training_rows(docs, labels, label, max_rows, id_col, text_col)
    folder = run_folder(spark, "toxicity")
    sample.write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    unlike_texts(sample).write.parquet(f"{folder}/unlike")
    unlike = spark.read.parquet(f"{folder}/unlike")
    size = {r.toxic: r["count"] for r in unlike.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    counts = unlike.mapInPandas(_pattern_counts, "pattern string, toxic long, clean long").groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    voters = find_patterns(counts.where("toxic > 4 and toxic > clean").toPandas(), size.get(True, 0), size.get(False, 0), max_patterns)
    voters += [w for w in lexicon if not any(w.startswith(v) for v in voters)]
    of = Features(voters)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [row.astype(np.float16).tobytes() for row in of(batch["text"])], "label": batch["label"]})

    rows = sample.mapInPandas(vectors, "x binary, label int").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, len(voters) + BUCKETS).astype(np.float32)
    votes = np.c_[x[:, : len(voters)], x[:, : len(voters)].sum(axis=1) == 0]
    if len(rows):
        label_model = fit_label_model(votes, (rows["label"] > 0).to_numpy(float))
        weights, bias = fit_linear(x, label_model.posterior(votes))
    else:
        weights, bias = np.r_[np.full(len(voters), 4.0), np.zeros(BUCKETS)], -2.0

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [of(batch["text"][i : i + 512]) @ weights + bias for i in range(0, len(batch), 512)]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(parts) if parts else np.zeros(0), -30, 30)))
            yield pd.DataFrame({"id": batch["id"], "held_out": batch["held_out"], "score": score.astype(float), "predicted": (score >= threshold).astype("i4")})

    source = docs.select(id_text(id_col), held_out(F.col(id_col)).alias("held_out"), text_or_empty(F.col(text_col)).alias("text"))
    found = source.mapInPandas(scored, "id string, held_out boolean, score double, predicted int")
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
