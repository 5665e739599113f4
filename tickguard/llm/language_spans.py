"""Tells which language each stretch of a text is written in, and which one prevails.

Words are runs of letters of one script. The script leaves those languages as candidates that use it; each gets
a score from the three-letter sequences of the word. A Viterbi pass then labels all words of a
text at once, at a price for every change of language, so that a stray name changes nothing while a quoted
sentence gets its own span. Sequences are counted in labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickguard.llm.text import text_or_empty
from tickguard.llm.workers import ship_package

#: First and last code point of the ranges of each script.
SCRIPTS = {
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1
LETTER = 0x80
BUCKETS = 1 << 15
#: A script belongs to a language that writes at least this share of its letters in it.
SCRIPT_SHARE = 0.01
#: Most that one word can count against a language.
WORD_LIMIT = 6.0
#: Characters that are scored together; a longer text is labelled by itself.
PIECE = 1_000_000


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its script (0 if it is neither letter nor mark; plus ``LETTER`` for letters) and its lower case."""
    kinds, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            kinds[code] = OTHER_SCRIPT | LETTER
            if len(small := char.lower()) == 1:
                lower[code] = ord(small)
        elif unicodedata.category(char)[0] == "M":
            kinds[code] = OTHER_SCRIPT
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            inside = kinds[first : last + 1]
            inside[inside > 0] = number | inside[inside > 0] & LETTER
    return kinds, lower


@dataclass
class Words:
    """All words of some texts: which text, first and last character (exclusive), script, and their letters' sequences."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    #: Position of each word's first sequence in ``grams``.
    first: np.ndarray
    grams: np.ndarray
    #: Texts that hold a letter.
    lettered: np.ndarray


def pieces(texts: list[str]) -> Iterator[list[tuple[int, int, str]]]:
    """The texts as lists of (number, offset, piece), each with about ``PIECE`` characters; long texts are cut at spaces."""
    group, size = [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = at + PIECE
            if end < len(text):
                end = text.rfind(" ", at + 1, end) + 1 or end
            piece = text[at:end]
            if size + len(piece) > PIECE and group:
                yield group
                group, size = [], 0
            group.append((number, at, piece))
            size += len(piece)
            at = end
    if group:
        yield group


def find_words(group: list[tuple[int, int, str]]) -> Words:
    """Words of one group of pieces."""
    kinds, lower = character_tables()
    codes = np.frombuffer("\n".join(["", *(piece for *_, piece in group), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[codes]
    script = kind & (LETTER - 1)
    changes = np.flatnonzero(script[1:] != script[:-1]) + 1
    first, last = changes[:-1], changes[1:]
    word = script[first] > 0
    first, last = first[word], last[word]
    # A letter with its neighbours; white space, digits and marks of punctuation are all the same.
    folded = np.where(script > 0, lower[codes], 0).astype(np.uint32)
    mixed = folded[:-2] * np.uint32(0x9E3779B1) ^ folded[1:-1] * np.uint32(0x85EBCA77) ^ folded[2:] * np.uint32(0xC2B2AE3D)
    inside = script[1:-1] > 0
    grams = ((mixed[inside] * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)
    starts = np.cumsum([1, *(len(piece) + 1 for *_, piece in group)])[:-1]
    of = np.searchsorted(starts, first, "right") - 1
    numbers, offsets = np.array([n for n, *_ in group]), np.array([o for _, o, _ in group])
    shift = offsets[of] - starts[of]
    letters = np.unique(np.searchsorted(starts, np.flatnonzero(kind >= LETTER), "right") - 1)
    lengths = last - first
    return Words(numbers[of], first + shift, last + shift, script[first], np.cumsum(lengths) - lengths, grams, np.unique(numbers[letters]))


@dataclass
class LanguageModel:
    """``scores``: per language and sequence, the logarithm of its share. ``scripts``: which languages use which script."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Per word and language, how much worse it fits than the best candidate, ``WORD_LIMIT`` at most."""
        if not (len(words.first) and self.languages):
            return np.zeros((len(words.first), len(self.languages)))
        fit = np.stack([np.add.reduceat(of[words.grams], words.first) for of in self.scores], axis=1).astype(np.float64)
        candidates = self.scripts[:, words.script].T
        # A script that no language uses says nothing.
        candidates |= ~candidates.any(axis=1, keepdims=True)
        fit[~candidates] = -np.inf
        return np.maximum(fit - fit.max(axis=1, keepdims=True), -WORD_LIMIT)


def best_path(scores: np.ndarray, ends: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word so that each text's sum of scores, less ``switch`` per change, is highest.

    ``ends`` are the ends of the texts' words; every text has some.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    total = np.add.reduceat(scores, starts, axis=0)
    one = total.argmax(axis=1)
    path = np.repeat(one, lengths)
    # Where no stretch fits another language better by more than half a switch, no change can pay.
    gain = np.cumsum(scores - scores[np.arange(len(path)), path][:, None], axis=0)
    before = np.concatenate([np.zeros((1, gain.shape[1])), gain[:-1]])
    # Each text lies lower than all before it, so one running minimum serves them all.
    step = np.repeat(np.arange(len(ends)), lengths)[:, None] * (np.ptp(gain, axis=0) + 1.0)
    rise = gain - step - np.minimum.accumulate(before - step, axis=0)
    open_texts = np.flatnonzero(np.maximum.reduceat(rise.max(axis=1), starts) > switch / 2 - 1e-6)
    if not len(open_texts):
        return path

    # The longest texts first: at every step, those that still have words stand at the front.
    order = open_texts[np.argsort(-lengths[open_texts], kind="stable")]
    active = np.searchsorted(-lengths[order], -np.arange(lengths[order[0]]), "left")
    state, steps = np.zeros((len(order), scores.shape[1])), []
    for t, count in enumerate(active):
        now = state[:count]
        top = now.argmax(axis=1)
        changed = now[np.arange(count), top] - switch
        stay = now >= changed[:, None]
        steps.append((top, stay))
        state[:count] = np.where(stay, now, changed[:, None]) + scores[starts[order[:count]] + t]
    at = state.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        count, (top, stay) = active[t], steps[t]
        path[starts[order[:count]] + t] = at[:count]
        at[:count] = np.where(stay[np.arange(count), at[:count]], at[:count], top)
    return path


def label_texts(texts: list[str], model: LanguageModel, switch: float) -> tuple[list[str], list[float], pa.Array]:
    """Prevailing language, score and spans of each text."""
    found = [(words, model.word_scores(words)) for words in map(find_words, pieces(texts))]
    join = lambda part: np.concatenate([part(w) for w, _ in found]) if found else np.zeros(0, np.int64)
    text, start, end = join(lambda w: w.text), join(lambda w: w.start), join(lambda w: w.end)
    prevailing, score, span_ends = ["und"] * len(texts), [0.0] * len(texts), np.zeros(len(texts) + 1, np.int64)
    first = last = path = np.zeros(0, np.int64)
    if len(text) and model.languages:
        scores = np.concatenate([s for _, s in found])
        ends = np.append(np.flatnonzero(np.diff(text)) + 1, len(text))
        starts = np.concatenate([[0], ends[:-1]])
        path = best_path(scores, ends, switch)
        letters = np.add.reduceat((path[:, None] == np.arange(len(model.languages))) * (end - start)[:, None], starts, axis=0)
        main = letters.argmax(axis=1)
        agree = path == np.repeat(main, ends - starts)
        totals = np.add.reduceat(scores * agree[:, None], starts, axis=0)
        rival = np.exp(np.minimum(totals - totals[np.arange(len(main)), main][:, None], 50)).sum(axis=1)
        sure = letters.max(axis=1) / letters.sum(axis=1) / rival
        lettered = set(join(lambda w: w.lettered).tolist())
        for number, language, value in zip(text[starts].tolist(), main.tolist(), sure.tolist()):
            if number in lettered:
                prevailing[number], score[number] = model.languages[language], value
        new = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(path) != 0)])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text)) - 1
        np.add.at(span_ends, text[first] + 1, 1)
        path = path[first]
    spans = pa.StructArray.from_arrays(
        [pa.array(start[first], pa.int32()), pa.array(end[last], pa.int32()), pa.array([model.languages[p] for p in path.tolist()], pa.string())],
        ["start", "end", "lang"],
    )
    return prevailing, score, pa.ListArray.from_arrays(pa.array(np.cumsum(span_ends), pa.int32()), spans)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences and scripts of each language in the texts of one task; scripts follow the sequences."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for words in map(find_words, pieces([text.as_py()])):
                of = counts.setdefault(language, np.zeros(BUCKETS + OTHER_SCRIPT + 1, np.int64))
                of += np.bincount(words.grams, minlength=len(of))
                of[BUCKETS:] += np.bincount(words.script, words.end - words.start, OTHER_SCRIPT + 1).astype(np.int64)
    for language, of in counts.items():
        seen = np.flatnonzero(of)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(seen), pa.string()), "gram": seen, "n": of[seen]})


def even_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have about ``PIECE`` bytes together."""
    group = pc.cumulative_sum(pc.binary_length(batch.column("text")).cast(pa.int64())).to_numpy() // PIECE
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        if start < end:
            yield batch.slice(start, end - start)


def train_languages(spark: SparkSession, rows: DataFrame, max_texts: int = 1000, max_languages: int = 500) -> LanguageModel:
    """Learn each language from the ``max_texts`` of its ``rows`` (id, text, lang) with the smallest hash of their id.

    Counting is spread over the tasks; the driver holds one number per language and sequence. Of more than
    ``max_languages`` languages, those with fewest texts, then the last by name, are not learned.
    """
    ship_package(spark)
    ranked = rows.select("lang", F.struct(F.xxhash64("id").alias("hash"), "id").alias("place"))
    by_place = Window.partitionBy("lang").orderBy("place")
    sample = ranked.withColumn("n", F.row_number().over(by_place)).where(F.col("n") <= max_texts)
    last = sample.groupBy("lang").agg(F.max("n").alias("n"), F.max("place").alias("last")).orderBy(F.desc("n"), "lang").limit(max_languages).drop("n")
    chosen = rows.join(F.broadcast(last), "lang").where(F.struct(F.xxhash64("id").alias("hash"), "id") <= F.col("last"))
    counted = chosen.select("lang", "text").mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + OTHER_SCRIPT + 1))
    counts[np.searchsorted(languages, counted["lang"]) if languages else [], counted["gram"]] = counted["n"]
    grams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def every_fourth(doc_id: Column) -> Column:
    """One fourth of all ids, by checksum: never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    switch: float = 12.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``lang_pred``, ``score`` and ``spans`` (start, end, lang).

    Learns from the texts of rows that have an id and a language and are not held out, and predicts
    from the text alone. ``lang_pred`` is the language of most letters, the first by name on ties; ``score``
    is the share of its letters times how sure it is there. Texts that are null or hold no letter, and all texts
    when there is nothing to learn from, are ``und`` with score 0. Spans count characters. Repeated ids are judged
    row by row. An empty table gives an empty result.
    """
    id_ = F.col(id_col)
    rows = docs.select(id_.alias("id"), text_or_empty(F.col(text_col)).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    model = train_languages(spark, rows.where(~every_fourth(F.col("id")) & F.col("id").isNotNull() & F.col("lang").isNotNull()))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in even_parts(whole)):
            languages, scores, spans = label_texts(batch.column("text").to_pylist(), model, switch)
            columns = {"id": batch.column("id"), "held_out": batch.column("held_out"), "lang_pred": pa.array(languages, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(scores, pa.float64()), "spans": spans})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return rows.select("id", every_fourth(F.col("id")).alias("held_out"), "text").mapInArrow(labelled, schema).withColumnRenamed("id", id_col)
