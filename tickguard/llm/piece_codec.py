"""SentencePiece encoding and decoding for merge-type (BPE) models, exact and without a merge queue.

A merge-type encoding is the one sequence of pieces in which every two neighbours
are what merging their joint text again gives. So a text is encoded left to right: take
the longest piece that matches here (Aho-Corasick), check it against the piece before by merging the two
again, try the next shorter piece where they don't fit, and step back where none does. A bitfield keeps the
positions from which no continuation exists, so each is left once.

No piece has a space mark after another character, so the runs between space
marks are encoded apart, and each worker remembers those it has met.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.text import id_text, text_or_empty
from tickguard.llm.workers import ship_package

SPACE = "▁"
RUN = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Runs and pairs a worker remembers; beyond that it encodes new ones each time.
REMEMBERED = 400_000
#: Characters of the longest run that is remembered. In text without spaces, a run is a whole passage.
SHORT = 40


class PieceCodec:
    """Encodes and decodes with a merge-type model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.vocab_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)}
        self.byte_ids = {int(names[i][1:-1], 16): i for i in range(size) if lib.is_byte(i)}
        self.ids = {names[i]: i for i in range(size) if i not in special and not lib.is_byte(i)}
        self.scores = {name: lib.get_score(i) for name, i in self.ids.items()}
        if len(self.byte_ids) != 256 or any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("a model needs byte pieces, and no piece may have a space mark after another character")
        if lib.normalize(" \ufb01  b ") != f"{SPACE * 2}\ufb01{SPACE * 2}b{SPACE}":
            raise ValueError("models that normalise text or drop spaces are not supported")
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.bytes_of = [b"" if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.bytes_of[lib.unk_id()] = " \u2047 ".encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        # A piece that merging its own characters doesn't give never stands in an encoding.
        self.pieces = ahocorasick.Automaton()
        whole = {p for p in self.ids if self.merged(p) == [p]}
        for p in whole:
            self.pieces.add_word(p, len(p))
        self.pieces.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in whole), None) for p in whole}
        self.fits: dict[tuple[str, str], bool] = {}
        self.runs = _Runs(self)

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none is a piece; for short texts."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            known = self.merged(left + right) == [left, right]
            if len(self.fits) < REMEMBERED:
                self.fits[left, right] = known
        return known

    def _longest(self, text: str) -> list[str]:
        """The longest piece that starts at each position, or the bare character if no piece does."""
        best = list(text)
        for end, length in self.pieces.iter(text):
            start = end - length + 1
            if length > len(best[start]):
                best[start] = text[start : end + 1]
        return best

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary stand alone."""
        longest, failed = self._longest(text), 0
        tokens: list[str] = []
        at, piece = 0, longest[0] if text else None
        while piece is not None:
            before = tokens[-1] if tokens else None
            while piece is not None and (
                failed >> (at + len(piece)) & 1 or before is not None and not self.compatible(before, piece)
            ):
                piece = self.shorter.get(piece)
            if piece is not None:
                tokens.append(piece)
                at += len(piece)
                piece = longest[at] if at < len(text) else None
            else:  # nothing that starts here follows on: go back and try the piece before again, shorter
                failed |= 1 << at
                piece = tokens.pop()
                at -= len(piece)
        return tokens

    def encode(self, text: str) -> bytes:
        """Ids with the begin and end ids, as little-endian unsigned 32-bit integers."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        ids = b"".join(map(self.runs.__getitem__, RUN.findall(marked)))
        return self.begin.to_bytes(4, "little") + ids + self.end.to_bytes(4, "little")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids: control pieces give nothing, and the space put before the text goes."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class _Runs(dict):
    """Ids of each run of text met so far."""

    def __init__(self, codec: PieceCodec):
        self.codec = codec

    def __missing__(self, run: str) -> bytes:
        codec = self.codec
        ids = []
        for piece in codec.split(run):
            ids += [codec.ids[piece]] if piece in codec.ids else [codec.byte_ids[b] for b in piece.encode()]
        packed = np.array(ids, "<u4").tobytes()
        if len(run) <= SHORT and len(self) < REMEMBERED:
            self[run] = packed
        return packed


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(
    spark: SparkSession, docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per row of ``docs``: id, ``ids`` (unless ``with_ids`` is false), ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    ``model`` is the content of a model file. Ids begin and end with the model's begin
    and end ids. ``ids_sha256`` is over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the text they decode to. A null text counts as empty; other columns are not read.
    """
    ship_package(spark)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch[at : at + 256], []
                for text in part["text"]:
                    packed = codec.encode(text)
                    ids = np.frombuffer(packed, "<u4")
                    decoded = codec.decode(ids.tolist()).encode("utf-8")
                    digests = hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()
                    rows.append((ids.astype("i4") if with_ids else None, len(ids), *digests))
                out = pd.DataFrame(rows, columns=["ids", "n_tokens", "ids_sha256", "decoded_sha256"], dtype=object)
                out.insert(0, "id", part["id"].to_numpy())
                yield out if with_ids else out.drop(columns="ids")

    source = docs.select(id_text(id_col), text_or_empty(F.col(text_col)).alias("text"))
    ids = "ids array<int>, " if with_ids else ""
    found = source.mapInPandas(encoded, f"id string, {ids}n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
