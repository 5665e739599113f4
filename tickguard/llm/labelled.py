"""Labelled rows for training: a held-out fold, and a sample of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """One fifth of all ids, by checksum: never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str, text_col: str) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the rows with the smallest hash of their id, so it is the same each time. Rows without id or label are left out.
    """
    usable = labels.where(~held_out(F.col(id_col)) & F.col(label).isNotNull() & F.col(id_col).isNotNull())
    sample = usable.select(id_col, F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    # The sample is bounded, so the texts need no shuffle. Of rows that repeat an id, one counts.
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(sample), id_col)
    return texts.groupBy(id_col).agg(F.min("text").alias("text"), F.max("label").alias("label")).select("text", "label")
