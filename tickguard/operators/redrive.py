"""Dead letters read again, with the leniency of the collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.functions import jsonvals as J
from tickguard.operators.contract import EVENT_COLUMNS, decode_events, field_as, gate_reason
from tickguard.operators.normalize import to_number


def _array_texts(text: Column) -> Column:
    """The elements of a text that is one whole JSON array, as JSON texts; null for any other text."""
    # In an array of its own, anything after the text's first value changes the length.
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), "array<array<string>>")
    elements = F.when(F.size(whole) == 2, F.get(whole, F.lit(0)))
    # The parser rewrites elements and takes strings out of their quotes. A single element is cut out as it stands instead,
    # and of several each is written from its parsed value, where the text has one (it has none with repeated keys).
    single = F.array(F.regexp_extract(text, r"(?s)^\s*\[(.*)\]\s*$", 1))
    several = F.transform(J.elements(J.parse(text)), lambda v: F.to_json(v))
    return F.when(F.size(elements) == 1, single).when(F.size(elements) > 1, F.coalesce(several, elements)).otherwise(elements)


def reread_dead_letters(dlq: DataFrame) -> DataFrame:
    """One row per record of each dead letter, judged anew by the stream gate: adds ``record_pos``, ``record`` and ``new_reason``.

    A letter that is a JSON array holds one record per element. Two repairs are made, and no others: a price or size written
    as decimal text is that number, and a time that cannot be read becomes the letter's ``rejected_at``. The stored
    reason plays no part. Repeated letters are judged one by one.
    """
    letter = F.struct("raw_json", "reject_reason", "rejected_at").alias("letter")
    texts = F.coalesce(_array_texts(F.col("raw_json")), F.array("raw_json"))
    records = dlq.select(letter, F.posexplode(texts).alias("record_pos", "record"))
    decoded = decode_events(records, "record", keep=("letter", "record_pos"))
    repairs = {name: F.coalesce(F.col(name), to_number(field_as(name, "string"))) for name in ("price", "size")}
    repairs["event_ts"] = F.coalesce("event_ts", "letter.rejected_at")
    repaired = decoded.select("letter", "record_pos", F.col("raw_json").alias("record"), *[repairs.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS])
    return repaired.select("letter.*", "record_pos", "record", *EVENT_COLUMNS, gate_reason().alias("new_reason"))


def landing_events(reread: DataFrame) -> DataFrame:
    """Records that pass now, as rows of the valid zone."""
    return reread.where(F.col("new_reason").isNull()).select(*EVENT_COLUMNS, F.to_date("event_ts").alias("event_date"))


def still_dead(reread: DataFrame) -> DataFrame:
    """Records that fail again, as dead letters with their new reason and the time of their first rejection."""
    dead = reread.where(F.col("new_reason").isNotNull())
    return dead.select(F.col("record").alias("raw_json"), F.col("new_reason").alias("reject_reason"), "rejected_at", F.to_date("rejected_at").alias("rejected_date"))


def redrive_report(reread: DataFrame) -> DataFrame:
    """Each record with its old and new reason; the repaired values of those that pass."""
    passes = F.col("new_reason").isNull()
    values = [F.when(passes, F.col(c)).alias(c) for c in ("event_ts", "price", "size")]
    return reread.select("raw_json", F.col("record_pos").cast("int").alias("record_pos"), "reject_reason", "rejected_at", "new_reason", *values)
