"""Helpers over ``VARIANT`` values parsed from JSON text.

A parsed variant keeps the JSON kind of every value, which a typed ``from_json``
loses: it tells an absent key (SQL null) from a JSON null (variant null), a
number from numeric text, and a boolean from both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text: Column) -> Column:
    """JSON text to a variant; null for invalid JSON, NaN tokens and repeated keys."""
    return F.try_parse_json(text)


def member(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def kind(v: Column) -> Column:
    """JSON kind name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def as_text(v: Column) -> Column:
    """A scalar's text: strings as they are, numbers and booleans as JSON text."""
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def elements(v: Column) -> Column:
    """The elements of a JSON array as variants; null when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def keys(v: Column) -> Column:
    """The keys of a JSON object; null when ``v`` is not an object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
