"""The event contract: decoding topic records, the stream gate, the strict check and the schema audit.

Three checks exist on purpose and are kept apart:

* ``reject_reason`` is the lenient gate the stream applies. It reports the first
  failing rule only and, by design, does not look at ``source`` or ``side``.
* ``strict_validate`` collects every error of a record, judging JSON kinds, so a
  numeric string is not a number and a missing type is an error.
* ``contract_violations`` audits records against the published JSON Schema,
  one row per broken keyword, including keys the schema does not allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickguard.functions import jsonvals as J
from tickguard.schemas import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    EVENT_TYPES,
    MIN_EVENT_ID_LENGTH,
    REQUIRED_FIELDS,
    SIDES,
)

# Gate reasons, one per rule, in the order the gate tries them.
BAD_EVENT_ID = "bad event_id"
BAD_EVENT_TYPE = "bad event_type"
UNPARSEABLE_TS = "unparseable event_ts"
BLANK_MARKET = "blank market_id"
BLANK_ASSET = "blank asset_id"
PRICE_OUTSIDE = "price outside [0,1]"
NEGATIVE_SIZE = "negative size"


# Event times on the topic: ISO-8601 date-times to the minute or finer, with a UTC offset or Z.
EVENT_TS_SHAPE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$"
# Epoch seconds of the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_NUMBERS = ("price", "size")
# As the event schema, but event times stay text until their form is checked.
_PARSED = T.ArrayType(
    T.StructType([T.StructField(f.name, T.StringType() if f.name == "event_ts" else f.dataType) for f in EVENT_SCHEMA])
)


def field_as(name: str, kind: str) -> Column:
    """One field of the record read again as another type: null when its JSON value is of another kind."""
    return F.from_json("raw_json", f"{name} {kind}").getField(name)


def _scalar_text(name: str) -> Column:
    """A text field, unless its value is a JSON object or array (text may well start with a bracket too)."""
    text = F.col(f"_event.{name}")
    nested = F.coalesce(field_as(name, "map<string,string>").isNotNull() | field_as(name, "array<string>").isNotNull(), F.lit(False))
    return F.when(F.substring(text, 1, 1).isin("{", "[") & nested, F.lit(None)).otherwise(text)


def _unquoted_number(name: str) -> Column:
    """A number field. The parser also takes the strings "NaN" and "Infinity" for numbers; those are null here.

    Read as text, a bare NaN token keeps quotes around it and a string loses them.
    """
    number = F.col(f"_event.{name}")
    special = F.isnan(number) | (F.abs(number) == float("inf"))
    return F.when(special & ~field_as(name, "string").startswith('"'), F.lit(None)).otherwise(number)


def _event_time(name: str) -> Column:
    text = F.col(f"_event.{name}")
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6))
    )
    epoch = field_as(name, "bigint")
    return F.when(text.rlike(EVENT_TS_SHAPE), with_seconds.try_cast("timestamp")).when(
        text.rlike(r"^-?\d+$") & epoch.between(*EPOCH_RANGE), epoch.cast("timestamp")
    )


def decode_events(records: DataFrame, value_col: str = "record_value", keep=("record_id",)) -> DataFrame:
    """Parse each record's JSON text into the ten canonical fields, keeping the text as ``raw_json``.

    Parsing is permissive: a field that is absent, null or of the wrong kind is
    null while the others still count. Text that is not one whole JSON object
    (cut off, followed by more text, an array) gives ten nulls. ``event_ts``
    must be an ISO date-time with an offset (a date alone or a time without
    offset reads as null); a JSON integer reads as epoch seconds.
    """
    # The parser stops at the end of the first value. Inside an array, anything after the
    # record breaks the array or changes its length.
    parsed = F.from_json(F.concat(F.lit("["), F.col(value_col), F.lit(",null]")), _PARSED)
    fields = {"event_ts": _event_time} | dict.fromkeys(_NUMBERS, _unquoted_number)
    decoded = F.struct(*[fields.get(c, _scalar_text)(c).alias(c) for c in EVENT_COLUMNS])
    # The fields leave through a generator, as later filters and projections would otherwise each repeat the parsing.
    return (
        records.select(*keep, F.col(value_col).alias("raw_json"), parsed.alias("_events"))
        .select(*keep, "raw_json", F.when(F.size("_events") == 2, F.get("_events", F.lit(0))).alias("_event"))
        .select(*keep, "raw_json", F.inline(F.array(decoded)))
    )


def _passes() -> dict[str, Column]:
    """What each gate rule asks of a decoded event, by its reject reason, in the order the rules apply.

    A test that is null (an unknown type is allowed, as is a missing size) does not reject. NaN
    compares above every number, so a NaN price is outside the range and a NaN size is not negative.
    """
    given = lambda name: F.coalesce(F.trim(F.col(name)) != "", F.lit(False))  # trims spaces only: a tab passes
    return {
        BAD_EVENT_ID: F.coalesce(F.length("event_id"), F.lit(0)) >= MIN_EVENT_ID_LENGTH,
        BAD_EVENT_TYPE: F.col("event_type").isin(*EVENT_TYPES),
        UNPARSEABLE_TS: F.col("event_ts").isNotNull(),
        BLANK_MARKET: given("market_id"),
        BLANK_ASSET: given("asset_id"),
        PRICE_OUTSIDE: F.coalesce(F.col("price").between(0, 1), F.lit(False)),
        NEGATIVE_SIZE: F.col("size") >= 0,
    }


def gate_reason() -> Column:
    """First gate rule that a decoded event breaks, or null when it passes."""
    return F.coalesce(*[F.when(~test, F.lit(reason)) for reason, test in _passes().items()])


def reject_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failing gate rule, or null."""
    return decoded.withColumn("reject_reason", gate_reason())


def valid_events(checked: DataFrame) -> DataFrame:
    """Rows that passed the gate: the ten fields plus ``event_date``, the UTC date of ``event_ts``."""
    return checked.where(F.col("reject_reason").isNull()).select(
        *EVENT_COLUMNS, F.to_date("event_ts").alias("event_date")
    )


def dead_letters(checked: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rows that failed the gate, with their text, reason and processing time.

    ``clock`` defaults to ``current_timestamp()``, which a streaming query
    evaluates once per micro-batch, so one batch shares one ``rejected_at``.
    """
    at = clock if clock is not None else F.current_timestamp()
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .select("raw_json", "reject_reason", at.cast("timestamp").alias("rejected_at"))
        .withColumn("rejected_date", F.to_date("rejected_at"))
    )


def stage_events(valid: DataFrame) -> DataFrame:
    """The typed staging view of the valid zone the marts read: ten fields, no filtering."""
    return valid.select(
        "event_id",
        "source",
        "event_type",
        F.col("event_ts").cast("timestamp").alias("event_ts"),
        "market_id",
        "asset_id",
        "outcome",
        F.col("price").cast("double").alias("price"),
        F.col("size").cast("double").alias("size"),
        "side",
    )


# Strict check ---------------------------------------------------------------

# White space as Python's str.strip() sees it.
_PY_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Extended ISO-8601 date, optional time (any one separator) and UTC offset; "Z" stands for +00:00.
_ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(.([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d([.,]\d{1,6})?)?)?"
    r"(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?)?)?$"
)
# RFC 3339 date-time, as JSON Schema's "date-time" format requires.
_RFC3339 = (
    r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])[Tt]([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)"
    r"(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)$"
)


def _valid_calendar_date(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


def _py_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(_PY_SPACE)) == ""


NUMERIC_FIELDS = ("price", "size")
TEXT_FIELDS = ("source", "event_type", "event_id", "event_ts", "market_id", "asset_id", "side")


def record_facts(records: DataFrame, value_col: str = "record_value", keep=("record_id",)) -> DataFrame:
    """Parse each record once and expose, per contract field, its JSON facts as columns.

    For each field ``f``: ``f__v`` (the value as a variant, SQL null when the key
    is absent) and ``f__kind`` (JSON kind name); ``f__text`` for the fields
    whose text is checked and ``f__num`` for price and size. Also ``_object``
    and ``_keys`` for the record. Each fact is computed once per
    row and the checks below only read columns, which keeps the error
    expressions small enough for code generation.
    """
    parsed = records.select(*keep, J.parse(F.col(value_col)).alias("_v"))
    members = parsed.select(
        *keep,
        J.keys(F.col("_v")).alias("_keys"),
        *[J.member(F.col("_v"), f).alias(f"{f}__v") for f in EVENT_COLUMNS],
    )
    kinds = members.select(
        *keep, "_keys", *[c for f in EVENT_COLUMNS for c in (f"{f}__v", J.kind(F.col(f"{f}__v")).alias(f"{f}__kind"))]
    )
    facts = []
    for f in EVENT_COLUMNS:
        x, k = F.col(f"{f}__v"), F.col(f"{f}__kind")
        facts += [x, k]
        if f in TEXT_FIELDS:
            facts.append(J.as_text(x).alias(f"{f}__text"))
        if f in NUMERIC_FIELDS:
            # Only numbers are read as doubles: a failed cast from text is the slow path.
            facts.append(F.when(k.rlike(J.NUMBER_KINDS), J.as_double(x)).alias(f"{f}__num"))
    return kinds.select(*keep, F.col("_keys").isNotNull().alias("_object"), "_keys", *facts)


def messages_where(pairs) -> Column:
    """``array<string>`` of the messages whose condition holds, in order.

    Nulls are dropped with ``array_except`` (the messages are distinct) rather
    than ``array_compact``, a higher-order function that would take the
    projection out of whole-stage code generation.
    """
    return F.array_except(
        F.array(*[F.when(cond, F.lit(msg)) for cond, msg in pairs]), F.array(F.lit(None).cast("string"))
    )


def _present(f: str) -> Column:
    return F.col(f"{f}__v").isNotNull()


def _json_null(f: str) -> Column:
    return F.coalesce(F.col(f"{f}__kind") == "VOID", F.lit(False))


def _str(f: str) -> Column:
    return F.coalesce(F.col(f"{f}__kind") == "STRING", F.lit(False))


def _num(f: str) -> Column:
    return F.coalesce(F.col(f"{f}__kind").rlike(J.NUMBER_KINDS), F.lit(False))


def _text_of(f: str) -> Column:
    return F.col(f"{f}__text")


def _num_of(f: str) -> Column:
    return F.col(f"{f}__num")


def strict_error_list() -> Column:
    """Every contract error of a record, in check order, from ``record_facts`` columns."""
    missing = {f: ~_present(f) | _json_null(f) for f in REQUIRED_FIELDS}
    stage2 = messages_where([(missing[f], f"missing required field: {f}") for f in REQUIRED_FIELDS])

    def string_blank(name: str) -> Column:
        return _str(name) & _py_blank(_text_of(name))

    ts_text = _text_of("event_ts")
    shaped = _str("event_ts") & F.replace(ts_text, F.lit("Z"), F.lit("+00:00")).rlike(_ISO_DATETIME)
    ts_ok = F.when(shaped, _valid_calendar_date(ts_text)).otherwise(F.lit(False))
    size_given = _present("size") & ~_json_null("size")
    side_given = _present("side") & ~_json_null("side")
    types_sorted = "[" + ", ".join(f"'{t}'" for t in sorted(EVENT_TYPES)) + "]"
    sides_sorted = "[" + ", ".join(f"'{s}'" for s in sorted(SIDES)) + "]"

    price_bad = (_num_of("price") < 0) | (_num_of("price") > 1)
    stage3 = messages_where([
        (string_blank("source"), "source is blank"),
        (~(_str("event_type") & _text_of("event_type").isin(*EVENT_TYPES)), f"event_type not in {types_sorted}"),
        (F.length(_text_of("event_id")) < MIN_EVENT_ID_LENGTH, "event_id too short"),
        (~ts_ok, "event_ts is not a valid ISO-8601 datetime"),
        (string_blank("market_id"), "market_id is blank"),
        (string_blank("asset_id"), "asset_id is blank"),
        (~_num("price"), "price is not numeric"),
        (_num("price") & price_bad, "price outside [0, 1]"),
        (size_given & ~_num("size"), "size is not numeric"),
        (size_given & _num("size") & (_num_of("size") < 0), "size is negative"),
        (side_given & ~(_str("side") & _text_of("side").isin(*SIDES)), f"side not in {sides_sorted}"),
    ])
    return (
        F.when(~F.col("_object"), F.array(F.lit("record is not an object")))
        .when(F.size(stage2) > 0, stage2)
        .otherwise(stage3)
    )


def strict_validate(records: DataFrame, value_col: str = "record_value", keep=("record_id",)) -> DataFrame:
    """Judge each record against the full contract: ``valid``, all ``errors`` and ``reason`` (errors joined by '; ')."""
    return (
        record_facts(records, value_col, keep)
        .select(*keep, strict_error_list().alias("errors"))
        .select(*keep, (F.size("errors") == 0).alias("valid"), "errors", F.array_join("errors", "; ").alias("reason"))
    )


# Schema audit ---------------------------------------------------------------

VIOLATION = "array<struct<field:string,keyword:string>>"


def _violations_where(checks) -> Column:
    found = F.array(
        *[
            F.when(cond, F.struct(F.lit(field).cast("string").alias("field"), F.lit(kw).alias("keyword")))
            for cond, field, kw in checks
        ]
    )
    return F.array_except(found, F.array(F.lit(None).cast("struct<field:string,keyword:string>")))


def violation_list() -> Column:
    """Broken JSON Schema keywords of a record as ``array<struct<field, keyword>>``, from ``record_facts`` columns."""
    checks = [(~_present(f), f, "required") for f in REQUIRED_FIELDS]
    for f, min_len in (("source", 1), ("event_id", MIN_EVENT_ID_LENGTH), ("market_id", 1), ("asset_id", 1)):
        checks.append((_present(f) & ~_str(f), f, "type"))
        checks.append((_str(f) & (F.length(_text_of(f)) < min_len), f, "minLength"))
    ts_text = _text_of("event_ts")
    rfc = F.when(ts_text.rlike(_RFC3339), _valid_calendar_date(ts_text)).otherwise(F.lit(False))
    checks += [
        (_present("event_type") & ~_str("event_type"), "event_type", "type"),
        (_present("event_type") & ~(_str("event_type") & _text_of("event_type").isin(*EVENT_TYPES)), "event_type", "enum"),
        (_present("event_ts") & ~_str("event_ts"), "event_ts", "type"),
        (_str("event_ts") & ~rfc, "event_ts", "format"),
        (_present("outcome") & ~(_str("outcome") | _json_null("outcome")), "outcome", "type"),
        (_present("price") & ~_num("price"), "price", "type"),
        (_num("price") & (_num_of("price") < 0), "price", "minimum"),
        (_num("price") & (_num_of("price") > 1), "price", "maximum"),
        (_present("size") & ~(_num("size") | _json_null("size")), "size", "type"),
        (_num("size") & (_num_of("size") < 0), "size", "minimum"),
        (_present("side") & ~(_str("side") | _json_null("side")), "side", "type"),
        (_present("side") & ~(_json_null("side") | (_str("side") & _text_of("side").isin(*SIDES))), "side", "enum"),
    ]
    extra = F.array_except(F.col("_keys"), F.array(*[F.lit(c) for c in EVENT_COLUMNS]))
    extra_rows = F.arrays_zip(extra, F.array_repeat(F.lit("additionalProperties"), F.size(extra))).cast(VIOLATION)
    not_object = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("type").alias("keyword")))
    return F.when(~F.col("_object"), not_object).otherwise(F.concat(_violations_where(checks), extra_rows))


def contract_violations(records: DataFrame, value_col: str = "record_value", keep=("record_id",)) -> DataFrame:
    """One row per record and broken schema keyword: ``field`` (null for a non-object) and ``keyword``."""
    return record_facts(records, value_col, keep).select(*keep, F.inline(violation_list()))


def gate_disagreements(records: DataFrame, value_col: str = "record_value", key: str = "record_id") -> DataFrame:
    """Records that exactly one of the stream gate and the strict check rejects.

    Both checks are evaluated in one projection over the same scan, so no join
    or shuffle is needed.
    """
    checked = reject_reason(decode_events(records, value_col, keep=(key,)))
    facts = record_facts(checked.select(key, "reject_reason", "raw_json"), "raw_json", keep=(key, "reject_reason"))
    judged = facts.select(key, F.col("reject_reason").alias("stream_reason"), strict_error_list().alias("errors"))
    row = F.struct(
        F.col(key).alias(key),
        F.col("stream_reason"),
        F.when(F.size("errors") > 0, F.array_join("errors", "; ")).alias("strict_reason"),
    )
    # A generator rather than a filter: Catalyst would push a filter below the
    # projections and evaluate both checks a second time inside it.
    disagree = F.col("stream_reason").isNotNull() != (F.size("errors") > 0)
    one = F.array(row)
    return judged.select(F.inline(F.when(disagree, one).otherwise(F.slice(one, 1, 0))))
