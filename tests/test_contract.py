"""The stream gate, the strict check and the schema audit."""

import json
import math

import pytest

from tickguard.operators import contract
from tickguard.schemas import TOPIC_SCHEMA

# Made-up records for the tests: one well-formed event and deliberately broken variants of it.
BASE = {"source": "replay", "event_type": "quote", "event_id": "9f00aa17", "event_ts": "2031-02-03T04:05:06+00:00",
        "market_id": "market-7", "asset_id": "token-71", "outcome": "Rain", "price": 0.25, "size": 8.5, "side": "sell"}
ABSENT = object()


def record(**changes):
    r = dict(BASE)
    for k, v in changes.items():
        if v is ABSENT:
            r.pop(k)
        else:
            r[k] = v
    return json.dumps(r)


CASES = [
    (record(), None, []),
    (record(price=ABSENT), "price outside [0,1]", ["missing required field: price"]),
    (record(price=1.4), "price outside [0,1]", ["price outside [0, 1]"]),
    (record(price=-0.1), "price outside [0,1]", ["price outside [0, 1]"]),
    (record(size=-5), "negative size", ["size is negative"]),
    (record(size=None), None, []),
    (record(event_type="explosion"), "bad event_type", ["event_type not in ['book', 'quote', 'trade']"]),
    (record(side="sideways"), None, ["side not in ['buy', 'sell']"]),
    (record(event_ts="2031-03-02T12:00:00Z"), None, []),
    (record(event_type=ABSENT), None, ["missing required field: event_type"]),
    (record(size="big"), None, ["size is not numeric"]),
    (record(price="0.5"), "price outside [0,1]", ["price is not numeric"]),
    (record(price=True), "price outside [0,1]", ["price is not numeric"]),
    (record(extra=1), None, []),
    ("[" + record() + "]", "bad event_id", ["record is not an object"]),
    (record(asset_id="\t"), None, ["asset_id is blank"]),
    (record(market_id="   "), "blank market_id", ["market_id is blank"]),
    (record(event_id="abcd"), "bad event_id", ["event_id too short"]),
    (record(event_ts="not-a-time"), "unparseable event_ts", ["event_ts is not a valid ISO-8601 datetime"]),
    (record(price=float("nan")), "price outside [0,1]", ["record is not an object"]),
    (record(size=float("nan")), None, ["record is not an object"]),
]


def topic(spark, values):
    return spark.createDataFrame([(i, 0, i, "", v, None) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_gate_and_strict_cases(spark):
    t = topic(spark, [c[0] for c in CASES])
    gate = {r.record_id: r.reject_reason for r in contract.reject_reason(contract.decode_events(t)).collect()}
    strict = {r.record_id: (r.valid, r.errors, r.reason) for r in contract.strict_validate(t).collect()}
    for i, (_, reason, errors) in enumerate(CASES):
        assert gate[i] == reason, (i, CASES[i][0])
        assert strict[i] == (not errors, errors, "; ".join(errors)), (i, CASES[i][0])


def test_decode_is_permissive_per_field(spark):
    t = topic(spark, [record(price="0.5", event_ts=1777913595), "not json", record(outcome=None),
                      record(event_ts="2031-03-02"), record(event_ts="2031-03-02T12:00:00"),
                      record(event_ts="2031-03-02T14:00:00.5+02:00"), record(price=float("nan"))])
    rows = {r.record_id: r for r in contract.decode_events(t).collect()}
    assert rows[0].price is None and rows[0].event_id == BASE["event_id"]
    assert str(rows[0].event_ts) == "2026-05-04 16:53:15"
    assert all(rows[1][c] is None for c in contract.EVENT_COLUMNS)
    assert rows[1].raw_json == "not json"
    assert rows[3].event_ts is None and rows[4].event_ts is None
    assert str(rows[5].event_ts) == "2031-03-02 12:00:00.500000"
    assert rows[6].price != rows[6].price and rows[6].event_id == BASE["event_id"]


def test_schema_audit(spark):
    values = [record(), record(extra=1, side="sideways"), "[1]", record(event_type=None, price=2, size=None),
              record(source=ABSENT, event_ts="2031-03-02 12:00:00")]
    got = sorted(
        (r.record_id, r.field or "", r.keyword) for r in contract.contract_violations(topic(spark, values)).collect()
    )
    assert got == sorted([
        (1, "extra", "additionalProperties"), (1, "side", "enum"), (2, "", "type"),
        (3, "event_type", "type"), (3, "event_type", "enum"), (3, "price", "maximum"),
        (4, "source", "required"), (4, "event_ts", "format"),
    ])


def test_disagreements_are_exactly_one_sided(spark, data_dir):
    t = spark.read.parquet(f"{data_dir}/odd/event_topic.parquet")
    rows = contract.gate_disagreements(t).collect()
    assert rows
    assert all((r.stream_reason is None) != (r.strict_reason is None) for r in rows)


def test_decoding_odd_json(spark):
    """Made-up odd records: what is not one JSON object gives nulls, and a wrong kind only its own field."""
    good = record()
    whole = [good, good + "  ", good + " junk", good + "," + good, good + "]", good[:-5], "[" + good + "]", "null", "", "3"]
    decoded = contract.decode_events(topic(spark, whole)).orderBy("record_id").collect()
    assert [r.event_id is not None for r in decoded] == [True, True] + [False] * 8
    assert all(r[c] is None for r in decoded[2:] for c in contract.EVENT_COLUMNS)

    kinds = [
        (record(market_id={"a": 1}), "market_id", None),
        (record(market_id=[]), "market_id", None),
        (record(market_id="{not json"), "market_id", "{not json"),
        (record(market_id='{"a":1}'), "market_id", '{"a":1}'),
        (record(market_id=71), "market_id", "71"),
        (record(price="NaN"), "price", None),
        (record(size="Infinity"), "size", None),
        (record(size="8.5"), "size", None),
    ]
    decoded = contract.decode_events(topic(spark, [k[0] for k in kinds])).orderBy("record_id").collect()
    assert [r[k[1]] for r, k in zip(decoded, kinds)] == [k[2] for k in kinds]
    assert all(r.event_id == BASE["event_id"] for r in decoded)
    nan = contract.decode_events(topic(spark, [record(price=float("nan"))])).first()
    assert math.isnan(nan.price) and nan.size == 8.5


def test_decoding_event_times(spark):
    cases = {
        "2031-02-03T04:05Z": "2031-02-03 04:05:00",
        "2031-02-03T04:05+01:00": "2031-02-03 03:05:00",
        "2031-02-03T04:05:06+0000": "2031-02-03 04:05:06",
        "2031-02-03T04:05:06.123456789Z": "2031-02-03 04:05:06.123456",
        "2031-02-03T04:05:06.5-03": "2031-02-03 07:05:06.5",
        1_900_000_000: "2030-03-17 17:46:40",
        "1900000000": None,
        10**17: None,
        "2031-02-30T04:05Z": None,
        "2031-02-03": None,
        "2031-02-03T04:05:06": None,
    }
    decoded = contract.decode_events(topic(spark, [record(event_ts=t) for t in cases]))
    times = decoded.orderBy("record_id").selectExpr("cast(event_ts as string) as t").collect()
    assert [r.t for r in times] == list(cases.values())
