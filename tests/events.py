"""Small canonical-event tables built inside tests."""

import datetime as dt

from tickguard.schemas import VALID_SCHEMA

T0 = dt.datetime(2031, 3, 2, 12, 0, 0)


# Made-up canonical events for the tests.
def ev(asset, seconds, price, *, market="m", event_type="quote", size=None, event_id=None, outcome=None):
    ts = T0 + dt.timedelta(seconds=seconds)
    eid = event_id or f"id{asset}{seconds:08.3f}{price}"
    return (eid, "ws_market", event_type, ts, market, asset, outcome, float(price),
            None if size is None else float(size), None, ts.date())


def valid(spark, rows):
    return spark.createDataFrame(rows, VALID_SCHEMA)
