"""Declared schemas, field rules and default thresholds shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a canonical market event, in contract order.
EVENT_FIELDS = (
    ("source", T.StringType()),
    ("event_type", T.StringType()),
    ("event_id", T.StringType()),
    ("event_ts", T.TimestampType()),
    ("market_id", T.StringType()),
    ("asset_id", T.StringType()),
    ("outcome", T.StringType()),
    ("price", T.DoubleType()),
    ("size", T.DoubleType()),
    ("side", T.StringType()),
)
EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_SCHEMA = _struct(EVENT_FIELDS)

# Contract constants: required fields in check order, allowed event types and sides.
REQUIRED_FIELDS = ("source", "event_type", "event_id", "event_ts", "market_id", "asset_id", "price")
EVENT_TYPES = ("trade", "quote", "book")
SIDES = ("buy", "sell")
MIN_EVENT_ID_LENGTH = 6

# Source name stamped on events normalised from the venue's market channel.
WS_SOURCE = "ws_market"

# Default detector and mart thresholds.
PRICE_RANGE_THRESHOLD = 0.15
COHERENCE_TOLERANCE = 0.03
VOLUME_Z_THRESHOLD = 3.0
MIN_VOLUME_HISTORY = 5
MIN_ANOMALY_BARS = 6
WINNING_PRICE = 0.99
WINDOW_DURATION = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WINDOW_SECONDS = 60
WATERMARK_DELAY = "2 minutes"
WATERMARK_SECONDS = 120
FLAGGED_RECENT_LIMIT = 200
DASHBOARD_LIMIT = 50
STALE_AFTER_SECONDS = 1800
RETENTION_DAYS = 5
REJECT_RATE_GOOD_BELOW = 0.02
AGREEMENT_GOOD_FROM = 0.99

# Landed lake zones.
VALID_SCHEMA = _struct(
    (
        ("event_id", T.StringType()),
        ("source", T.StringType()),
        ("event_type", T.StringType()),
        ("event_ts", T.TimestampType()),
        ("market_id", T.StringType()),
        ("asset_id", T.StringType()),
        ("outcome", T.StringType()),
        ("price", T.DoubleType()),
        ("size", T.DoubleType()),
        ("side", T.StringType()),
        ("event_date", T.DateType()),
    )
)
DLQ_SCHEMA = _struct(
    (
        ("raw_json", T.StringType()),
        ("reject_reason", T.StringType()),
        ("rejected_at", T.TimestampType()),
        ("rejected_date", T.DateType()),
    )
)
FLAGGED_SCHEMA = _struct(
    (
        ("asset_id", T.StringType()),
        ("market_id", T.StringType()),
        ("window_start", T.TimestampType()),
        ("window_end", T.TimestampType()),
        ("price_range", T.DoubleType()),
        ("volume", T.DoubleType()),
        ("tick_count", T.LongType()),
        ("rule", T.StringType()),
        ("window_date", T.DateType()),
    )
)
BURSTS_SCHEMA = _struct(
    (
        ("asset_id", T.StringType()),
        ("market_id", T.StringType()),
        ("window_start", T.TimestampType()),
        ("window_end", T.TimestampType()),
        ("volume", T.DoubleType()),
        ("volume_z", T.DoubleType()),
        ("rule", T.StringType()),
        ("window_date", T.DateType()),
    )
)
VOLUME_HISTORY_SCHEMA = _struct((("asset_id", T.StringType()), ("mu", T.DoubleType()), ("sigma", T.DoubleType())))
RESOLUTIONS_SCHEMA = _struct(
    (
        ("market_id", T.StringType()),
        ("asset_id", T.StringType()),
        ("outcome", T.StringType()),
        ("won", T.LongType()),
    )
)

# Landed upstream inputs.
FRAMES_SCHEMA = _struct(
    (
        ("frame_id", T.LongType()),
        ("conn_id", T.LongType()),
        ("received_at", T.TimestampType()),
        ("raw", T.StringType()),
    )
)
TOPIC_SCHEMA = _struct(
    (
        ("record_id", T.LongType()),
        ("topic_partition", T.IntegerType()),
        ("topic_offset", T.LongType()),
        ("record_key", T.StringType()),
        ("record_value", T.StringType()),
        ("broker_ts", T.TimestampType()),
    )
)
META_SCHEMA = _struct(
    (
        ("listing_id", T.LongType()),
        ("fetched_at", T.TimestampType()),
        ("payload", T.StringType()),
    )
)

# Frames and messages that the collector cannot use, with the JSON record the dead-letter topic carries.
INGEST_DLQ_SCHEMA = _struct(
    (
        ("frame_id", T.LongType()),
        ("msg_pos", T.IntegerType()),
        ("raw", T.StringType()),
        ("reject_reason", T.StringType()),
        ("record_value", T.StringType()),
    )
)

# Marts.
BARS_SCHEMA = _struct(
    (
        ("market_id", T.StringType()),
        ("asset_id", T.StringType()),
        ("minute", T.TimestampType()),
        ("ticks", T.LongType()),
        ("price_range", T.DoubleType()),
        ("volume", T.DoubleType()),
        ("last_price", T.DoubleType()),
    )
)
COHERENCE_SCHEMA = _struct(
    (
        ("market_id", T.StringType()),
        ("minute", T.TimestampType()),
        ("n_outcomes", T.LongType()),
        ("outcome_sum", T.DoubleType()),
        ("deviation", T.DoubleType()),
        ("is_incoherent", T.BooleanType()),
    )
)

VOLUME_ANOMALIES_SCHEMA = _struct(
    (
        ("market_id", T.StringType()),
        ("asset_id", T.StringType()),
        ("minute", T.TimestampType()),
        ("volume", T.DoubleType()),
        ("volume_z", T.DoubleType()),
        ("rule", T.StringType()),
    )
)
CALIBRATION_SCHEMA = _struct(
    (
        ("market_id", T.StringType()),
        ("asset_id", T.StringType()),
        ("outcome", T.StringType()),
        ("won", T.LongType()),
        ("final_price", T.DoubleType()),
        ("brier_score", T.DoubleType()),
    )
)
RECONCILIATION_SCHEMA = _struct(
    (
        ("asset_id", T.StringType()),
        ("minute", T.TimestampType()),
        ("in_stream", T.BooleanType()),
        ("in_batch", T.BooleanType()),
        ("reconciliation_status", T.StringType()),
    )
)
INGEST_SUMMARY_SCHEMA = _struct(
    (("valid_count", T.LongType()), ("dlq_count", T.LongType()), ("reject_rate", T.DoubleType()))
)
DEAD_LETTER_REASONS_SCHEMA = _struct((("reject_reason", T.StringType()), ("n", T.LongType())))
FLAGGED_RECENT_SCHEMA = _struct(
    (
        ("asset_id", T.StringType()),
        ("market_id", T.StringType()),
        ("window_start", T.TimestampType()),
        ("price_range", T.DoubleType()),
        ("volume", T.DoubleType()),
    )
)

# Zones by name, with the column that partitions them on disk.
ZONE_SCHEMAS = {
    "lake_valid": VALID_SCHEMA,
    "lake_dlq": DLQ_SCHEMA,
    "lake_flagged": FLAGGED_SCHEMA,
    "resolutions": RESOLUTIONS_SCHEMA,
    "ws_frames": FRAMES_SCHEMA,
    "event_topic": TOPIC_SCHEMA,
    "market_meta": META_SCHEMA,
    "price_minutely": BARS_SCHEMA,
    "coherence": COHERENCE_SCHEMA,
    "volume_anomalies": VOLUME_ANOMALIES_SCHEMA,
    "calibration": CALIBRATION_SCHEMA,
    "reconciliation": RECONCILIATION_SCHEMA,
    "ingest_summary": INGEST_SUMMARY_SCHEMA,
    "dead_letter_reasons": DEAD_LETTER_REASONS_SCHEMA,
    "flagged_recent": FLAGGED_RECENT_SCHEMA,
}
ZONE_PARTITION = {
    "lake_valid": "event_date",
    "lake_dlq": "rejected_date",
    "lake_flagged": "window_date",
}
