"""Schemas of the candle in its raw and processed forms."""

from __future__ import annotations



def ddl_fields(ddl: str) -> list[str]:
    """Field names of a flat DDL schema string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]

# The raw candle as the vendor sends it, in field order: the fixed read schema
# of every raw payload.
RAW_CANDLE_DDL = (
    "active_id INT, size INT, at STRING, from STRING, to STRING, id INT, "
    "open FLOAT, close FLOAT, min FLOAT, max FLOAT, ask FLOAT, bid FLOAT, "
    "volume FLOAT, phase STRING"
)
RAW_FIELDS = ddl_fields(RAW_CANDLE_DDL)

PRICE_FIELDS = ["open", "close", "min", "max", "ask", "bid"]

# The processed candle, in field order, as published on processed topics:
# raw field -> processed field.
PROCESSED_FROM_RAW = [
    ("active_id", "active_id"),
    ("size", "timeframe"),
    ("at", "executed_at"),
    ("from", "candle_from"),
    ("to", "candle_to"),
    ("id", "period"),
    ("open", "open"),
    ("close", "close"),
    ("min", "min"),
    ("max", "max"),
    ("ask", "ask"),
    ("bid", "bid"),
    ("volume", "volume"),
]
PROCESSED_FIELDS = [p for _, p in PROCESSED_FROM_RAW]

PROCESSED_CANDLE_DDL = (
    "active_id INT, timeframe INT, executed_at TIMESTAMP, candle_from STRING, "
    "candle_to STRING, period INT, open FLOAT, close FLOAT, min FLOAT, max FLOAT, "
    "ask FLOAT, bid FLOAT, volume FLOAT"
)

# Spark's Kafka envelope, also the layout of the file transport.
ENVELOPE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
ENVELOPE_FIELDS = ddl_fields(ENVELOPE_DDL)

# Serving table layout: processed candle with timestamp bounds plus series and day.
SERVING_FIELDS = [
    "symbol", "timeframe", "day", "active_id", "executed_at", "candle_from",
    "candle_to", "period", "open", "close", "min", "max", "ask", "bid", "volume",
]
