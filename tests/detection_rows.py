"""Made-up poll rows shared by the detection and streaming tests."""

from __future__ import annotations

POLL_DDL = (
    "poll_id BIGINT, symbol STRING, size INT, polled_at TIMESTAMP, landed_at TIMESTAMP, "
    "candles ARRAY<STRUCT<active_id INT, size INT, at STRING, from STRING, to STRING, id INT, open FLOAT, "
    "close FLOAT, min FLOAT, max FLOAT, ask FLOAT, bid FLOAT, volume FLOAT, phase STRING>>"
)


def candle(i: int, version: int) -> tuple:
    """A made-up one-minute candle with id ``i``; ``version`` moves its close and ``at``."""
    return (1, 60, str(1_704_067_200_000_000_000 + version), str(60 * i), str(60 * i + 60), i,
            1.0, 1.0 + version, 0.5, 2.0, 1.1, 1.0, 3.0, "T")
