"""Configuration and snapshot readers, transports and scans."""

from __future__ import annotations

import json

import pytest
from candleflow.operators.polls import flatten_snapshots, subscribed_series
from candleflow.sources.config import read_snapshot_json, read_subscription_file


def test_subscription_file_expands_to_series(spark, tmp_path):
    # made-up configuration: one symbol twice, a repeated size, a null size
    path = tmp_path / "params.json"
    path.write_text(json.dumps([
        {"symbol": "BTCUSD", "size": [1, 5, 5]},
        {"symbol": "ETHUSD", "size": [60, None]},
        {"symbol": "BTCUSD", "size": [60]},
    ]))
    series = subscribed_series(read_subscription_file(spark, str(path))).collect()
    got = sorted((r["symbol"], r["size"], r["topic"]) for r in series)
    assert got == [
        ("BTCUSD", 1, "ingestion_src_api_iq_BTCUSD_1_json"),
        ("BTCUSD", 5, "ingestion_src_api_iq_BTCUSD_5_json"),
        ("BTCUSD", 60, "ingestion_src_api_iq_BTCUSD_60_json"),
        ("ETHUSD", 60, "ingestion_src_api_iq_ETHUSD_60_json"),
    ]


def test_snapshot_json_map_flattens_oldest_first(spark, tmp_path):
    # made-up poll result with candles keyed by arbitrary strings
    poll = {
        "poll_id": 1, "symbol": "BTCUSD", "size": 60,
        "polled_at": "2024-01-01T00:02:00Z", "landed_at": "2024-01-01T00:02:01Z",
        "candles": {
            "b": {"id": 2, "from": "120", "to": "180", "open": 2.0},
            "a": {"id": 1, "from": "60", "to": "120", "open": 1.0},
        },
    }
    path = tmp_path / "polls.json"
    path.write_text(json.dumps(poll) + "\n")
    rows = flatten_snapshots(read_snapshot_json(spark, str(path))).collect()
    assert [(r["pos"], r["id"]) for r in rows] == [(1, 1), (2, 2)]
