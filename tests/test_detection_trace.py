"""New-candle detection on a hand-built trace of one series (made-up polls).

Each poll lists candle ids; the expected emissions follow the rule: an id is
new unless the series saw it earlier that day or the day before, and the
first poll of a day after a day without polls emits nothing.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from candleflow.operators import polls as poll_ops
from candleflow.streaming import detection
from candleflow.streaming import polls as stream_polls
from tests.detection_rows import POLL_DDL, candle
from tests.frames import assert_same, spark_rows

# (poll_id, day of January 2024, ids); the same ids repeat for a second series.
TRACE = [
    (1, 1, [1, 2, 3]),
    (2, 1, [1, 2, 3]),
    (3, 1, [2, 3, 4]),
    (4, 2, [2, 3, 4]),
    (5, 2, [3, 4, 5]),
    (6, 2, [3, 4, 5]),
    (7, 4, [5, 6, 7]),
    (8, 4, [6, 7, 8]),
]
FIRST_SEEN = {1: [1, 2, 3], 3: [4], 5: [5], 7: [5, 6, 7], 8: [8]}
EMITTED = {3: [4], 5: [5], 8: [8]}

_candle = candle


def _polls(spark, symbols=("BTCUSD", "ETHUSD")):
    rows = []
    for s_idx, symbol in enumerate(symbols):
        for poll_id, day, ids in TRACE:
            at = dt.datetime(2024, 1, day, 12, poll_id)
            rows.append((poll_id + 100 * s_idx, symbol, 60, at, at, [_candle(i, poll_id) for i in ids]))
    return spark.createDataFrame(rows, POLL_DDL)


def _subs(spark):
    return spark.createDataFrame([("BTCUSD", [60]), ("ETHUSD", [60, 60])], "symbol STRING, size ARRAY<INT>")


def _by_poll(rows) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in rows:
        out.setdefault(r["poll_id"] % 100, []).append(r["id"])
    return {k: sorted(v) for k, v in out.items()}


def test_first_sightings_follow_the_trace(spark):
    fresh = poll_ops.first_sightings(poll_ops.observations(_polls(spark, ("BTCUSD",)))).collect()
    assert _by_poll(fresh) == FIRST_SEEN


def test_detection_removes_cold_polls_per_series(spark):
    emitted = poll_ops.detect_new_candles(_polls(spark), _subs(spark)).collect()
    assert len(emitted) == 2 * sum(len(v) for v in EMITTED.values())
    for symbol in ("BTCUSD", "ETHUSD"):
        assert _by_poll([r for r in emitted if r["symbol"] == symbol]) == EMITTED


def test_first_version_wins(spark):
    emitted = poll_ops.detect_new_candles(_polls(spark, ("BTCUSD",)), _subs(spark)).collect()
    four = [r for r in emitted if r["id"] == 4][0]
    assert four["close"] == pytest.approx(1.0 + 3)


def test_only_keys_without_a_candle_get_a_poll_alone(spark):
    at = dt.datetime(2024, 1, 1)
    without_id = (*_candle(1, 0)[:5], None, *_candle(1, 0)[6:])
    lists = [[_candle(i, 0) for i in range(20)], [_candle(8, 0), _candle(16, 0)], [without_id], []]
    polls = spark.createDataFrame([(n, "BTCUSD", 60, at, at, candles) for n, candles in enumerate(lists)], POLL_DDL)
    rows = [(r["poll_id"], r["part"], r["id"]) for r in detection.polled_candles(polls).collect()]
    alone = [(1, part, None) for part in range(1, detection.PARTS)]
    assert sorted(rows, key=str) == sorted([(0, i % detection.PARTS, i) for i in range(20)] + [(1, 0, 8), (1, 0, 16), *alone], key=str)


def test_streamed_detection_keeps_missing_values(spark, tmp_path):
    """Made-up polls with null ids and values, one of which landed twice."""
    def odd(i, version):
        # Id 0 stands for a candle without an id; every third value is missing.
        return tuple(None if i == 0 and k == 5 or i % 3 == k % 3 and k not in (1, 5) else v for k, v in enumerate(_candle(i, version)))

    ids = {1: [1, 0], 2: [1, 2, 3, 4, 0], 3: [5, 4, 3, 5], 4: []}
    rows = [(n, "BTCUSD", 60, at := dt.datetime(2024, 1, 1, 12, n), at, [odd(i, n) for i in ids[n]]) for n in (1, 2, 2, 3, 4)]
    polls = spark.createDataFrame(rows, POLL_DDL)
    polls.write.parquet(f"{tmp_path}/poll_snapshots.parquet")
    _subs(spark).write.parquet(f"{tmp_path}/subscriptions.parquet")
    found = stream_polls.stream_new_candles(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert _by_poll(found.collect()) == {2: [2, 3, 4], 3: [5]}
    batch = poll_ops.detect_new_candles(polls, _subs(spark))
    columns = [c for c in found.columns if c in batch.columns]
    assert "active_id" in columns and "phase" in columns
    assert_same(found.select(*columns), spark_rows(batch.select(*columns)))
