"""Detection of new candles on Spark's keyed state, which timers clear day by day.

A candle's id is new on a day if its series didn't show it earlier that day or
on the day before, and the first poll of a day without polls on the day before
publishes nothing. So the sightings of a day, with its first poll, decide that
day and the next, whatever the order in which polls land. The state of a key
holds them by day; a timer drops a day once it is older than the day before
the watermark's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from candleflow.functions.topics import topic_name
from candleflow.operators.polls import CANDLE_VALUE_FIELDS, NEW_CANDLE_COLUMNS, at_number

#: How long after a newer poll one may still land.
LATENESS = "1 day"
#: Keys that share the candles of a series, so that a hot series spreads over tasks.
PARTS = 8
_KEY = ["symbol", "size", "part"]
# Python workers can't take columns named from and to.
_RENAMED = {"from": "starts", "to": "ends"}
_VALUES = "active_id INT, at STRING, starts STRING, ends STRING, open FLOAT, close FLOAT, min FLOAT, max FLOAT, ask FLOAT, bid FLOAT, volume FLOAT, phase STRING"
_SIGHTING = f"polled_at BIGINT, poll_id BIGINT, at_num BIGINT, pos INT, {_VALUES}"
_COLUMNS = [c.split()[0] for c in _SIGHTING.split(", ")]
CHANGES = f"symbol STRING, size INT, id INT, change INT, {_SIGHTING}"
_DAY_US = 86_400_000_000
_LAST = 2**63 - 1

Sightings = dict[int, tuple]


def emitted(day: tuple | None, before: tuple | None) -> Sightings:
    """The candles that a day's polls publish: (first poll, sightings) of that day and of the day before."""
    if day is None:
        return {}
    first, sightings = day
    seen = before[1] if before else {}
    return {i: s for i, s in sightings.items() if i not in seen and (before or s[:2] != first)}


def _without_missing(sighting: list) -> tuple:
    """A sighting from pandas with None for missing values, for which its columns hold integers as floats."""
    return tuple(None if pd.isna(v) else int(v) if c == "active_id" else v for c, v in zip(_COLUMNS, sighting))


class DetectNewCandles(StatefulProcessor):
    """Keeps each day's first poll and first sightings; yields what a batch adds and takes back."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        sightings = f"ARRAY<STRUCT<id: INT, {_SIGHTING.replace(' ', ': ').replace(',: ', ', ')}>>"
        self.days = handle.getMapState("days", "day INT", f"polled_at BIGINT, poll_id BIGINT, sightings {sightings}")

    def _load(self, day: int) -> tuple | None:
        held = self.days.getValue((day,))
        if held is None:
            return None
        polled_at, poll_id, sightings = held
        return (polled_at, poll_id), {s[0]: tuple(s[1:]) for s in sightings}

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        new: dict[int, tuple] = {}
        for frame in rows:
            for i, *sighting in zip(*[frame[c].tolist() for c in ("id", *_COLUMNS)]):
                first, sightings = new.setdefault(sighting[0] // _DAY_US, ((_LAST, _LAST), {}))
                if tuple(sighting[:2]) < first:
                    new[sighting[0] // _DAY_US] = tuple(sighting[:2]), sightings
                if not pd.isna(i) and (i not in sightings or tuple(sighting[:4]) < sightings[i][:4]):
                    sightings[int(i)] = _without_missing(sighting)
        around = {d + k for d in new for k in (-1, 0, 1)}
        before = {d: self._load(d) for d in around}
        after = dict(before)
        for day, (first, sightings) in new.items():
            held = before[day] or ((_LAST, _LAST), {})
            merged = dict(held[1])
            for i, s in sightings.items():
                if i not in merged or s[:4] < merged[i][:4]:
                    merged[i] = s
            after[day] = min(first, held[0]), merged
            self.days.updateValue((day,), (*after[day][0], [(i, *s) for i, s in merged.items()]))
            if before[day] is None:
                self.handle.registerTimer((day + 2) * _DAY_US // 1000)
        changes = []
        for day in {d + k for d in new for k in (0, 1)}:
            old, now = (emitted(x.get(day), x.get(day - 1)) for x in (before, after))
            changes += [(i, -1, *s) for i, s in old.items() if now.get(i, ())[:2] != s[:2]]
            changes += [(i, 1, *s) for i, s in now.items() if old.get(i, ())[:2] != s[:2]]
        if changes:
            yield pd.DataFrame([(key[0], key[1], *c) for c in changes], columns=["symbol", "size", "id", "change", *_COLUMNS])

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self.days.removeKey((expiredTimerInfo.getExpiryTimeInMs() * 1000 // _DAY_US - 2,))
        return iter([])


def polled_candles(polls: DataFrame) -> DataFrame:
    """Candles of polls, dealt over ``PARTS`` keys of their series by id.

    Each key sees the times of all polls of the series: where a poll has no
    candle for a key, it gets a row without a candle.
    """
    values = polls.schema["candles"].dataType.elementType
    seen = F.transform(
        F.filter("candles", lambda c: c["id"].isNotNull()),
        lambda c, k: F.struct(F.pmod(c["id"], F.lit(PARTS)).alias("part"), c["id"].alias("id"), F.coalesce(at_number(c["at"]), F.lit(_LAST)).alias("at_num"), k.alias("pos"), *[c[f].alias(_RENAMED.get(f, f)) for f in CANDLE_VALUE_FIELDS]),
    )
    nothing = [F.lit(None).cast(values[f].dataType).alias(_RENAMED.get(f, f)) for f in CANDLE_VALUE_FIELDS]
    times = F.transform(
        F.array_except(F.sequence(F.lit(0), F.lit(PARTS - 1)), F.col("seen")["part"]),
        lambda part: F.struct(part.alias("part"), F.lit(None).cast("int").alias("id"), F.lit(_LAST).alias("at_num"), F.lit(0).alias("pos"), *nothing),
    )
    rows = polls.withColumn("seen", seen).where(F.size("seen") > 0)
    rows = rows.select("symbol", "size", "polled_at", "poll_id", F.explode(F.concat("seen", times)).alias("c"))
    return rows.select(*_KEY[:2], "c.part", F.col("polled_at").alias("time"), F.unix_micros("polled_at").alias("polled_at"), "poll_id", *[F.col("c")[f].alias(f) for f in ("id", *_COLUMNS[2:])])


def detection_changes(polls: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Candles that streamed polls newly publish (``change`` 1) or take back (-1).

    Only a poll that lands after a later one can take something back.
    """
    keyed = polled_candles(polls.withWatermark("polled_at", lateness))
    return keyed.groupBy(*_KEY).transformWithStateInPandas(DetectNewCandles(), CHANGES, "Append", "EventTime")


def with_topics(changes: DataFrame) -> DataFrame:
    """Changes with the topic and columns of published candles."""
    rows = changes.withColumn("topic", topic_name(F.col("symbol"), F.col("size"))).withColumn("polled_at", F.timestamp_micros("polled_at"))
    return rows.withColumnsRenamed({new: old for old, new in _RENAMED.items()}).select(*NEW_CANDLE_COLUMNS, "change")
