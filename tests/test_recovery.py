"""Lost messages, payload fields, chart candles and the serving chain on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from candleflow.functions.schemas import RAW_FIELDS
from candleflow.operators import charts, fields, recovery, serving
from candleflow.plans.recovery import correct_published_candles, republish_lost_candles
from candleflow.streaming.serve import serve_polled_candles

TOPIC = "ingestion_src_api_iq_BTCUSD_60_json"
ENVELOPE = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
START = dt.datetime(2024, 6, 3)


def feed_of(spark, values, topic=TOPIC, hours=0):
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode(), topic, 0, i, START + dt.timedelta(hours=i * hours), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_second_run_corrects_nothing(spark, sf001, tmp_path):
    assert correct_published_candles(spark, sf001, str(tmp_path)).count() > 0
    assert correct_published_candles(spark, sf001, str(tmp_path)).count() == 0


def test_serving_again_adds_nothing(spark, smallest, tmp_path):
    def counts():
        rows = serve_polled_candles(spark, smallest, str(tmp_path)).count()
        return rows, *(spark.read.parquet(f"{tmp_path}/{folder}").count() for folder in ("raw", "processed", "candles"))

    first = counts()
    assert first[0] > 0 and counts() == first


def test_serving_without_polls(spark, smallest, tmp_path):
    for name in ("poll_snapshots", "subscriptions"):
        spark.read.parquet(f"{smallest}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert serve_polled_candles(spark, str(tmp_path), f"{tmp_path}/out").collect() == []


def test_messages_are_read_if_committed_in_time(spark):
    # Made-up commits: each of the last two a day after a message, to the second.
    messages = feed_of(spark, ["{}"] * 40, hours=1)
    commits = [("g", TOPIC, 0, 2, START), ("g", TOPIC, 0, 4, START + dt.timedelta(hours=27)), ("g", TOPIC, 0, 9, START + dt.timedelta(hours=30)), ("g", TOPIC, 0, -1, START)]
    offsets = spark.createDataFrame(commits, "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP")
    late = spark.createDataFrame([("h", TOPIC, 7, 1, START)], offsets.schema)
    found = {r.group_id: tuple(r)[2:] for r in recovery.expired_unread(messages.union(messages), offsets.union(late)).collect()}
    # Messages 2 to 14 have expired; 3 and 6 to 8 were read in time.
    assert found == {"g": (0, 13, 9, 2, 14), "h": (0, 15, 15, 0, 14)}


def test_payload_fields_of_odd_json(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = ['{"id":1,"id":"x"}', '{"\\u0069d":null," id":[1]}', ' {"at":1e400,"":{}} ', "{}"]
    bad = [None, "", "[1]", '{"id":1} x', '{"id":1},{"id":2}', "{'id':1}", '{"id":NaN}', b'{"id":"\xff"}', '{"id":1']
    messages = feed_of(spark, good + bad)
    found = {(r.field, r.type): (r.n_messages, r.n_objects, r.known) for r in fields.payload_fields(messages.union(messages)).collect()}
    one = (1, 4, True)
    assert found == {("id", "string"): one, ("id", "null"): one, ("at", "number"): one, (" id", "array"): (1, 4, False), ("", "object"): (1, 4, False)}


def test_payload_fields_parse_each_text_once(spark):
    plan = fields.payload_fields(feed_of(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "parseJson" in line]
    # Spark shares equal parts of a step's expressions, but not within functions that take a lambda.
    assert len(steps) == 1 and "lambda" not in steps[0]


def test_payload_fields_leave_out_topics_without_objects(spark):
    texts = feed_of(spark, [None, "", "[1]", "7"], TOPIC.replace("BTC", "ETH"))
    found = fields.payload_fields(texts.union(feed_of(spark, [None, "x", '{"id":1}', '{"id":1}'])))
    assert [(r.topic, r.field, r.type, r.n_messages, r.n_objects) for r in found.collect()] == [(TOPIC, "id", "number", 2, 2)]


def test_indicators_do_not_depend_on_slices(spark):
    rows = [("A", 60, i, START + dt.timedelta(minutes=i * 50), float(i * i % 17), float(i % 5), float(20 + i % 3)) for i in range(200)]
    rows += [("B", 60, 1, START, 1.0, 1.0, 2.0), ("C", 60, 1, START, None, 1.0, 2.0)]
    current = spark.createDataFrame(rows, "symbol STRING, timeframe INT, period INT, candle_from TIMESTAMP, close DOUBLE, min DOUBLE, max DOUBLE")
    whole, cut = (sorted(charts.indicators(current, width=w).collect()) for w in (10_000, 25))
    assert whole == cut and len(whole) == 201
    last = [r[4:] for r in rows[180:200]]
    assert abs(whole[199].sma_20 - sum(r[0] for r in last) / 20) < 1e-9 and whole[199].rsi_14 is not None
    assert whole[18].sma_20 is None and whole[13].rsi_14 is None and whole[13].atr_14 is not None and whole[200].atr_14 is None


def test_breakouts_follow_one_position(spark):
    # Made-up candles whose minimum can lie above their maximum, so that some signal both ways.
    rng = random.Random(3)
    rows = [("A", 60, i, START + dt.timedelta(minutes=i), *(float(rng.randrange(12)) for _ in range(3))) for i in range(600)]
    current = spark.createDataFrame(rows, "symbol STRING, timeframe INT, period INT, candle_from TIMESTAMP, close DOUBLE, min DOUBLE, max DOUBLE")
    want, entry = [], None
    for i, (*_, close, _, _) in enumerate(rows):
        buy = i >= 3 and close > max(r[6] for r in rows[i - 3 : i])
        sell = i >= 2 and close < min(r[5] for r in rows[i - 2 : i])
        if entry is None and buy:
            entry = i
        elif entry is not None and sell:
            want.append((entry, i))
            entry = None
    want += [(entry, None)] if entry is not None else []
    found = charts.breakouts(current, rise=3, fall=2, width=50).collect()
    assert sorted((r.entry_period, r.exit_period) for r in found) == want and len(want) > 20


def test_types_of_known_fields_fit_one_number(spark):
    # Made-up fields: every known one, of all types in turn, and one that the schema lacks.
    given = [(name, fields.TYPE_NAMES[at % 6]) for at, name in enumerate(RAW_FIELDS)]
    rows = spark.createDataFrame([([*given, ("new", "null")],), (given[2:5],), ([],)], "shapes ARRAY<STRUCT<field: STRING, type: STRING>>")
    packed = rows.select(fields._known_types(F.col("shapes")).alias("known"))
    assert packed.schema["known"].dataType.simpleString() == "bigint"
    found = [[tuple(x) for x in r["back"]] for r in packed.select(fields._read_types(F.col("known")).alias("back")).collect()]
    assert found == [given, given[2:5], []]
