"""Normalization of raw candle messages, byte for byte on hand-made payloads."""

from __future__ import annotations

import pytest

from candleflow.functions.schemas import PROCESSED_FIELDS
from candleflow.operators.normalize import normalize_messages, parse_candle_messages, split_rejects
from candleflow.plans import messages
from tests.frames import assert_same, spark_rows

TOPIC = "ingestion_src_api_iq_BTCUSD_60_json"

# Made-up payloads and the processed JSON each must give.
GOLDEN = [
    (
        '{"active_id":1,"size":60,"at":1704067207179575999,"from":1704067200,"to":1704067260,"id":28401120,'
        '"open":42000.5,"close":42001.25,"min":41999.0,"max":43210.123456,"ask":42001.5,"bid":42001.0,'
        '"volume":3,"phase":"T"}',
        '{"active_id":1,"timeframe":60,"executed_at":"2024-01-01T00:00:07.179Z","candle_from":"2024-01-01 00:00:00",'
        '"candle_to":"2024-01-01 00:01:00","period":28401120,"open":42000.5,"close":42001.25,"min":41999.0,'
        '"max":43210.125,"ask":42001.5,"bid":42001.0,"volume":3.0}',
    ),
    ("oops", "{}"),
    ("{}", "{}"),
    ('{"id":7}', '{"period":7}'),
    ('{"id":7,"extra":1}', '{"period":7}'),
    ('{"from":"1704067200"}', '{"candle_from":"2024-01-01 00:00:00"}'),
    ('{"id":7,"at":"x"}', '{"period":7}'),
    ('{"id":3000000000,"open":1.5}', '{"open":1.5}'),
    ('{"id":7,"open":"1.5"}', '{"period":7}'),
    ('{"open":0.00001}', '{"open":1.0E-5}'),
    ('{"id":7,"at":"1704067207179575999"}', '{"executed_at":"2024-01-01T00:00:07.179Z","period":7}'),
    ('{"id":7,"open":"NaN","close":1e39,"min":2.5}', '{"period":7,"min":2.5}'),
    ('{"id":7,"from":99999999999999}', '{"period":7}'),
    ('{"id":7} xx', "{}"),
    ('{"id":7} {"id":8}', "{}"),
    ('{"id":7,"more":{"a":{}}} ', '{"period":7}'),
    ("", "{}"),
    (None, "{}"),
]


def _messages(spark, values, topic=TOPIC):
    rows = [(None, None if v is None else v.encode(), topic, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    )


def test_golden_messages(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = normalize_messages(_messages(spark, [g[0] for g in GOLDEN])).collect()
    assert [r["value"] for r in out] == [g[1] for g in GOLDEN]
    assert {r["topic"] for r in out} == {"processed_src_api_iq_BTCUSD_60_json"}


def test_topic_pattern_is_anchored(spark):
    values = ['{"id":1}']
    df = _messages(spark, values, "x_ingestion_src_api_iq_BTCUSD_60_json").unionByName(
        _messages(spark, values, "ingest_src_api_iq_BTCUSD_60_json")
    )
    assert normalize_messages(df).count() == 0


def test_corrupt_text_kept_only_for_non_objects(spark):
    out = parse_candle_messages(_messages(spark, ["oops", '{"id":7,"open":"1.5"}', "", None, "[1]"])).collect()
    assert [r["corrupt"] for r in out] == ["oops", None, None, None, "[1]"]
    assert out[1]["id"] == 7 and out[1]["open"] is None


@pytest.mark.parametrize(
    "value, reason",
    [(None, "empty"), ("", "empty"), ("oops", "unparseable"), ('{"id":7}', "missing_field")],
)
def test_reject_reasons(spark, value, reason):
    accepted, rejects = split_rejects(_messages(spark, [value]))
    assert accepted.count() == 0
    assert [r["reason"] for r in rejects.collect()] == [reason]


def test_quarantine_publishes_every_clean_candle_once(spark, smallest, tmp_path):
    out = f"{tmp_path}/out"
    messages.quarantine_bad_messages(spark, smallest, out)
    accepted = messages.accepted_transport(out).read_batch(spark)
    assert accepted.count() == accepted.select("topic", "partition", "offset").distinct().count() > 0
    complete = messages.normalize_batch(spark, smallest).dropna(subset=PROCESSED_FIELDS).select("topic", "value").distinct()
    assert_same(accepted.select("topic", accepted["value"].cast("string")).distinct(), spark_rows(complete))
