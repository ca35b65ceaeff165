"""Streams without a fixed result, checked against batch results and a restart trace."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from candleflow.operators.polls import observations
from candleflow.plans import trades
from candleflow.sources import tables
from candleflow.streaming import candles as stream_candles
from tests.detection_rows import POLL_DDL


def test_live_candles_equal_batch_candles_once_final(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    lateness_h = 2
    streamed = stream_candles.stream_candles(spark, data_dir, lateness=f"{lateness_h} hours")
    built = trades.build_candles(spark, data_dir)
    max_ts = tables.ticks(spark, data_dir).where(F.col("price").isNotNull()).agg(F.max("ts")).collect()[0][0]
    final = built.where(F.col("candle_to") <= F.lit(max_ts - dt.timedelta(hours=lateness_h)))
    cols = built.columns
    assert streamed.count() > 0
    assert streamed.select(cols).exceptAll(final.select(cols)).count() == 0
    assert final.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_dedup_stream_keeps_observation_columns(spark):
    cols = observations(spark.createDataFrame([], POLL_DDL)).drop("at_num", "pos").columns
    assert "id" in cols and "polled_at" in cols
