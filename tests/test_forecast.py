"""The forecast of the next candle on made-up series whose closes tend to go on as they moved."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from candleflow.operators import forecast

START = dt.datetime(2024, 6, 10)
SCHEMA = "symbol STRING, timeframe INT, period INT, candle_from TIMESTAMP, close DOUBLE, min DOUBLE, max DOUBLE"


def _candles(spark):
    rng, rows, close, step = random.Random(5), [], 500.0, 1.0
    for i in range(2400):
        step = step if rng.random() < 0.8 else -step
        close += step
        rows.append(("A", 120, i, START + dt.timedelta(minutes=2 * i), close, close - rng.random(), close + rng.random()))
    rows += [("B", 60, 1, START + dt.timedelta(days=3), 2.0, None, None), ("B", 60, 2, START, 0.0, 1.0, 1.0), ("B", 60, 3, START, None, 1.0, 1.0)]
    return spark.createDataFrame(rows, SCHEMA)


def _predict(candles, learned_from, **options):
    model = forecast.learn_rises(forecast.with_outcomes(learned_from, **options), "2024-06-12")
    scored = forecast.with_outcomes(candles, **options).where("candle_from >= '2024-06-12'")
    return {(r.symbol, r.period): r for r in forecast.predict_rises(scored, model).collect()}


def test_forecast_beats_the_overall_share(spark):
    candles = _candles(spark)
    found = _predict(candles, candles)
    known = [r for r in found.values() if r.rises is not None]
    loss = sum(-math.log(r.p_rise if r.rises else 1 - r.p_rise) for r in known) / len(known)
    assert len(found) == 961 and len(known) == 959 and loss < 0.6
    assert found["B", 1].rises is None and 0 < found["B", 1].p_rise < 1
    assert found == _predict(candles, candles, width=25)  # slices of a series change nothing


def test_later_candles_change_no_forecast(spark):
    candles = _candles(spark)
    found = _predict(candles, candles)
    until = START + dt.timedelta(days=2, hours=12)
    earlier = candles.where(F.col("candle_from") <= F.lit(until))
    for key, row in _predict(earlier, earlier).items():
        assert row.p_rise == found[key].p_rise


def test_nothing_learned_gives_one_half(spark):
    candles = _candles(spark)
    assert {r.p_rise for r in _predict(candles, candles.where("false")).values()} == {0.5}
