"""Jobs that prepare candle series for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import charts, forecast, serving
from candleflow.operators import polls as poll_ops
from candleflow.operators import trades as trade_ops
from candleflow.plans.trades import build_candles
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables


def fill_candle_gaps(spark: SparkSession, data_dir: str, size: int = 60) -> DataFrame:
    """A candle for every interval of a day: the vendor's, one from trades, or a flat one."""
    use_utc(spark)
    latest = poll_ops.latest_versions(tables.poll_snapshots(spark, data_dir))
    return charts.fill_gaps(latest, build_candles(spark, data_dir), size)


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average with bands, relative strength and average true range of every published candle."""
    use_utc(spark)
    return charts.indicators(serving.current_candles(tables.feed_messages(spark, data_dir)))


def backtest_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and gains of a breakout strategy on every published series."""
    use_utc(spark)
    return charts.breakouts(serving.current_candles(tables.feed_messages(spark, data_dir)))


def match_trades_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade with the published quote known at that moment, its age and how far the price was off."""
    use_utc(spark)
    clean, _ = trade_ops.clean_ticks(tables.ticks(spark, data_dir))
    return charts.match_quotes(clean, tables.feed_messages(spark, data_dir))


def predict_next_candle(spark: SparkSession, data_dir: str, first_day: str = "2024-06-13", model_dir: str | None = None) -> DataFrame:
    """Chance that the next candle closes higher, for candles from ``first_day`` on.

    The model learns from the candles before that day and is saved as a table
    in ``model_dir``, by default a fresh folder under the checkpoint folder.
    """
    use_utc(spark)
    candles = forecast.with_outcomes(serving.current_candles(tables.feed_messages(spark, data_dir))).checkpoint()
    model_dir = model_dir or run_folder(spark, "rise_model")
    forecast.learn_rises(candles, first_day).write.parquet(model_dir)
    scored = candles.where(F.col("candle_from") >= F.lit(first_day).cast("timestamp"))
    return forecast.predict_rises(scored, spark.read.parquet(model_dir))
