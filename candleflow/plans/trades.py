"""Jobs over trades, and candle comparisons between trades and the vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleflow.operators import polls as poll_ops
from candleflow.operators import trades as trade_ops
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables


def clean_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated ticks; ticks without a price are written to a quarantine table."""
    use_utc(spark)
    clean, no_price = trade_ops.clean_ticks(tables.ticks(spark, data_dir))
    no_price.write.mode("overwrite").parquet(f"{out_dir or run_folder(spark, 'ticks')}/quarantine")
    return clean


def build_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLCV candles from trades, per symbol at each subscribed size."""
    use_utc(spark)
    clean, _ = trade_ops.clean_ticks(tables.ticks(spark, data_dir))
    return trade_ops.build_candles(clean, tables.subscriptions(spark, data_dir))


def running_candle(spark: SparkSession, data_dir: str, size: int = 60) -> DataFrame:
    """The open candle's state after each trade."""
    use_utc(spark)
    clean, _ = trade_ops.clean_ticks(tables.ticks(spark, data_dir))
    return trade_ops.running_candle(clean, size)


def tick_quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade and quote quality per symbol and day."""
    use_utc(spark)
    return trade_ops.tick_quote_quality(tables.ticks(spark, data_dir))


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarser candles from the vendor's newest one-minute candles."""
    use_utc(spark)
    latest = poll_ops.latest_versions(tables.poll_snapshots(spark, data_dir))
    return trade_ops.resample_candles(latest)


def vendor_vs_tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor one-minute candles against candles built from trades."""
    use_utc(spark)
    latest = poll_ops.latest_versions(tables.poll_snapshots(spark, data_dir))
    clean, _ = trade_ops.clean_ticks(tables.ticks(spark, data_dir))
    built = trade_ops.build_candles(clean, tables.subscriptions(spark, data_dir))
    return trade_ops.vendor_vs_tick_candles(latest, built)
