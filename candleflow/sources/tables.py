"""Load the feed tables from a folder of Parquet files.

Each table is one Parquet dataset named ``{name}.parquet`` under the data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into the
scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_MESSAGES = "feed_messages"
POLL_SNAPSHOTS = "poll_snapshots"
TICKS = "ticks"
SUBSCRIPTIONS = "subscriptions"
CONSUMER_OFFSETS = "consumer_offsets"
LEGACY_LOGS = "legacy_logs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic messages in the Kafka envelope (key, value, topic, ...)."""
    return read_table(spark, data_dir, FEED_MESSAGES)


def poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per poll of one series, with its candles as an array."""
    return read_table(spark, data_dir, POLL_SNAPSHOTS)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with the quote at trade time."""
    return read_table(spark, data_dir, TICKS)


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poller's configuration: symbol and a list of candle sizes."""
    return read_table(spark, data_dir, SUBSCRIPTIONS)


def consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit log of the stream consumers."""
    return read_table(spark, data_dir, CONSUMER_OFFSETS)


def legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old poller's seen-id text files, one row per file."""
    return read_table(spark, data_dir, LEGACY_LOGS)
