"""The serving table: normalized candles partitioned by timeframe and day.

Rows are written as Parquet partitioned by ``(timeframe, day)`` so that
queries filtered on either prune whole folders. Before writing, rows are
rebalanced on the partition columns: adaptive execution splits large
partitions and merges small ones, so each folder gets a few well-sized files
rather than one file per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.epochs import epoch_nanos_to_timestamp, epoch_seconds_to_timestamp
from candleflow.functions.ordering import time_then_int
from candleflow.functions.payload import raw_field
from candleflow.functions.schemas import SERVING_FIELDS
from candleflow.functions.topics import is_series_topic, topic_size, topic_symbol
from candleflow.operators.normalize import with_parsed_payload

PARTITION_COLUMNS = ["timeframe", "day"]
SERVING_VIEW = "candles"


def _serving_from_stage(messages: DataFrame) -> DataFrame:
    on_series = messages.where(is_series_topic(F.col("topic")))
    staged = with_parsed_payload(on_series, "topic", "partition", "offset")
    parsed = F.col("_parsed")
    obj = F.col("_is_object")

    def field(name: str) -> Column:
        return raw_field(parsed, obj, name)

    return staged.select(
        "topic",
        "partition",
        "offset",
        field("active_id").alias("active_id"),
        epoch_nanos_to_timestamp(field("at")).alias("executed_at"),
        epoch_seconds_to_timestamp(field("from")).alias("candle_from"),
        epoch_seconds_to_timestamp(field("to")).alias("candle_to"),
        field("id").alias("period"),
        *[field(p).alias(p) for p in ("open", "close", "min", "max", "ask", "bid", "volume")],
    )


def serving_candles(messages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Serving rows (see module doc); optionally keep the message position.

    Only fixed-width parsed columns cross the dedup shuffle (a hash
    aggregation with map-side combine); the series comes from the topic
    afterwards, and rows without bounds or id are dropped after the dedup
    so the filter cannot be pushed under the parse.
    """
    once = _serving_from_stage(messages).dropDuplicates(["topic", "partition", "offset"])
    rows = once.where(
        F.col("candle_from").isNotNull() & F.col("candle_to").isNotNull() & F.col("period").isNotNull()
    )
    out = rows.select(
        "*",
        topic_symbol(F.col("topic")).alias("symbol"),
        topic_size(F.col("topic")).alias("timeframe"),
        F.to_date("candle_from").alias("day"),
    )
    cols = SERVING_FIELDS + (["topic", "partition", "offset"] if keep_position else [])
    return out.select(*cols)


def write_serving_table(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write serving rows as Parquet partitioned by timeframe and day."""
    (
        rows.select(*SERVING_FIELDS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def overwrite_partitions(rows: DataFrame, path: str) -> None:
    """Replace only the (timeframe, day) partitions present in ``rows``."""
    (
        rows.select(*SERVING_FIELDS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_serving_table(spark: SparkSession, path: str, view: str | None = SERVING_VIEW) -> DataFrame:
    """Read the serving table and optionally register it as a SQL view."""
    df = spark.read.parquet(path).select(*SERVING_FIELDS)
    if view:
        df.createOrReplaceTempView(view)
    return df


def partition_scan(table: DataFrame, timeframe: int, day_from: str, day_to: str) -> DataFrame:
    """Per (symbol, day) over one timeframe and a day range.

    Filters sit on the partition columns, so the scan reads only the chosen
    folders. ``last_close`` is the close of the row with the latest
    ``executed_at`` (ties: larger period).
    """
    rows = table.where(
        (F.col("timeframe") == F.lit(timeframe))
        & (F.col("day") >= F.to_date(F.lit(day_from)))
        & (F.col("day") <= F.to_date(F.lit(day_to)))
    )
    # rows without executed_at never count as the latest (a null order is skipped)
    last = F.max_by(F.col("close"), time_then_int(F.col("executed_at"), F.col("period")))
    agg = rows.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("period").alias("n_periods"),
        last.alias("last_close"),
    )
    return agg.select("symbol", "day", "n_rows", "n_periods", F.col("last_close").cast("double").alias("last_close"))


def current_candles(messages: DataFrame) -> DataFrame:
    """The newest version of every published candle, in one pass over the messages."""
    return batch_versions(serving_candles(messages, keep_position=True)).select(*UPSERT_COLUMNS)


UPSERT_KEY = ["symbol", "timeframe", "period"]
UPSERT_VALUES = ["day", "executed_at", "candle_from", "candle_to", "open", "close", "min", "max", "ask", "bid", "volume"]
UPSERT_COLUMNS = UPSERT_KEY + UPSERT_VALUES + ["n_versions"]


def batch_versions(rows: DataFrame) -> DataFrame:
    """Fold serving rows (with positions) to one winner per key.

    ``rows`` come from :func:`serving_candles` with positions, so each
    message appears once. The winner has the latest ``executed_at``, then
    the larger (partition, offset). Rows without ``executed_at`` or period
    are skipped. Both aggregates combine map-side, so a candle with very many
    versions sends one row per task across the shuffle. They sort by the keys
    in turn, so the period, which tells most rows apart, comes first.
    """
    usable = rows.where(F.col("executed_at").isNotNull() & F.col("period").isNotNull())
    newest = F.max(F.struct(F.col("executed_at").alias("_at"), "partition", "offset", *UPSERT_VALUES))
    agg = usable.groupBy(*reversed(UPSERT_KEY)).agg(newest.alias("v"), F.count("*").alias("n_versions"))
    return agg.select(*UPSERT_KEY, *[F.col("v")[c].alias(c) for c in UPSERT_VALUES], "n_versions")


def daily_ohlc(current: DataFrame, timeframe: int = 3600) -> DataFrame:
    """Daily OHLCV per symbol from current candles of one timeframe."""
    rows = current.where(F.col("timeframe") == F.lit(timeframe)).select(
        "symbol",
        F.to_date("candle_from").alias("day"),
        "candle_from",
        "period",
        *[F.col(c).cast("double").alias(c) for c in ("open", "close", "min", "max", "volume")],
    )
    rows = rows.withColumn("_order", time_then_int(F.col("candle_from"), F.col("period")))
    return rows.groupBy("symbol", "day").agg(
        F.min_by("open", "_order").alias("open"),
        F.max_by("close", "_order").alias("close"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_hours"),
    )


__all__ = [
    "PARTITION_COLUMNS",
    "SERVING_VIEW",
    "batch_versions",
    "daily_ohlc",
    "overwrite_partitions",
    "partition_scan",
    "read_serving_table",
    "serving_candles",
    "write_serving_table",
]
