"""Live candles: tumbling OHLCV windows at every subscribed size from streaming ticks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.operators.polls import subscribed_series
from candleflow.functions.ordering import time_then_long
from candleflow.operators.trades import CANDLE_VALUE_COLUMNS, bucket_start, candle_aggregates, clean_symbol
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables
from candleflow.streaming.sources import several_watermarks, stream_folder, stream_table

_log = logging.getLogger(__name__)

CANDLE_DDL = (
    "symbol STRING, size INT, candle_from TIMESTAMP, candle_to TIMESTAMP, open DOUBLE, close DOUBLE, "
    "min DOUBLE, max DOUBLE, ask DOUBLE, bid DOUBLE, volume BIGINT, n_ticks BIGINT, last_at TIMESTAMP"
)


def window_candles(ticks: DataFrame, series: DataFrame) -> DataFrame:
    """Tumbling candles of every subscribed size from watermarked ticks, in one aggregation.

    Each tick counts once for every size of its symbol. ``window`` takes only
    fixed lengths, so the end of a candle is computed, and made an event time
    with no delay of its own: of several watermarks Spark applies the least,
    which is that of the ticks.
    """
    length = F.col("size").cast("bigint")
    end = F.timestamp_seconds(bucket_start(F.unix_seconds("ts"), length) + length)
    keyed = ticks.join(series, ["symbol"]).withColumns({"candle_to": end, "_order": time_then_long(F.col("ts"), F.col("seq"))})
    agg = keyed.withWatermark("candle_to", "0 seconds").groupBy("symbol", "size", "candle_to").agg(*candle_aggregates("_order"))
    start = F.timestamp_seconds(F.unix_seconds("candle_to") - length)
    return agg.select("symbol", "size", start.alias("candle_from"), "candle_to", *CANDLE_VALUE_COLUMNS)


TICK_DDL = (
    "seq BIGINT, symbol STRING, active_id INT, ts TIMESTAMP, received_at TIMESTAMP, "
    "price DOUBLE, ask DOUBLE, bid DOUBLE, qty BIGINT"
)


def start_clean_ticks(raw: DataFrame, path: str, checkpoint: str, lateness: str) -> StreamingQuery:
    """Stage 1: normalized symbols, priced ticks only, re-sent copies dropped."""
    ticks = (
        raw.withColumn("symbol", clean_symbol(F.col("symbol")))
        .where(F.col("price").isNotNull())
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    return (
        ticks.select(*[f.split()[0] for f in TICK_DDL.split(", ")])
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def late_ticks(cleaning: StreamingQuery) -> int:
    """How many ticks a cleaning query dropped as older than the watermark, in the batches it still reports."""
    return sum(state["numRowsDroppedByWatermark"] for batch in cleaning.recentProgress for state in batch["stateOperators"])


def start_window_candles(ticks: DataFrame, series: DataFrame, path: str, checkpoint: str, lateness: str) -> StreamingQuery:
    """Stage 2: candles of all sizes, appended once final."""
    writer = (
        window_candles(ticks.withWatermark("ts", lateness), series)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with several_watermarks(ticks.sparkSession):
        return writer.start()


def stream_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: DataFrame | None = None,
    lateness: str = "2 hours",
) -> DataFrame:
    """Build candles at all subscribed sizes from streaming ticks, emitted once final.

    Two chained queries. The first normalizes symbols, skips ticks without
    a price and drops re-sent copies within the watermark, appending clean
    ticks to a staging folder. The second reads that folder once, as a stream,
    for the candles of all sizes; a candle is written once the watermark
    passes its end. Ticks older than the watermark are dropped as late, and
    their number is logged.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "candle_stream")
    series = subscribed_series(tables.subscriptions(spark, data_dir)).select("symbol", "size")
    raw = source if source is not None else stream_table(spark, data_dir, tables.TICKS)
    cleaning = start_clean_ticks(raw, f"{out}/clean_ticks", f"{out}/_checkpoint_clean", lateness)
    cleaning.awaitTermination()
    if late := late_ticks(cleaning):
        _log.warning("%d ticks came more than %s late and are in no candle", late, lateness)
    clean = stream_folder(spark, f"{out}/clean_ticks", TICK_DDL)
    start_window_candles(clean, series, f"{out}/candles", f"{out}/_checkpoint_candles", lateness).awaitTermination()
    return spark.read.schema(CANDLE_DDL).parquet(f"{out}/candles")
