"""Carry polled candles all the way into the serving table, each step once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.schemas import SERVING_FIELDS
from candleflow.functions.topics import series_of_processed
from candleflow.operators import polls as poll_ops
from candleflow.operators.serving import PARTITION_COLUMNS
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables
from candleflow.sources.transport import FileTransport, header, publish_candles
from candleflow.streaming.normalize import OUTPUT_DDL, start_normalize_route
from candleflow.streaming.sources import stream_folder

IDENTITY = ("poll_id", "id")


def publish_unsent(detected: DataFrame, topics: FileTransport) -> None:
    """Publish the detected candles that the topics don't hold yet.

    Each message names its poll and candle in its headers, so it is the same
    message in every run, whatever its values.
    """
    sent = topics.read_written(detected.sparkSession).select("topic", header("poll_id").cast("bigint").alias("poll_id"), header("id").cast("int").alias("id"))
    publish_candles(detected.join(sent, ["topic", *IDENTITY], "left_anti"), topics, headers=IDENTITY)


def serving_rows(processed: DataFrame) -> DataFrame:
    """Serving rows of processed messages that have both bounds; the series comes from the topic."""
    symbol, size = series_of_processed(F.col("topic"))
    rows = processed.select(
        symbol.alias("symbol"),
        size.alias("timeframe"),
        F.to_date("candle_from").alias("day"),
        "active_id",
        "executed_at",
        F.to_timestamp("candle_from").alias("candle_from"),
        F.to_timestamp("candle_to").alias("candle_to"),
        *SERVING_FIELDS[7:],
    )
    return rows.where(F.col("candle_from").isNotNull() & F.col("candle_to").isNotNull())


def serve_polled_candles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detect new candles, publish them, normalize the messages and load the serving table from those.

    Raw topics, processed topics and the table lie under ``out_dir``. Another
    run there adds only what new polls bring: messages keep their identity, and
    both streams go on from their checkpoints.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "served")
    detected = poll_ops.detect_new_candles(tables.poll_snapshots(spark, data_dir), tables.subscriptions(spark, data_dir))
    raw = FileTransport(f"{out}/raw")
    publish_unsent(detected, raw)
    start_normalize_route(raw.read_stream(spark), f"{out}/_normalize", FileTransport(f"{out}/processed")).awaitTermination()
    rows = serving_rows(stream_folder(spark, f"{out}/processed", OUTPUT_DDL))
    load = (
        rows.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", f"{out}/candles")
        .option("checkpointLocation", f"{out}/_load")
        .trigger(availableNow=True)
        .start()
    )
    load.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out}/candles").select(*SERVING_FIELDS)
