"""Jobs over raw topic messages: scans, parsing, normalization and quarantine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.topics import RAW_TOPIC_PATTERN
from candleflow.operators import normalize
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables, topics
from candleflow.sources.transport import FileTransport

DEFAULT_TOPIC = "ingestion_src_api_iq_NVAUSD_1_json"


def scan_topic_pattern(spark: SparkSession, data_dir: str, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """All messages of topics whose whole name matches ``pattern``."""
    use_utc(spark)
    return topics.scan_topic_pattern(tables.feed_messages(spark, data_dir), pattern)


def scan_topic(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All messages of one topic."""
    use_utc(spark)
    return topics.scan_topic(tables.feed_messages(spark, data_dir), topic)


def scan_from_latest(
    spark: SparkSession, data_dir: str, group: str = topics.DEFAULT_GROUP, pattern: str = RAW_TOPIC_PATTERN
) -> DataFrame:
    """Messages at or after each partition's position when ``group`` first started."""
    use_utc(spark)
    return topics.scan_from_start_positions(
        tables.feed_messages(spark, data_dir), tables.consumer_offsets(spark, data_dir), group, pattern
    )


def replay_range(spark: SparkSession, data_dir: str, group: str = topics.DEFAULT_GROUP) -> DataFrame:
    """A batch re-read of each partition from the group's first to its last commit."""
    use_utc(spark)
    return topics.replay_range(tables.feed_messages(spark, data_dir), tables.consumer_offsets(spark, data_dir), group)


def apply_retention(spark: SparkSession, data_dir: str, as_of: datetime | None = None, hours: int = 24) -> DataFrame:
    """Messages still retained 24 hours back from ``as_of`` (default: newest message)."""
    use_utc(spark)
    return topics.apply_retention(tables.feed_messages(spark, data_dir), as_of, hours)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first messages in (topic, partition, offset) order, value as text."""
    use_utc(spark)
    return topics.preview_rows(tables.feed_messages(spark, data_dir), n)


def parse_candle_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed permissively, with the corrupt text of non-objects."""
    use_utc(spark)
    return normalize.parse_candle_messages(tables.feed_messages(spark, data_dir))


def normalize_batch(spark: SparkSession, data_dir: str, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """Processed candles (topic, 13 fields, JSON value) of all raw messages, as a batch."""
    use_utc(spark)
    return normalize.normalize_messages(tables.feed_messages(spark, data_dir), pattern)


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish clean processed candles and set rejects aside with a reason.

    Each raw position is handled once. One pass parses the messages and
    writes both outcomes, partitioned by ``kind``: the accepted folder is a
    file transport of processed topics, the rejected folder the quarantine.
    Returns the quarantine.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "quarantine")
    # Parsed first, so that only the outcomes are shuffled. Copies of a message
    # have equal outcomes and go in a hash aggregation.
    outcomes = normalize.classify_rejects(tables.feed_messages(spark, data_dir)).select(
        "kind",
        F.when(F.col("kind") == normalize.ACCEPTED, F.col("processed_topic")).otherwise(F.col("topic")).alias("topic"),
        "partition",
        "offset",
        F.col("value").cast("binary").alias("value"),
        "reason",
        "raw",
    )
    (
        outcomes.distinct()
        .withColumn("key", F.lit(None).cast("binary"))
        .hint("rebalance", "kind", "topic")  # a few sized files in each folder
        .write.mode("overwrite")
        .partitionBy("kind", "topic")
        .parquet(out)
    )
    return quarantined(spark, out)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The rejects written by :func:`quarantine_bad_messages` under ``out``."""
    rejects = spark.read.parquet(out).where(F.col("kind") == normalize.REJECTED)
    return rejects.select("topic", "partition", "offset", "reason", "raw")


def accepted_transport(out: str) -> FileTransport:
    """The processed topics written by :func:`quarantine_bad_messages` under ``out``."""
    return FileTransport(f"{out}/kind={normalize.ACCEPTED}")


def read_processed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed messages read back from their JSON into typed columns."""
    use_utc(spark)
    processed = normalize.normalize_messages(tables.feed_messages(spark, data_dir)).select(
        "topic", F.col("value")
    )
    return normalize.read_processed(processed)
