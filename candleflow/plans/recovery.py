"""Jobs that find lost messages and send again what can be sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import polls as poll_ops
from candleflow.operators import recovery, serving
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables
from candleflow.sources.transport import FileTransport, publish_candles


def republish_lost_candles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find detected candles whose message never reached its raw topic, and publish them again.

    What was republished under ``out_dir`` counts as part of the feed, so
    another run there finds only what was lost since. The lost candles are
    written first; they are published and returned from there.
    """
    use_utc(spark)
    topics = FileTransport(f"{out_dir or run_folder(spark, 'republished')}/topics")
    detected = poll_ops.detect_new_candles(tables.poll_snapshots(spark, data_dir), tables.subscriptions(spark, data_dir))
    feed = tables.feed_messages(spark, data_dir).select("topic", "value").union(topics.read_written(spark).select("topic", "value"))
    found = run_folder(spark, "lost")
    recovery.lost_candles(detected, feed).write.parquet(found)
    lost = spark.read.parquet(found)
    publish_candles(lost, topics)
    return lost


def correct_published_candles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find published candles that changed until they closed, and publish their final versions.

    What was published under ``out_dir`` counts as part of the feed, so another
    run there corrects nothing twice.
    """
    use_utc(spark)
    topics = FileTransport(f"{out_dir or run_folder(spark, 'corrections')}/topics")
    position = ["topic", "partition", "offset", "value"]
    # The file transport gives no offsets; a partition of their own and a hash of the message take their place.
    sent = topics.read_written(spark).select("topic", F.lit(-1).alias("partition"), F.xxhash64("value").alias("offset"), "value")
    published = serving.current_candles(tables.feed_messages(spark, data_dir).select(*position).union(sent))
    found = run_folder(spark, "corrected")
    recovery.corrections(published, poll_ops.latest_versions(tables.poll_snapshots(spark, data_dir))).write.parquet(found)
    corrected = spark.read.parquet(found)
    publish_candles(corrected, topics)
    return corrected


def expired_unread_messages(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Messages deleted after ``hours`` before a lagging consumer had read them, per group and partition."""
    use_utc(spark)
    return recovery.expired_unread(tables.feed_messages(spark, data_dir), tables.consumer_offsets(spark, data_dir), hours)
