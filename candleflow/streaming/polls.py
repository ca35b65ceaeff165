"""Streaming jobs over landed polls: latest versions, new candles, dedup.

``stream_latest_candle`` keeps a table of newest versions, ``stream_new_candles``
detects new candles on Spark's keyed state (see ``detection``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.operators import polls as poll_ops
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables
from candleflow.sources.transport import FileTransport, KafkaTransport, publish_candles
from candleflow.streaming import detection
from candleflow.streaming.sources import keyed_state, stream_folder, stream_table
from candleflow.streaming.state import BATCH, existing, replace_partitions, series_bucket, values_of

LATEST_COLUMNS = [
    "symbol", "size", "id", "polled_at", "active_id", "at", "from", "to", "open", "close",
    "min", "max", "ask", "bid", "volume", "phase", "n_versions",
]


_PARTS = ["size", "part"]


def start_polls_once(polls: DataFrame, path: str, checkpoint: str, lateness: str) -> StreamingQuery:
    """Stage 1: polls without those that landed again."""
    once = polls.withWatermark("polled_at", lateness).dropDuplicatesWithinWatermark(["poll_id"])
    return (
        once.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def newest_elements(polls: DataFrame) -> DataFrame:
    """The newest version of every candle and the number of its versions, from polls that each come once."""
    rank = F.coalesce(F.col("at_num"), F.lit(-1)).alias("_at")
    values = [c for c in LATEST_COLUMNS if c not in ("symbol", "size", "id", "polled_at", "n_versions")]
    newest = F.max(F.struct(rank, "polled_at", "poll_id", "pos", *values))
    rows = poll_ops.observations(polls).groupBy("symbol", "size", "id").agg(newest.alias("v"), F.count("*").alias("n_versions"))
    return rows.select("symbol", "size", "id", *[F.col("v")[c].alias(c) for c in ("polled_at", *values)], "n_versions")


def put_candles(changed: DataFrame, batch_id: int, out: str) -> None:
    """Put changed rows in place of those of the same candles.

    The partitions they touch are written aside first, then replaced. The rows
    are whole, so doing it again changes nothing.
    """
    spark = changed.sparkSession
    changed = changed.withColumn("part", series_bucket("symbol", "id")).persist()
    try:
        held = existing(spark, f"{out}/candles", changed.schema).where(values_of(changed, *_PARTS))
        held = held.join(changed.select(*_PARTS).distinct(), _PARTS, "left_semi")
        kept = held.join(changed, ["symbol", "size", "id", "part"], "left_anti")
        staged = f"{out}/staged/{BATCH}={batch_id}"
        kept.unionByName(changed).write.mode("overwrite").parquet(staged)
        replace_partitions(spark.read.schema(changed.schema).parquet(staged), f"{out}/candles", _PARTS)
    finally:
        changed.unpersist()


def stream_latest_candle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: DataFrame | None = None,
    lateness: str = "2 days",
) -> DataFrame:
    """Maintain the newest version of every candle as polls stream in.

    Two chained queries. The first drops polls that landed again; polls more
    than ``lateness`` behind the newest are dropped as late. The second keeps
    each candle's newest version in Spark's state and puts those that a batch
    changes into the table, partitioned by size and ranges of a symbol's ids.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "latest_stream")
    polls = source if source is not None else stream_table(spark, data_dir, tables.POLL_SNAPSHOTS)
    start_polls_once(polls, f"{out}/polls", f"{out}/_checkpoint_polls", lateness).awaitTermination()
    newest = newest_elements(stream_folder(spark, f"{out}/polls", polls.schema))
    query = (
        newest.writeStream.foreachBatch(lambda df, batch_id: put_candles(df, batch_id, out))
        .option("checkpointLocation", f"{out}/_checkpoint_candles")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return existing(spark, f"{out}/candles", newest.withColumn("part", F.lit(0).cast("bigint")).schema).select(*LATEST_COLUMNS)


_CHANGES_DDL = (
    "topic STRING, symbol STRING, size INT, poll_id BIGINT, polled_at TIMESTAMP, id INT, active_id INT, at STRING, from STRING, "
    "to STRING, open FLOAT, close FLOAT, min FLOAT, max FLOAT, ask FLOAT, bid FLOAT, volume FLOAT, phase STRING, change INT"
)


def publish_changes(batch: DataFrame, batch_id: int, out: str, transport: KafkaTransport | None = None) -> None:
    """Record a batch's changes and publish the candles that it adds."""
    folder = f"{out}/changes/{BATCH}={batch_id}"
    detection.with_topics(batch).write.mode("overwrite").parquet(folder)
    added = batch.sparkSession.read.schema(_CHANGES_DDL).parquet(folder).where("change = 1")
    publish_candles(added, transport or FileTransport(f"{out}/published/{BATCH}={batch_id}"), mode="overwrite")


def stream_new_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: DataFrame | None = None,
    transport: KafkaTransport | None = None,
    lateness: str = detection.LATENESS,
) -> DataFrame:
    """Detect new candles from streaming polls and publish them to their raw topics.

    Topics are written to ``published`` under ``out_dir``, or to Kafka with a
    ``transport``. Returns the candles that stand, which equal the batch
    detection over the same polls whatever the batching or restarts, as long as
    no poll lands more than ``lateness`` after a later one. A late poll can
    take back what was published; ``changes`` records that.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "detect_stream")
    polls = source if source is not None else stream_table(spark, data_dir, tables.POLL_SNAPSHOTS)
    changes = detection.detection_changes(poll_ops.subscribed_only(polls, tables.subscriptions(spark, data_dir)), lateness)
    writer = (
        changes.writeStream.foreachBatch(lambda df, batch_id: publish_changes(df, batch_id, out, transport))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
    )
    with keyed_state(spark):
        query = writer.start()
    query.awaitTermination()
    changed = existing(spark, f"{out}/changes", _CHANGES_DDL)
    standing = changed.groupBy(*poll_ops.NEW_CANDLE_COLUMNS).agg(F.sum("change").alias("change"))
    return standing.where("change > 0").drop("change")


def stream_dedup_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: DataFrame | None = None,
    forget_after: str = "2 days",
) -> DataFrame:
    """Polled candles with repeated ids dropped, remembering ids for ``forget_after``.

    The watermark sits on ``polled_at`` (a 20-deep daily snapshot holds
    candles weeks old, so candle time would mark them late). State holds
    each (symbol, size, id) until the watermark passes its first sighting
    plus the delay; rows older than the watermark are dropped as late.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "dedup_stream")
    polls = source if source is not None else stream_table(spark, data_dir, tables.POLL_SNAPSHOTS)
    obs = poll_ops.observations(polls).drop("at_num", "pos")
    deduped = obs.withWatermark("polled_at", forget_after).dropDuplicatesWithinWatermark(["symbol", "size", "id"])
    query = (
        deduped.writeStream.format("parquet")
        .option("path", f"{out}/candles")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(obs.schema).parquet(f"{out}/candles")
