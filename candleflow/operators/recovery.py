"""Find messages that were lost or outdated: never sent, deleted before they were read, or changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.epochs import epoch_nanos_to_timestamp, epoch_text_to_long
from candleflow.functions.topics import is_series_topic, topic_name
from candleflow.operators.asof import running_max
from candleflow.operators.feed import parsed_fields
from candleflow.operators.polls import CANDLE_VALUE_FIELDS
from candleflow.sources.topics import NO_POSITION

LOST_COLUMNS = ["topic", "symbol", "size", "id", "poll_id", "polled_at", "n_detected", *CANDLE_VALUE_FIELDS]
_PARTITION = ["group_id", "topic", "partition"]


def lost_candles(detected: DataFrame, messages: DataFrame) -> DataFrame:
    """Detected candles whose id no message on their own topic carries.

    ``detected`` comes from the poller's detection. A candle that was detected
    several times gives one row, with its first detection and their number.
    Detections are folded before the anti-join and ids are distinct on both
    sides, so no series or candle weighs on one task.
    """
    sent = parsed_fields(messages.where(is_series_topic(F.col("topic"))), "id", keep=("topic",)).select("topic", "id").distinct()
    first = F.min(F.struct("polled_at", "poll_id", *CANDLE_VALUE_FIELDS))
    once = detected.groupBy("topic", "symbol", "size", "id").agg(first.alias("first"), F.count("*").alias("n_detected"))
    lost = once.join(sent, ["topic", "id"], "left_anti")
    return lost.select("topic", "symbol", "size", "id", "first.*", "n_detected").select(*LOST_COLUMNS)


CORRECTED = ["open", "close", "min", "max", "ask", "bid", "volume"]


def corrections(published: DataFrame, latest: DataFrame) -> DataFrame:
    """Final versions of published candles whose values changed until they closed.

    ``published`` has the current row of every published candle, ``latest`` the
    newest polled version. It is final if it was polled at or after the
    candle's end; open candles are left alone.
    """
    start, end = (epoch_text_to_long(F.col(c)) for c in ("from", "to"))
    final = latest.where(start.isNotNull() & (F.unix_micros("polled_at") >= end * 1_000_000)).withColumn("_at", epoch_nanos_to_timestamp(F.col("at")))
    sent = published.select(
        "symbol", F.col("timeframe").alias("size"), F.col("period").alias("id"), F.col("executed_at").alias("published_at"),
        F.struct(*CORRECTED).alias("_sent"),
    )
    changed = F.lit(False)
    for c in CORRECTED:
        changed |= ~F.col(c).eqNullSafe(F.col("_sent")[c])
    rows = final.join(sent, ["symbol", "size", "id"]).where((F.col("_at") > F.col("published_at")) & changed)
    return rows.select(
        topic_name(F.col("symbol"), F.col("size")).alias("topic"), "symbol", "size", "id", "published_at",
        F.col("_sent.close").alias("published_close"), "polled_at", *CANDLE_VALUE_FIELDS,
    )


def expired_unread(messages: DataFrame, offsets: DataFrame, hours: int = 24) -> DataFrame:
    """Messages that the broker deleted ``hours`` after their time, before a consumer had read them.

    One row per consumer group and partition of the topics it committed on, if
    any such message is unread. Messages before the group's first position
    don't count. A message is read if the group had committed an offset above
    it by the time it was deleted.

    The highest offset committed by then is a running maximum over commits and
    deletions in order of time.
    """
    commits = offsets.where(F.col("committed_offset") != NO_POSITION)
    first = F.min(F.struct("committed_at", "committed_offset"))["committed_offset"]
    starts = commits.groupBy(*_PARTITION).agg(first.alias("start"))
    kept = F.make_interval(hours=F.lit(hours))
    newest = messages.select(F.max("timestamp")).scalar()
    expired = messages.where(F.col("timestamp") < newest - kept).select("topic", "partition", "offset", (F.col("timestamp") + kept).alias("at")).distinct()
    due = expired.join(commits.select("group_id", "topic").distinct(), "topic").join(starts, _PARTITION, "left")
    due = due.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(*_PARTITION, "at", "offset")

    made = commits.select(*_PARTITION, F.col("committed_at").alias("at"), "committed_offset")
    judged = running_max(due.unionByName(made, allowMissingColumns=True), _PARTITION, "committed_offset").where(F.col("offset").isNotNull())
    judged = judged.withColumn("unread", F.coalesce(F.col("known") <= F.col("offset"), F.lit(True)))
    unread = F.when(F.col("unread"), F.col("offset"))
    found = judged.groupBy(*_PARTITION).agg(
        F.count("*").alias("n_expired"), F.count(unread).alias("n_unread"), F.min(unread).alias("first_unread"), F.max(unread).alias("last_unread")
    )
    return found.where(F.col("n_unread") > 0)
