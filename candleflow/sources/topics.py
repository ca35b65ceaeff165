"""Scans of raw topic messages and consumer positions.

Messages use Spark's Kafka envelope. All scans are filters over the message
table, so Catalyst pushes the topic predicates into the Parquet reader and
prunes unused columns. Offset bounds come from the consumer commit log, one
row per (topic, partition); Spark picks the join strategy from their measured
size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.topics import RAW_TOPIC_PATTERN, matches_whole

DEFAULT_GROUP = "candle-normalizer"
NO_POSITION = -1


def scan_topic_pattern(messages: DataFrame, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """Every message on topics whose whole name matches ``pattern``."""
    return messages.where(matches_whole(F.col("topic"), pattern))


def scan_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Every message of one topic, by exact name."""
    return messages.where(F.col("topic") == F.lit(topic))


def _usable_commits(offsets: DataFrame, group: str) -> DataFrame:
    return offsets.where(
        (F.col("group_id") == F.lit(group)) & (F.col("committed_offset") != NO_POSITION)
    ).select("topic", "partition", "committed_at", "committed_offset")


def start_positions(offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Per (topic, partition): the group's first usable committed offset.

    The first commit is the one with the smallest ``committed_at``; ties
    take the smaller offset. ``-1`` positions are ignored.
    """
    first = F.min(F.struct("committed_at", "committed_offset"))
    return (
        _usable_commits(offsets, group)
        .groupBy("topic", "partition")
        .agg(first["committed_offset"].alias("start_offset"))
    )


def commit_range(offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Per (topic, partition): offsets of the group's first and last usable commit.

    ``lo`` comes from the earliest commit (ties: smaller offset), ``hi`` from
    the latest (ties: larger offset).
    """
    commit = F.struct("committed_at", "committed_offset")
    return (
        _usable_commits(offsets, group)
        .groupBy("topic", "partition")
        .agg(
            F.min(commit)["committed_offset"].alias("lo"),
            F.max(commit)["committed_offset"].alias("hi"),
        )
    )


def scan_from_start_positions(
    messages: DataFrame,
    offsets: DataFrame,
    group: str = DEFAULT_GROUP,
    pattern: str = RAW_TOPIC_PATTERN,
) -> DataFrame:
    """Messages at or after the position each partition had at the first start.

    Partitions the group never committed on appeared later and are read in
    full. Repeats are kept.
    """
    starts = start_positions(offsets, group)
    kept = scan_topic_pattern(messages, pattern).join(starts, ["topic", "partition"], "left")
    kept = kept.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return kept.select(*messages.columns)


def replay_range(messages: DataFrame, offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """A bounded batch re-read: ``lo <= offset < hi`` per committed partition."""
    bounds = commit_range(offsets, group)
    kept = messages.join(bounds, ["topic", "partition"], "inner")
    kept = kept.where((F.col("offset") >= F.col("lo")) & (F.col("offset") < F.col("hi")))
    return kept.select(*messages.columns)


def apply_retention(
    messages: DataFrame, as_of: datetime | Column | None = None, hours: int = 24
) -> DataFrame:
    """Messages the broker still retains: ``as_of - hours <= timestamp <= as_of``.

    Without ``as_of``, the newest broker timestamp of the table is used, as
    a scalar subquery rather than a join.
    """
    if as_of is None:
        as_of_col = messages.select(F.max("timestamp")).scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of)
    lower = as_of_col - F.make_interval(hours=F.lit(hours))
    return messages.where((F.col("timestamp") >= lower) & (F.col("timestamp") <= as_of_col))


def preview_rows(messages: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` messages by (topic, partition, offset), value as text.

    Planned as a per-partition top-k followed by a merge of ``n`` rows per
    task, so no full sort of the table.
    """
    return (
        messages.select(
            "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value")
        )
        .orderBy("topic", "partition", "offset")
        .limit(n)
    )
