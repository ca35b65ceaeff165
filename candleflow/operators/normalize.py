"""Normalize raw candle messages into the processed candle form.

Every operator here is a chain of narrow projections: no shuffle, so a stream
or a table of any size is processed partition by partition. The JSON text is
parsed once, in its own projection, and the fields are read from that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.payload import (
    CORRUPT,
    decode_payload,
    encode_processed_json,
    is_json_object,
    parse_raw_candle,
    payload_state,
    processed_columns,
    raw_field,
)
from candleflow.functions.schemas import PROCESSED_CANDLE_DDL, PROCESSED_FIELDS, RAW_FIELDS
from candleflow.functions.topics import RAW_TOPIC_PATTERN, matches_whole, rename_topic

# Pattern for the ISO executed_at timestamps of processed messages.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def with_parsed_payload(messages: DataFrame, *keep: str) -> DataFrame:
    """Keep the given columns and add ``_text``, ``_parsed`` and ``_is_object``.

    The parse sits in a projection of its own so that later field reads share
    one ``from_json`` per row.
    """
    text = decode_payload(F.col("value"))
    staged = messages.select(*keep, text.alias("_text")).select(
        *keep, "_text", parse_raw_candle(F.col("_text")).alias("_parsed")
    )
    return staged.withColumn("_is_object", is_json_object(F.col("_text"), F.col("_parsed")))


def processed_select(staged: DataFrame, *keep: str) -> DataFrame:
    """The 13 processed columns of a parsed stage, after the kept columns."""
    return staged.select(*keep, *processed_columns(F.col("_parsed"), F.col("_is_object")))


def normalize_messages(messages: DataFrame, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """Raw messages on topics matching ``pattern`` as processed candles.

    Output: the processed topic (every 'ingestion' replaced by 'processed'),
    the 13 processed fields and ``value``, their JSON with null fields left
    out ('{}' when all are null). Repeats are kept; this never shuffles.
    """
    staged = with_parsed_payload(messages.where(matches_whole(F.col("topic"), pattern)), "topic")
    processed = processed_select(staged, rename_topic(F.col("topic")).alias("topic"))
    return processed.withColumn("value", encode_processed_json(*PROCESSED_FIELDS))


def parse_candle_messages(messages: DataFrame) -> DataFrame:
    """Every message with its raw fields parsed and the corrupt text kept.

    ``corrupt`` holds the text when it is non-empty and not a JSON object;
    all fields are null then. Fields of the wrong type are null on their own.
    """
    staged = with_parsed_payload(messages, "topic", "partition", "offset")
    state = payload_state(F.col("_text"), F.col("_parsed"))
    return staged.select(
        "topic",
        "partition",
        "offset",
        *[raw_field(F.col("_parsed"), F.col("_is_object"), f).alias(f) for f in RAW_FIELDS],
        F.when(state == "unparseable", F.col("_text")).alias("corrupt"),
    )


def preview_fields(messages: DataFrame, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """Topic plus active_id, size, id and open of matching raw messages."""
    staged = with_parsed_payload(messages.where(matches_whole(F.col("topic"), pattern)), "topic")
    return staged.select(
        "topic",
        *[raw_field(F.col("_parsed"), F.col("_is_object"), f).alias(f) for f in ("active_id", "size", "id", "open")],
    )


ACCEPTED = "accepted"
REJECTED = "rejected"


def classify_rejects(messages: DataFrame, pattern: str = RAW_TOPIC_PATTERN) -> DataFrame:
    """Every matching raw message as an accepted processed candle or a reject.

    A message is rejected with the first reason that applies: 'empty' (null
    or empty value), 'unparseable' (not a JSON object) or 'missing_field'
    (any of the 13 processed fields null). ``kind`` says which; accepted rows
    carry the processed topic, fields and JSON ``value``, rejects the raw
    text. One pass over the input serves both outcomes.
    """
    staged = with_parsed_payload(
        messages.where(matches_whole(F.col("topic"), pattern)), "topic", "partition", "offset"
    )
    state = payload_state(F.col("_text"), F.col("_parsed"))
    fields = processed_columns(F.col("_parsed"), F.col("_is_object"))
    classified = staged.select(
        "topic", "partition", "offset", F.col("_text").alias("raw"), state.alias("_state"), *fields
    )
    any_null = F.lit(False)
    for name in PROCESSED_FIELDS:
        any_null = any_null | F.col(name).isNull()
    reason = (
        F.when(F.col("_state") == "empty", F.lit("empty"))
        .when(F.col("_state") == "unparseable", F.lit("unparseable"))
        .when(any_null, F.lit("missing_field"))
    )
    accepted_value = encode_processed_json(*PROCESSED_FIELDS)
    return classified.select(
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("kind"),
        "topic",
        "partition",
        "offset",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("raw")).alias("raw"),
        rename_topic(F.col("topic")).alias("processed_topic"),
        *PROCESSED_FIELDS,
        F.when(reason.isNull(), accepted_value).alias("value"),
    )


def split_rejects(messages: DataFrame, pattern: str = RAW_TOPIC_PATTERN) -> tuple[DataFrame, DataFrame]:
    """Accepted processed rows and rejects as two frames (see ``classify_rejects``)."""
    classified = classify_rejects(messages, pattern)
    accepted = classified.where(F.col("kind") == ACCEPTED).select(
        "partition", "offset", F.col("processed_topic").alias("topic"), *PROCESSED_FIELDS, "value"
    )
    rejects = classified.where(F.col("kind") == REJECTED).select("topic", "partition", "offset", "reason", "raw")
    return accepted, rejects


def read_processed(processed: DataFrame) -> DataFrame:
    """Parse processed candle JSON back into typed columns.

    ``executed_at`` is read with the ISO pattern at millisecond precision;
    missing fields are null and '{}' gives all nulls.
    """
    parsed = processed.select(
        "topic",
        F.from_json(
            F.col("value").cast("string"),
            PROCESSED_CANDLE_DDL,
            {"timestampFormat": ISO_MILLIS_FORMAT},
        ).alias("_p"),
    )
    return parsed.select("topic", *[F.col("_p")[f].alias(f) for f in PROCESSED_FIELDS])


__all__ = [
    "CORRUPT",
    "normalize_messages",
    "parse_candle_messages",
    "preview_fields",
    "read_processed",
    "classify_rejects",
    "split_rejects",
    "with_parsed_payload",
]
