"""Topic names of candle series.

Each series ``(symbol, size)`` has a raw topic and a processed twin. The
symbol exists only in the topic name, so tables built over many topics recover
it from there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic name templates of a series: raw and processed.
RAW_PREFIX = "ingestion_src_api_iq_"
PROCESSED_PREFIX = "processed_src_api_iq_"
TOPIC_SUFFIX = "_json"
# Default subscription pattern of the normalizer: every raw topic.
RAW_TOPIC_PATTERN = "ingestion_src_api.*"

# symbol = text between the raw prefix and the last "_{digits}_json".
_RAW_TOPIC_REGEX = r"^ingestion_src_api_iq_(.+)_([0-9]+)_json$"


def topic_name(symbol: Column, size: Column, prefix: str = RAW_PREFIX) -> Column:
    """Topic of a series, e.g. ``ingestion_src_api_iq_BTCUSD_60_json``."""
    return F.concat(F.lit(prefix), symbol, F.lit("_"), size.cast("string"), F.lit(TOPIC_SUFFIX))


def processed_topic_name(symbol: Column, size: Column) -> Column:
    return topic_name(symbol, size, PROCESSED_PREFIX)


def rename_topic(topic: Column) -> Column:
    """Processed twin of a topic: every 'ingestion' becomes 'processed'."""
    return F.regexp_replace(topic, "ingestion", "processed")


def topic_symbol(topic: Column) -> Column:
    """Symbol of a raw series topic, or null when the name is not one."""
    size = topic_size(topic)
    return F.when(size.isNotNull(), F.regexp_extract(topic, _RAW_TOPIC_REGEX, 1))


def topic_size(topic: Column) -> Column:
    """Candle size of a raw series topic; null unless the digits fit an INT."""
    digits = F.regexp_extract(topic, _RAW_TOPIC_REGEX, 2)
    return F.when(digits != "", digits.try_cast("int"))


def series_of_processed(topic: Column) -> tuple[Column, Column]:
    """Symbol and size of a processed series topic; null for other names."""
    raw = F.concat(F.lit(RAW_PREFIX), F.when(topic.startswith(PROCESSED_PREFIX), F.substring(topic, len(PROCESSED_PREFIX) + 1, 1 << 30)))
    return topic_symbol(raw), topic_size(raw)


def is_series_topic(topic: Column) -> Column:
    """True for names of the form ingestion_src_api_iq_{symbol}_{size}_json."""
    return topic_size(topic).isNotNull()


def whole_name_regex(pattern: str) -> str:
    """Anchor a subscription pattern so it must match the whole topic name."""
    return f"^(?:{pattern})\\z"


def matches_whole(topic: Column, pattern: str) -> Column:
    """Whole-name, case-sensitive regex match, as topic subscriptions match."""
    return topic.rlike(whole_name_regex(pattern))
