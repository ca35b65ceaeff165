"""Readers for the poller's configuration file and for landed poll results.

The subscription file is one JSON array of ``{"symbol", "size": [...]}``
objects; a poll result as the vendor client returns it is a JSON object whose
values are candles (its keys carry no meaning). Both are read with a fixed
schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.schemas import RAW_CANDLE_DDL

SUBSCRIPTION_DDL = "symbol STRING, size ARRAY<INT>"
SNAPSHOT_DDL = (
    "poll_id BIGINT, symbol STRING, size INT, polled_at TIMESTAMP, landed_at TIMESTAMP, "
    f"candles MAP<STRING, STRUCT<{RAW_CANDLE_DDL}>>"
)


def read_subscription_file(spark: SparkSession, path: str) -> DataFrame:
    """The subscription list from a JSON array file (one or many files)."""
    return spark.read.schema(SUBSCRIPTION_DDL).option("multiLine", True).json(path)


def read_snapshot_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll results as JSON lines, candles keyed by an arbitrary string.

    The result has the poll table's layout: candles become an array of the
    map's values, ordered by their ``from`` so the oldest comes first.
    """
    polls = spark.read.schema(SNAPSHOT_DDL).json(path)
    candles = F.map_values("candles")
    ordered = F.array_sort(
        candles,
        lambda a, b: F.when(a["from"].try_cast("bigint") < b["from"].try_cast("bigint"), -1)
        .when(a["from"].try_cast("bigint") > b["from"].try_cast("bigint"), 1)
        .otherwise(0),
    )
    return polls.withColumn("candles", ordered)
