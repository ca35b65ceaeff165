"""What was known at a moment: running maxima over time that spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max(events: DataFrame, keys: list[str], value: str, seconds: int = 3600) -> DataFrame:
    """Add ``known``: the largest ``value`` of the same keys at or before a row's time ``at``.

    Rows of the same instant count for each other. The maximum is taken in two
    steps, over slices of ``seconds`` and within each slice, so that a hot key
    spreads over tasks.
    """
    events = events.withColumn("_slice", F.floor(F.unix_seconds("at") / seconds))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy(*keys, "_slice").agg(F.max(value).alias("_highest"))
    before = slices.select(*keys, "_slice", F.max("_highest").over(earlier).alias("_before"))
    within = F.max(value).over(Window.partitionBy(*keys, "_slice").orderBy("at"))  # by range: all rows of an instant
    joined = events.withColumn("_within", within).join(before, [*keys, "_slice"])
    return joined.withColumn("known", F.greatest("_within", "_before")).drop("_slice", "_within", "_before")
