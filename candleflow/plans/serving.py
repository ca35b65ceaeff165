"""Jobs that load, maintain and query the serving candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.schemas import SERVING_FIELDS
from candleflow.operators import serving
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables, topics
from candleflow.streaming.state import day_bucket, existing, replace_partitions, values_of

SERVING_GROUP = "serving-indexer"
DEFAULT_CATALOG_TABLE = "serving_candles"

# An analyst's default question: the daily range and activity of every series.
DAILY_RANGE_SQL = """
SELECT symbol, timeframe, day,
       count(*)                  AS n_rows,
       count(DISTINCT period)    AS n_periods,
       min(min)                  AS low,
       max(max)                  AS high,
       sum(CAST(volume AS DOUBLE)) AS volume
FROM {view}
WHERE timeframe >= :min_timeframe
GROUP BY symbol, timeframe, day
"""


def ingest_serving_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load normalized candles into a Parquet table partitioned by timeframe and day.

    Registers the ``candles`` view over the written table and returns it.
    """
    use_utc(spark)
    path = path or f"{run_folder(spark, 'serving')}/candles"
    serving.write_serving_table(serving.serving_candles(tables.feed_messages(spark, data_dir)), path)
    return serving.read_serving_table(spark, path)


def serving_partition_scan(
    spark: SparkSession,
    data_dir: str,
    timeframe: int = 60,
    day_from: str = "2024-06-05",
    day_to: str = "2024-06-07",
    path: str | None = None,
) -> DataFrame:
    """A dashboard query over one timeframe and a day range of the serving table.

    Loads the table first when no ``path`` to an existing one is given.
    """
    use_utc(spark)
    if path is None:
        path = f"{run_folder(spark, 'serving')}/candles"
        serving.write_serving_table(serving.serving_candles(tables.feed_messages(spark, data_dir)), path)
    return serving.partition_scan(serving.read_serving_table(spark, path, None), timeframe, day_from, day_to)


_PARTS = ["timeframe", "candle_day"]
# Joins sort by these in turn; offsets tell most rows apart at once.
_POSITION = ["offset", "partition", "topic"]


def merge_candles(rows: DataFrame, path: str) -> None:
    """Merge serving rows with positions into the table of current candles at ``path``.

    ``versions`` holds every merged message once, ``current`` one row per
    (symbol, timeframe, period). Both are partitioned by timeframe and by the
    day that the period falls on, so rows that arrived together touch few
    partitions, however long the table has grown. A merge appends the messages
    that are new, then rebuilds the partitions it touches from their versions
    and replaces them. So merging rows again, whole or after a failure, changes
    nothing.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("candle_day", day_bucket("timeframe", "period"))
    parts = rows.select(*_PARTS).distinct().persist()  # a few values, so that finding them reads the rows once
    try:
        touched = values_of(parts, *_PARTS)
        held = existing(spark, f"{path}/versions", rows.schema).where(touched).select(*_POSITION, *_PARTS)
        new = rows.join(held, [*_POSITION, *_PARTS], "left_anti").select(*rows.columns)
        new.hint("rebalance", *_PARTS).write.mode("append").partitionBy(*_PARTS).parquet(f"{path}/versions")

        versions = existing(spark, f"{path}/versions", rows.schema).where(touched)
        versions = versions.join(F.broadcast(parts), _PARTS, "left_semi")
        current = serving.batch_versions(versions).select(*serving.UPSERT_COLUMNS, day_bucket("timeframe", "period").alias("candle_day"))
        replace_partitions(current, f"{path}/current", _PARTS)
    finally:
        parts.unpersist()


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """One current row per candle, as merged into ``path`` so far."""
    return spark.read.parquet(f"{path}/current").select(*serving.UPSERT_COLUMNS)


def upsert_latest_candles(spark: SparkSession, data_dir: str, n_batches: int = 3, path: str | None = None) -> DataFrame:
    """Merge candle versions batch by batch into a table of current candles.

    The feed is cut into ``n_batches`` runs of update times, close to the order
    in which messages arrived. Offsets don't tell it, as each partition of a
    topic has its own.
    """
    use_utc(spark)
    folder = run_folder(spark, "current")
    path = path or f"{folder}/candles"
    rows = staged_serving_rows(spark, data_dir, f"{folder}/staged")
    updated = F.unix_micros("executed_at")
    cuts = rows.agg(F.percentile_approx(updated, [k / n_batches for k in range(1, n_batches)])).first()[0] if n_batches > 1 else []
    batch = sum((F.when(updated > F.lit(cut), 1).otherwise(0) for cut in cuts or []), F.lit(0))
    for b in range(n_batches):
        merge_candles(rows.where(batch == b), path)
    return current_table(spark, path)


def serving_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV per symbol from the current hourly candles."""
    use_utc(spark)
    return serving.daily_ohlc(serving.current_candles(tables.feed_messages(spark, data_dir)))


def staged_serving_rows(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Parse the feed into serving rows with positions once, as a table the merges read."""
    rows = serving.serving_candles(tables.feed_messages(spark, data_dir), keep_position=True)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def backfill_serving_from_replay(
    spark: SparkSession, data_dir: str, group: str = SERVING_GROUP, path: str | None = None
) -> DataFrame:
    """Rebuild the serving partitions a replayed offset range touches.

    The touched (timeframe, day) partitions are recomputed from the whole
    feed and replaced wholesale; other partitions are untouched. Running it
    again writes the same rows.
    """
    use_utc(spark)
    path = path or f"{run_folder(spark, 'backfill')}/candles"
    messages = tables.feed_messages(spark, data_dir)
    replayed = topics.replay_range(messages, tables.consumer_offsets(spark, data_dir), group)
    touched = serving.serving_candles(replayed).select(*serving.PARTITION_COLUMNS).distinct()
    rebuilt = serving.serving_candles(messages).join(touched, serving.PARTITION_COLUMNS, "left_semi")
    staged = f"{path}_staged"
    rebuilt = rebuilt.select(*SERVING_FIELDS)
    rebuilt.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(rebuilt.schema).parquet(staged)
    serving.overwrite_partitions(rows, path)
    table = spark.read.schema(rebuilt.schema).parquet(path).select(*SERVING_FIELDS)
    written = rows.select(*serving.PARTITION_COLUMNS).distinct()
    return table.join(written, serving.PARTITION_COLUMNS, "left_semi").select(*SERVING_FIELDS)


def catalog_candles(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_CATALOG_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Save the serving candles as a named, partitioned catalog table.

    Create-or-replace at ``location`` (default: under the checkpoint
    folder), so saving twice replaces the content.
    """
    use_utc(spark)
    location = location or f"{run_folder(spark, 'warehouse')}/{name}"
    rows = serving.serving_candles(tables.feed_messages(spark, data_dir)).select(*SERVING_FIELDS)
    (
        rows.hint("rebalance", *serving.PARTITION_COLUMNS)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(*serving.PARTITION_COLUMNS)
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.table(name).select(*SERVING_FIELDS)


def sql_over_candles(
    spark: SparkSession,
    data_dir: str,
    sql: str = DAILY_RANGE_SQL,
    args: dict | None = None,
    path: str | None = None,
) -> DataFrame:
    """Run analyst SQL over the serving table, registered as the ``candles`` view.

    ``sql`` may name the view as ``{view}`` and use named parameter markers
    bound from ``args``.
    """
    use_utc(spark)
    table = ingest_serving_table(spark, data_dir, path)
    table.createOrReplaceTempView(serving.SERVING_VIEW)
    return spark.sql(sql.format(view=serving.SERVING_VIEW), args or {"min_timeframe": 60})
