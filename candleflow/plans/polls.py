"""Jobs over the poller's snapshots: detection, ledgers and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import ledger as ledger_ops
from candleflow.operators import polls as poll_ops
from candleflow.session import run_folder, use_utc
from candleflow.sources import tables
from candleflow.sources.transport import FileTransport, publish_candles

DEFAULT_LOOKUP_SYMBOL = "NVAUSD"
DEFAULT_LOOKUP_SIZE = 60
# The first day of the poll history, which follows on the old poller's logs.
FIRST_DAY = "2024-06-03"


def expand_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscribed series, one row per (symbol, size), with its raw topic."""
    use_utc(spark)
    return poll_ops.subscribed_series(tables.subscriptions(spark, data_dir))


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candle of each landed poll."""
    use_utc(spark)
    return poll_ops.flatten_snapshots(tables.poll_snapshots(spark, data_dir))


def snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted ids each poll holds."""
    use_utc(spark)
    return poll_ops.snapshot_ids(tables.poll_snapshots(spark, data_dir))


def subscribed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed polls of subscribed series."""
    use_utc(spark)
    polls = tables.poll_snapshots(spark, data_dir)
    kept = poll_ops.subscribed_only(polls, tables.subscriptions(spark, data_dir))
    return kept.select("poll_id", "symbol", "size", "polled_at", "landed_at")


def first_seen_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle observations new to their series that day and the day before (all series)."""
    use_utc(spark)
    fresh = poll_ops.first_sightings(poll_ops.observations(tables.poll_snapshots(spark, data_dir)))
    return fresh.select(
        "symbol", "size", "poll_id", "polled_at", "day", "id", "at", "open", "close", "min", "max", "volume"
    )


def cold_start_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polls that start a series' day cold."""
    use_utc(spark)
    return poll_ops.cold_start_polls(tables.poll_snapshots(spark, data_dir))


def write_ledger(ledger: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ledger rows partitioned by day."""
    ledger.select(*ledger_ops.LEDGER_COLUMNS).write.mode(mode).partitionBy("day").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("symbol STRING, size INT, id INT, day DATE").parquet(path).select(*ledger_ops.LEDGER_COLUMNS)


def daily_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the seen-id ledger, write it partitioned by day, and read it back."""
    use_utc(spark)
    path = out_dir or run_folder(spark, "ledger")
    write_ledger(poll_ops.daily_ledger(tables.poll_snapshots(spark, data_dir)), path)
    return read_ledger(spark, path)


def poll_new_candles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The poller's job: detect new candles, publish them, keep the seen ledger.

    The detected rows are written once to a table, then published and
    returned from there, so the detection runs a single time.
    """
    use_utc(spark)
    out = out_dir or run_folder(spark, "poller")
    polls = tables.poll_snapshots(spark, data_dir)
    subs = tables.subscriptions(spark, data_dir)
    poll_ops.detect_new_candles(polls, subs).write.mode("overwrite").parquet(f"{out}/new_candles")
    detected = spark.read.parquet(f"{out}/new_candles")
    publish_candles(detected, FileTransport(f"{out}/topics"))
    write_ledger(poll_ops.daily_ledger(poll_ops.subscribed_only(polls, subs)), f"{out}/ledger")
    return detected


def lookup_ids(
    spark: SparkSession,
    data_dir: str,
    symbol: str = DEFAULT_LOOKUP_SYMBOL,
    size: int = DEFAULT_LOOKUP_SIZE,
    ids: list[int] | None = None,
) -> DataFrame:
    """Listed candles of one series (default: its five largest ids)."""
    use_utc(spark)
    return poll_ops.lookup_ids(tables.poll_snapshots(spark, data_dir), symbol, size, ids)


def latest_candle_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every candle across all polls."""
    use_utc(spark)
    return poll_ops.latest_versions(tables.poll_snapshots(spark, data_dir))


def last_n_candles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` candles of every series."""
    use_utc(spark)
    return poll_ops.last_n_candles(poll_ops.latest_versions(tables.poll_snapshots(spark, data_dir)), n)


def poller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls, empty polls, cold days and covered hours per series and day."""
    use_utc(spark)
    return poll_ops.poller_coverage(tables.poll_snapshots(spark, data_dir))


def import_legacy_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the old poller's logs; write the ledger by day and the unreadable files aside."""
    use_utc(spark)
    out = out_dir or run_folder(spark, "legacy")
    ledger, _, quarantine = ledger_ops.import_legacy_ledger(tables.legacy_logs(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    write_ledger(ledger, f"{out}/ledger")
    return read_ledger(spark, f"{out}/ledger")


def unseen_ids(spark: SparkSession, data_dir: str, day: str = FIRST_DAY) -> DataFrame:
    """Ids of the first span day's polls that the legacy ledger does not hold."""
    use_utc(spark)
    polls = tables.poll_snapshots(spark, data_dir)
    ledger, _, _ = ledger_ops.import_legacy_ledger(tables.legacy_logs(spark, data_dir))
    return ledger_ops.unseen_ids(polls, ledger, day)


def extend_ledger(spark: SparkSession, data_dir: str, day: str = FIRST_DAY, out_dir: str | None = None) -> DataFrame:
    """Append the first span day's unseen ids to the imported legacy ledger.

    The legacy rows are written first; the new rows are appended to the
    same day-partitioned table without rewriting it.
    """
    use_utc(spark)
    path = f"{out_dir or run_folder(spark, 'extend_ledger')}/ledger"
    polls = tables.poll_snapshots(spark, data_dir)
    ledger, _, _ = ledger_ops.import_legacy_ledger(tables.legacy_logs(spark, data_dir))
    write_ledger(ledger, path)
    legacy = read_ledger(spark, path)
    additions = ledger_ops.ledger_additions(ledger_ops.unseen_ids(polls, legacy, day), day)
    additions.write.mode("overwrite").parquet(f"{path}_staged")
    write_ledger(spark.read.parquet(f"{path}_staged"), path, mode="append")
    return read_ledger(spark, path)


def resume_detection_from_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection with the old poller's ledger carried over as earlier sightings."""
    use_utc(spark)
    ledger, days, _ = ledger_ops.import_legacy_ledger(tables.legacy_logs(spark, data_dir))
    return poll_ops.detect_new_candles(
        tables.poll_snapshots(spark, data_dir),
        tables.subscriptions(spark, data_dir),
        prior_ledger=ledger,
        prior_days=days,
    )


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from a candle's open to its first report by the poller, per series and day."""
    use_utc(spark)
    detected = poll_ops.detect_new_candles(tables.poll_snapshots(spark, data_dir), tables.subscriptions(spark, data_dir))
    return poll_ops.detection_latency(detected)
