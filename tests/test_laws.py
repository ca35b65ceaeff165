"""Laws the jobs must keep, and accuracy of the approximate monitors."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from candleflow.functions.schemas import ENVELOPE_DDL
from candleflow.operators import polls as poll_ops
from candleflow.operators import serving as serving_ops
from candleflow.operators import trades as trade_ops
from candleflow.plans import polls, serving, trades
from candleflow.sources import tables
from tests.frames import duck, duck_rows


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_candle_laws(spark, data_dir):
    built = trades.build_candles(spark, data_dir)
    broken = built.where(
        (F.col("min") > F.col("open")) | (F.col("open") > F.col("max"))
        | (F.col("min") > F.col("close")) | (F.col("close") > F.col("max"))
    )
    assert broken.count() == 0
    per_size = built.groupBy("symbol", "size").agg(F.sum("volume").alias("v"), F.sum("n_ticks").alias("n"))
    spread = per_size.groupBy("symbol").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.min("n").alias("nlo"), F.max("n").alias("nhi")
    )
    assert spread.where((F.col("lo") != F.col("hi")) | (F.col("nlo") != F.col("nhi"))).count() == 0


def test_candles_ignore_input_order(spark, data_dir):
    clean, _ = trade_ops.clean_ticks(tables.ticks(spark, data_dir))
    subs = tables.subscriptions(spark, data_dir)
    a = trade_ops.build_candles(clean, subs)
    b = trade_ops.build_candles(clean.repartition(7).orderBy(F.rand(3)), subs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_complete_resampled_buckets_have_all_minutes(spark, data_dir):
    out = trades.resample_candles(spark, data_dir)
    assert out.where(F.col("n_parts") > F.col("size") / 60).count() == 0


def test_cold_polls_explain_detection(spark, data_dir):
    """Removing exactly the cold polls' candles from first sightings gives the detection."""
    p = tables.poll_snapshots(spark, data_dir)
    subs = tables.subscriptions(spark, data_dir)
    sub_polls = poll_ops.subscribed_only(p, subs)
    fresh = poll_ops.first_sightings(poll_ops.observations(sub_polls))
    cold = poll_ops.cold_start_polls(sub_polls).select("poll_id")
    expected = fresh.join(cold, ["poll_id"], "left_anti").select("poll_id", "id")
    got = poll_ops.detect_new_candles(p, subs).select("poll_id", "id")
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_detection_is_idempotent_under_copies(spark, data_dir):
    p = tables.poll_snapshots(spark, data_dir)
    subs = tables.subscriptions(spark, data_dir)
    once = poll_ops.detect_new_candles(p, subs)
    twice = poll_ops.detect_new_candles(p.unionByName(p), subs)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_catalog_table_replaces_on_second_save(spark, data_dir, tmp_path):
    location = str(tmp_path / "warehouse" / "candles_twice")
    first = serving.catalog_candles(spark, data_dir, name="candles_twice", location=location).count()
    second = serving.catalog_candles(spark, data_dir, name="candles_twice", location=location).count()
    assert first == second == spark.table("candles_twice").count()


def test_serving_scan_reads_only_chosen_partitions(spark, data_dir, tmp_path):
    path = str(tmp_path / "serving")
    serving.ingest_serving_table(spark, data_dir, path=path)
    df = serving.serving_partition_scan(spark, data_dir, path=path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(timeframe" in plan or "PartitionFilters: [isnotnull(day" in plan


def test_upsert_ignores_how_messages_are_batched(spark, data_dir, tmp_path):
    once = serving.upsert_latest_candles(spark, data_dir, n_batches=1)
    path = str(tmp_path / "candles")
    serving.upsert_latest_candles(spark, data_dir, n_batches=3, path=path)
    serving.merge_candles(serving.staged_serving_rows(spark, data_dir, str(tmp_path / "staged")).where("offset % 2 = 0"), path)
    merged = serving.current_table(spark, path)
    assert once.exceptAll(merged).count() == 0 and merged.exceptAll(once).count() == 0


def test_merging_a_later_day_leaves_earlier_candles_alone(spark, tmp_path):
    def merge(numbers, offset):
        texts = [json.dumps({"at": str(n * 60 * 10**9), "from": n * 60, "to": n * 60 + 60, "id": n}) for n in numbers]
        topic = "ingestion_src_api_iq_ABC_60_json"
        feed = spark.createDataFrame([(None, t.encode(), topic, 0, offset + k, None, 0) for k, t in enumerate(texts)], ENVELOPE_DDL)
        serving.merge_candles(serving_ops.serving_candles(feed, keep_position=True), path)
        return {str(f) for f in (tmp_path / "candles" / "current").rglob("*.parquet")}

    path = str(tmp_path / "candles")
    first = merge(range(1440, 1500), 0)
    both = merge(range(2880, 2940), 100)
    assert first < both
    merge(range(0, 1440 * 300, 1440), 200)  # made-up numbers that are far apart, as of another candle size
    assert len(list((tmp_path / "candles" / "current").glob("*/*"))) <= 64
    assert serving.current_table(spark, path).agg(F.sum("n_versions"), F.count("*")).first()[:] == (420, 418)


def test_a_merge_computes_its_rows_twice(spark, tmp_path):
    """Once for the partitions they touch, once to store them, also when some were merged before."""
    # Made-up candles, some of them without a time or landed twice.
    texts = [json.dumps({"at": str(n * 60 * 10**9) if n % 5 else None, "from": n * 60, "to": n * 60 + 60, "id": n}) for n in range(50)]
    feed = spark.createDataFrame([(None, t.encode(), "ingestion_src_api_iq_ABC_60_json", 0, k, None, 0) for k, t in enumerate(texts)], ENVELOPE_DDL)
    rows = serving_ops.serving_candles(feed.union(feed), keep_position=True)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    path = str(tmp_path / "candles")
    for merged in (1, 2):
        serving.merge_candles(rows.mapInArrow(count, rows.schema), path)
        assert read.value == merged * 2 * 50
        assert serving.current_table(spark, path).agg(F.sum("n_versions"), F.count("*")).first()[:] == (40, 40)


def test_backfill_leaves_other_partitions(spark, data_dir, tmp_path):
    data_dir, path = f"{os.environ['TEST_DATA_DIR']}/sf0.1", str(tmp_path / "candles")
    before = serving.ingest_serving_table(spark, data_dir, path=path).groupBy("timeframe", "day").count().collect()
    rebuilt = serving.backfill_serving_from_replay(spark, data_dir, path=path)
    assert rebuilt.count() > 0
    after = spark.read.parquet(path).groupBy("timeframe", "day").count().collect()
    assert {(r[0], r[1]): r[2] for r in before} == {(r[0], r[1]): r[2] for r in after}


def test_flagship_counts_are_stable(spark, data_dir):
    assert polls.resume_detection_from_legacy_logs(spark, data_dir).count() == (
        polls.resume_detection_from_legacy_logs(spark, data_dir).distinct().count()
    )


def test_running_candle_on_one_hot_interval(spark):
    """Made-up ticks all inside one minute, some sharing a timestamp."""
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = []
    for seq in range(400):
        ts = base + dt.timedelta(microseconds=rng.randrange(0, 60_000_000, 250_000))
        rows.append((seq, "BTCUSD", 1, ts, ts, float(rng.randint(90, 110)), 1.0, 0.5, rng.randint(0, 5), False))
    ticks = spark.createDataFrame(
        rows,
        "seq BIGINT, symbol STRING, active_id INT, ts TIMESTAMP, received_at TIMESTAMP, price DOUBLE, "
        "ask DOUBLE, bid DOUBLE, qty BIGINT, crossed BOOLEAN",
    )
    got = {r["seq"]: r for r in trade_ops.running_candle(ticks, 60).collect()}
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    lo = hi = None
    vol = 0
    for n, r in enumerate(ordered, start=1):
        price = r[5]
        lo = price if lo is None else min(lo, price)
        hi = price if hi is None else max(hi, price)
        vol += r[8]
        g = got[r[0]]
        assert (g["open"], g["close"], g["min"], g["max"], g["volume"], g["n_ticks"]) == (
            ordered[0][5], price, lo, hi, vol, n
        )


def test_detection_latency_against_brute_force(spark, data_dir):
    from candleflow.plans import polls_sql

    detected = duck_rows(duck(data_dir), polls_sql.POLL_NEW_CANDLES_SQL)
    expect: dict = {}
    for r in detected.itertuples(index=False):
        start = r[8]  # the candle's from
        if start is None or not str(start).lstrip("-").isdigit():
            continue
        polled = r.polled_at
        lat = (polled.timestamp() * 1e6 - int(start) * 1e6) / 1e6
        key = (r.symbol, r.size, polled.astimezone(dt.timezone.utc).date())
        expect.setdefault(key, []).append(lat)
    got = polls.detection_latency(spark, data_dir).collect()
    assert len(got) == len(expect)
    for g in got:
        values = sorted(expect[(g["symbol"], g["size"], g["day"])])
        n = len(values)
        assert g["n_new"] == n
        assert g["max_s"] == pytest.approx(values[-1], abs=1e-6)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
            lo = sum(1 for v in values if v < g[col] - 1e-6)
            hi = sum(1 for v in values if v <= g[col] + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
