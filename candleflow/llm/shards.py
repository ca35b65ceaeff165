"""Random training shards by a two-pass external shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candleflow.session import run_folder
from candleflow.sources.tables import read_table


def shuffle_into_shards(docs: DataFrame, n_shards: int = 16, seed: int = 7, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Put all rows in random order and deal them into shards of equal row counts.

    Returns the rows with ``shard`` (0 to ``n_shards - 1``) and ``slot``, the
    place in the shard, gapless from 0; columns of these names are replaced.
    Shards differ by one row at most.

    The first pass scatters rows into buckets of about ``bucket_bytes`` of
    text by a seeded hash of their place in the input, so equal rows and hot
    keys spread like all others. The second shuffles each bucket in memory
    (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. The written
    table, in the shared checkpoint folder, fixes the order: nothing that is
    lost later can change it. Null and empty texts are rows like others.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    n_buckets = max(1, math.ceil(size / bucket_bytes))

    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(n_buckets))).repartition(n_buckets, "bucket")
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
    folder = run_folder(spark, "shuffled")
    shuffled.select("bucket", F.posexplode("rows").alias("at", "row")).write.parquet(folder)

    written = spark.read.parquet(folder)
    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One small row for each bucket; their number is known here.
    offsets = F.broadcast(offsets) if n_buckets <= 1_000_000 else offsets
    place = F.col("offset") + F.col("at")
    return written.join(offsets, "bucket").select(
        "row.*", (place % n_shards).cast("int").alias("shard"), F.floor(place / n_shards).cast("long").alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder per shard, its files in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), n_shards=16)
    raw = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
