"""Candles built from trades, and candles resampled from finer candles.

Candle building is a hash aggregation keyed by ``(symbol, size, bucket)``:
partial aggregates are combined map-side, so the shuffle carries at most one
row per candle per task whatever the tick volume. "First" and "last" are
``min_by``/``max_by`` over an exact ``(ts, seq)`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.epochs import epoch_seconds_to_timestamp
from candleflow.functions.ordering import long_then_int, time_then_long
from candleflow.operators.polls import subscribed_series

TICK_COLUMNS = ["seq", "symbol", "active_id", "ts", "received_at", "price", "ask", "bid", "qty"]
# Resample targets of the vendor's one-minute candles, in seconds.
RESAMPLE_SIZES = [300, 900, 1800, 3600, 14400, 86400]
MINUTE = 60


def clean_symbol(symbol: Column) -> Column:
    """Symbol trimmed of white space and upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def bucket_start(epoch_s: Column, size: Column) -> Column:
    """Start of the ``size``-second interval holding ``epoch_s``."""
    return epoch_s - F.pmod(epoch_s, size)


def clean_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated ticks and the quarantine of ticks without a price.

    One row per distinct ``seq`` (re-sent copies are equal rows), symbols
    normalized, ``crossed`` = ask < bid. Ticks with a null price go to the
    second frame.
    """
    # re-sent ticks are whole copies, so grouping on every column drops them
    # in a hash aggregation that combines map-side
    unique = ticks.select(*TICK_COLUMNS).distinct()
    normalized = unique.select(
        "seq",
        clean_symbol(F.col("symbol")).alias("symbol"),
        "active_id",
        "ts",
        "received_at",
        "price",
        "ask",
        "bid",
        "qty",
        (F.col("ask") < F.col("bid")).alias("crossed"),
    )
    return normalized.where(F.col("price").isNotNull()), normalized.where(F.col("price").isNull())


def _tick_order() -> Column:
    return time_then_long(F.col("ts"), F.col("seq"))


def build_candles(clean: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """OHLCV candles with the last quote, per symbol at each subscribed size.

    Sizes of a symbol are the union of its subscription lists (exact match
    to the cleaned symbol). The subscription side has one row per series and
    joins by symbol; each tick then counts once per size of its symbol.
    """
    sizes = subscribed_series(subscriptions).select("symbol", "size")
    epoch = F.unix_seconds(F.col("ts"))
    keyed = clean.join(sizes, ["symbol"], "inner").select(
        "symbol",
        "size",
        bucket_start(epoch, F.col("size").cast("bigint")).alias("from_s"),
        "ts",
        "seq",
        "price",
        "ask",
        "bid",
        "qty",
    )
    keyed = keyed.withColumn("_order", _tick_order())
    agg = keyed.groupBy("symbol", "size", "from_s").agg(*candle_aggregates("_order"))
    return agg.select(
        "symbol",
        F.col("size").cast("int").alias("size"),
        F.timestamp_seconds("from_s").alias("candle_from"),
        F.timestamp_seconds(F.col("from_s") + F.col("size")).alias("candle_to"),
        *CANDLE_VALUE_COLUMNS,
    )


CANDLE_VALUE_COLUMNS = ["open", "close", "min", "max", "ask", "bid", "volume", "n_ticks", "last_at"]


def candle_aggregates(order: str) -> list[Column]:
    """OHLCV, last quote, tick count and last time of ticks ordered by ``order``.

    Each "first"/"last" is its own ``min_by``/``max_by`` over a decimal
    order key, so every buffer is fixed-width and the aggregation is
    hash-based. The last time is the largest ``ts``, as ticks order by time
    first.
    """
    return [
        F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.max_by("ask", order).alias("ask"),
        F.max_by("bid", order).alias("bid"),
        F.sum("qty").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.max("ts").alias("last_at"),
    ]


# Sub-buckets per candle interval for the running candle's two-level scan.
RUNNING_SPLITS = 64


def running_candle(clean: DataFrame, size: int = 60, splits: int = RUNNING_SPLITS) -> DataFrame:
    """State of the open candle after each tick.

    A two-level prefix scan, so a hot interval never sits in one window
    partition: each interval is cut into ``splits`` time slices; every slice
    is folded to a summary (first price, min, max, volume, count) by a
    combining aggregation; a window over the at most ``splits`` summaries of
    an interval gives what precedes each slice; a running window inside each
    slice gives the rest, and the two are combined per tick.
    """
    width = max(1, -(-size * 1_000_000 // splits))
    micros = F.unix_micros(F.col("ts"))
    keyed = clean.select(
        "seq",
        "symbol",
        "ts",
        "price",
        "ask",
        "bid",
        "qty",
        bucket_start(F.unix_seconds(F.col("ts")), F.lit(size).cast("bigint")).alias("from_s"),
    ).withColumn("slice", F.floor((micros - F.col("from_s") * 1_000_000) / width))
    keyed = keyed.withColumn("_order", _tick_order())
    slices = keyed.groupBy("symbol", "from_s", "slice").agg(
        F.min_by("price", "_order").alias("s_first"),
        F.min("price").alias("s_min"),
        F.max("price").alias("s_max"),
        F.sum("qty").alias("s_volume"),
        F.count(F.lit(1)).alias("s_count"),
    )
    before = Window.partitionBy("symbol", "from_s").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("symbol", "from_s").orderBy("slice")
    prefix = slices.select(
        "symbol",
        "from_s",
        "slice",
        F.first("s_first").over(whole).alias("p_open"),
        F.min("s_min").over(before).alias("p_min"),
        F.max("s_max").over(before).alias("p_max"),
        F.coalesce(F.sum("s_volume").over(before), F.lit(0)).alias("p_volume"),
        F.coalesce(F.sum("s_count").over(before), F.lit(0)).alias("p_count"),
    )
    running = (
        Window.partitionBy("symbol", "from_s", "slice")
        .orderBy("ts", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.select(
        "seq",
        "symbol",
        "from_s",
        "slice",
        "ts",
        "price",
        "ask",
        "bid",
        F.first("price").over(running).alias("l_open"),
        F.min("price").over(running).alias("l_min"),
        F.max("price").over(running).alias("l_max"),
        F.sum("qty").over(running).alias("l_volume"),
        F.count(F.lit(1)).over(running).alias("l_count"),
    )
    joined = local.join(prefix, ["symbol", "from_s", "slice"], "inner")
    return joined.select(
        "seq",
        "symbol",
        F.timestamp_seconds("from_s").alias("candle_from"),
        F.col("ts").alias("at"),
        F.when(F.col("p_count") > 0, F.col("p_open")).otherwise(F.col("l_open")).alias("open"),
        F.col("price").alias("close"),
        F.least("p_min", "l_min").alias("min"),
        F.greatest("p_max", "l_max").alias("max"),
        "ask",
        "bid",
        (F.col("p_volume") + F.col("l_volume")).cast("bigint").alias("volume"),
        (F.col("p_count") + F.col("l_count")).cast("bigint").alias("n_ticks"),
    )


def resample_candles(latest: DataFrame, sizes: list[int] | None = None) -> DataFrame:
    """Coarser candles from the vendor's one-minute candles.

    Each minute candle is assigned to its bucket at every target size; the
    aggregation combines map-side, so the shuffle carries about one row per
    coarse candle per task. Values are computed in double.
    """
    targets = F.array(*[F.lit(s).cast("bigint") for s in (sizes or RESAMPLE_SIZES)])
    minutes = latest.where(F.col("size") == MINUTE).select(
        "symbol",
        "id",
        F.col("from").try_cast("bigint").alias("from_s"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "close", "min", "max", "volume")],
    ).where(F.col("from_s").isNotNull())
    keyed = minutes.select("*", F.explode(targets).alias("size")).withColumn(
        "bucket", bucket_start(F.col("from_s"), F.col("size"))
    )
    keyed = keyed.withColumn("_order", long_then_int(F.col("from_s"), F.col("id")))
    agg = keyed.groupBy("symbol", "size", "bucket").agg(
        F.min_by("open", "_order").alias("open"),
        F.max_by("close", "_order").alias("close"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_parts"),
    )
    return agg.select(
        "symbol",
        F.col("size").cast("int").alias("size"),
        F.timestamp_seconds("bucket").alias("candle_from"),
        "open", "close", "min", "max", "volume", "n_parts",
    )


def vendor_vs_tick_candles(latest: DataFrame, built: DataFrame) -> DataFrame:
    """Vendor one-minute candles beside candles built from trades."""
    vendor = latest.where(F.col("size") == MINUTE).select(
        clean_symbol(F.col("symbol")).alias("symbol"),
        epoch_seconds_to_timestamp(F.col("from")).alias("candle_from"),
        F.col("open").cast("double").alias("vendor_open"),
        F.col("close").cast("double").alias("vendor_close"),
        F.col("volume").cast("double").alias("vendor_volume"),
    )
    trade = built.where(F.col("size") == MINUTE).select(
        clean_symbol(F.col("symbol")).alias("symbol"),
        "candle_from",
        F.col("open").alias("trade_open"),
        F.col("close").alias("trade_close"),
        F.col("volume").cast("double").alias("trade_volume"),
    )
    joined = vendor.join(trade, ["symbol", "candle_from"], "inner")
    diff = F.when(
        F.col("trade_close") != 0,
        F.abs(F.col("vendor_close") - F.col("trade_close")) / F.col("trade_close"),
    )
    return joined.select(
        "symbol", "candle_from", "vendor_open", "trade_open", "vendor_close", "trade_close",
        "vendor_volume", "trade_volume", diff.alias("rel_close_diff"),
    )


def tick_quote_quality(ticks: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Re-sends, missing prices, crossed quotes and late arrivals per symbol and day.

    Copies are folded first (counting them), then the per-day counts are
    taken over distinct ticks.
    """
    # copies of a tick are equal rows: group on all columns, counting them
    per_seq = ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_s * 1_000_000)
    return (
        per_seq.select(
            clean_symbol(F.col("symbol")).alias("symbol"),
            F.to_date("ts").alias("day"),
            "copies",
            F.col("price").isNull().alias("null_price"),
            (F.col("ask") < F.col("bid")).alias("crossed"),
            (F.col("qty") == 0).alias("zero_qty"),
            late.alias("late"),
        )
        .groupBy("symbol", "day")
        .agg(
            F.sum("copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_ticks"),
            F.count_if("null_price").alias("n_null_price"),
            F.count_if("crossed").alias("n_crossed"),
            F.count_if("zero_qty").alias("n_zero_qty"),
            F.count_if("late").alias("n_late"),
        )
    )
