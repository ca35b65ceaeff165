"""Candle series as charts and traders need them: without gaps, with indicators, trades and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from candleflow.functions.epochs import epoch_text_to_long, seconds_between
from candleflow.operators.asof import running_max
from candleflow.operators.normalize import processed_select, with_parsed_payload
from candleflow.sources.topics import scan_topic_pattern

PRICES = ["open", "close", "min", "max"]
SERIES = ["symbol", "timeframe"]
#: Candles of a series that one task takes at a time.
SLICE = 10_000


def fill_gaps(latest: DataFrame, built: DataFrame, size: int = 60) -> DataFrame:
    """One candle for every interval of ``size`` seconds between a symbol's first and last candle of a day.

    ``latest`` holds the vendor's newest candle versions, ``built`` candles
    from trades. A vendor candle counts before one from trades; an interval
    with neither is flat at the close before it, with no volume. Vendor candles
    off the grid or without a price are skipped; of several for one interval
    the largest id counts.

    Each candle makes the flat ones up to the next, so no calendar is joined.
    The window that finds the next holds one symbol's day.
    """
    start = epoch_text_to_long(F.col("from"))
    usable = (F.col("size") == size) & (start % size == 0)
    for price in PRICES:
        usable &= F.col(price).isNotNull()
    values = [*PRICES, "volume"]
    vendor = latest.where(usable).select("symbol", start.alias("at"), F.struct(F.lit(1).alias("rank"), "id", *[F.col(c).cast("double").alias(c) for c in values]).alias("candle"))
    trades = built.where(F.col("size") == size).select(
        "symbol", F.unix_seconds("candle_from").alias("at"), F.struct(F.lit(0).alias("rank"), F.lit(0).alias("id"), *[F.col(c).cast("double").alias(c) for c in values]).alias("candle")
    )
    known = vendor.unionByName(trades).groupBy("symbol", "at").agg(F.max("candle").alias("candle"))
    day = Window.partitionBy("symbol", F.floor(F.col("at") / 86400)).orderBy("at")
    until = F.coalesce(F.lead("at").over(day), F.col("at") + size)
    steps = known.withColumn("until", until).select("symbol", "at", "candle", F.explode(F.sequence("at", F.col("until") - size, F.lit(size).cast("long"))).alias("from_s"))
    flat = F.col("from_s") > F.col("at")
    source = F.when(flat, "flat").when(F.col("candle.rank") == 1, "vendor").otherwise("trades")
    return steps.select(
        "symbol",
        F.timestamp_seconds("from_s").alias("candle_from"),
        source.alias("source"),
        *[F.when(flat, F.col("candle.close")).otherwise(F.col("candle")[p]).alias(p) for p in PRICES],
        F.when(flat, 0.0).otherwise(F.col("candle.volume")).alias("volume"),
    )


def numbered(candles: DataFrame) -> DataFrame:
    """Candles with ``n``, their place in their series from 1, by ``candle_from`` and then ``period``.

    Places are counted within each day, after the sizes of the days before, so
    a long series is never sorted in one task.
    """
    candles = candles.withColumn("_day", F.to_date("candle_from"))
    sizes = candles.groupBy(*SERIES, "_day").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*SERIES).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*SERIES, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*SERIES, "_day").orderBy("candle_from", "period"))
    return candles.withColumn("_at", within).join(before, [*SERIES, "_day"]).withColumn("n", F.col("_before") + F.col("_at")).drop("_day", "_at", "_before")


def in_slices(candles: DataFrame, back: int, width: int = SLICE) -> DataFrame:
    """Numbered candles dealt into slices of ``width`` per series, for windows that look ``back`` rows behind.

    Adds ``slice`` and ``own``: the last ``back`` candles of a slice are also
    in the next one, where ``own`` is false.
    """
    own = F.floor((F.col("n") - 1) / width)
    slices = F.when((F.col("n") - 1) % width >= width - back, F.array(own, own + 1)).otherwise(F.array(own))
    return candles.withColumn("slice", F.explode(slices)).withColumn("own", F.col("slice") == own)


def usable_candles(current: DataFrame) -> DataFrame:
    """Published candles with close, min and max, as doubles."""
    kept = current.where(F.col("close").isNotNull() & F.col("min").isNotNull() & F.col("max").isNotNull())
    return kept.select(*SERIES, "period", "candle_from", *[F.col(c).cast("double").alias(c) for c in ("close", "min", "max")])


def indicators(current: DataFrame, average: int = 20, strength: int = 14, width: int = SLICE) -> DataFrame:
    """Moving average with bands, relative strength and average true range of every candle.

    ``current`` has one row per published candle. Windows count candles of the
    series, the present one included; an indicator is null while there are too
    few. Long series are cut into overlapping slices of ``width`` candles that
    tasks share.
    """
    order = Window.partitionBy(*SERIES, "slice").orderBy("n")

    def last(n: int) -> WindowSpec:
        return order.rowsBetween(1 - n, 0)

    rows = in_slices(numbered(usable_candles(current)), max(average, strength + 1), width)
    rows = rows.withColumn("before", F.lag("close").over(order))
    change = F.col("close") - F.col("before")
    reach = F.greatest(F.col("max") - F.col("min"), F.abs(F.col("max") - F.col("before")), F.abs(F.col("min") - F.col("before")))
    rows = rows.withColumns({"rise": F.greatest(change, F.lit(0.0)), "fall": F.greatest(-change, F.lit(0.0)), "reach": reach})
    mean, spread = F.avg("close").over(last(average)), F.stddev_pop("close").over(last(average))
    rises, falls = F.sum("rise").over(last(strength)), F.sum("fall").over(last(strength))
    found = rows.withColumns({"mean": mean, "spread": spread, "rises": rises, "falls": falls, "range": F.avg("reach").over(last(strength))})
    moved = F.col("rises") + F.col("falls")
    enough = F.col("n") >= average
    return found.where("own").select(
        *SERIES, "period", "candle_from", "close",
        F.when(enough, F.col("mean")).alias("sma_20"),
        F.when(enough, F.col("mean") + 2 * F.col("spread")).alias("upper_band"),
        F.when(enough, F.col("mean") - 2 * F.col("spread")).alias("lower_band"),
        F.when((F.col("n") > strength) & (moved > 0), 100 * F.col("rises") / moved).alias("rsi_14"),
        F.when(F.col("n") >= strength, F.col("range")).alias("atr_14"),
    )


def breakouts(current: DataFrame, rise: int = 20, fall: int = 10, width: int = SLICE) -> DataFrame:
    """Trades of a breakout strategy, one row for each position it opened.

    It buys when a close is above every maximum of the ``rise`` candles before,
    and sells at the first later close below every minimum of the ``fall``
    candles before. It holds one position of a series at most; one that is
    still open has no exit.

    Only candles with a signal go through the series in order. A signal to buy
    or to sell sets what is held afterwards, whatever was before; one for both
    turns it round.
    """
    order = Window.partitionBy(*SERIES, "slice").orderBy("n")
    rows = in_slices(numbered(usable_candles(current)), rise, width)
    buy = (F.col("n") > rise) & (F.col("close") > F.max("max").over(order.rowsBetween(-rise, -1)))
    sell = (F.col("n") > fall) & (F.col("close") < F.min("min").over(order.rowsBetween(-fall, -1)))
    signals = rows.withColumns({"buy": F.coalesce(buy, F.lit(False)), "sell": F.coalesce(sell, F.lit(False))}).where("own and (buy or sell)")

    series = Window.partitionBy(*SERIES).orderBy("n")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.count_if(F.col("buy") & F.col("sell")).over(before), F.lit(0))
    signals = signals.withColumn("turns", turns)
    # What the last signal for one thing only left, and how many turned it round since.
    last = F.last(F.when(F.col("buy") != F.col("sell"), F.struct(F.col("buy").cast("int").alias("held"), "turns")), ignorenulls=True).over(before)
    signals = signals.withColumn("last", last)
    held = (F.coalesce(F.col("last.held"), F.lit(0)) + F.col("turns") - F.coalesce(F.col("last.turns"), F.lit(0))) % 2
    deals = signals.withColumn("held", held).where("held = 0 and buy or held = 1 and sell")
    out = F.lead(F.struct("period", "candle_from", "close", "n")).over(series)
    trades = deals.withColumn("out", out).where("held = 0")
    return trades.select(
        *SERIES,
        F.col("period").alias("entry_period"), F.col("candle_from").alias("entry_at"), F.col("close").alias("entry_price"),
        F.col("out.period").alias("exit_period"), F.col("out.candle_from").alias("exit_at"), F.col("out.close").alias("exit_price"),
        (F.col("out.n") - F.col("n")).alias("n_candles"),
        (F.try_divide(F.col("out.close"), F.col("close")) - 1).alias("gain"),
    )


def match_quotes(trades: DataFrame, messages: DataFrame) -> DataFrame:
    """Each trade with the vendor's newest quote that had arrived by then.

    Candles of every size serve as quotes of their instrument. The newest is
    the one updated last, even if an older one arrived after it.
    """
    parsed = processed_select(with_parsed_payload(scan_topic_pattern(messages), "timestamp"), F.col("timestamp").alias("at"))
    quote = F.struct("executed_at", F.col("ask").cast("double").alias("ask"), F.col("bid").cast("double").alias("bid"))
    complete = F.col("active_id").isNotNull() & F.col("executed_at").isNotNull() & F.col("ask").isNotNull() & F.col("bid").isNotNull()
    arrived = parsed.groupBy("active_id", "at").agg(F.max(F.when(complete, quote)).alias("quote")).where("quote is not null")
    asked = trades.select("active_id", F.col("ts").alias("at"), "seq", "symbol", "price")
    known = running_max(asked.unionByName(arrived, allowMissingColumns=True), ["active_id"], "quote").where("seq is not null")
    middle = (F.col("known.ask") + F.col("known.bid")) / 2
    return known.select(
        "seq", "symbol", F.col("at").alias("ts"), "price", F.col("known.executed_at").alias("quote_at"), "known.ask", "known.bid",
        seconds_between(F.col("at"), F.col("known.executed_at")).alias("age_s"), (F.try_divide(F.col("price"), middle) - 1).alias("deviation"),
    )
