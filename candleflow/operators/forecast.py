"""How likely the next candle of a series closes higher, learned from the candles before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.operators.charts import SERIES, SLICE, in_slices, numbered

#: What a candle is known by: how its close moved, and where in its range it closed (0 to 4).
SIGNS = ["moved", "place"]
#: Weight of the share of rises over all candles, in observations.
PRIOR = 50.0


def with_outcomes(current: DataFrame, width: int = SLICE) -> DataFrame:
    """Candles with a close above 0, their signs, and whether the series' next candle closes higher.

    ``rises`` and ``next_from`` are null for a series' last candle. The signs
    come from the candle and the one before it, never from later ones.
    """
    kept = current.where("close > 0").select(*SERIES, "period", "candle_from", *[F.col(c).cast("double").alias(c) for c in ("close", "min", "max")])
    rows = in_slices(numbered(kept), 1, width)
    before = F.lag("close").over(Window.partitionBy(*SERIES, "slice").orderBy("n"))
    place = F.floor(5 * F.try_divide(F.col("close") - F.col("min"), F.col("max") - F.col("min")))
    signs = {"moved": F.coalesce(F.signum(F.col("close") - before), F.lit(0.0)).cast("int"), "place": F.coalesce(F.greatest(F.lit(0), F.least(F.lit(4), place)), F.lit(2)).cast("int")}
    rows = rows.withColumns(signs).where("own").drop("slice", "own")
    following = rows.select(*SERIES, (F.col("n") - 1).alias("n"), F.col("close").alias("next_close"), F.col("candle_from").alias("next_from"))
    return rows.join(following, [*SERIES, "n"], "left").withColumn("rises", F.col("next_close") > F.col("close"))


def learn_rises(candles: DataFrame, first_day: str) -> DataFrame:
    """The model: rises and candles by their signs, of those whose next candle starts before ``first_day``.

    It has 15 rows at most, so it stays small however many candles it learned from.
    """
    known = candles.where(F.col("next_from") < F.lit(first_day).cast("timestamp"))
    return known.groupBy(*SIGNS).agg(F.count_if("rises").alias("n_rises"), F.count("*").alias("n_candles"))


def predict_rises(candles: DataFrame, model: DataFrame) -> DataFrame:
    """``p_rise`` of every candle: the share of rises after such candles, leaning on the share over all.

    A model that learned from nothing gives one half.
    """
    overall = model.agg(((F.coalesce(F.sum("n_rises"), F.lit(0)) + 1) / (F.coalesce(F.sum("n_candles"), F.lit(0)) + 2)).alias("share")).first().share
    seen = lambda name: F.coalesce(F.col(name), F.lit(0))
    chance = (seen("n_rises") + PRIOR * overall) / (seen("n_candles") + PRIOR)
    return candles.join(model, SIGNS, "left").select(*SERIES, "period", "candle_from", "close", "rises", chance.alias("p_rise"))
