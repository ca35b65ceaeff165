"""The seen-id ledger and the old poller's per-series daily text logs.

The old poller kept one file per series and day, named
``logs/{symbol}_{size}_{yyyy-mm-dd}.txt``, whose body is a printed list of
candle ids. Importing them is a per-row parse with built-in string functions:
each file is one row, split into ids inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# logs/{symbol}_{size}_{yyyy-mm-dd}.txt; the symbol is everything before the
# last two '_' fields.
_FILE_NAME = r"^logs/(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$"
_ID = r"^ *-?[0-9]+ *$"
_EMPTY_LIST = r"^\[ *\]$"

LEDGER_COLUMNS = ["symbol", "size", "day", "id"]


def _trimmed(body: Column) -> Column:
    return F.regexp_replace(body, r"^\s+|\s+$", "")


def _is_id_list(body: Column) -> Column:
    """Whether text is '[' ids ']'. Ids are tested one by one, so a day's list may be as long as it likes."""
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    return body.startswith("[") & body.endswith("]") & F.forall(F.split(inner, ","), lambda token: token.rlike(_ID))


def classify_legacy_logs(logs: DataFrame) -> DataFrame:
    """Per file: parsed series and day, the trimmed body and a reason if unreadable."""
    name = F.col("file_name")
    symbol = F.regexp_extract(name, _FILE_NAME, 1)
    size = F.regexp_extract(name, _FILE_NAME, 2).try_cast("int")
    day = F.try_to_date(F.regexp_extract(name, _FILE_NAME, 3), "yyyy-MM-dd")
    body = _trimmed(F.col("body"))
    named = logs.select(
        "file_name",
        F.when(name.rlike(_FILE_NAME), symbol).alias("symbol"),
        F.when(name.rlike(_FILE_NAME), size).alias("size"),
        F.when(name.rlike(_FILE_NAME), day).alias("day"),
        body.alias("body"),
    )
    reason = (
        F.when(F.col("symbol").isNull() | F.col("size").isNull() | F.col("day").isNull(), F.lit("bad_file_name"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("body") == "None", F.lit("none"))
        .when(F.col("body").rlike(_EMPTY_LIST) | _is_id_list(F.col("body")), F.lit(None))
        .when(F.col("body").startswith("[") & ~F.col("body").endswith("]"), F.lit("truncated_list"))
        .otherwise(F.lit("not_an_id_list"))
    )
    return named.withColumn("reason", reason)


def import_legacy_ledger(logs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse legacy logs into ``(ledger, readable_days, quarantine)``.

    ``ledger`` has one row per distinct (symbol, size, day, id) of readable
    files; ``readable_days`` one row per readable file's (symbol, size, day),
    '[]' included; ``quarantine`` the unreadable files with a reason.
    """
    classified = classify_legacy_logs(logs)
    readable = classified.where(F.col("reason").isNull())
    ids = readable.select(
        "symbol",
        "size",
        "day",
        F.explode(F.split(F.regexp_replace(F.col("body"), r"[\[\] ]", ""), ",")).alias("tok"),
    ).where(F.col("tok") != "")
    ledger = ids.select("symbol", "size", "day", F.col("tok").try_cast("int").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()
    days = readable.select("symbol", "size", "day").distinct()
    quarantine = classified.where(F.col("reason").isNotNull()).select("file_name", "reason")
    return ledger, days, quarantine


def _as_day(day: str | Column) -> Column:
    return day if isinstance(day, Column) else F.to_date(F.lit(day))


def unseen_ids(polls: DataFrame, ledger: DataFrame, day: str | Column) -> DataFrame:
    """Candle ids of the polls of ``day`` missing from the ledger of that day and the day before.

    One row per candle element with a non-null id (repeats within a poll
    survive; re-landed polls count once). Repeats are folded into a count
    per (poll, id) before the anti-join, which combines map-side, and
    restored after it, so the join never carries them.
    """
    d = _as_day(day)
    day_polls = polls.where(F.to_date("polled_at") == d).select("poll_id", "symbol", "size", "candles").dropDuplicates(
        ["poll_id"]
    )
    elems = day_polls.select("poll_id", "symbol", "size", F.explode("candles").alias("c")).select(
        "poll_id", "symbol", "size", F.col("c")["id"].alias("id")
    ).where(F.col("id").isNotNull())
    counted = elems.groupBy("poll_id", "symbol", "size", "id").agg(F.count(F.lit(1)).alias("n"))
    known = ledger.where((F.col("day") == d) | (F.col("day") == F.date_sub(d, 1))).select("symbol", "size", "id").distinct()
    missing = counted.join(known, ["symbol", "size", "id"], "left_anti")
    repeated = missing.select("poll_id", "symbol", "size", "id", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    return repeated.select("poll_id", "symbol", "size", "id")


def ledger_additions(unseen: DataFrame, day: str | Column) -> DataFrame:
    """Distinct (symbol, size, day, id) rows to append for the unseen ids of ``day``."""
    return unseen.select("symbol", "size", _as_day(day).alias("day"), "id").distinct()
