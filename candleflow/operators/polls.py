"""Poller snapshots: flattening, id extraction, subscriptions and detection.

A poll is one row holding the recent candles of one series. Candles overlap
from poll to poll, so the poller emits a candle only when its id is new to the
series. Detection here is a single window over ``(symbol, size, id)``: every
key holds only the sightings of one candle, so the hot instrument's volume
spreads over many keys and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.schemas import RAW_FIELDS
from candleflow.functions.topics import topic_name

POLL_COLUMNS = ["poll_id", "symbol", "size", "polled_at"]
# Largest BIGINT: ranks a non-numeric ``at`` after every numeric one.
_LAST = 2**63 - 1
CANDLE_FIELDS = [f for f in RAW_FIELDS]
CANDLE_VALUE_FIELDS = ["active_id", "at", "from", "to", "open", "close", "min", "max", "ask", "bid", "volume", "phase"]


def poll_day(polled_at: Column) -> Column:
    """UTC day of a poll."""
    return F.to_date(polled_at)


def at_number(at: Column) -> Column:
    """The candle's update time as an integer; non-numeric text is null."""
    return F.when(at.rlike(r"^[0-9]+$"), at.try_cast("bigint"))


def candle_ids(candles: Column) -> Column:
    """Ids of a poll's candles, in list order."""
    return F.transform(candles, lambda c: c["id"])


def distinct_ids(candles: Column) -> Column:
    """Distinct non-null ids of a poll."""
    return F.array_distinct(F.filter(candle_ids(candles), lambda i: i.isNotNull()))


def has_candle_id(candles: Column) -> Column:
    """Whether a poll holds at least one candle with a non-null id."""
    return F.exists(F.coalesce(candles, F.array()), lambda c: c["id"].isNotNull())


def unique_polls(polls: DataFrame, *cols: str) -> DataFrame:
    """One row per poll_id over the given columns (re-landed polls are copies).

    Project the needed columns first so only they cross the shuffle.
    """
    return polls.select(*cols).dropDuplicates(["poll_id"])


def flatten_snapshots(polls: DataFrame) -> DataFrame:
    """One row per candle of each poll, with its 1-based position.

    Polls that landed twice count once; empty and null lists give no rows.
    Null ids and candles repeated within a poll are kept.
    """
    exploded = unique_polls(polls, *POLL_COLUMNS, "candles").select(
        *POLL_COLUMNS, F.posexplode("candles").alias("pos0", "c")
    )
    fields = [
        F.col("c")[f].alias("candle_size" if f == "size" else f) for f in CANDLE_FIELDS
    ]
    return exploded.select(
        "poll_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "symbol",
        "size",
        "polled_at",
        *fields,
    )


def snapshot_ids(polls: DataFrame) -> DataFrame:
    """The sorted candle ids of each poll, as the poller's id extraction gives.

    ``ids`` is null when any candle lacks an id (the extraction fails as a
    whole) and empty for an empty poll; ``n`` counts the candles. All of it is
    computed per row; only the small result crosses the dedup shuffle.
    """
    ids = candle_ids(F.col("candles"))
    extracted = F.when(
        F.exists(F.col("candles"), lambda c: c["id"].isNull()), F.lit(None)
    ).otherwise(F.array_sort(ids))
    per_poll = polls.select(
        *POLL_COLUMNS,
        F.size(F.coalesce(F.col("candles"), F.array())).alias("n"),
        extracted.alias("ids"),
    )
    return per_poll.dropDuplicates(["poll_id"]).select("poll_id", "symbol", "size", "polled_at", "n", "ids")


def subscribed_series(subscriptions: DataFrame) -> DataFrame:
    """One row per distinct subscribed (symbol, size), with its raw topic.

    A symbol listed in several rows gets the union of its sizes; repeated
    and null sizes count once or not at all. Symbols are kept as written.
    """
    series = (
        subscriptions.select("symbol", F.explode("size").alias("size"))
        .where(F.col("size").isNotNull() & F.col("symbol").isNotNull())
        .distinct()
    )
    return series.select("symbol", "size", topic_name(F.col("symbol"), F.col("size")).alias("topic"))


def subscribed_only(polls: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Polls of subscribed series only, kept as they are (semi-join)."""
    series = subscribed_series(subscriptions).select("symbol", "size")
    return polls.join(series, ["symbol", "size"], "left_semi")


def observations(polls: DataFrame) -> DataFrame:
    """Candles with a non-null id, one row per (poll row, position).

    Adds ``day`` (UTC date of the poll), ``pos`` and ``at_num``. Copies of
    re-landed polls are still present; the detection window removes them.
    """
    exploded = polls.select(*POLL_COLUMNS, F.posexplode("candles").alias("pos", "c"))
    return exploded.where(F.col("c")["id"].isNotNull()).select(
        *POLL_COLUMNS,
        poll_day(F.col("polled_at")).alias("day"),
        "pos",
        F.col("c")["id"].alias("id"),
        *[F.col("c")[f].alias(f) for f in CANDLE_VALUE_FIELDS],
        at_number(F.col("c")["at"]).alias("at_num"),
    )


def first_sightings(obs: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Observations whose id the series did not see earlier that day or the day before.

    ``obs`` comes from :func:`observations`. ``prior`` optionally holds
    earlier sightings as ``(symbol, size, day, id)`` rows that count as seen
    before every poll of their day; they are never emitted themselves.

    Within a day only the first poll holding an id can emit it, so sightings
    are first folded to one row per (symbol, size, id, day): the minimum of
    (source, polled_at, poll_id, numeric at, position), which is the kept
    element of the day's first poll, or a prior sighting. The fold combines
    map-side, so copies and frequent re-sightings of a hot candle never
    reach one task. A lag over each id's days (at most the span in days)
    then applies the same-or-previous-day rule.
    """
    first = F.struct(
        F.lit(1).alias("_src"),
        "polled_at",
        "poll_id",
        F.coalesce(F.col("at_num"), F.lit(_LAST)).alias("_at"),
        "pos",
        *CANDLE_VALUE_FIELDS,
    )
    rows = obs.select("symbol", "size", "id", "day", first.alias("s"))
    if prior is not None:
        fields = rows.schema["s"].dataType.fields[1:]
        seen = F.struct(F.lit(0).alias("_src"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        rows = rows.unionByName(prior.select("symbol", "size", "id", "day", seen.alias("s")))
    daily = rows.groupBy("symbol", "size", "id", "day").agg(F.min("s").alias("s"))
    prev_day = F.lag("day").over(Window.partitionBy("symbol", "size", "id").orderBy("day"))
    fresh = prev_day.isNull() | (prev_day < F.date_sub(F.col("day"), 1))
    emitted = daily.withColumn("_fresh", fresh).where((F.col("s._src") == 1) & F.col("_fresh"))
    return emitted.select(
        "symbol",
        "size",
        F.col("s.poll_id").alias("poll_id"),
        F.col("s.polled_at").alias("polled_at"),
        "day",
        F.col("s.pos").alias("pos"),
        "id",
        *[F.col("s")[f].alias(f) for f in CANDLE_VALUE_FIELDS],
    )


def _non_empty_polls(polls: DataFrame) -> DataFrame:
    per_poll = polls.select(
        "poll_id",
        "symbol",
        "size",
        "polled_at",
        poll_day(F.col("polled_at")).alias("day"),
        F.size(distinct_ids(F.col("candles"))).cast("bigint").alias("n_ids"),
    )
    return per_poll.where(F.col("n_ids") > 0)


def cold_start_polls(polls: DataFrame, prior_days: DataFrame | None = None) -> DataFrame:
    """The first poll of each series-day that follows a day without polls.

    Only polls holding a candle with an id count. Re-landed copies do not
    change a minimum, so no dedup is needed. ``prior_days`` optionally adds
    ``(symbol, size, day)`` rows that count as a poll before every real poll
    of that day (imported ledgers): such a day has no cold real poll, and it
    warms the next day.
    """
    first = F.min(F.struct("polled_at", "poll_id", "n_ids"))
    days = _non_empty_polls(polls).groupBy("symbol", "size", "day").agg(first.alias("first"))
    present = days.select("symbol", "size", "day")
    if prior_days is not None:
        present = present.unionByName(prior_days.select("symbol", "size", "day")).distinct()
        days = days.join(prior_days.select("symbol", "size", "day").distinct(), ["symbol", "size", "day"], "left_anti")
    previous = present.select("symbol", "size", F.date_add(F.col("day"), 1).alias("day"))
    cold = days.join(previous, ["symbol", "size", "day"], "left_anti")
    return cold.select(
        "symbol",
        "size",
        "day",
        F.col("first.poll_id").alias("poll_id"),
        F.col("first.polled_at").alias("polled_at"),
        F.col("first.n_ids").alias("n_ids"),
    )


def daily_ledger(polls: DataFrame) -> DataFrame:
    """Every (symbol, size, day, id) some poll of the series saw that UTC day."""
    ids = polls.select(
        "symbol", "size", poll_day(F.col("polled_at")).alias("day"), F.explode("candles").alias("c")
    ).select("symbol", "size", "day", F.col("c")["id"].alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


NEW_CANDLE_COLUMNS = [
    "topic", "symbol", "size", "poll_id", "polled_at", "id", "active_id", "at", "from", "to",
    "open", "close", "min", "max", "ask", "bid", "volume", "phase",
]


def detect_new_candles(
    polls: DataFrame,
    subscriptions: DataFrame,
    prior_ledger: DataFrame | None = None,
    prior_days: DataFrame | None = None,
) -> DataFrame:
    """The poller's detection: newly seen candles of subscribed series.

    First sightings (same or previous UTC day) minus the candles of cold
    polls. The first version of a candle wins; later changes are not sent.
    ``prior_ledger``/``prior_days`` carry state over from an earlier poller.
    """
    subscribed = subscribed_only(polls, subscriptions)
    fresh = first_sightings(observations(subscribed), prior_ledger)
    cold = cold_start_polls(subscribed, prior_days).select("poll_id")
    emitted = fresh.join(cold, ["poll_id"], "left_anti")
    return emitted.select(
        topic_name(F.col("symbol"), F.col("size")).alias("topic"), *NEW_CANDLE_COLUMNS[1:]
    )


def latest_versions(polls: DataFrame, with_ties: bool = False) -> DataFrame:
    """The newest version of every candle across all polls.

    Per (symbol, size, id): the element with the largest numeric ``at``
    (non-numeric ranks lowest), then the later poll, then the later position.
    ``n_versions`` counts elements, re-landed polls once.

    Both steps combine map-side: elements of a re-landed poll are equal rows
    and ``distinct`` drops them before they cross the shuffle, then the
    newest element and the count are partial aggregates per task. A hot
    candle therefore sends one row per task, never all its sightings. With
    ``with_ties`` the winner's ordering fields are kept for later merges.
    """
    obs = observations(polls).withColumn("_rank_at", F.coalesce(F.col("at_num"), F.lit(-1)))
    elements = obs.select(
        "symbol", "size", "id", "_rank_at", "polled_at", "poll_id", "pos", *CANDLE_VALUE_FIELDS
    ).distinct()
    newest = F.max(F.struct("_rank_at", "polled_at", "poll_id", "pos", *CANDLE_VALUE_FIELDS))
    agg = elements.groupBy("symbol", "size", "id").agg(newest.alias("v"), F.count(F.lit(1)).alias("n_versions"))
    ties = (
        [F.col("v._rank_at").alias("_rank_at"), F.col("v.poll_id").alias("_poll_id"), F.col("v.pos").cast("int").alias("_pos")]
        if with_ties
        else []
    )
    return agg.select(
        "symbol",
        "size",
        "id",
        F.col("v.polled_at").alias("polled_at"),
        *[F.col("v")[f].alias(f) for f in CANDLE_VALUE_FIELDS],
        "n_versions",
        *ties,
    )


def last_n_candles(latest: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` candles per series by numeric ``from`` (ties: larger id).

    A rank filter over a series window; Spark plans it with a per-partition
    group limit before the shuffle, so each task sends at most ``n`` rows
    per series.
    """
    w = Window.partitionBy("symbol", "size").orderBy(
        F.col("from").try_cast("bigint").desc_nulls_last(), F.col("id").desc()
    )
    ranked = latest.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "symbol", "size", F.col("rank").cast("int"), "id", "from", "open", "close", "min", "max", "volume"
    )


def lookup_ids(polls: DataFrame, symbol: str, size: int, ids: list[int] | DataFrame | None = None, top: int = 5) -> DataFrame:
    """Listed candles of one series, one row per element, repeats across polls kept.

    Without ``ids``, the ``top`` largest ids seen in the series are used;
    they are found as a small top-k and applied with a semi-join.
    """
    series = unique_polls(
        polls.where((F.col("symbol") == F.lit(symbol)) & (F.col("size") == F.lit(size))),
        "poll_id", "polled_at", "candles",
    )
    elems = series.select("poll_id", "polled_at", F.explode("candles").alias("c")).select(
        "poll_id", "polled_at", *[F.col("c")[f].alias(f) for f in ("id", "at", "open", "close", "min", "max", "volume")]
    )
    elems = elems.where(F.col("id").isNotNull())
    if ids is None:
        wanted = elems.select("id").distinct().orderBy(F.col("id").desc()).limit(top)
    elif isinstance(ids, DataFrame):
        wanted = ids.select("id")
    else:
        return elems.where(F.col("id").isin(list(ids)))
    return elems.join(wanted, ["id"], "left_semi").select(
        "poll_id", "polled_at", "id", "at", "open", "close", "min", "max", "volume"
    )


def poller_coverage(polls: DataFrame) -> DataFrame:
    """Polls, empty polls, cold days and covered hours per series and day."""
    per_poll = unique_polls(
        polls.select(
            "poll_id",
            "symbol",
            "size",
            "polled_at",
            "landed_at",
            has_candle_id(F.col("candles")).alias("non_empty"),
        ),
        "poll_id", "symbol", "size", "polled_at", "landed_at", "non_empty",
    ).withColumn("day", poll_day(F.col("polled_at")))
    daily = per_poll.groupBy("symbol", "size", "day").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(~F.col("non_empty")).alias("n_empty"),
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
        # at most 24 hours a day, so the set stays small
        F.size(F.collect_set(F.hour("polled_at"))).cast("bigint").alias("hours"),
        F.max(
            (F.unix_micros("landed_at") - F.unix_micros("polled_at")) / F.lit(1_000_000.0)
        ).alias("max_landing_delay_s"),
        F.max(F.col("non_empty").cast("int")).alias("_warm"),
    )
    warm_next = daily.where(F.col("_warm") == 1).select(
        "symbol", "size", F.date_add(F.col("day"), 1).alias("day"), F.lit(True).alias("_prev")
    )
    joined = daily.join(warm_next, ["symbol", "size", "day"], "left")
    return joined.select(
        "symbol", "size", "day", "n_polls", "n_empty", "first_poll", "last_poll", "hours",
        F.col("_prev").isNull().alias("cold"), "max_landing_delay_s",
    )


def detection_latency(detected: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long after a candle opens the poller first reports it, per series and day.

    ``detected`` comes from :func:`detect_new_candles`. Latency is
    ``polled_at`` minus the candle's ``from`` in seconds; candles without a
    numeric ``from`` are skipped. Quantiles are approximate (rank error at
    most 1/accuracy of the count); count and maximum are exact. Every
    aggregate combines map-side, so a hot series sends one partial per task.
    """
    latency = (F.unix_micros("polled_at") - F.col("from").try_cast("bigint") * 1_000_000) / F.lit(1e6)
    rows = detected.select("symbol", "size", poll_day(F.col("polled_at")).alias("day"), latency.alias("latency_s"))
    q = F.percentile_approx("latency_s", [0.5, 0.95], accuracy)
    agg = rows.groupBy("symbol", "size", "day").agg(
        F.count("latency_s").alias("n_new"), q.alias("q"), F.max("latency_s").alias("max_s")
    )
    return agg.where(F.col("n_new") > 0).select(
        "symbol", "size", "day", "n_new", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), "max_s"
    )
