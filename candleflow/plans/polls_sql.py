"""Reference SQL (DuckDB) for the poll jobs, used to test them.

Each constant states, over tables registered under their names, what the
matching job in ``plans.polls`` returns. The detection queries are written
as brute-force set logic (NOT EXISTS over all earlier sightings) rather than
the jobs' window formulation, so they check it independently.
"""

_UNIQUE_POLLS = """
unique_polls AS (
  SELECT * FROM poll_snapshots QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
)"""

_SUBSCRIBED = """
subscribed AS (
  SELECT DISTINCT symbol, s AS size
  FROM (SELECT symbol, unnest(size) AS s FROM subscriptions)
  WHERE s IS NOT NULL AND symbol IS NOT NULL
)"""


def _elements(polls: str) -> str:
    return f"""
elements AS (
  SELECT poll_id, symbol, size, polled_at, landed_at, pos, c
  FROM (
    SELECT *, unnest(candles) AS c, generate_subscripts(candles, 1) AS pos FROM {polls}
  )
)"""


_OBSERVATIONS = """
obs AS (
  SELECT poll_id, symbol, size, polled_at,
         CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, pos,
         c.id AS id, c.active_id AS active_id, c."at" AS "at", c."from" AS "from", c."to" AS "to",
         c.open AS open, c."close" AS "close", c.min AS min, c.max AS max,
         c.ask AS ask, c.bid AS bid, c.volume AS volume, c.phase AS phase,
         CASE WHEN regexp_full_match(c."at", '[0-9]+') THEN TRY_CAST(c."at" AS BIGINT) END AS at_num
  FROM elements WHERE c.id IS NOT NULL
),
kept AS (
  SELECT * FROM obs
  QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY at_num ASC NULLS LAST, pos) = 1
)"""

_FRESH = """
fresh AS (
  SELECT k.* FROM kept k
  WHERE NOT EXISTS (
    SELECT 1 FROM kept e
    WHERE e.symbol = k.symbol AND e.size = k.size AND e.id = k.id
      AND (e.polled_at < k.polled_at OR (e.polled_at = k.polled_at AND e.poll_id < k.poll_id))
      AND e.day >= k.day - 1
  )
)"""


def _cold(polls: str) -> str:
    return f"""
non_empty AS (
  SELECT * FROM (
    SELECT poll_id, symbol, size, polled_at, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day,
           len(list_distinct(list_filter(list_transform(candles, lambda c: c.id), lambda i: i IS NOT NULL))) AS n_ids
    FROM {polls}
  ) WHERE n_ids > 0
),
poll_days AS (SELECT DISTINCT symbol, size, day FROM non_empty),
cold AS (
  SELECT f.* FROM (
    SELECT * FROM non_empty
    QUALIFY row_number() OVER (PARTITION BY symbol, size, day ORDER BY polled_at, poll_id) = 1
  ) f
  WHERE NOT EXISTS (
    SELECT 1 FROM poll_days d WHERE d.symbol = f.symbol AND d.size = f.size AND d.day = f.day - 1
  )
)"""


FIRST_SEEN_CANDLES_SQL = f"""
WITH {_UNIQUE_POLLS}, {_elements("unique_polls")}, {_OBSERVATIONS}, {_FRESH}
SELECT symbol, size, poll_id, polled_at, day, id, "at", open, "close", min, max, volume FROM fresh
"""

COLD_START_POLLS_SQL = f"""
WITH {_UNIQUE_POLLS}, {_cold("unique_polls")}
SELECT symbol, size, day, poll_id, polled_at, CAST(n_ids AS BIGINT) AS n_ids FROM cold
"""

NEW_CANDLE_SELECT = """
SELECT 'ingestion_src_api_iq_' || symbol || '_' || CAST(size AS VARCHAR) || '_json' AS topic,
       symbol, size, poll_id, polled_at, id, active_id, "at", "from", "to",
       open, "close", min, max, ask, bid, volume, phase
"""

POLL_NEW_CANDLES_SQL = f"""
WITH {_SUBSCRIBED}, {_UNIQUE_POLLS},
sub_polls AS (SELECT p.* FROM unique_polls p SEMI JOIN subscribed s USING (symbol, size)),
{_elements("sub_polls")}, {_OBSERVATIONS}, {_FRESH}, {_cold("sub_polls")}
{NEW_CANDLE_SELECT}
FROM fresh WHERE poll_id NOT IN (SELECT poll_id FROM cold)
"""

DAILY_LEDGER_SQL = f"""
WITH {_elements("poll_snapshots")}
SELECT DISTINCT symbol, size, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, c.id AS id
FROM elements WHERE c.id IS NOT NULL
"""

FLATTEN_SNAPSHOTS_SQL = f"""
WITH {_UNIQUE_POLLS}, {_elements("unique_polls")}
SELECT poll_id, CAST(pos AS INTEGER) AS pos, symbol, size, polled_at,
       c.active_id AS active_id, c.size AS candle_size, c."at" AS "at", c."from" AS "from", c."to" AS "to",
       c.id AS id, c.open AS open, c."close" AS "close", c.min AS min, c.max AS max,
       c.ask AS ask, c.bid AS bid, c.volume AS volume, c.phase AS phase
FROM elements
"""

SNAPSHOT_IDS_SQL = f"""
WITH {_UNIQUE_POLLS}
SELECT poll_id, symbol, size, polled_at, CAST(len(candles) AS INTEGER) AS n,
       CASE WHEN list_bool_or(list_transform(candles, lambda c: c.id IS NULL)) THEN NULL
            ELSE list_sort(list_transform(candles, lambda c: c.id)) END AS ids
FROM unique_polls
"""

EXPAND_SUBSCRIPTIONS_SQL = f"""
WITH {_SUBSCRIBED}
SELECT symbol, size, 'ingestion_src_api_iq_' || symbol || '_' || CAST(size AS VARCHAR) || '_json' AS topic
FROM subscribed
"""

SUBSCRIBED_ONLY_SQL = f"""
WITH {_SUBSCRIBED}
SELECT poll_id, symbol, size, polled_at, landed_at
FROM poll_snapshots p SEMI JOIN subscribed s USING (symbol, size)
"""

LATEST_CANDLE_VERSION_SQL = f"""
WITH {_UNIQUE_POLLS}, {_elements("unique_polls")}, {_OBSERVATIONS},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, size, id) AS n_versions,
         row_number() OVER (PARTITION BY symbol, size, id
                            ORDER BY coalesce(at_num, -1) DESC, polled_at DESC, poll_id DESC, pos DESC) AS rn
  FROM obs
)
SELECT symbol, size, id, polled_at, active_id, "at", "from", "to", open, "close", min, max, ask, bid,
       volume, phase, CAST(n_versions AS BIGINT) AS n_versions
FROM ranked WHERE rn = 1
"""

LAST_N_CANDLES_SQL = f"""
WITH latest AS ({LATEST_CANDLE_VERSION_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, size
                               ORDER BY TRY_CAST("from" AS BIGINT) DESC NULLS LAST, id DESC) AS rnk
  FROM latest
)
SELECT symbol, size, CAST(rnk AS INTEGER) AS rank, id, "from", open, "close", min, max, volume
FROM ranked WHERE rnk <= 20
"""

LOOKUP_IDS_SQL = f"""
WITH {_UNIQUE_POLLS},
series AS (SELECT * FROM unique_polls WHERE symbol = 'NVAUSD' AND size = 60),
{_elements("series")},
ids AS (SELECT DISTINCT c.id AS id FROM elements WHERE c.id IS NOT NULL ORDER BY id DESC LIMIT 5)
SELECT poll_id, polled_at, c.id AS id, c."at" AS "at", c.open AS open, c."close" AS "close",
       c.min AS min, c.max AS max, c.volume AS volume
FROM elements WHERE c.id IN (SELECT id FROM ids)
"""

POLLER_COVERAGE_SQL = f"""
WITH {_UNIQUE_POLLS},
per_poll AS (
  SELECT *, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day,
         coalesce(list_bool_or(list_transform(candles, lambda c: c.id IS NOT NULL)), false) AS non_empty
  FROM unique_polls
),
daily AS (
  SELECT symbol, size, day, count(*) AS n_polls, count(*) FILTER (WHERE NOT non_empty) AS n_empty,
         min(polled_at) AS first_poll, max(polled_at) AS last_poll,
         count(DISTINCT date_trunc('hour', polled_at AT TIME ZONE 'UTC')) AS hours,
         max(epoch_us(landed_at) - epoch_us(polled_at)) / 1e6 AS max_landing_delay_s,
         bool_or(non_empty) AS warm
  FROM per_poll GROUP BY symbol, size, day
)
SELECT d.symbol, d.size, d.day, CAST(d.n_polls AS BIGINT) AS n_polls, CAST(d.n_empty AS BIGINT) AS n_empty,
       d.first_poll, d.last_poll, CAST(d.hours AS BIGINT) AS hours,
       NOT EXISTS (SELECT 1 FROM daily p WHERE p.symbol = d.symbol AND p.size = d.size
                   AND p.day = d.day - 1 AND p.warm) AS cold,
       CAST(d.max_landing_delay_s AS DOUBLE) AS max_landing_delay_s
FROM daily d
"""

_LEGACY = r"""
legacy AS (
  SELECT file_name,
         regexp_extract(file_name, '^logs/(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 1) AS symbol,
         TRY_CAST(regexp_extract(file_name, '^logs/(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 2) AS INTEGER) AS size,
         TRY_CAST(regexp_extract(file_name, '^logs/(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 3) AS DATE) AS day,
         regexp_replace(body, '^\s+|\s+$', '', 'g') AS b
  FROM legacy_logs
),
readable AS (
  SELECT * FROM legacy
  WHERE symbol <> '' AND size IS NOT NULL AND day IS NOT NULL
    AND (regexp_full_match(b, '\[ *\]') OR regexp_full_match(b, '\[ *-?[0-9]+( *, *-?[0-9]+)* *\]'))
),
ledger AS (
  SELECT DISTINCT symbol, size, day, CAST(trim(tok) AS INTEGER) AS id
  FROM (SELECT symbol, size, day, unnest(string_split(regexp_replace(b, '[\[\] ]', '', 'g'), ',')) AS tok FROM readable)
  WHERE tok <> ''
)"""

IMPORT_LEGACY_LEDGER_SQL = f"""
WITH {_LEGACY}
SELECT symbol, size, day, id FROM ledger
"""

_FIRST_DAY = "DATE '2024-06-03'"

UNSEEN_IDS_SQL = f"""
WITH {_LEGACY}, {_UNIQUE_POLLS},
day_polls AS (SELECT * FROM unique_polls WHERE CAST(polled_at AT TIME ZONE 'UTC' AS DATE) = {_FIRST_DAY}),
{_elements("day_polls")}
SELECT poll_id, symbol, size, c.id AS id FROM elements e
WHERE c.id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ledger l WHERE l.symbol = e.symbol AND l.size = e.size AND l.id = e.c.id
    AND l.day IN ({_FIRST_DAY}, {_FIRST_DAY} - 1))
"""

EXTEND_LEDGER_SQL = f"""
WITH unseen AS ({UNSEEN_IDS_SQL}), {_LEGACY}
SELECT symbol, size, day, id FROM ledger
UNION
SELECT symbol, size, {_FIRST_DAY} AS day, id FROM unseen
"""

RESUME_DETECTION_SQL = f"""
WITH {_SUBSCRIBED}, {_UNIQUE_POLLS}, {_LEGACY},
sub_polls AS (SELECT p.* FROM unique_polls p SEMI JOIN subscribed s USING (symbol, size)),
{_elements("sub_polls")}, {_OBSERVATIONS}, {_FRESH},
{_cold("sub_polls")},
readable_days AS (SELECT DISTINCT symbol, size, day FROM readable),
resumed AS (
  SELECT f.* FROM fresh f
  WHERE NOT EXISTS (
    SELECT 1 FROM ledger l WHERE l.symbol = f.symbol AND l.size = f.size AND l.id = f.id
      AND l.day BETWEEN f.day - 1 AND f.day)
),
still_cold AS (
  SELECT c.poll_id FROM cold c
  WHERE NOT EXISTS (SELECT 1 FROM readable_days r WHERE r.symbol = c.symbol AND r.size = c.size
                    AND r.day IN (c.day, c.day - 1))
)
{NEW_CANDLE_SELECT}
FROM resumed WHERE poll_id NOT IN (SELECT poll_id FROM still_cold)
"""
