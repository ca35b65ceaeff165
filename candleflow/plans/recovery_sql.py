"""Reference SQL (DuckDB) for the jobs that find lost messages and serve polled candles, used to test them."""

from candleflow.plans.messages_sql import _PARSED, UPSERT_LATEST_CANDLES_SQL
from candleflow.plans.polls_sql import LATEST_CANDLE_VERSION_SQL, POLL_NEW_CANDLES_SQL

REPUBLISH_LOST_CANDLES_SQL = f"""
WITH detected AS ({POLL_NEW_CANDLES_SQL}), {_PARSED}
SELECT topic, symbol, size, id, poll_id, polled_at, count(*) OVER (PARTITION BY symbol, size, id) AS n_detected,
       active_id, "at", "from", "to", open, "close", min, max, ask, bid, volume, phase
FROM detected d
WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.topic = d.topic AND p.id = d.id)
QUALIFY row_number() OVER (PARTITION BY symbol, size, id ORDER BY polled_at, poll_id) = 1
"""

_PRICES = ", ".join(f'CASE WHEN isfinite("{c}") THEN "{c}" END AS "{c}"' for c in ("open", "close", "min", "max", "ask", "bid", "volume"))

SERVE_POLLED_CANDLES_SQL = f"""
WITH detected AS ({POLL_NEW_CANDLES_SQL}),
timed AS (
  SELECT *, make_timestamp(TRY_CAST("from" AS BIGINT) * 1000000) AS candle_from,
         make_timestamp(TRY_CAST("to" AS BIGINT) * 1000000) AS candle_to FROM detected
)
SELECT symbol, size AS timeframe, CAST(candle_from AS DATE) AS day, active_id,
       CASE WHEN regexp_full_match("at", '[0-9]+') THEN make_timestamp(TRY_CAST("at" AS BIGINT) // 1000) END AS executed_at,
       candle_from, candle_to, id AS period, {_PRICES}
FROM timed WHERE candle_from IS NOT NULL AND candle_to IS NOT NULL
"""

# Reads of each expired message are looked up one by one.
EXPIRED_UNREAD_MESSAGES_SQL = """
WITH messages AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM feed_messages),
commits AS (SELECT * FROM consumer_offsets WHERE committed_offset <> -1),
starts AS (
  SELECT group_id, topic, "partition", committed_offset AS start FROM commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset) = 1
),
expired AS (
  SELECT g.group_id, m.topic, m."partition", m."offset", m.ts
  FROM messages m JOIN (SELECT DISTINCT group_id, topic FROM commits) g USING (topic)
  LEFT JOIN starts s ON s.group_id = g.group_id AND s.topic = m.topic AND s."partition" = m."partition"
  WHERE m.ts < (SELECT max(ts) FROM messages) - INTERVAL 24 HOUR AND m."offset" >= coalesce(s.start, m."offset")
),
judged AS (
  SELECT *, NOT EXISTS (
    SELECT 1 FROM commits c
    WHERE c.group_id = e.group_id AND c.topic = e.topic AND c."partition" = e."partition"
      AND c.committed_offset > e."offset" AND c.committed_at <= e.ts + INTERVAL 24 HOUR
  ) AS unread FROM expired e
)
SELECT group_id, topic, "partition", count(*) AS n_expired, count(*) FILTER (unread) AS n_unread,
       min("offset") FILTER (unread) AS first_unread, max("offset") FILTER (unread) AS last_unread
FROM judged GROUP BY group_id, topic, "partition" HAVING count(*) FILTER (unread) > 0
"""

PROFILE_PAYLOAD_FIELDS_SQL = f"""
WITH {_PARSED},
objects AS (
  SELECT * FROM parsed WHERE is_obj AND regexp_full_match(topic, 'ingestion_src_api.*')
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
totals AS (SELECT topic, count(*) AS n_objects FROM objects GROUP BY topic),
entries AS (
  SELECT o.topic, o."partition", o."offset", o."timestamp", e.key AS field, e.type AS kind
  FROM objects o, json_each(o.txt) e
  QUALIFY row_number() OVER (PARTITION BY o.topic, o."partition", o."offset", e.key ORDER BY e.id DESC) = 1
),
typed AS (
  SELECT *, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type FROM entries
)
SELECT topic, field, type, count(*) AS n_messages, any_value(n_objects) AS n_objects,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       field IN ('active_id', 'size', 'at', 'from', 'to', 'id', 'open', 'close', 'min', 'max', 'ask', 'bid', 'volume', 'phase') AS known
FROM typed JOIN totals USING (topic) GROUP BY topic, field, type
"""

_CHANGED = " OR ".join(f'l."{c}" IS DISTINCT FROM p."{c}"' for c in ("open", "close", "min", "max", "ask", "bid", "volume"))

CORRECT_PUBLISHED_CANDLES_SQL = f"""
WITH published AS ({UPSERT_LATEST_CANDLES_SQL}), latest AS ({LATEST_CANDLE_VERSION_SQL})
SELECT 'ingestion_src_api_iq_' || l.symbol || '_' || CAST(l.size AS VARCHAR) || '_json' AS topic, l.symbol, l.size, l.id,
       p.executed_at AS published_at, p."close" AS published_close, l.polled_at, l.active_id, l."at", l."from", l."to",
       l.open, l."close", l.min, l.max, l.ask, l.bid, l.volume, l.phase
FROM latest l JOIN published p ON p.symbol = l.symbol AND p.timeframe = l.size AND p.period = l.id
WHERE TRY_CAST(l."from" AS BIGINT) IS NOT NULL AND epoch_us(l.polled_at) >= TRY_CAST(l."to" AS BIGINT) * 1000000
  AND CASE WHEN regexp_full_match(l."at", '[0-9]+') THEN TRY_CAST(l."at" AS BIGINT) // 1000 END > epoch_us(p.executed_at) AND ({_CHANGED})
"""
