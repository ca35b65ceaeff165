"""Reference SQL (DuckDB) for the message, audit and serving jobs, used to test them.

``_PARSED`` restates the permissive candle parse: a field of the wrong JSON
type or out of range is null, numbers read into text fields keep their
digits, and anything that is not a JSON object nulls every field.
"""

_INT = "CASE WHEN json_type(jtxt, '$.{f}') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(jtxt, '$.{f}') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(json_extract_string(jtxt, '$.{f}') AS INTEGER) END"
_FLOAT = "CASE WHEN json_type(jtxt, '$.{f}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jtxt, '$.{f}') AS FLOAT) END"
_TEXT = "CASE WHEN json_type(jtxt, '$.{f}') <> 'NULL' THEN json_extract_string(jtxt, '$.{f}') END"

_FIELDS = [
    ("active_id", _INT), ("size", _INT), ("at", _TEXT), ("from", _TEXT), ("to", _TEXT), ("id", _INT),
    ("open", _FLOAT), ("close", _FLOAT), ("min", _FLOAT), ("max", _FLOAT), ("ask", _FLOAT),
    ("bid", _FLOAT), ("volume", _FLOAT), ("phase", _TEXT),
]
_FIELD_SQL = ",\n    ".join(t.format(f=f) + f' AS "{f}"' for f, t in _FIELDS)

_PARSED = f"""
texts AS (
  SELECT *, decode(value) AS txt FROM feed_messages
),
valid AS (
  SELECT *, CASE WHEN txt <> '' AND json_valid(txt) THEN txt END AS vtxt FROM texts
),
objs AS (
  SELECT *, coalesce(json_type(vtxt) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS jtxt
  FROM valid
),
parsed AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", txt, is_obj,
    CASE WHEN txt IS NULL OR txt = '' THEN 'empty' WHEN is_obj THEN 'object' ELSE 'unparseable' END AS state,
    {_FIELD_SQL}
  FROM objs
)"""

_SERIES = """
CASE WHEN regexp_full_match(topic, 'ingestion_src_api_iq_(.+)_([0-9]+)_json')
      AND TRY_CAST(regexp_extract(topic, '^ingestion_src_api_iq_(.+)_([0-9]+)_json$', 2) AS INTEGER) IS NOT NULL
     THEN regexp_extract(topic, '^ingestion_src_api_iq_(.+)_([0-9]+)_json$', 1) END"""
_SERIES_SIZE = """
CASE WHEN regexp_full_match(topic, 'ingestion_src_api_iq_(.+)_([0-9]+)_json')
     THEN TRY_CAST(regexp_extract(topic, '^ingestion_src_api_iq_(.+)_([0-9]+)_json$', 2) AS INTEGER) END"""

_NANOS = """CASE WHEN regexp_full_match("at", '[0-9]+') THEN TRY_CAST("at" AS BIGINT) END"""
_EXECUTED_AT = f"make_timestamp(({_NANOS}) // 1000)"


def _epoch_text(col: str) -> str:
    return f"strftime(to_timestamp(TRY_CAST(trim({col}) AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"


def _epoch_ts(col: str) -> str:
    return f"make_timestamp(TRY_CAST(trim({col}) AS BIGINT) * 1000000)"


TOPIC_SERIES_SQL = f"""
WITH topics AS (SELECT DISTINCT topic FROM feed_messages),
s AS (SELECT topic, {_SERIES} AS symbol, {_SERIES_SIZE} AS size FROM topics)
SELECT topic, symbol, CASE WHEN symbol IS NOT NULL THEN size END AS size,
       CASE WHEN symbol IS NOT NULL THEN 'ingestion_src_api_iq_' || symbol || '_' || CAST(size AS VARCHAR) || '_json' END AS raw_topic,
       CASE WHEN symbol IS NOT NULL THEN 'processed_src_api_iq_' || symbol || '_' || CAST(size AS VARCHAR) || '_json' END AS processed_topic
FROM s
"""

PARSE_CANDLE_JSON_SQL = f"""
WITH {_PARSED}
SELECT topic, "partition", "offset", active_id, size, "at", "from", "to", id, open, "close", min, max,
       ask, bid, volume, phase, CASE WHEN state = 'unparseable' THEN txt END AS corrupt
FROM parsed
"""

CONSOLE_PREVIEW_SQL = f"""
WITH {_PARSED}
SELECT topic, active_id, size, id, open FROM parsed WHERE regexp_full_match(topic, 'ingestion_src_api.*')
"""

_PROCESSED_FIELDS_SQL = f"""
active_id, size AS timeframe, {_EXECUTED_AT} AS executed_at,
{_epoch_text('"from"')} AS candle_from, {_epoch_text('"to"')} AS candle_to,
id AS period, open, "close", min, max, ask, bid, volume"""

NORMALIZE_ROUTE_STREAM_SQL = f"""
WITH {_PARSED}
SELECT replace(topic, 'ingestion', 'processed') AS topic, {_PROCESSED_FIELDS_SQL}
FROM parsed WHERE regexp_full_match(topic, 'ingestion_src_api.*')
"""

NORMALIZED_WITH_TIME_SQL = f"""
WITH {_PARSED}
SELECT "timestamp" AS arrived, {_PROCESSED_FIELDS_SQL}
FROM parsed WHERE regexp_full_match(topic, 'ingestion_src_api.*')
"""

READ_PROCESSED_MESSAGES_SQL = f"""
WITH {_PARSED}
SELECT replace(topic, 'ingestion', 'processed') AS topic, active_id, size AS timeframe,
       make_timestamp((({_NANOS}) // 1000000) * 1000) AS executed_at,
       {_epoch_text('"from"')} AS candle_from, {_epoch_text('"to"')} AS candle_to,
       id AS period, open, "close", min, max, ask, bid, volume
FROM parsed WHERE regexp_full_match(topic, 'ingestion_src_api.*')
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {_PARSED},
once AS (
  SELECT * FROM parsed WHERE regexp_full_match(topic, 'ingestion_src_api.*')
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
n AS (SELECT topic, "partition", "offset", state, txt, {_PROCESSED_FIELDS_SQL} FROM once)
SELECT topic, "partition", "offset",
       CASE WHEN state = 'empty' THEN 'empty' WHEN state = 'unparseable' THEN 'unparseable' ELSE 'missing_field' END AS reason,
       txt AS raw
FROM n
WHERE state <> 'object' OR active_id IS NULL OR timeframe IS NULL OR executed_at IS NULL OR candle_from IS NULL
   OR candle_to IS NULL OR period IS NULL OR open IS NULL OR "close" IS NULL OR min IS NULL OR max IS NULL
   OR ask IS NULL OR bid IS NULL OR volume IS NULL
"""

_SERVING_ROWS = f"""
serving_all AS (
  SELECT topic, "partition", "offset", {_SERIES} AS symbol, {_SERIES_SIZE} AS timeframe,
         active_id, {_EXECUTED_AT} AS executed_at,
         {_epoch_ts('"from"')} AS candle_from, {_epoch_ts('"to"')} AS candle_to, id AS period,
         open, "close", min, max, ask, bid, volume
  FROM parsed
),
serving_once AS (
  SELECT * FROM serving_all
  WHERE symbol IS NOT NULL AND candle_from IS NOT NULL AND candle_to IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
serving AS (
  SELECT symbol, timeframe, CAST(candle_from AS DATE) AS day, active_id, executed_at, candle_from,
         candle_to, period, open, "close", min, max, ask, bid, volume, topic, "partition", "offset"
  FROM serving_once
)"""

_SERVING_COLUMNS = 'symbol, timeframe, day, active_id, executed_at, candle_from, candle_to, period, open, "close", min, max, ask, bid, volume'

INGEST_SERVING_TABLE_SQL = f"""
WITH {_PARSED}, {_SERVING_ROWS}
SELECT {_SERVING_COLUMNS} FROM serving
"""

SQL_OVER_CANDLES_SQL = f"""
WITH {_PARSED}, {_SERVING_ROWS}
SELECT symbol, timeframe, day, count(*) AS n_rows, count(DISTINCT period) AS n_periods,
       min(min) AS low, max(max) AS high, sum(CAST(volume AS DOUBLE)) AS volume
FROM serving WHERE timeframe >= 60 GROUP BY symbol, timeframe, day
"""

SERVING_PARTITION_SCAN_SQL = f"""
WITH {_PARSED}, {_SERVING_ROWS}
SELECT symbol, day, count(*) AS n_rows, count(DISTINCT period) AS n_periods,
       CAST(arg_max_null("close", CASE WHEN executed_at IS NOT NULL THEN (executed_at, period) END) AS DOUBLE) AS last_close
FROM serving
WHERE timeframe = 60 AND day BETWEEN DATE '2024-06-05' AND DATE '2024-06-07'
GROUP BY symbol, day
"""

_CURRENT = """
current AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, timeframe, period) AS n_versions
  FROM serving WHERE executed_at IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, period
                             ORDER BY executed_at DESC, "partition" DESC, "offset" DESC) = 1
)"""

UPSERT_LATEST_CANDLES_SQL = f"""
WITH {_PARSED}, {_SERVING_ROWS}, {_CURRENT}
SELECT symbol, timeframe, period, day, executed_at, candle_from, candle_to, open, "close", min, max,
       ask, bid, volume, CAST(n_versions AS BIGINT) AS n_versions
FROM current
"""

SERVING_DAILY_OHLC_SQL = f"""
WITH {_PARSED}, {_SERVING_ROWS}, {_CURRENT}
SELECT symbol, CAST(candle_from AS DATE) AS day,
       CAST(arg_min_null(open, (candle_from, period)) AS DOUBLE) AS open,
       CAST(arg_max_null("close", (candle_from, period)) AS DOUBLE) AS "close",
       min(CAST(min AS DOUBLE)) AS min, max(CAST(max AS DOUBLE)) AS max,
       sum(CAST(volume AS DOUBLE)) AS volume, count(*) AS n_hours
FROM current WHERE timeframe = 3600
GROUP BY symbol, CAST(candle_from AS DATE)
"""

_ROWS_ONCE = """
rows_once AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)"""

INGEST_AUDIT_SQL = f"""
WITH {_PARSED}, {_ROWS_ONCE},
cls AS (
  SELECT topic, id, "at",
    CASE WHEN state = 'empty' THEN 'empty' WHEN state = 'unparseable' THEN 'unparseable'
         WHEN TRY_CAST(trim("from") AS BIGINT) IS NULL OR TRY_CAST(trim("to") AS BIGINT) IS NULL OR id IS NULL
              OR {_SERIES} IS NULL THEN 'discarded'
         ELSE 'remaining' END AS c
  FROM rows_once
),
totals AS (
  SELECT topic, count(*) AS n_positions,
         count(*) FILTER (WHERE c = 'empty') AS n_null_or_empty,
         count(*) FILTER (WHERE c = 'unparseable') AS n_unparseable,
         count(*) FILTER (WHERE c = 'discarded') AS n_discarded,
         count(*) FILTER (WHERE c = 'remaining') AS n_remaining
  FROM cls GROUP BY topic
),
pairs AS (
  SELECT topic, count(*) AS n_pairs FROM (SELECT DISTINCT topic, id, "at" FROM cls WHERE c = 'remaining') GROUP BY topic
),
all_rows AS (SELECT topic, count(*) AS n_rows FROM feed_messages GROUP BY topic)
SELECT a.topic, CAST(a.n_rows AS BIGINT) AS n_rows, CAST(a.n_rows - t.n_positions AS BIGINT) AS n_landed_twice,
       CAST(t.n_null_or_empty AS BIGINT) AS n_null_or_empty, CAST(t.n_unparseable AS BIGINT) AS n_unparseable,
       CAST(t.n_discarded AS BIGINT) AS n_discarded,
       CAST(t.n_remaining - coalesce(p.n_pairs, 0) AS BIGINT) AS n_duplicate,
       CAST(coalesce(p.n_pairs, 0) AS BIGINT) AS n_processed
FROM all_rows a JOIN totals t USING (topic) LEFT JOIN pairs p USING (topic)
"""

_LATEST_COMMIT = """
commits AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM consumer_offsets),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY group_id, topic, "partition") AS n_commits
  FROM commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
)"""

CONSUMER_POSITIONS_SQL = f"""
WITH {_LATEST_COMMIT}
SELECT group_id, topic, "partition", CASE WHEN committed_offset <> -1 THEN committed_offset END AS position,
       committed_at, CAST(n_commits AS BIGINT) AS n_commits
FROM latest
"""

_GAP = f"""(epoch_us("timestamp") * 1000 - {_NANOS}) / 1e9"""

INGEST_LAG_SQL = f"""
WITH {_LATEST_COMMIT}, {_PARSED},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, min("offset") AS first_offset
         FROM feed_messages GROUP BY topic, "partition"),
lags AS (
  SELECT l.group_id, l.topic,
         CASE WHEN l.committed_offset <> -1 THEN e.end_offset - l.committed_offset
              ELSE e.end_offset - e.first_offset END AS lag
  FROM latest l LEFT JOIN ends e USING (topic, "partition")
),
gaps AS (SELECT topic, max({_GAP}) AS gap_s_max FROM parsed GROUP BY topic)
SELECT group_id, topic, CAST(sum(lag) AS BIGINT) AS total_lag, CAST(max(lag) AS BIGINT) AS max_lag,
       CAST(avg(lag) AS DOUBLE) AS mean_lag, any_value(g.gap_s_max) AS gap_s_max
FROM lags LEFT JOIN gaps g USING (topic)
GROUP BY group_id, topic
"""

_SERIES_MESSAGES = f"""
series_msgs AS (
  SELECT *, {_SERIES} AS symbol, {_SERIES_SIZE} AS topic_size FROM parsed
  WHERE state = 'object' AND {_SERIES} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)"""

CANDLE_INTEGRITY_CHECK_SQL = f"""
WITH {_PARSED}, {_SERIES_MESSAGES},
flags AS (
  SELECT topic, "partition", "offset",
    coalesce(min > max OR open < min OR open > max OR "close" < min OR "close" > max, false) AS bad_range,
    coalesce(ask < bid, false) AS bad_quote,
    coalesce(volume < 0, false) AS bad_volume,
    coalesce(TRY_CAST(trim("to") AS BIGINT) - TRY_CAST(trim("from") AS BIGINT) <> size, false) AS bad_span,
    coalesce(size <> topic_size, false) AS size_mismatch,
    (open IS NULL OR "close" IS NULL OR min IS NULL OR max IS NULL OR "from" IS NULL OR "to" IS NULL OR id IS NULL) AS missing
  FROM series_msgs
)
SELECT * FROM flags WHERE bad_range OR bad_quote OR bad_volume OR bad_span OR size_mismatch OR missing
"""

FEED_GAPS_SQL = f"""
WITH {_PARSED}, {_SERIES_MESSAGES},
starts AS (
  SELECT DISTINCT symbol, topic_size AS size, TRY_CAST(trim("from") AS BIGINT) AS f FROM series_msgs
  WHERE TRY_CAST(trim("from") AS BIGINT) IS NOT NULL
),
pairs AS (SELECT symbol, size, lag(f) OVER (PARTITION BY symbol, size ORDER BY f) AS prev, f AS nxt FROM starts)
SELECT symbol, size, make_timestamp((prev + size) * 1000000) AS gap_from, make_timestamp(nxt * 1000000) AS gap_to,
       CAST((nxt - prev) // size - 1 AS BIGINT) AS missing
FROM pairs WHERE prev IS NOT NULL AND nxt - prev > size
"""

REPLAY_REPORT_SQL = f"""
WITH {_PARSED}, {_SERIES_MESSAGES},
m AS (
  SELECT symbol, topic_size AS size, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, id,
         row_number() OVER (PARTITION BY symbol, topic_size, id ORDER BY "timestamp", "offset", "partition") > 1 AS resent,
         coalesce(epoch_us("timestamp") > (TRY_CAST(trim("from") AS BIGINT) + 86400) * 1000000, false) AS late
  FROM series_msgs WHERE id IS NOT NULL
)
SELECT symbol, size, day, count(*) AS n_messages, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE resent) AS n_resent, count(*) FILTER (WHERE late) AS n_late
FROM m GROUP BY symbol, size, day
"""

CANDLE_REVISIONS_SQL = f"""
WITH {_PARSED}, {_SERIES_MESSAGES},
m AS (SELECT *, {_NANOS} AS at_num FROM series_msgs WHERE id IS NOT NULL),
v AS (SELECT * FROM m WHERE at_num IS NOT NULL)
SELECT symbol, topic_size AS size, id, count(*) AS n_messages, count(DISTINCT at_num) AS n_distinct_at,
       CAST(arg_min_null("close", (at_num, "offset", "partition")) AS DOUBLE) AS first_close,
       CAST(arg_max_null("close", (at_num, "offset", "partition")) AS DOUBLE) AS last_close,
       CAST(arg_max_null("close", (at_num, "offset", "partition")) AS DOUBLE)
         - CAST(arg_min_null("close", (at_num, "offset", "partition")) AS DOUBLE) AS close_change,
       CAST(arg_min_null(volume, (at_num, "offset", "partition")) AS DOUBLE) AS first_volume,
       CAST(arg_max_null(volume, (at_num, "offset", "partition")) AS DOUBLE) AS last_volume
FROM v GROUP BY symbol, topic_size, id
"""

SCAN_TOPIC_PATTERN_SQL = """
SELECT * FROM feed_messages WHERE regexp_full_match(topic, 'ingestion_src_api.*')
"""

SCAN_TOPIC_SQL = """
SELECT * FROM feed_messages WHERE topic = 'ingestion_src_api_iq_NVAUSD_1_json'
"""

SCAN_FROM_LATEST_SQL = """
WITH starts AS (
  SELECT topic, "partition", arg_min_null(committed_offset, (committed_at, committed_offset)) AS start_offset
  FROM consumer_offsets WHERE group_id = 'candle-normalizer' AND committed_offset <> -1
  GROUP BY topic, "partition"
)
SELECT m.* FROM feed_messages m LEFT JOIN starts s USING (topic, "partition")
WHERE regexp_full_match(m.topic, 'ingestion_src_api.*') AND (s.start_offset IS NULL OR m."offset" >= s.start_offset)
"""

REPLAY_RANGE_SQL = """
WITH bounds AS (
  SELECT topic, "partition",
         arg_min_null(committed_offset, (committed_at, committed_offset)) AS lo,
         arg_max_null(committed_offset, (committed_at, committed_offset)) AS hi
  FROM consumer_offsets WHERE group_id = 'candle-normalizer' AND committed_offset <> -1
  GROUP BY topic, "partition"
)
SELECT m.* FROM feed_messages m JOIN bounds b USING (topic, "partition")
WHERE m."offset" >= b.lo AND m."offset" < b.hi
"""

APPLY_RETENTION_SQL = """
SELECT * FROM feed_messages
WHERE "timestamp" >= (SELECT max("timestamp") FROM feed_messages) - INTERVAL 24 HOURS
  AND "timestamp" <= (SELECT max("timestamp") FROM feed_messages)
"""

APPROX_DISTINCT_EXACT_SQL = f"""
WITH {_PARSED}
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT id) AS exact_ids,
       count(*) AS n_messages
FROM parsed WHERE id IS NOT NULL GROUP BY ALL
"""

DELIVERY_DELAYS_SQL = f"""
WITH {_PARSED}
SELECT topic, {_GAP} AS delay_s FROM parsed WHERE {_NANOS} IS NOT NULL
"""

PREVIEW_ROWS_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(value) AS value
FROM feed_messages ORDER BY topic, "partition", "offset" LIMIT 20
"""
