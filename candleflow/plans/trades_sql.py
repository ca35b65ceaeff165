"""Reference SQL (DuckDB) for the trade jobs, used to test them."""

from candleflow.plans.polls_sql import LATEST_CANDLE_VERSION_SQL

_CLEAN = r"""
clean_all AS (
  SELECT seq, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, active_id, ts, received_at,
         price, ask, bid, qty, ask < bid AS crossed
  FROM ticks QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
clean AS (SELECT * FROM clean_all WHERE price IS NOT NULL)"""

_SERIES = """
series AS (
  SELECT DISTINCT symbol, s AS size FROM (SELECT symbol, unnest(size) AS s FROM subscriptions) WHERE s IS NOT NULL
)"""

CLEAN_TICKS_SQL = f"""
WITH {_CLEAN}
SELECT * FROM clean
"""

BUILD_CANDLES_SQL = f"""
WITH {_CLEAN}, {_SERIES},
keyed AS (
  SELECT c.*, s.size, (epoch_us(c.ts) // 1000000) - ((epoch_us(c.ts) // 1000000) % s.size) AS from_s
  FROM clean c JOIN series s USING (symbol)
)
SELECT symbol, size, make_timestamp(from_s * 1000000) AS candle_from,
       make_timestamp((from_s + size) * 1000000) AS candle_to,
       arg_min_null(price, (ts, seq)) AS open, arg_max_null(price, (ts, seq)) AS "close",
       min(price) AS min, max(price) AS max,
       arg_max_null(ask, (ts, seq)) AS ask, arg_max_null(bid, (ts, seq)) AS bid,
       CAST(sum(qty) AS BIGINT) AS volume, count(*) AS n_ticks, max(ts) AS last_at
FROM keyed GROUP BY symbol, size, from_s
"""

RUNNING_CANDLE_SQL = f"""
WITH {_CLEAN},
keyed AS (SELECT *, (epoch_us(ts) // 1000000) - ((epoch_us(ts) // 1000000) % 60) AS from_s FROM clean)
SELECT seq, symbol, make_timestamp(from_s * 1000000) AS candle_from, ts AS "at",
       first(price) OVER w AS open, price AS "close", min(price) OVER w AS min, max(price) OVER w AS max,
       ask, bid, CAST(sum(qty) OVER w AS BIGINT) AS volume, count(*) OVER w AS n_ticks
FROM keyed
WINDOW w AS (PARTITION BY symbol, from_s ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TICK_QUOTE_QUALITY_SQL = r"""
WITH per_seq AS (
  SELECT seq, count(*) AS copies, any_value(symbol) AS symbol, any_value(ts) AS ts,
         any_value(received_at) AS received_at, any_value(price) AS price, any_value(ask) AS ask,
         any_value(bid) AS bid, any_value(qty) AS qty
  FROM ticks GROUP BY seq
)
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_ticks,
       count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       count(*) FILTER (WHERE ask < bid) AS n_crossed,
       count(*) FILTER (WHERE qty = 0) AS n_zero_qty,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000) AS n_late
FROM per_seq GROUP BY ALL
"""

RESAMPLE_CANDLES_SQL = f"""
WITH latest AS ({LATEST_CANDLE_VERSION_SQL}),
minutes AS (SELECT *, TRY_CAST("from" AS BIGINT) AS from_s FROM latest WHERE size = 60 AND TRY_CAST("from" AS BIGINT) IS NOT NULL),
targets AS (SELECT unnest([300, 900, 1800, 3600, 14400, 86400]) AS target),
keyed AS (SELECT m.*, t.target, m.from_s - (m.from_s % t.target) AS bucket FROM minutes m CROSS JOIN targets t)
SELECT symbol, CAST(target AS INTEGER) AS size, make_timestamp(bucket * 1000000) AS candle_from,
       CAST(arg_min_null(open, (from_s, id)) AS DOUBLE) AS open, CAST(arg_max_null("close", (from_s, id)) AS DOUBLE) AS "close",
       min(CAST(min AS DOUBLE)) AS min, max(CAST(max AS DOUBLE)) AS max, sum(CAST(volume AS DOUBLE)) AS volume,
       count(*) AS n_parts
FROM keyed GROUP BY symbol, target, bucket
"""

VENDOR_VS_TICK_CANDLES_SQL = rf"""
WITH latest AS ({LATEST_CANDLE_VERSION_SQL}),
built AS ({BUILD_CANDLES_SQL}),
vendor AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         make_timestamp(TRY_CAST("from" AS BIGINT) * 1000000) AS candle_from,
         CAST(open AS DOUBLE) AS vendor_open, CAST("close" AS DOUBLE) AS vendor_close,
         CAST(volume AS DOUBLE) AS vendor_volume
  FROM latest WHERE size = 60
),
trade AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, candle_from, open AS trade_open,
         "close" AS trade_close, CAST(volume AS DOUBLE) AS trade_volume
  FROM built WHERE size = 60
)
SELECT v.symbol, v.candle_from, vendor_open, trade_open, vendor_close, trade_close, vendor_volume, trade_volume,
       CASE WHEN trade_close <> 0 THEN abs(vendor_close - trade_close) / trade_close END AS rel_close_diff
FROM vendor v JOIN trade t ON v.symbol = t.symbol AND v.candle_from = t.candle_from
"""
