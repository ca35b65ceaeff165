"""Reference SQL (DuckDB) for the chart jobs, used to test them."""

from candleflow.plans.messages_sql import NORMALIZED_WITH_TIME_SQL, UPSERT_LATEST_CANDLES_SQL
from candleflow.plans.polls_sql import LATEST_CANDLE_VERSION_SQL
from candleflow.plans.trades_sql import BUILD_CANDLES_SQL, CLEAN_TICKS_SQL

FILL_CANDLE_GAPS_SQL = f"""
WITH latest AS ({LATEST_CANDLE_VERSION_SQL}), built AS ({BUILD_CANDLES_SQL}),
vendor AS (
  SELECT symbol, CAST("from" AS BIGINT) AS s, open, "close", min, max, volume FROM latest
  WHERE size = 60 AND TRY_CAST("from" AS BIGINT) % 60 = 0 AND open + "close" + min + max IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, s ORDER BY id DESC) = 1
),
trades AS (SELECT symbol, epoch_us(candle_from) // 1000000 AS s, open, "close", min, max, volume FROM built WHERE size = 60),
known AS (
  SELECT 'vendor' AS source, * FROM vendor
  UNION ALL SELECT 'trades', * FROM trades t WHERE NOT EXISTS (SELECT 1 FROM vendor v WHERE v.symbol = t.symbol AND v.s = t.s)
),
days AS (SELECT symbol, s // 86400 AS day, min(s) AS a, max(s) AS b FROM known GROUP BY ALL),
grid AS (SELECT symbol, day, unnest(range(a, b + 1, 60)) AS s FROM days),
filled AS (
  SELECT g.symbol, g.s, k.source, k.open, k.min, k.max, k.volume,
         last_value(k."close" IGNORE NULLS) OVER (PARTITION BY g.symbol, g.day ORDER BY g.s) AS "close"
  FROM grid g LEFT JOIN known k USING (symbol, s)
)
SELECT symbol, make_timestamp(s * 1000000) AS candle_from, coalesce(source, 'flat') AS source,
       CAST(CASE WHEN source IS NULL THEN "close" ELSE open END AS DOUBLE) AS open, CAST("close" AS DOUBLE) AS "close",
       CAST(CASE WHEN source IS NULL THEN "close" ELSE min END AS DOUBLE) AS min,
       CAST(CASE WHEN source IS NULL THEN "close" ELSE max END AS DOUBLE) AS max,
       CAST(CASE WHEN source IS NULL THEN 0 ELSE volume END AS DOUBLE) AS volume
FROM filled
"""

USABLE = f"""
usable AS (
  SELECT symbol, timeframe, period, candle_from, CAST("close" AS DOUBLE) AS "close", CAST(min AS DOUBLE) AS low, CAST(max AS DOUBLE) AS high,
         row_number() OVER (PARTITION BY symbol, timeframe ORDER BY candle_from, period) AS n
  FROM ({UPSERT_LATEST_CANDLES_SQL}) WHERE "close" IS NOT NULL AND min IS NOT NULL AND max IS NOT NULL
)"""

CANDLE_INDICATORS_SQL = f"""
WITH {USABLE},
changes AS (SELECT *, lag("close") OVER (PARTITION BY symbol, timeframe ORDER BY n) AS before FROM usable),
sums AS (
  SELECT *, avg("close") OVER w20 AS mean, stddev_pop("close") OVER w20 AS spread,
         sum(greatest("close" - before, 0)) OVER w14 AS rises, sum(greatest(before - "close", 0)) OVER w14 AS falls,
         avg(greatest(high - low, coalesce(abs(high - before), 0), coalesce(abs(low - before), 0))) OVER w14 AS reach
  FROM changes
  WINDOW w20 AS (PARTITION BY symbol, timeframe ORDER BY n ROWS 19 PRECEDING),
         w14 AS (PARTITION BY symbol, timeframe ORDER BY n ROWS 13 PRECEDING)
)
SELECT symbol, timeframe, period, candle_from, "close",
       CASE WHEN n >= 20 THEN mean END AS sma_20,
       CASE WHEN n >= 20 THEN mean + 2 * spread END AS upper_band, CASE WHEN n >= 20 THEN mean - 2 * spread END AS lower_band,
       CASE WHEN n >= 15 AND rises + falls > 0 THEN 100 * rises / (rises + falls) END AS rsi_14,
       CASE WHEN n >= 14 THEN reach END AS atr_14
FROM sums
"""

# Positions are followed candle by candle.
BACKTEST_BREAKOUTS_SQL = f"""
WITH RECURSIVE {USABLE},
signals AS (
  SELECT *, n > 20 AND "close" > max(high) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS buy,
         n > 10 AND "close" < min(low) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS sell
  FROM usable WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY n)
),
told AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY n) AS k FROM signals WHERE buy OR sell
),
steps AS (
  SELECT symbol, timeframe, k, buy AS held, CASE WHEN buy THEN 'in' END AS deal FROM told WHERE k = 1
  UNION ALL
  SELECT t.symbol, t.timeframe, t.k, CASE WHEN s.held THEN NOT t.sell ELSE t.buy END,
         CASE WHEN s.held AND t.sell THEN 'out' WHEN NOT s.held AND t.buy THEN 'in' END
  FROM steps s JOIN told t ON t.symbol = s.symbol AND t.timeframe = s.timeframe AND t.k = s.k + 1
),
deals AS (
  SELECT t.*, s.deal, lead(struct_pack(period := period, at := candle_from, price := "close", n := n)) OVER (PARTITION BY t.symbol, t.timeframe ORDER BY t.n) AS o
  FROM told t JOIN steps s USING (symbol, timeframe, k) WHERE s.deal IS NOT NULL
)
SELECT symbol, timeframe, period AS entry_period, candle_from AS entry_at, "close" AS entry_price,
       o.period AS exit_period, o.at AS exit_at, o.price AS exit_price, o.n - n AS n_candles,
       CASE WHEN "close" <> 0 THEN o.price / "close" - 1 END AS gain
FROM deals WHERE deal = 'in'
"""

MATCH_TRADES_TO_QUOTES_SQL = f"""
WITH trades AS ({CLEAN_TICKS_SQL}), normalized AS ({NORMALIZED_WITH_TIME_SQL}),
quotes AS (SELECT * FROM normalized WHERE active_id IS NOT NULL AND executed_at IS NOT NULL AND ask IS NOT NULL AND bid IS NOT NULL),
arrivals AS (
  SELECT active_id, arrived, max((executed_at, CAST(ask AS DOUBLE), CAST(bid AS DOUBLE))) AS q FROM quotes GROUP BY ALL
),
known AS (SELECT active_id, arrived, max(q) OVER (PARTITION BY active_id ORDER BY arrived) AS q FROM arrivals),
matched AS (SELECT t.*, k.q[1] AS quote_at, k.q[2] AS q_ask, k.q[3] AS q_bid FROM trades t ASOF LEFT JOIN known k ON t.active_id = k.active_id AND t.ts >= k.arrived)
SELECT seq, symbol, ts, price, quote_at, q_ask AS ask, q_bid AS bid, (epoch_us(ts) - epoch_us(quote_at)) / 1e6 AS age_s,
       CASE WHEN q_ask + q_bid <> 0 THEN price / ((q_ask + q_bid) / 2) - 1 END AS deviation
FROM matched
"""
