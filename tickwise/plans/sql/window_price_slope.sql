-- Slope cov(i, p) / var(i) per symbol and sliding window.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM tick_messages WHERE topic = 'stock-analyzer'
), p AS (
  SELECT *, try(decode(value)) AS txt FROM m
), j AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS doc FROM p
), f AS (
  SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN doc->0 WHEN 'OBJECT' THEN doc END AS first FROM j
),
t AS (
SELECT "partition", "offset",
  first->>'StockSymbol' AS symbol,
  CASE WHEN "timestamp" < TIMESTAMPTZ '2000-01-01 00:00:00+00'
       THEN make_timestamp(epoch_us("timestamp") * 1000)
       ELSE make_timestamp(epoch_us("timestamp")) END AS ts,
  CAST(first->>'LastTradePrice' AS DOUBLE) AS price
FROM f
WHERE json_type(first) = 'OBJECT'
  AND json_type(first->'StockSymbol') IS NOT NULL AND json_type(first->'StockSymbol') <> 'NULL'
  AND (json_type(first->'LastTradePrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       OR (json_type(first->'LastTradePrice') = 'VARCHAR'
           AND regexp_full_match(first->>'LastTradePrice', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
x AS (
  SELECT t.*, ws FROM t,
  LATERAL unnest(range(((epoch_us(ts) - 30000000) // 10000000 + 1) * 10000000,
                       (epoch_us(ts) // 10000000) * 10000000 + 1, 10000000)) AS r(ws)
), o AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ws ORDER BY ts, "partition", "offset") - 1 AS i FROM x
), g AS (
  SELECT symbol, ws, count(*) AS n, avg(price) AS average, var_pop(price) AS variance,
    min(price) AS lo, max(price) AS hi, regr_slope(i, price) AS rs, covar_pop(i, price) AS cv, var_pop(i) AS vi
  FROM o GROUP BY symbol, ws
)
SELECT symbol, make_timestamp(ws) AS window_start, n,
  CASE WHEN n = 1 THEN 0.0 ELSE cv / vi END AS slope
FROM g
