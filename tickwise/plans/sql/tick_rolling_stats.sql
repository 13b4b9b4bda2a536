-- Per tick: mean, variance and trend of the symbol's last 30 ticks.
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
o AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, "partition", "offset") - 1 AS i FROM t
), r AS (
  SELECT "partition", "offset", symbol, ts, i,
    count(*) OVER w AS n, avg(price) OVER w AS average, var_pop(price) OVER w AS variance,
    min(price) OVER w AS lo, max(price) OVER w AS hi, regr_slope(i, price) OVER w AS rs
  FROM o WINDOW w AS (PARTITION BY symbol ORDER BY ts, "partition", "offset" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", symbol, ts, average, variance,
  CASE WHEN lo = hi THEN CASE WHEN lo = 0 THEN 0.0 ELSE (n - 1) / (4.0 * lo) END ELSE rs END AS trend
FROM r WHERE i >= 29
