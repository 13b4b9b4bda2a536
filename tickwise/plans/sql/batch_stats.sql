-- Mean and population variance per symbol and 5-second tumbling window.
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
)
SELECT symbol,
  make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
  count(*) AS n, avg(price) AS average, var_pop(price) AS variance
FROM (SELECT *, epoch_us(ts) - (epoch_us(ts) % 5000000) AS w FROM t)
GROUP BY symbol, w
