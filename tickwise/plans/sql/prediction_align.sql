-- Window predictions with the last tick price before the window end and the price ten ticks later.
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
), s AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM stat_messages WHERE topic = 'window-stock-price'
), sj AS (
  SELECT "partition", "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS doc FROM s
), pr AS (
  SELECT "partition", "offset", doc->>'symbol' AS symbol,
    make_timestamp(CAST(round(CAST(doc->>'timestamp' AS DOUBLE) * 1000000) AS BIGINT)) AS window_end,
    CAST(doc->>'prediction' AS INTEGER) AS prediction
  FROM sj WHERE doc->>'symbol' IS NOT NULL AND doc->>'prediction' IN ('0', '1')
), b AS (
  SELECT pr.*, (SELECT max(i) FROM o WHERE o.symbol = pr.symbol AND o.ts < pr.window_end) AS base FROM pr
)
SELECT b."partition", b."offset", b.symbol, b.window_end, b.prediction, o1.price AS price, o2.price AS future
FROM b LEFT JOIN o o1 ON o1.symbol = b.symbol AND o1.i = b.base
LEFT JOIN o o2 ON o2.symbol = b.symbol AND o2.i = b.base + 10
