-- Ticks of symbols on the watchlist at the tick time.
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
c AS (
  SELECT DISTINCT command_id, received_at, method, symbol FROM watch_commands
  WHERE method IN ('POST', 'DELETE') AND length(symbol) > 0
), l AS (
  SELECT *, lag(method) OVER (PARTITION BY symbol ORDER BY received_at, command_id) AS prev FROM c
), e AS (
  SELECT * FROM l WHERE (method = 'POST' AND coalesce(prev, 'DELETE') <> 'POST') OR (method = 'DELETE' AND prev = 'POST')
), iv AS (
  SELECT symbol, make_timestamp(epoch_us(received_at)) AS valid_from,
    make_timestamp(epoch_us(lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at, command_id))) AS valid_to, method
  FROM e
)
SELECT "partition", "offset", symbol, ts, price FROM t
WHERE EXISTS (SELECT 1 FROM iv WHERE iv.method = 'POST' AND iv.symbol = t.symbol AND iv.valid_from <= t.ts AND (iv.valid_to IS NULL OR t.ts < iv.valid_to))
