-- Trades that buy when a symbol's prediction turns to 1 and sell when it turns back to 0.
WITH t AS (
  WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value
    FROM tick_messages WHERE topic = 'stock-analyzer'
  ), p AS (
    SELECT *, try(decode(value)) AS txt FROM m
  ), j AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS doc FROM p
  ), f AS (
    SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN doc->0 WHEN 'OBJECT' THEN doc END AS first FROM j
  )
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
), s AS (
  SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS txt FROM stat_messages WHERE topic = 'window-stock-price'
), j AS (
  SELECT "partition", "offset", CASE WHEN json_valid(txt) THEN txt::JSON END AS doc FROM s
), p AS (
  SELECT "partition", "offset", doc->>'symbol' AS symbol,
    make_timestamp(CAST(round(CAST(doc->>'timestamp' AS DOUBLE) * 1000000) AS BIGINT)) AS sent,
    CAST(doc->>'prediction' AS INTEGER) AS said
  FROM j WHERE doc->>'symbol' IS NOT NULL AND doc->>'prediction' IN ('0', '1') AND doc->>'timestamp' IS NOT NULL
), l AS (
  SELECT *, lag(said, 1, 0) OVER (PARTITION BY symbol ORDER BY sent, "partition", "offset") AS before FROM p
), c AS (
  SELECT *, lead(sent) OVER (PARTITION BY symbol ORDER BY sent, "partition", "offset") AS closed FROM l WHERE said <> before
), o AS (
  SELECT symbol, sent, closed, row_number() OVER (PARTITION BY symbol ORDER BY sent, "partition", "offset") AS trade_no
  FROM c WHERE said = 1
), n AS (
  SELECT symbol, ts, min_by(price, ("partition", "offset")) AS price FROM t GROUP BY symbol, ts
), b AS (
  SELECT o.symbol, trade_no, closed, n.ts AS bought_at, n.price AS buy_price
  FROM o ASOF JOIN n ON o.symbol = n.symbol AND o.sent <= n.ts
), x AS (
  SELECT b.symbol, trade_no, n.ts AS sold_at, n.price AS sell_price
  FROM b ASOF JOIN n ON b.symbol = n.symbol AND b.closed <= n.ts
)
SELECT symbol, CAST(trade_no AS INTEGER) AS trade_no, bought_at, buy_price, sold_at, sell_price,
  CASE WHEN buy_price <> 0 THEN sell_price / buy_price - 1 END AS gain
FROM b LEFT JOIN x USING (symbol, trade_no)
