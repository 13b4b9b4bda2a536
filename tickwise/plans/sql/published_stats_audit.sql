-- Published statistics beside those of the ticks in the time that each message covers.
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
  SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS txt FROM stat_messages
  WHERE topic IN ('average-stock-price', 'window-stock-price')
), j AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS doc FROM s
), m AS (
  SELECT topic, "partition", "offset", doc->>'symbol' AS symbol,
    make_timestamp(CAST(round(CAST(doc->>'timestamp' AS DOUBLE) * 1000000) AS BIGINT)) AS emitted_at,
    CAST(doc->>'average' AS DOUBLE) AS published_average, CAST(doc->>'variance' AS DOUBLE) AS published_variance,
    CASE topic WHEN 'average-stock-price' THEN INTERVAL 5 SECONDS ELSE INTERVAL 30 SECONDS END AS span
  FROM j WHERE doc->>'symbol' IS NOT NULL
), c AS (
  SELECT m.topic, m."partition", m."offset", m.symbol, emitted_at, published_average, published_variance,
    count(t.price) AS n, avg(t.price) AS average, var_pop(t.price) AS variance
  FROM m LEFT JOIN t ON t.symbol = m.symbol AND t.ts >= emitted_at - span AND t.ts < emitted_at
  GROUP BY ALL
)
SELECT *, CASE WHEN n = 0 THEN 'no_ticks'
  WHEN abs(published_average - average) <= 0.01 * abs(average) THEN 'agrees' ELSE 'differs' END AS status
FROM c
