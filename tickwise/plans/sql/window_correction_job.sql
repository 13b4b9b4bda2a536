-- Sliding windows of 30 by 10 seconds that got ticks after their end.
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
), a AS (
  SELECT DISTINCT "partition", "offset", arrived_at FROM tick_arrivals WHERE topic = 'stock-analyzer'
), x AS (
  SELECT t.*, epoch_us(arrived_at) AS arrived, unnest([0, 10000000, 20000000]) AS back FROM t JOIN a USING ("partition", "offset")
), w AS (
  SELECT *, epoch_us(ts) // 10000000 * 10000000 - back AS s FROM x
), o AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, s ORDER BY ts, "partition", "offset") AS i FROM w
)
SELECT symbol, make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end,
  count(*) FILTER (WHERE arrived < s + 30000000) AS first_n,
  avg(price) FILTER (WHERE arrived < s + 30000000) AS first_average,
  count(*) AS n, avg(price) AS average, var_pop(price) AS variance,
  CASE WHEN max(price) <> min(price) THEN covar_pop(i, price) / var_pop(price)
       WHEN max(price) = 0 THEN 0 ELSE (count(*) - 1) / (4 * max(price)) END AS trend,
  make_timestamp(max(arrived)) AS corrected_at
FROM o GROUP BY symbol, s HAVING max(arrived) >= s + 30000000
