-- Area between the distributions of each day's window features and of the training examples.
WITH ex AS (
  WITH r AS (
    SELECT DISTINCT request_id, symbol, day, fetched_at, status, body FROM bar_responses
  ), ok AS (
    SELECT * FROM r
    WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
      AND day BETWEEN DATE '2026-03-08' - 29 AND DATE '2026-03-08'
  ), pick AS (
    SELECT * FROM ok
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC, request_id DESC) = 1
  ), e AS (
    SELECT symbol, day, unnest(bars) AS bar, generate_subscripts(bars, 1) - 1 AS pos
    FROM (SELECT symbol, day, json_transform(body, '[{"minute": "VARCHAR", "average": "DOUBLE"}]') AS bars FROM pick)
  ), bh AS (
    SELECT symbol, day, CAST(pos AS INTEGER) AS pos, bar.minute AS minute, bar.average AS average
    FROM e WHERE bar.average IS NOT NULL
  ),
  o AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day, pos) AS i FROM bh),
  w AS (
    SELECT symbol, day, pos, average AS price,
      count(*) OVER fr AS n, avg(average) OVER fr AS average, var_pop(average) OVER fr AS variance,
      min(average) OVER fr AS lo, max(average) OVER fr AS hi, regr_slope(i, average) OVER fr AS rs,
      lead(average, 10) OVER (PARTITION BY symbol ORDER BY day, pos) AS future
    FROM o WINDOW fr AS (PARTITION BY symbol ORDER BY day, pos ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
  ), feat AS (
    SELECT symbol, day, pos, average, variance,
      CASE WHEN lo = hi THEN CASE WHEN lo = 0 THEN 0.0 ELSE (n - 1) / (4.0 * lo) END ELSE rs END AS trend,
      price, future, n
    FROM w
  ),
  ex AS (
    SELECT *, sqrt(average * average + variance * variance + trend * trend) AS norm
    FROM feat WHERE n = 30 AND future IS NOT NULL
  )
  SELECT symbol, day, pos, average, variance, trend,
    CASE WHEN norm = 0 THEN 0.0 ELSE average / norm END AS n_average,
    CASE WHEN norm = 0 THEN 0.0 ELSE variance / norm END AS n_variance,
    CASE WHEN norm = 0 THEN 0.0 ELSE trend / norm END AS n_trend,
    CAST(price < future AS INTEGER) AS label
  FROM ex
), wt AS (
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
    CASE WHEN lo = hi THEN CASE WHEN lo = 0 THEN 0.0 ELSE (n - 1) / (4.0 * lo) END ELSE rs END AS trend
  FROM g
), ws AS (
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
  SELECT symbol, make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
    n, average, variance FROM g
), wn AS (
  SELECT CAST(ws.window_start AS DATE) AS day, ws.average, ws.variance, wt.trend,
    sqrt(ws.average ** 2 + ws.variance ** 2 + wt.trend ** 2) AS norm
  FROM ws JOIN wt USING (symbol, window_start)
), g AS (
  SELECT day, unnest(['average', 'variance', 'trend']) AS feature,
    unnest([average, variance, trend]) / CASE WHEN norm = 0 THEN 1 ELSE norm END AS x
  FROM wn
), f AS (
  SELECT unnest(['average', 'variance', 'trend']) AS feature, unnest([n_average, n_variance, n_trend]) AS x FROM ex
), days AS (
  SELECT day, feature, count(*) AS windows, avg(x) AS window_mean FROM g GROUP BY day, feature
), means AS (
  SELECT feature, count(*) AS examples, avg(x) AS training_mean FROM f GROUP BY feature
), v AS (
  SELECT day, feature, x, 0 AS l, 1 AS g FROM g
  UNION ALL SELECT day, feature, x, 1, 0 FROM f JOIN days USING (feature)
), c AS (
  SELECT day, feature, x, sum(l) AS l, sum(g) AS g FROM v GROUP BY day, feature, x
), r AS (
  SELECT day, feature, lead(x) OVER o - x AS width, sum(l) OVER o AS l, sum(g) OVER o AS g
  FROM c WINDOW o AS (PARTITION BY day, feature ORDER BY x)
), a AS (
  SELECT day, feature, sum(width * abs(r.l / examples - r.g / windows)) AS distance
  FROM r JOIN days USING (day, feature) JOIN means USING (feature) GROUP BY day, feature
)
SELECT day, feature, windows, training_mean, window_mean, distance
FROM days LEFT JOIN means USING (feature) LEFT JOIN a USING (day, feature)
