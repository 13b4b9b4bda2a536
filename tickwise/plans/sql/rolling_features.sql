-- Mean, population variance and trend of the 30 bars ending at each bar.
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
)
SELECT symbol, day, pos, average, variance, trend FROM feat WHERE n = 30
