-- Correlation of the minute-to-minute price changes of every two symbols.
WITH bars AS (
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
  )
  SELECT symbol, day, pos, minute, average FROM bh
), b AS (
  SELECT * FROM bars WHERE minute IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, day, minute ORDER BY pos DESC) = 1
), p AS (
  SELECT *, lag(average) OVER (PARTITION BY symbol, day ORDER BY pos) AS before FROM b
), c AS (
  SELECT symbol, day, minute, average / before - 1 AS change FROM p WHERE before <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM c a JOIN c b ON a.day = b.day AND a.minute = b.minute AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
