-- Minute bars of the 30 days ending 2026-03-08 from the newest successful response per symbol and day.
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
