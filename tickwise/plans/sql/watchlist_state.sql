-- Symbols watched after all commands, with the start of their current interval.
WITH c AS (
  SELECT DISTINCT command_id, received_at, method, symbol FROM watch_commands
  WHERE method IN ('POST', 'DELETE') AND length(symbol) > 0
), l AS (
  SELECT *, lag(method) OVER (PARTITION BY symbol ORDER BY received_at, command_id) AS prev FROM c
), e AS (
  SELECT * FROM l WHERE (method = 'POST' AND coalesce(prev, 'DELETE') <> 'POST') OR (method = 'DELETE' AND prev = 'POST')
), iv AS (
  SELECT symbol, method, received_at,
    lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at, command_id) AS nxt
  FROM e
)
SELECT symbol, make_timestamp(epoch_us(received_at)) AS since FROM iv WHERE method = 'POST' AND nxt IS NULL
