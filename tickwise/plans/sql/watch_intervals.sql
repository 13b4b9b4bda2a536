-- Validity intervals of each symbol from its effective add and remove commands.
WITH c AS (
  SELECT DISTINCT command_id, received_at, method, symbol FROM watch_commands
  WHERE method IN ('POST', 'DELETE') AND length(symbol) > 0
), l AS (
  SELECT *, lag(method) OVER (PARTITION BY symbol ORDER BY received_at, command_id) AS prev FROM c
), e AS (
  SELECT * FROM l WHERE (method = 'POST' AND coalesce(prev, 'DELETE') <> 'POST') OR (method = 'DELETE' AND prev = 'POST')
), iv AS (
  SELECT symbol, method, make_timestamp(epoch_us(received_at)) AS valid_from,
    make_timestamp(epoch_us(lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at, command_id))) AS valid_to
  FROM e
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY valid_from) AS INTEGER) AS interval_no,
  valid_from, valid_to
FROM iv WHERE method = 'POST'
