-- Stretches of over 30 seconds in which a watched symbol got no tick, and the polls made then.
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
), iv AS (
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
), q AS (
  WITH r AS (SELECT DISTINCT request_id, symbol, requested_at, body FROM quote_responses),
  j AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM r)
  SELECT request_id AS seq, symbol, make_timestamp(epoch_us(requested_at)) AS ts,
    CAST(doc->'quote'->>'latestPrice' AS DOUBLE) AS price
  FROM j
  WHERE json_type(doc->'quote'->'latestPrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), p AS (
  SELECT DISTINCT request_id, symbol, make_timestamp(epoch_us(requested_at)) AS moment,
    request_id NOT IN (SELECT seq FROM q) AS failed FROM quote_responses
), ends AS (
  SELECT *, coalesce(valid_to, (SELECT max(ts) FROM t)) AS till FROM iv
), marks AS (
  SELECT symbol, interval_no, valid_from AS moment FROM ends WHERE till > valid_from
  UNION ALL SELECT symbol, interval_no, till FROM ends WHERE till > valid_from
  UNION ALL SELECT e.symbol, interval_no, ts FROM ends e JOIN t
    ON t.symbol = e.symbol AND ts >= valid_from AND (valid_to IS NULL OR ts < valid_to)
), g AS (
  SELECT symbol, interval_no, lag(moment) OVER (PARTITION BY symbol, interval_no ORDER BY moment) AS gap_start, moment AS gap_end FROM marks
)
SELECT g.symbol, interval_no, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1e6 AS seconds,
  count(p.request_id) AS polls, count(*) FILTER (WHERE p.failed) AS failed
FROM g LEFT JOIN p ON p.symbol = g.symbol AND p.moment >= gap_start AND p.moment < gap_end
WHERE gap_end - gap_start > INTERVAL 30 SECONDS GROUP BY ALL
