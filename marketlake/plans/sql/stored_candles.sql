-- The stored candles table from kline landings: every well-formed bar of
-- every payload, then per (symbol, timestamp) the first sighting by
-- received_at, position in the payload, and payload text.
WITH landed AS (
    SELECT upper(trim(symbol)) AS symbol, received_at, payload,
           dense_rank() OVER (PARTITION BY upper(trim(symbol)), received_at ORDER BY payload) AS payload_rank,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                THEN try_cast(payload AS JSON) END AS doc
    FROM kline_landings
),
bars AS (
    SELECT symbol, received_at, payload_rank,
           generate_subscripts(from_json(doc, '[["VARCHAR"]]'), 1) - 1 AS position,
           unnest(from_json(doc, '[["VARCHAR"]]')) AS bar
    FROM landed WHERE doc IS NOT NULL
),
good AS (
    SELECT * FROM bars
    WHERE len(bar) >= 11
      AND regexp_full_match(bar[1], '-?[0-9]+') AND regexp_full_match(bar[7], '-?[0-9]+')
      AND regexp_full_match(bar[9], '-?[0-9]+') AND try_cast(bar[9] AS INTEGER) IS NOT NULL
),
typed AS (
    SELECT symbol, received_at, position, payload_rank,
           cast(bar[1] AS BIGINT) AS timestamp,
           make_timestamp(cast(bar[1] AS BIGINT) * 1000) AS open_time,
           make_timestamp(cast(bar[7] AS BIGINT) * 1000) AS close_time,
           coalesce(try_cast(bar[2] AS DECIMAL(20,8)), 0) AS open_price,
           coalesce(try_cast(bar[3] AS DECIMAL(20,8)), 0) AS high_price,
           coalesce(try_cast(bar[4] AS DECIMAL(20,8)), 0) AS low_price,
           coalesce(try_cast(bar[5] AS DECIMAL(20,8)), 0) AS close_price,
           coalesce(try_cast(bar[6] AS DECIMAL(20,8)), 0) AS volume,
           coalesce(try_cast(bar[8] AS DECIMAL(20,8)), 0) AS quote_volume,
           cast(bar[9] AS INTEGER) AS trades,
           coalesce(try_cast(bar[10] AS DECIMAL(20,8)), 0) AS taker_buy_volume,
           coalesce(try_cast(bar[11] AS DECIMAL(20,8)), 0) AS taker_buy_quote_volume
    FROM good
),
candles AS (
    SELECT symbol, timestamp, open_time, close_time, open_price, high_price, low_price, close_price,
           volume, quote_volume, trades, taker_buy_volume, taker_buy_quote_volume,
           make_timestamp(received_at * 1000) AS created_at, cast(open_time AS DATE) AS day
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp
                               ORDER BY received_at, position, payload_rank) = 1
)
