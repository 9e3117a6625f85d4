-- Stored minute bars rolled up to the thirteen timeframes, with buckets
-- counted from 2000-01-03 00:00 UTC (946857600000 ms).
, timeframes(timeframe, width) AS (
    VALUES ('1', 1::BIGINT), ('3', 3), ('5', 5), ('15', 15), ('30', 30), ('45', 45), ('1H', 60), ('2H', 120),
           ('3H', 180), ('4H', 240), ('1D', 1440), ('1W', 10080), ('1M', 43200)
),
bucketed AS (
    SELECT t.timeframe, t.width, c.*,
           c.timestamp - (((c.timestamp - 946857600000) % (t.width * 60000)) + t.width * 60000) % (t.width * 60000)
               AS bucket
    FROM candles c, timeframes t
)
SELECT timeframe, symbol, bucket AS timestamp,
       make_timestamp(bucket * 1000) AS open_time,
       make_timestamp((bucket + width * 60000 - 1000) * 1000) AS close_time,
       arg_min(open_price, timestamp) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, timestamp) AS close_price,
       CAST(sum(volume) AS DECIMAL(30,8)) AS volume, CAST(sum(quote_volume) AS DECIMAL(30,8)) AS quote_volume,
       CAST(sum(trades) AS BIGINT) AS trades,
       CAST(sum(taker_buy_volume) AS DECIMAL(30,8)) AS taker_buy_volume,
       CAST(sum(taker_buy_quote_volume) AS DECIMAL(30,8)) AS taker_buy_quote_volume
FROM bucketed
GROUP BY timeframe, width, symbol, bucket
