-- The stored book table from depth landings: snapshots whose payload is a
-- JSON object with an integer lastUpdateId and whose every level is a pair of
-- decimals fitting DECIMAL(20,8); then per (symbol, timestamp) the greatest
-- update id, then the payload text sorting last.
WITH landed AS (
    SELECT upper(trim(symbol)) AS symbol, received_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS doc
    FROM depth_landings
),
sides AS (
    SELECT symbol, received_at, payload,
           json_extract(doc, '$.lastUpdateId') AS uid,
           coalesce(json_extract(doc, '$.bids'), '[]'::JSON) AS bids_json,
           coalesce(json_extract(doc, '$.asks'), '[]'::JSON) AS asks_json
    FROM landed WHERE doc IS NOT NULL
),
checked AS (
    SELECT *,
           json_type(uid) IN ('UBIGINT', 'BIGINT') AS uid_ok,
           json_type(bids_json) = 'ARRAY' AND json_type(asks_json) = 'ARRAY' AS arrays_ok
    FROM sides
),
typed AS (
    SELECT symbol, received_at, payload, CAST(uid AS BIGINT) AS last_update_id,
           from_json(bids_json, '[["VARCHAR"]]') AS bids_raw, from_json(asks_json, '[["VARCHAR"]]') AS asks_raw
    FROM checked WHERE uid_ok AND arrays_ok
),
valid AS (
    SELECT * FROM typed
    WHERE list_bool_and(list_transform(bids_raw, lambda lv: len(lv) = 2 AND try_cast(lv[1] AS DECIMAL(20,8)) IS NOT NULL
                                                 AND try_cast(lv[2] AS DECIMAL(20,8)) IS NOT NULL)) IS NOT FALSE
      AND list_bool_and(list_transform(asks_raw, lambda lv: len(lv) = 2 AND try_cast(lv[1] AS DECIMAL(20,8)) IS NOT NULL
                                                 AND try_cast(lv[2] AS DECIMAL(20,8)) IS NOT NULL)) IS NOT FALSE
),
books AS (
    SELECT symbol, received_at AS timestamp, last_update_id,
           list_transform(bids_raw, lambda lv: {'price': CAST(lv[1] AS DECIMAL(20,8)), 'quantity': CAST(lv[2] AS DECIMAL(20,8))}) AS bids,
           list_transform(asks_raw, lambda lv: {'price': CAST(lv[1] AS DECIMAL(20,8)), 'quantity': CAST(lv[2] AS DECIMAL(20,8))}) AS asks,
           CAST(make_timestamp(received_at * 1000) AS DATE) AS day
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, received_at ORDER BY last_update_id DESC, payload DESC) = 1
)
