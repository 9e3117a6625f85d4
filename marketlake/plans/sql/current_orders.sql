-- Current orders from the order log: each (tx_hash, log_index) once; an
-- order exists from its first creation log (by block, then log index) that
-- has a details row and an amount of at most 36 digits; later logs of the
-- order set its status, execution fields, prices and update time.
WITH logs AS (
    SELECT DISTINCT event, block_number, log_index, tx_hash, block_time,
           args.order_id AS order_id, args."user" AS user_address, args.token_in AS token_in,
           args.token_out AS token_out, args.amount_in AS amount_in, args.executor AS executor,
           args.amount_out AS amount_out, args.new_target_price AS new_target_price,
           args.new_min_amount_out AS new_min_amount_out
    FROM order_logs
    WHERE event IN ('OrderCreated', 'OrderExecuted', 'OrderCancelled', 'OrderModified')
),
creation AS (
    SELECT l.* FROM logs l JOIN order_details d USING (order_id)
    WHERE l.event = 'OrderCreated' AND regexp_full_match(l.amount_in, '[0-9]+')
      AND length(ltrim(l.amount_in, '0')) <= 36
    QUALIFY row_number() OVER (PARTITION BY l.order_id ORDER BY l.block_number, l.log_index) = 1
),
later AS (
    SELECT l.* FROM logs l JOIN creation c USING (order_id)
    WHERE l.event <> 'OrderCreated'
      AND (l.block_number > c.block_number OR (l.block_number = c.block_number AND l.log_index > c.log_index))
),
last_exec AS (
    SELECT * FROM later WHERE event = 'OrderExecuted'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY block_number DESC, log_index DESC) = 1
),
last_mod AS (
    SELECT * FROM later WHERE event = 'OrderModified'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY block_number DESC, log_index DESC) = 1
),
last_status AS (
    SELECT * FROM later WHERE event IN ('OrderExecuted', 'OrderCancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY block_number DESC, log_index DESC) = 1
),
last_touch AS (
    SELECT * FROM later WHERE event IN ('OrderModified', 'OrderCancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY block_number DESC, log_index DESC) = 1
)
-- Base units to token units: exact, the digits times 10^-18.
SELECT c.order_id AS id, c.user_address, c.token_in, c.token_out,
       CAST(CAST(c.amount_in AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) AS amount_in,
       CAST(CAST(coalesce(m.new_target_price, d.target_price) AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) AS target_price,
       CAST(CAST(coalesce(m.new_min_amount_out, d.min_amount_out) AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) AS min_amount_out,
       CASE d.order_type WHEN 0 THEN 'LIMIT' WHEN 1 THEN 'STOP_LOSS' WHEN 2 THEN 'MARKET'
                         WHEN 3 THEN 'CONDITIONAL' ELSE 'UNKNOWN' END AS order_type,
       d.is_long,
       CASE s.event WHEN 'OrderExecuted' THEN 'EXECUTED' WHEN 'OrderCancelled' THEN 'CANCELLED' ELSE 'PENDING' END AS status,
       d.self_executable, make_timestamp(d.created_at * 1000000) AS created_at,
       coalesce(t.block_time, c.block_time) AS updated_at,
       e.block_time AS executed_at, c.tx_hash, c.block_number, e.executor AS executor_address,
       CAST(CAST(e.amount_out AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) AS amount_out,
       e.tx_hash AS execution_tx_hash
FROM creation c
JOIN order_details d USING (order_id)
LEFT JOIN last_exec e USING (order_id)
LEFT JOIN last_mod m USING (order_id)
LEFT JOIN last_status s USING (order_id)
LEFT JOIN last_touch t USING (order_id)
