"""DuckDB SQL stating what some queries return, used as their test.

Each statement reads the input tables as views under their own names
(``kline_landings``, ``order_logs``, ...). The statements live as .sql files
beside this module, named for what they compute; the candle statements
share the stored-candles CTE.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


STORED_CANDLES_CTE = _read("stored_candles")
INGESTED_CANDLES = STORED_CANDLES_CTE + "\nSELECT * FROM candles\n"
RESAMPLED_CANDLES = STORED_CANDLES_CTE + _read("resampled_candles")
STORED_BOOKS_CTE = _read("stored_books")
INGESTED_BOOKS = STORED_BOOKS_CTE + "\nSELECT * FROM books\n"
CURRENT_ORDERS = _read("current_orders")

# Reports over the stored candles.
LISTED_SYMBOLS = STORED_CANDLES_CTE + "\nSELECT DISTINCT symbol FROM candles ORDER BY symbol\n"
CANDLE_COVERAGE = STORED_CANDLES_CTE + """
SELECT symbol, count(*) AS bars, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM candles GROUP BY symbol
"""

# Reports over the stored books.
NEWEST_BOOKS = STORED_BOOKS_CTE + """
SELECT symbol, timestamp, last_update_id, bids[1:20] AS bids, asks[1:20] AS asks
FROM books QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 1
"""
BOOKS_FIVE_LEVELS = STORED_BOOKS_CTE + """
SELECT symbol, timestamp, last_update_id, bids[1:5] AS bids, asks[1:5] AS asks FROM books
"""

# Recovery progress per 1000 blocks over blocks 48000000-48215999.
CATCH_UP_PROGRESS = """
WITH batches AS (
    SELECT CAST(k AS INTEGER) AS batch, 48000000 + k * 1000 AS first_block,
           least(48000000 + k * 1000 + 999, 48215999) AS last_block
    FROM range(0, 216) t(k)
),
logs AS (
    SELECT DISTINCT tx_hash, log_index, block_number FROM order_logs
    WHERE block_number BETWEEN 48000000 AND 48215999
)
SELECT b.batch, CAST(b.first_block AS BIGINT) AS first_block, CAST(b.last_block AS BIGINT) AS last_block,
       CAST(count(l.tx_hash) AS BIGINT) AS events,
       CAST(b.last_block - 48000000 + 1 AS BIGINT) AS blocks_done,
       (b.last_block - 48000000 + 1) / 216000.0 * 100.0 AS percent_done
FROM batches b LEFT JOIN logs l ON l.block_number BETWEEN b.first_block AND b.last_block
GROUP BY b.batch, b.first_block, b.last_block
"""

# Reports over the current orders.
ORDERS_CTE = "WITH orders AS (\n" + CURRENT_ORDERS + "\n)\n"
ORDER_STATISTICS = ORDERS_CTE + """, main(status) AS (VALUES ('PENDING'), ('EXECUTED'), ('CANCELLED')),
counts AS (
    SELECT status, count(*) AS total,
           count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-02 00:00:00') AS last_24h
    FROM orders GROUP BY status
)
SELECT coalesce(c.status, m.status) AS status, CAST(coalesce(c.total, 0) AS BIGINT) AS total,
       CAST(coalesce(c.last_24h, 0) AS BIGINT) AS last_24h
FROM counts c FULL JOIN main m ON c.status = m.status
"""
ORDER_NULLS = ORDERS_CTE + """
SELECT column_name, total, non_null, total - non_null AS nulls FROM (
    SELECT 'executed_at' AS column_name, count(*) AS total, count(executed_at) AS non_null FROM orders
    UNION ALL SELECT 'is_long', count(*), count(is_long) FROM orders
    UNION ALL SELECT 'executor_address', count(*), count(executor_address) FROM orders
    UNION ALL SELECT 'amount_out', count(*), count(amount_out) FROM orders)
"""
ORDER_AGE_BY_STATUS = ORDERS_CTE + """
SELECT status, count(*) AS orders,
       avg(epoch_us(TIMESTAMP '2026-03-04 00:00:00') - epoch_us(created_at)) / 3600000000.0 AS avg_age_hours
FROM orders GROUP BY status
"""

# Logs: each (tx_hash, log_index) once.
SEQUENCED_EVENTS = """
WITH logs AS (SELECT DISTINCT tx_hash, log_index, args.order_id AS order_id, block_number, event FROM order_logs)
SELECT tx_hash, log_index, order_id, block_number, event,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY block_number, log_index) AS INTEGER) AS seq
FROM logs
"""
UNPROCESSED_EVENTS = """
WITH logs AS (SELECT DISTINCT tx_hash, log_index, event, block_number, block_time, args.order_id AS order_id
              FROM order_logs WHERE event IN ('OrderCreated', 'OrderExecuted', 'OrderCancelled', 'OrderModified'))
SELECT * FROM logs l
WHERE NOT EXISTS (SELECT 1 FROM processed_events p WHERE p.tx_hash = l.tx_hash AND p.log_index = l.log_index)
"""
SCALED_AMOUNTS = """
WITH logs AS (SELECT DISTINCT tx_hash, log_index, args.amount_in AS amount_in, args.amount_out AS amount_out,
                     args.new_target_price AS new_target_price, args.new_min_amount_out AS new_min_amount_out
              FROM order_logs WHERE event IN ('OrderCreated', 'OrderExecuted', 'OrderCancelled', 'OrderModified'))
SELECT tx_hash, log_index,
       CASE WHEN regexp_full_match(amount_in, '[0-9]+') AND length(ltrim(amount_in, '0')) <= 36 THEN
           CAST(CAST(amount_in AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) END AS amount_in,
       CASE WHEN regexp_full_match(amount_out, '[0-9]+') AND length(ltrim(amount_out, '0')) <= 36 THEN
           CAST(CAST(amount_out AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) END AS amount_out,
       CASE WHEN regexp_full_match(new_target_price, '[0-9]+') AND length(ltrim(new_target_price, '0')) <= 36 THEN
           CAST(CAST(new_target_price AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) END
           AS new_target_price,
       CASE WHEN regexp_full_match(new_min_amount_out, '[0-9]+') AND length(ltrim(new_min_amount_out, '0')) <= 36 THEN
           CAST(CAST(new_min_amount_out AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(38,18)) AS DECIMAL(36,18)) END
           AS new_min_amount_out
FROM logs
WHERE coalesce(amount_in, amount_out, new_target_price, new_min_amount_out) IS NOT NULL
"""

# Queues and pages over the current orders.
PENDING_QUEUE = ORDERS_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS rank
FROM orders WHERE status = 'PENDING'
"""
EXECUTED_FIRST_PAGE = ORDERS_CTE + """
, ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
           count(*) OVER () AS total
    FROM orders WHERE status = 'EXECUTED'
)
SELECT *, (SELECT count(*) FROM ranked WHERE rank <= 100) < total AS has_more FROM ranked WHERE rank <= 100
"""
EXPIRED_ORDERS = ORDERS_CTE + """
SELECT * REPLACE (
    CASE WHEN status = 'PENDING' AND created_at < TIMESTAMP '2026-02-08 00:00:00' THEN 'EXPIRED' ELSE status END AS status,
    CASE WHEN status = 'PENDING' AND created_at < TIMESTAMP '2026-02-08 00:00:00'
         THEN TIMESTAMP '2026-03-10 00:00:00' ELSE updated_at END AS updated_at)
FROM orders
"""

# Bar bodies and book freshness.
CANDLE_BODIES = STORED_CANDLES_CTE + """
SELECT symbol, timestamp, close_price - open_price AS change,
       CASE WHEN close_price - open_price >= 0 THEN 'up' ELSE 'down' END AS direction
FROM candles
"""
BOOK_FRESHNESS = STORED_BOOKS_CTE + """
SELECT symbol, count(*) AS snapshots, make_timestamp(max(timestamp) // 1000 * 1000000) AS newest,
       CAST(epoch(TIMESTAMP '2026-03-04 00:00:00') AS BIGINT) - max(timestamp) // 1000 AS seconds_ago
FROM books GROUP BY symbol
"""

# One symbol's minutes from 2026-02-17, one order by id, and a block range of logs.
KOVRUSDT_MINUTES = STORED_CANDLES_CTE + """
SELECT timestamp, open_time, close_time, open_price, high_price, low_price, close_price, volume, quote_volume,
       trades, taker_buy_volume, taker_buy_quote_volume
FROM candles WHERE symbol = 'KOVRUSDT' AND open_time >= TIMESTAMP '2026-02-17 00:00:00'
"""
ORDER_ZERO = ORDERS_CTE + "SELECT * FROM orders WHERE id = 0\n"
LOGS_IN_BLOCK_RANGE = """
SELECT CASE event WHEN 'OrderCreated' THEN 'CREATED' WHEN 'OrderExecuted' THEN 'EXECUTED'
                  WHEN 'OrderCancelled' THEN 'CANCELLED' ELSE 'MODIFIED' END AS event_type,
       block_number, log_index, tx_hash, block_time, args.order_id AS order_id, args."user" AS "user",
       args.token_in AS token_in, args.token_out AS token_out, args.amount_in AS amount_in,
       args.executor AS executor, args.amount_out AS amount_out, args.new_target_price AS new_target_price,
       args.new_min_amount_out AS new_min_amount_out
FROM order_logs
WHERE block_number BETWEEN 48100000 AND 48150000
  AND event IN ('OrderCreated', 'OrderExecuted', 'OrderCancelled', 'OrderModified')
"""

# Epoch times as timestamps with their UTC day: bars in ms, order details in s.
EVENT_TIMES = STORED_CANDLES_CTE + """
SELECT 'bar' AS source, symbol AS ref, timestamp AS epoch, make_timestamp(timestamp * 1000) AS event_time,
       CAST(make_timestamp(timestamp * 1000) AS DATE) AS day
FROM candles
UNION ALL
SELECT 'order', CAST(order_id AS VARCHAR), created_at, make_timestamp(created_at * 1000000),
       CAST(make_timestamp(created_at * 1000000) AS DATE)
FROM order_details
"""
# Order type code, name, and public name (STOP_LOSS shown as STOP).
ORDER_TYPE_NAMES = """
SELECT order_id, order_type,
       CASE order_type WHEN 0 THEN 'LIMIT' WHEN 1 THEN 'STOP_LOSS' WHEN 2 THEN 'MARKET' WHEN 3 THEN 'CONDITIONAL'
                       ELSE 'UNKNOWN' END AS type_name,
       CASE order_type WHEN 0 THEN 'LIMIT' WHEN 1 THEN 'STOP' WHEN 2 THEN 'MARKET' WHEN 3 THEN 'CONDITIONAL'
                       ELSE 'UNKNOWN' END AS public_name
FROM order_details
"""

# Logs a restarting processor reads: after its cursor, up to the newest block.
RESUMED_LOGS = """
WITH head AS (SELECT max(block_number) AS b FROM order_logs),
saved AS (SELECT last_processed_block AS block, status FROM system_state
          WHERE component_name = 'order_event_processor'),
cursor AS (
    SELECT coalesce(
        (SELECT CASE WHEN status IN ('RECOVERY', 'RESET') THEN block ELSE least(block, (SELECT b FROM head)) END
         FROM saved),
        greatest(1, (SELECT b FROM head) - 200)) AS c
)
SELECT event, block_number, log_index, tx_hash, block_time, args.order_id AS order_id
FROM order_logs
WHERE event IN ('OrderCreated', 'OrderExecuted', 'OrderCancelled', 'OrderModified')
  AND block_number > (SELECT c FROM cursor) AND block_number <= (SELECT b FROM head)
"""
