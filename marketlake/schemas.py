"""Explicit schemas of the landed inputs and the stored tables.

Readers never infer a schema: landed files are read with these types, and
every stored table is written with them, so a stray value cannot change a
column's type from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)          # prices and volumes of bars and books
PRICE_SUM = T.DecimalType(30, 8)      # sums of PRICE columns over a bucket
TOKEN_AMOUNT = T.DecimalType(36, 18)  # on-chain amounts in token units

LEVEL = T.StructType([T.StructField("price", PRICE), T.StructField("quantity", PRICE)])
LEVELS = T.ArrayType(LEVEL)

KLINE_LANDINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.LongType()),
    T.StructField("payload", T.StringType()),
])

DEPTH_LANDINGS = KLINE_LANDINGS

FEED_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("sent_at", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.StringType()),
])

ORDER_LOG_ARGS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("token_in", T.StringType()),
    T.StructField("token_out", T.StringType()),
    T.StructField("amount_in", T.StringType()),
    T.StructField("executor", T.StringType()),
    T.StructField("amount_out", T.StringType()),
    T.StructField("new_target_price", T.StringType()),
    T.StructField("new_min_amount_out", T.StringType()),
])

ORDER_LOGS = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("args", ORDER_LOG_ARGS),
])

ORDER_DETAILS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("target_price", T.StringType()),
    T.StructField("min_amount_out", T.StringType()),
    T.StructField("order_type", T.IntegerType()),
    T.StructField("is_long", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("self_executable", T.BooleanType()),
])

TOKENS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
])

PROCESSED_EVENTS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("reject_reason", T.StringType()),
])

SYSTEM_STATE = T.StructType([
    T.StructField("component_name", T.StringType()),
    T.StructField("last_processed_block", T.LongType()),
    T.StructField("last_processed_tx_hash", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

COLLECTOR_STATE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_timestamp", T.LongType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("is_realtime", T.BooleanType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("type", T.StringType()),
])

CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("volume", PRICE),
    T.StructField("quote_volume", PRICE),
    T.StructField("trades", T.IntegerType()),
    T.StructField("taker_buy_volume", PRICE),
    T.StructField("taker_buy_quote_volume", PRICE),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("day", T.DateType()),
])

BOOKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("bids", LEVELS),
    T.StructField("asks", LEVELS),
    T.StructField("day", T.DateType()),
])

# Stored tables that later landings are merged into also hold what decides
# between two landings of one key.
SIGHTED_CANDLES = T.StructType([*CANDLES, T.StructField("received_at", T.LongType()),
                                T.StructField("position", T.IntegerType())])
MERGED_BOOKS = T.StructType([*BOOKS, T.StructField("payload", T.StringType())])

ORDER_COLUMNS = [
    "id", "user_address", "token_in", "token_out", "amount_in", "target_price",
    "min_amount_out", "order_type", "is_long", "status", "self_executable", "created_at",
    "updated_at", "executed_at", "tx_hash", "block_number", "executor_address",
    "amount_out", "execution_tx_hash",
]

ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_address", T.StringType()),
    T.StructField("token_in", T.StringType()),
    T.StructField("token_out", T.StringType()),
    T.StructField("amount_in", TOKEN_AMOUNT),
    T.StructField("target_price", TOKEN_AMOUNT),
    T.StructField("min_amount_out", TOKEN_AMOUNT),
    T.StructField("order_type", T.StringType()),
    T.StructField("is_long", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("self_executable", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("executor_address", T.StringType()),
    T.StructField("amount_out", TOKEN_AMOUNT),
    T.StructField("execution_tx_hash", T.StringType()),
])

LEDGER_COLUMNS = ["tx_hash", "log_index", "event_type", "processed_at", "block_number",
                  "reject_reason"]

STATE_COLUMNS = ["component_name", "last_processed_block", "last_processed_tx_hash",
                 "updated_at", "status"]

# Stored tables under a root folder, with the schema each one is read with.
TABLE_SCHEMAS = {
    "kline_landings": KLINE_LANDINGS,
    "depth_landings": DEPTH_LANDINGS,
    "order_logs": ORDER_LOGS,
    "order_details": ORDER_DETAILS,
    "tokens": TOKENS,
    "processed_events": PROCESSED_EVENTS,
    "system_state": SYSTEM_STATE,
    "collector_state": COLLECTOR_STATE,
    "subscriptions": SUBSCRIPTIONS,
    "late_landings": KLINE_LANDINGS,
    "feed_messages": FEED_MESSAGES,
}
