"""Rendering stored rows in their public text shapes.

Decimals are rendered from the decimal value itself (never through a
double), so prices keep every digit and never show exponent notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.codes import public_type_name
from marketlake.functions.decimals import fixed_text, plain_decimal_text
from marketlake.functions.times import iso_text
from marketlake.schemas import ORDER_COLUMNS as ORDERS_ALL

ORDER_AMOUNTS = ["amount_in", "target_price", "min_amount_out", "amount_out"]
# Fields of an order in the list responses (the detail response has all 19).
ORDER_LIST_FIELDS = ["id", "user_address", "token_in", "token_out", "amount_in", "target_price", "min_amount_out",
                     "order_type", "is_long", "status", "created_at", "executed_at"]
ORDER_TIMES = ["created_at", "updated_at", "executed_at"]


def export_candles(candles: DataFrame) -> DataFrame:
    """The twelve-field history shape: ISO times, 8-place decimal text."""
    def eight(c: str):
        return fixed_text(c, 8)
    return candles.select(
        "symbol", "timestamp", iso_text("open_time").alias("open_time"),
        iso_text("close_time").alias("close_time"),
        eight("open_price").alias("open"), eight("high_price").alias("high"),
        eight("low_price").alias("low"), eight("close_price").alias("close"),
        eight("volume").alias("volume"), eight("quote_volume").alias("quote_volume"), "trades",
        eight("taker_buy_volume").alias("taker_buy_volume"),
        eight("taker_buy_quote_volume").alias("taker_buy_quote_volume"))


def export_orders(orders: DataFrame, detail: bool = True) -> DataFrame:
    """Orders in their public text shape: plain amount text without trailing
    zeros, public order type names, ISO times; NULL stays NULL. ``detail``
    gives all 19 fields, otherwise the 12 fields of list responses (extra
    columns such as a page's rank are kept after them)."""
    if not detail:
        extra = [c for c in orders.columns if c not in ORDERS_ALL]
        orders = orders.select(*ORDER_LIST_FIELDS, *extra)
    cols = []
    for c in orders.columns:
        if c in ORDER_AMOUNTS:
            cols.append(plain_decimal_text(c).alias(c))
        elif c in ORDER_TIMES:
            cols.append(iso_text(c).alias(c))
        elif c == "order_type":
            cols.append(public_type_name(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return orders.select(*cols)
