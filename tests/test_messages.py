"""Message encoding, decoding and routing (made-up symbols and clients)."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.plans import market
from marketlake.sources import messages


def test_publish_and_read_back(spark, small_root):
    stored = market.stored_candles(spark, small_root)
    feed = messages.publish_candles(stored)
    assert feed.count() == 2 * stored.count()
    sample = json.loads(feed.filter(F.col("channel") == "candles:all").first().value)
    assert set(sample) == {"symbol", "timestamp", "open", "high", "low", "close", "volume", "quote_volume", "trades"}
    assert all(len(sample[k].split(".")[1]) == 8 for k in ("open", "close", "volume"))
    # made-up broken values on the all-symbols channel
    broken = spark.createDataFrame([("candles:all", "not json"), ("candles:all", '{"symbol":')], "channel string, value string")
    back = messages.read_messages(feed.select("channel", "value").unionByName(broken))
    cols = ["symbol", "timestamp", "open_price", "high_price", "low_price", "close_price", "volume", "quote_volume", "trades"]
    assert back.exceptAll(stored.select(*cols)).count() == 0 and back.count() == stored.count()


def test_zero_is_fixed_point_text(spark):
    book = spark.createDataFrame(
        [("X", 1, 5, [(Decimal(0), Decimal("0.5"))], [])],
        "symbol string, timestamp bigint, last_update_id bigint, "
        "bids array<struct<price:decimal(20,8),quantity:decimal(20,8)>>, "
        "asks array<struct<price:decimal(20,8),quantity:decimal(20,8)>>")
    value = json.loads(messages.publish_books(book).first().value)
    assert value["bids"] == [{"price": "0.00000000", "quantity": "0.50000000"}] and value["asks"] == []


def test_routing_defaults_and_dedup(spark):
    updates = spark.createDataFrame(
        [("candles:BTC", "BTC", 1, "candles"), ("orderbook:BTC", "BTC", 1, "orderbook"), ("candles:ETH", "ETH", 2, "candles")],
        "channel string, symbol string, timestamp bigint, type string")
    subs = spark.createDataFrame([
        ("c1", None, None, None),         # all symbols, timeframe 1, candles
        ("c2", "btc", "1", "orderbook"),
        ("c2", "btc", "1", "orderbook"),  # repeated subscription
        ("c3", "BTC", "5", "candles"),    # not timeframe 1: nothing
        ("c4", "ETH", "7", "candles"),    # invalid timeframe: ignored
        ("c5", "all", "1", "orderbook"),
    ], "client_id string, symbol string, timeframe string, type string")
    got = sorted((r.client_id, r.channel) for r in messages.route_updates(updates, subs).collect())
    assert got == [("c1", "candles:BTC"), ("c1", "candles:ETH"), ("c2", "orderbook:BTC"), ("c5", "orderbook:BTC")]
