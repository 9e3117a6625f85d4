"""Bars for subscribers of coarser timeframes. The feed is made up for the tests."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from marketlake.schemas import FEED_MESSAGES
from marketlake.sources.messages import read_book_messages, read_candle_feed

DAY = 1_770_076_800_000
MINUTE = 60_000
CLIENTS = [("c1", "aa", "45", None), ("c2", "AA", "4H", "candles"), ("c2", "AA", "4H", "candles"), ("c3", "BB", "1W", "candles"),
           ("c4", None, "5", "candles"), ("c5", "AA", "1", "candles"), ("c6", "AA", "5", "orderbook"), ("c7", "AA", "7", "candles")]


def update(minute, trades, price, **other):
    fields = {"symbol": "AA", "timestamp": DAY + minute * MINUTE, **dict.fromkeys(("open", "high", "low", "close", "volume", "quote_volume"), str(price)), "trades": trades}
    return json.dumps(fields | other)


def feed(values):
    return [(i, DAY + i * 1000, "candles:all", value) for i, value in enumerate(values)]


def by_rule(messages):
    minutes = {}
    for message_id, sent_at, _, value in messages:
        m = json.loads(value)
        key = m["symbol"].upper(), m["timestamp"]
        minutes[key] = max(minutes.get(key, (-1,)), (m["trades"], sent_at, message_id, Decimal(m["open"])))
    bars = {}
    for (symbol, ms), (trades, _, _, price) in sorted(minutes.items()):
        hour, minute = divmod((ms - DAY) // MINUTE, 60)
        for client, wanted, timeframe, start in (("c1", "AA", "45", hour * 60 + minute // 45 * 45), ("c2", "AA", "4H", hour // 4 * 240), ("c3", "BB", "1W", hour * 60)):
            if symbol == wanted:
                bar = bars.setdefault((client, symbol, timeframe, DAY + start * MINUTE), [price, price, price, price, 0, 0, 0])
                bars[client, symbol, timeframe, DAY + start * MINUTE] = [bar[0], max(bar[1], price), min(bar[2], price), price, bar[4] + price, bar[5] + price, bar[6] + trades]
    return sorted((*key, *bar) for key, bar in bars.items())


def test_only_whole_candle_messages_count(spark):
    good = update(0, 1, "1.5E+1")
    bad = [good + " x", good + "]", good + "}", good + "," + good, good[:-1], "", "null", "[]", f"[{good}]", update(0, "1", 5), update(0, 1.5, 5), update(0, 1, "NaN"),
           update(0, 1, 5, close=None), update(0, 1, 5, high="9" * 13), update(0, 1, 5, timestamp="1"), update(0, 1, 5, symbol=7), update(0, 1, 5, low=True)]
    rows = read_candle_feed(spark.createDataFrame(feed([good, *bad, update(1, 2, 5, open=2.25)]), FEED_MESSAGES)).collect()
    assert [(r.message_id, r.open_price) for r in rows] == [(0, 15), (len(bad) + 1, Decimal("2.25"))]


def test_only_whole_book_messages_count(spark):
    def book(**other):
        return json.dumps({"symbol": " aa", "timestamp": 5, "last_update_id": 7, "bids": [{"price": "2", "quantity": 3}], "asks": []} | other)

    bad = [book() + "}", book(bids=None), book(asks={}), book(asks=[["1", "2"]]), book(asks=[{"price": "1"}]), book(bids=[{"price": "1", "quantity": "x"}]),
           book(last_update_id="7"), book(symbol=None), book(timestamp=1.5), book(asks=[None])]
    rows = [(i, 0, "orderbook:all", value) for i, value in enumerate([book(), *bad])] + [(99, 0, "orderbook:AA", book())]
    assert [tuple(r) for r in read_book_messages(spark.createDataFrame(rows, FEED_MESSAGES)).collect()] == [(0, "AA", 5, 7, [(Decimal(2), Decimal(3))], [])]
