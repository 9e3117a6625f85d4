"""Reports compared with plain Python over the same stored rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.operators import liquidity
from marketlake.operators.books import book_spread
from marketlake.plans import orders
from marketlake.schemas import BOOKS, ORDERS

DAY_MS = 86_400_000


def level(price, quantity):
    return (Decimal(price), Decimal(quantity))


def test_costs_of_orders_in_small_books(spark):
    # Books are made up for the test.
    day = dt.date(1970, 1, 1)
    asks = [level("10", "5"), level("0", "7"), level("20", "2.5"), level("40", "100")]
    books = [("A", 1, 1, [level("10", "10")], asks, day), ("A", 2, 1, [], [level("10", "10")], day),
             ("A", 3, 1, [level("8", "5"), level("4", "20")], None, day), ("B", 4, 1, [level("999999999999", "999999999999")], [], day)]
    got = {(r.symbol, r.side, r["size"]): tuple(r)[4:] for r in liquidity.execution_costs(spark.createDataFrame(books, BOOKS), (100, 1000)).collect()}
    # 100 buys 5 at 10 and 2.5 at 20: 7.5 units for 13.33 each. 1,000 takes 22.5 more at 40.
    assert got["A", "buy", 100] == (3, 2, pytest.approx(100 / 6), pytest.approx(100 / 3))
    assert got["A", "buy", 1000] == (3, 1, pytest.approx((1000 / 30 - 10) * 10), pytest.approx((1000 / 30 - 10) * 10))
    # 100 sells 5 at 8 and 15 at 4: 20 units for 5 each, 37.5% below 8; another book pays 10 for all.
    assert got["A", "sell", 100] == (3, 2, pytest.approx(37.5 / 2), pytest.approx(37.5))
    assert got["A", "sell", 1000] == (3, 0, None, None)
    assert got["B", "sell", 1000] == (1, 1, 0.0, 0.0) and got["B", "buy", 100] == (1, 0, None, None)


def order(spark, rows):
    """Orders (id, user, token_in, token_out, amount_in, amount_out, created hour, executed hour) made up for a test."""
    start = dt.datetime(2026, 2, 2)
    at = lambda hours: None if hours is None else start + dt.timedelta(hours=hours)
    full = [{**dict.fromkeys(ORDERS.fieldNames()), "id": i, "user_address": user, "token_in": a, "token_out": b, "amount_in": x and Decimal(x),
             "amount_out": y and Decimal(y), "created_at": at(made), "executed_at": at(done)} for i, user, a, b, x, y, made, done in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], ORDERS)


MADE_UP = [(1, "0xAb", "0xT1", "0xt2", "5", "2", 0, 1.5), (2, "0xaB", "0xt1", "0xT2", None, "3", 0, 2.5), (3, "0xc", "0xt1", "0xt2", "1", None, 0, 30),
           (4, None, None, "0xt9", "7", "1", 1, 2), (5, "0xab", "0xT2", "0xt2", "4", "1", 0, 1.5), (6, "0xab", "0xt1", "0xt2", "9", "9", 0, None)]
TOKENS = [("0xT1", "ONE", 18), ("0xt2", None, 18)]
