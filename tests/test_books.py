"""Book depth, spreads, ladders and the newest snapshot (made-up books)."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from marketlake.operators import books as ops
from marketlake.sources.landings import depth_snapshots


def books(spark, rows):
    landed = spark.createDataFrame([(s, t, json.dumps({"lastUpdateId": u, "bids": b, "asks": a}))
                                    for s, t, u, b, a in rows], "symbol string, received_at bigint, payload string")
    return ops.latest_per_key(depth_snapshots(landed, keep_payload=True))


BIDS = [["104200.71", "7.07062"], ["104200.70", "0.01175"]]
ASKS = [["104200.72", "3.2496"], ["104200.73", "0.00028"], ["104200.74", "1"]]


def test_spread_uses_first_levels_and_bid_base(spark):
    df = books(spark, [("BTC", 1, 9, BIDS, ASKS), ("BTC", 2, 9, [["2", "1"]], [["1", "1"]]), ("BTC", 3, 9, BIDS, [])])
    got = {r.timestamp: r for r in ops.book_spread(df).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].spread == Decimal("0.01") and got[1].best_bid == Decimal("104200.71")
    assert got[1].spread_percent == Decimal("0.00000960")
    assert got[2].spread == Decimal("-1") and got[2].spread_percent == Decimal("-50")


def test_ladder_pads_shorter_side(spark):
    df = books(spark, [("BTC", 1, 9, BIDS, ASKS), ("BTC", 2, 9, [], [])])
    rows = sorted(ops.book_ladder(df).collect(), key=lambda r: r.level)
    assert [r.level for r in rows] == [1, 2, 3]
    assert rows[2].ask_price == Decimal("104200.74") and rows[2].bid_price is None


def test_same_key_keeps_greatest_update_then_newest_by_receive_time(spark):
    df = books(spark, [("BTC", 5, 100, BIDS, ASKS), ("BTC", 5, 101, [["1", "1"]], ASKS),
                       ("BTC", 4, 999, BIDS, ASKS)])
    stored = {r.timestamp: r for r in df.collect()}
    assert stored[5].last_update_id == 101
    newest = ops.latest_book(df).collect()
    assert [(r.timestamp, r.last_update_id) for r in newest] == [(5, 101)]


def test_depth_cut_keeps_order(spark):
    df = books(spark, [("BTC", 1, 9, BIDS, ASKS)])
    row = ops.book_depth(df, 5).first()
    assert [lv.price for lv in row.asks] == [Decimal("104200.72"), Decimal("104200.73"), Decimal("104200.74")]
    with pytest.raises(ValueError):
        ops.book_depth(df, 7)


def test_stored_books_match_duckdb(spark, odd_root):
    import duckdb

    from marketlake.plans import market, sql_statements

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW depth_landings AS SELECT * FROM '{odd_root}/depth_landings.parquet'")
    want = sorted((r[0], r[1], r[2], tuple((lv["price"], lv["quantity"]) for lv in r[3]),
                   tuple((lv["price"], lv["quantity"]) for lv in r[4]), r[5])
                  for r in con.execute(sql_statements.INGESTED_BOOKS).fetchall())
    got = sorted((r.symbol, r.timestamp, r.last_update_id, tuple((lv.price, lv.quantity) for lv in r.bids),
                  tuple((lv.price, lv.quantity) for lv in r.asks), r.day)
                 for r in market.stored_books(spark, odd_root).collect())
    assert got == want
