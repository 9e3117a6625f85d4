"""Landing parsers on small hand-made payloads, odd ones included.

All symbols, times and payloads here are made up for the tests.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.sources.landings import kline_cells, quote_bare_numbers
from marketlake.functions.decimals import price_or_zero, repair_exponent_text
from marketlake.sources import landings

T0 = 1_771_113_600_000


def bar(open_ms, *cells, trades=5, close=None):
    base = [open_ms, "1.5", "2", "1", "1.75", "10", close if close is not None else open_ms + 59_999,
            "17.5", trades, "4", "7", "0"]
    for i, v in cells:
        base[i] = v
    return base


def kline_frame(spark, rows):
    return spark.createDataFrame(rows, "symbol string, received_at bigint, payload string")


def test_klines_keep_good_bars_and_drop_only_bad_ones(spark):
    payload = json.dumps([
        bar(T0),
        bar(T0 + 60_000, (5, "5E-8"), (7, "abc"), (4, "NaN")),
        bar(T0 + 120_000)[:10],                   # short row
        bar(T0 + 180_000, trades="x"),            # bad trade count
        bar(T0 + 240_000, (9, "123456789012345.5"), (10, None)),
    ])
    raw = payload.replace('"1.5"', "0.00012459", 1)  # a bare JSON number in the first bar
    df = kline_frame(spark, [(" btcusdt ", T0 + 1, raw), ("BTCUSDT", T0 + 2, "not json"), ("BTCUSDT", T0 + 3, "[]")])
    rows = {r.position: r for r in landings.read_klines(df).collect()}
    assert sorted(rows) == [0, 1, 4]
    assert rows[0].symbol == "BTCUSDT" and rows[0].open_price == Decimal("0.00012459")
    assert rows[1].volume == Decimal("0.00000005") and rows[1].quote_volume == 0 and rows[1].close_price == 0
    assert rows[4].taker_buy_volume == 0 and rows[4].taker_buy_quote_volume == 0
    rejects = {(r.received_at, r.position): r.reason for r in landings.kline_rejects(df).collect()}
    assert rejects == {(T0 + 1, 2): "short_row", (T0 + 1, 3): "bad_integer", (T0 + 2, None): "bad_payload"}


def test_number_literals_keep_their_text(spark):
    payload = '[[1771113600000, "1", "1", "1", "1", 1.2345E+02, 1771113659999, 0.00012459, 3, "1", "1", "0"]]'
    df = kline_frame(spark, [("X", 1, payload)])
    cells = landings.kline_cells(df).selectExpr("bar[5] as v5", "bar[7] as v7").first()
    assert (cells.v5, cells.v7) == ("1.2345E+02", "0.00012459")


def test_decimal_cells(spark):
    df = spark.createDataFrame([(v,) for v in ["5E-8", "0E-8", "abc", "1.2345E+02", "0.000000005", None,
                                               "Infinity", "1e13", "12.5"]], "raw string")
    out = df.select("raw", price_or_zero("raw").alias("v"), repair_exponent_text("raw").alias("r")).collect()
    got = {r.raw: (r.v, r.r) for r in out}
    assert got["5E-8"] == (Decimal("0.00000005"), "0.00000005")
    assert got["0E-8"] == (Decimal(0), "0.00000000")
    assert got["abc"] == (Decimal(0), "abc")
    assert got["1.2345E+02"] == (Decimal("123.45"), "123.45000000")
    assert got["0.000000005"] == (Decimal("0.00000001"), "0.000000005")
    assert got[None] == (Decimal(0), None)
    assert got["1e13"] == (Decimal(0), "1e13")
    assert got["Infinity"] == (Decimal(0), "Infinity")
    assert got["12.5"] == (Decimal("12.5"), "12.5")


def depth(bids, asks, uid=7):
    doc = {"bids": bids, "asks": asks}
    if uid is not None:
        doc["lastUpdateId"] = uid
    return json.dumps(doc)


def test_depth_snapshots_and_rejects(spark):
    good = depth([["104200.71", "7.07062"], ["104200.70", "0.01175"]], [["104200.72", "3.2496"]])
    rows = [
        ("btcusdt", 1, good),
        ("BTCUSDT", 2, depth([["1", "2"]], [])),                  # empty asks: kept
        ("BTCUSDT", 3, depth([["", "2"]], [["1", "1"]])),          # bad level
        ("BTCUSDT", 4, depth([["1", "2"]], [["1", "1"]], uid=None)),  # no update id
        ("BTCUSDT", 5, '{"bids": [["1", "2"]'),                     # broken JSON
        ("BTCUSDT", 6, depth([["1", "5e-3"]], [["NaN", "1"]])),     # NaN price
        ("BTCUSDT", 7, depth([["2", "5e-3"]], [["1", "1"]])),       # crossed book, exponent quantity
    ]
    df = kline_frame(spark, rows)
    snaps = {r.timestamp: r for r in landings.read_depth(df).collect()}
    assert sorted(snaps) == [1, 2, 7]
    assert [lv.price for lv in snaps[1].bids] == [Decimal("104200.71"), Decimal("104200.70")]
    assert snaps[2].asks == [] and snaps[7].bids[0].quantity == Decimal("0.005")
    reasons = {r.received_at: r.reason for r in landings.depth_rejects(df).collect()}
    assert reasons == {3: "bad_level", 4: "no_update_id", 5: "bad_json", 6: "bad_level"}


def test_numbers_inside_text_cells_cost_only_their_cell(spark):
    good = '[1769990400000,"1.5","2","1","1.25","10",1769990459999,"12",3,"4","5","0"]'
    grouped = '[1769990460000,"1.5","2","1","1.25","1,234,567",1769990519999,"12",3,"4","5","0"]'
    df = spark.createDataFrame([("A", 1, f"[{good},{grouped}]")], "symbol string, received_at long, payload string")
    bars = [r.bar for r in kline_cells(df).orderBy("position").collect()]
    assert [b[5] for b in bars] == ["10", "1,234,567"]
    assert [b[0] for b in bars] == ["1769990400000", "1769990460000"]
    text = r'{"a\"1,2,": [0.00012459, -1e5], "b": "x:3,"}'
    quoted = spark.range(1).select(quote_bare_numbers(F.lit(text)).alias("t")).first().t
    assert quoted == r'{"a\"1,2,": ["0.00012459", "-1e5"], "b": "x:3,"}'


def test_payloads_that_are_not_wholly_json_give_no_bars(spark):
    """Payloads made up for the test."""
    good = '["60000", "1", "1", "1", "1", "1", 119999, "1", 1, "1", "1", "0"]'
    bad = [f"[{good}] stray", f"[{good}, null]", f"[{good}],[{good}]", f"[{good}]]", f"{{{good}}}", "null", ""]
    landed = kline_frame(spark, [("AA", i, payload) for i, payload in enumerate([f" [{good}]\n", "[]", *bad])])
    assert [r.received_at for r in landings.read_klines(landed).collect()] == [0]
    assert [r.received_at for r in landings.ranked_kline_sightings(landed).collect()] == [0]
    rejects = landings.kline_rejects(landed).collect()
    assert sorted((r.received_at, r.reason) for r in rejects) == [(i, "bad_payload") for i in range(2, 2 + len(bad))]


def test_books_need_a_whole_object_and_a_number_as_update_id(spark):
    """Payloads made up for the test."""
    good = '{"lastUpdateId": 7, "bids": [["1", "2"]], "asks": []}'
    bad = {f"{good} x": "bad_json", f"{good}{good}": "bad_json", f"[{good}]": "bad_json", good.replace("7", '"7"'): "no_update_id", good.replace("7", "7.5"): "no_update_id"}
    landed = kline_frame(spark, [("AA", i, payload) for i, payload in enumerate([good, *bad])])
    assert [r.last_update_id for r in landings.read_depth(landed).collect()] == [7]
    assert [r.reason for r in landings.depth_rejects(landed).orderBy("received_at").collect()] == list(bad.values())
