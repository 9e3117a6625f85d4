"""Candle roll-ups, requests, periods and tickers.

Bars in these tests are made up; the roll-up is also compared with its
DuckDB statement over the sf0.01 landings.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.operators import candles as ops
from marketlake.plans import market, sql_statements

UTC = dt.timezone.utc
CANDLE_SCHEMA = ("symbol string, timestamp bigint, open_time timestamp, close_time timestamp, "
                 "open_price decimal(20,8), high_price decimal(20,8), low_price decimal(20,8), "
                 "close_price decimal(20,8), volume decimal(20,8), quote_volume decimal(20,8), trades int, "
                 "taker_buy_volume decimal(20,8), taker_buy_quote_volume decimal(20,8)")


def ms(*args) -> int:
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1000)


def minute_bars(spark, symbol, start_ms, closes, volume="1"):
    rows = []
    for i, c in enumerate(closes):
        t = start_ms + i * 60_000
        rows.append((symbol, t, dt.datetime.fromtimestamp(t / 1000, UTC), dt.datetime.fromtimestamp((t + 59_999) / 1000, UTC),
                     Decimal(c), Decimal(c) + 1, Decimal(c) - 1, Decimal(c), Decimal(volume), Decimal(volume), 1,
                     Decimal(0), Decimal(0)))
    return spark.createDataFrame(rows, CANDLE_SCHEMA)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW kline_landings AS SELECT * FROM '{root}/kline_landings.parquet'")
    return con.execute(sql).fetchall()


def _rows(df):
    return sorted(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df)


def test_resample_matches_duckdb(spark, small_root):
    got = market.resample_candles(spark, small_root).collect()
    want = _duck(small_root, sql_statements.RESAMPLED_CANDLES)
    assert _rows(got) == _rows(want)


def test_stored_candles_match_duckdb(spark, odd_root):
    got = market.stored_candles(spark, odd_root).collect()
    want = _duck(odd_root, sql_statements.INGESTED_CANDLES)
    assert _rows(got) == _rows(want)


def test_partial_first_bucket_and_request_checks(spark):
    bars = minute_bars(spark, "ABCUSDT", ms(2024, 1, 10), ["1", "2", "3", "4", "5", "6"])
    out = ops.get_candles(bars, "abcusdt", "5", "2024-01-10T00:02:00+00:00", 10).collect()
    assert [r.timestamp for r in out] == [ms(2024, 1, 10), ms(2024, 1, 10, 0, 5)]
    assert out[0].open_price == Decimal("3") and out[0].close_price == Decimal("5") and out[0].trades == 3
    assert out[0].close_time == dt.datetime(2024, 1, 10, 0, 4, 59)
    latest = ops.get_candles(bars, "ABCUSDT", "1", None, 2).collect()
    assert [r.timestamp for r in latest] == [ms(2024, 1, 10, 0, 5), ms(2024, 1, 10, 0, 4)]
    for bad in [dict(limit=0), dict(limit=5001), dict(timeframe="7"), dict(start_date="yesterday")]:
        args = dict(symbol="ABCUSDT", timeframe="5", start_date=None, limit=10) | bad
        with pytest.raises(ValueError):
            ops.get_candles(bars, **args)


def test_periods_under_both_rules(spark):
    bars = minute_bars(spark, "ABCUSDT", ms(2024, 1, 10, 1, 50), ["1"])
    got = {(r.timeframe, r.alignment): r.period_start for r in ops.assign_periods(bars, ["45", "2H", "1W", "1M"]).collect()}
    assert got[("45", "origin")] == dt.datetime(2024, 1, 10, 1, 30)
    assert got[("2H", "origin")] == dt.datetime(2024, 1, 10, 0, 0)
    assert got[("1W", "origin")] == dt.datetime(2024, 1, 8)
    assert got[("1M", "origin")] == dt.datetime(2023, 12, 28)
    assert got[("45", "clock")] == dt.datetime(2024, 1, 10, 1, 45)
    assert {got[(tf, "clock")] for tf in ["2H", "1W", "1M"]} == {dt.datetime(2024, 1, 10, 1, 0)}


def test_candle_direction_has_no_neutral(spark):
    bars = minute_bars(spark, "AAA", ms(2025, 1, 1), ["1"]).withColumn("close_price", F.col("open_price"))
    assert ops.candle_direction(bars).first().direction == "up"
