"""Corrections of stored candles and repairs of orders. Landings and logs are made
up for the tests, unless they come from the data folder."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlake.operators.lifecycle import materialize_orders
from marketlake.plans import corrections, ingest, storage
from marketlake.schemas import CANDLES, COLLECTOR_STATE, KLINE_LANDINGS, SIGHTED_CANDLES
from marketlake.session import work_dir
from marketlake.tables import read_table

AS_OF = dt.datetime(2026, 3, 4)
MINUTE, DAY = 1_771_113_600_000, 86_400_000


def bar(ms, close, trades):
    return [ms, "1", "1", "1", str(close), "1", ms + 59_999, "1", trades, "1", "1", "0"]


def test_candles_take_their_latest_revision_and_other_days_stay(spark):
    first = [("AA", 1, json.dumps([bar(MINUTE, 1, 1), bar(MINUTE + 60_000, 2, 9), bar(MINUTE + DAY, 3, 3)]))]
    late = [("aa", 2, json.dumps([bar(MINUTE, 5, 4), bar(MINUTE + 60_000, 7, 8), bar(MINUTE + 120_000, 6, 1)])),
            ("AA", 2, json.dumps([bar(MINUTE, 4, 4)])), ("AA", 3, json.dumps([bar(MINUTE + DAY, 3, 3)]))]
    out = work_dir(spark, "t-correct")
    ingest.ingest_klines_job(spark, spark.createDataFrame(first, KLINE_LANDINGS), out, spark.createDataFrame([], COLLECTOR_STATE), AS_OF)
    before, everything = storage.slices_of(spark, f"{out}/candles"), spark.createDataFrame(first + late, KLINE_LANDINGS)
    report = corrections.correct_candles(spark, everything, f"{out}/candles").collect()
    assert sorted(((r.timestamp - MINUTE) // 60_000, r.action, r.old_close, r.new_close, r.old_trades, r.new_trades) for r in report) == [
        (0, "update", 1, 5, 1, 4), (2, "insert", None, 6, None, 1)]
    after = storage.slices_of(spark, f"{out}/candles")
    assert [day for day in before if before[day] != after[day]] == ["day=2026-02-15"] and len(before) == 2
    assert corrections.correct_candles(spark, everything, f"{out}/candles").count() == 0
    assert storage.slices_of(spark, f"{out}/candles") == after
    # A further load of the same landings does not bring the first sightings back.
    ingest.ingest_klines_job(spark, everything, out, spark.createDataFrame([], COLLECTOR_STATE), AS_OF)
    assert {r.close_price for r in storage.read_days(spark, f"{out}/candles", CANDLES).collect()} == {2, 3, 5, 6}


def test_days_are_noted_while_rows_are_written(spark):
    out = work_dir(spark, "t-days")
    rows = spark.createDataFrame([(dt.date(2026, 2, day), day) for day in (3, 1, 3)], "day date, n int")
    for name, some in (("all", rows), ("none", rows.filter("n > 9"))):
        kept, days = storage.staged_days(some, f"{out}/{name}")
        assert days == storage.touched_days(kept) and sorted(kept.collect()) == sorted(some.collect())


def test_corrected_corpus_holds_every_latest_revision(spark, small_root):
    report = corrections.correct_stored_candles(spark, small_root)
    actions = {r.action: r["count"] for r in report.groupBy("action").count().collect()}
    landed = read_table(spark, small_root, "kline_landings").union(read_table(spark, small_root, "late_landings"))
    latest = corrections.latest_candles(landed)
    assert latest.schema.fieldNames() == SIGHTED_CANDLES.fieldNames() and set(actions) == {"insert", "update"}
    newest = latest.select("symbol", "timestamp", F.col("close_price").alias("new_close"), F.col("trades").alias("new_trades"))
    assert report.select("symbol", "timestamp", "new_close", "new_trades").exceptAll(newest).count() == 0
