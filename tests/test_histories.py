"""Daily order statuses, order anomalies and candle gaps."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlake.operators.histories import candle_gaps, order_anomalies
from marketlake.operators.lifecycle import flatten_logs, materialize_orders
from marketlake.plans import market, orders
from marketlake.schemas import ORDER_LOGS
from marketlake.tables import read_table

MINUTE, DAY = 60_000, 86_400_000


def test_daily_statuses_equal_a_fold_of_each_day(spark, small_root):
    found = {(r.day, r.status): r.orders for r in orders.daily_order_status(spark, small_root).collect()}
    logs, details = (read_table(spark, small_root, name) for name in ("order_logs", "order_details"))
    first, last = logs.select(F.to_date(F.min("block_time")), F.to_date(F.max("block_time"))).first()
    assert {day for day, _ in found} == {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}
    for day in (first, first + (last - first) / 2, last):
        past = logs.filter(F.col("block_time") < F.lit(day + dt.timedelta(days=1)).cast("timestamp"))
        expected = {r.status: r["count"] for r in materialize_orders(past, details).groupBy("status").count().collect()}
        assert {status: n for (when, status), n in found.items() if when == day} == expected


def test_anomalies_equal_the_rules(spark):
    """Order histories made up for the test."""
    rng = random.Random(9)
    kinds = {"c": "OrderCreated", "m": "OrderModified", "e": "OrderExecuted", "x": "OrderCancelled"}
    rows, expected = [], defaultdict(list)
    for order_id in range(60):
        history = rng.choices("cmmex", k=rng.randrange(1, 7)) if order_id else list("mcc" "em")
        start = history.index("c") if "c" in history else None
        ends = [i for i, k in enumerate(history) if k in "ex"]
        for i, k in enumerate(history):
            block = 100 + order_id + i // 2
            args = (order_id if order_id != 7 else None, *[None] * 8)
            rows += [(kinds[k], block, i, f"0x{order_id}-{i}", None, args)] * rng.choice([1, 1, 2])
            for name, offends in (("no_creation", start is None), ("before_creation", start is not None and k != "c" and i < start),
                                  ("repeated_creation", k == "c" and i > start), ("after_close", k != "c" and bool(ends) and i > ends[0])):
                if offends and order_id != 7:
                    expected[order_id, name].append(block)
    rng.shuffle(rows)
    found = order_anomalies(flatten_logs(spark.createDataFrame(rows, ORDER_LOGS))).collect()
    assert {(r.order_id, r.anomaly): (r.logs, r.first_block) for r in found} == {k: (len(v), min(v)) for k, v in expected.items()}
    assert {k[1] for k in expected if k[0] == 0} == {"before_creation", "repeated_creation", "after_close"}


def test_gaps_within_and_across_days(spark):
    minutes = [1, 2, 5, 1439, 1440, 1442, 4 * 1440 + 7]
    rows = [("A", m * MINUTE + 5) for m in minutes] + [("A", 2 * MINUTE), ("B", 10 * DAY)]
    found = candle_gaps(spark.createDataFrame(rows, "symbol string, timestamp long")).collect()
    assert sorted((r.symbol, r.gap_start // MINUTE, r.gap_end // MINUTE, r.missing_minutes) for r in found) == [
        ("A", 3, 4, 2), ("A", 6, 1438, 1433), ("A", 1441, 1441, 1), ("A", 1443, 4 * 1440 + 6, 4 * 1440 + 6 - 1442)]


def test_gaps_and_bars_fill_the_whole_span(spark, small_root):
    gaps = {r.symbol: r.missing for r in market.candle_gaps(spark, small_root).groupBy("symbol").agg(F.sum("missing_minutes").alias("missing")).collect()}
    minute = F.floor(F.col("timestamp") / MINUTE)
    spans = market.stored_candles(spark, small_root).groupBy("symbol").agg((F.max(minute) - F.min(minute) + 1).alias("span"), F.count_distinct(minute).alias("covered")).collect()
    assert all(gaps.get(r.symbol, 0) + r.covered == r.span for r in spans) and Counter(gaps)
