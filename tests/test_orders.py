"""Order pages, queues, ranks, summaries and exports (made-up orders)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.functions.decimals import plain_decimal_text
from marketlake.functions.export import export_orders
from marketlake.functions.times import iso_text
from marketlake.operators import orders as ops
from marketlake.operators.ranking import rank_within
from marketlake.plans import orders as plans
from marketlake.schemas import ORDERS


def order(i, status, created, user="0xU", order_type="LIMIT"):
    return (i, user, "0xT", "0xV", Decimal("1"), Decimal("2"), Decimal("3"), order_type, None, status, True,
            created, created, None, "0x", 1, None, None, None)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


T = dt.datetime(2026, 3, 1)


def test_page_example_and_clamping(spark):
    rows = [order(i, "EXECUTED", T + dt.timedelta(hours=i)) for i in (1, 3, 5, 7)] + [order(2, "PENDING", T)]
    df = orders_df(spark, rows)
    page = ops.orders_page(df, "executed", 2, 0).collect()
    assert [r.id for r in page] == [7, 5] and page[0].total == 4 and page[0].has_more
    last = ops.orders_page(df, "EXECUTED", 1001, -10).collect()
    assert [r.id for r in last] == [7, 5, 3, 1] and not last[0].has_more
    assert ops.page_arguments("x", 5) == (100, 0)
    with pytest.raises(ValueError):
        ops.orders_page(df, "invalid_status")
    assert ops.orders_page(df, "EXPIRED").count() == 0
    with pytest.raises(ValueError):
        ops.order_by_id(df, "invalid_id")
    assert ops.order_by_id(df, 99999).count() == 0


def test_deep_pages_use_distributed_ranks(spark):
    rows = [order(i, "PENDING", T + dt.timedelta(minutes=i % 50)) for i in range(3000)]
    df = orders_df(spark, rows).repartition(7)
    deep = ops.ranked(df, ops.newest_first(), 20_000).filter(F.col("rank") > 2990).collect()
    expect = sorted(rows, key=lambda r: (r[11], r[0]), reverse=True)[2990:]
    assert [r.id for r in sorted(deep, key=lambda r: r.rank)] == [r[0] for r in expect]


def test_rank_within_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("g"),
                                     (F.col("id") * 7919 % 5003).alias("k"), "id")
    mine = rank_within(df, ["g"], ["k", "id"], size_name="n")
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("rank", F.row_number().over(w)).withColumn("n", F.count("*").over(Window.partitionBy("g")))
    assert mine.select("g", "k", "id", "rank", "n").exceptAll(want.select("g", "k", "id", "rank", "n")).count() == 0
    assert mine.count() == 5000


def test_statistics_fill_main_statuses(spark):
    df = orders_df(spark, [order(1, "EXECUTED", T), order(2, "EXPIRED", T - dt.timedelta(days=3)),
                           order(3, "EXECUTED", T - dt.timedelta(hours=24))])
    got = {r.status: (r.total, r.last_24h) for r in ops.order_statistics(df, T).collect()}
    assert got == {"PENDING": (0, 0), "EXECUTED": (2, 2), "CANCELLED": (0, 0), "EXPIRED": (1, 0)}


def test_expiry_is_strict_and_audit_flags(spark):
    as_of = dt.datetime(2026, 3, 10)
    df = orders_df(spark, [order(1, "PENDING", as_of - dt.timedelta(days=30)),
                           order(2, "PENDING", as_of - dt.timedelta(days=30, seconds=1), order_type="STOP_LOSS"),
                           order(3, "EXECUTED", as_of - dt.timedelta(days=60))])
    from marketlake.operators.lifecycle import expire_orders
    out = {r.id: (r.status, r.updated_at) for r in expire_orders(df, as_of).collect()}
    assert out[1][0] == "PENDING" and out[2] == ("EXPIRED", as_of) and out[3][0] == "EXECUTED"
    audit = {(r.check_name, r.value): r.orders for r in ops.domain_audit(expire_orders(df, as_of)).collect()}
    assert audit == {("bad_status", "EXPIRED"): 1, ("stop_loss_rows", None): 1}


def test_text_exports(spark):
    vals = spark.createDataFrame([(Decimal("0.020000000000000000"),), (Decimal("0.860356380000000000"),),
                                  (Decimal("0.000000000001464384"),), (Decimal("0"),), (Decimal("100"),), (None,)],
                                 "v decimal(36,18)")
    assert [r.t for r in vals.select(plain_decimal_text("v").alias("t")).collect()] == [
        "0.02", "0.86035638", "0.000000000001464384", "0", "100", None]
    ts = spark.createDataFrame([(dt.datetime(2026, 2, 2, 0, 0, 59, 999000),), (dt.datetime(2026, 2, 2),)], "t timestamp")
    assert [r.s for r in ts.select(iso_text("t").alias("s")).collect()] == [
        "2026-02-02T00:00:59.999000+00:00", "2026-02-02T00:00:00+00:00"]
    out = export_orders(orders_df(spark, [order(6, "CANCELLED", T, order_type="STOP_LOSS")])).first()
    assert out.order_type == "STOP" and out.executed_at is None and out.amount_in == "1"


def test_history_keeps_existing_orders_only(spark, small_root):
    history = plans.order_history(spark, small_root)
    orders = plans.materialize_orders(spark, small_root).select(F.col("id").alias("order_id"))
    assert history.join(orders, "order_id", "left_anti").count() == 0
    bad = history.groupBy("order_id").agg(F.max("position").alias("p"), F.max("total").alias("t"),
                                          F.count("*").alias("n")).filter("p != n or t != n")
    assert bad.count() == 0
    rows = history.select("order_id", "block_number", "log_index", "position").collect()
    by_order: dict = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r)
    for group in by_order.values():
        ordered = sorted(group, key=lambda r: (r.block_number, r.log_index))
        assert [r.position for r in ordered] == list(range(1, len(group) + 1))


def test_list_shape_has_twelve_fields(spark):
    out = export_orders(orders_df(spark, [order(6, "CANCELLED", T, order_type="STOP_LOSS")]), detail=False)
    assert out.columns == ["id", "user_address", "token_in", "token_out", "amount_in", "target_price",
                           "min_amount_out", "order_type", "is_long", "status", "created_at", "executed_at"]
