"""The order fold against a plain sequential replay of the log."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal, getcontext

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.operators import lifecycle as lc
from marketlake.plans import orders as order_plans
from marketlake.schemas import ORDER_COLUMNS, ORDER_LOGS

getcontext().prec = 80
TYPES = {0: "LIMIT", 1: "STOP_LOSS", 2: "MARKET", 3: "CONDITIONAL"}


def scale(text):
    if text is None or not str(text).isdigit() or len(str(text).lstrip("0")) > 36:
        return None
    return (Decimal(text) / Decimal(10) ** 18).quantize(Decimal(1).scaleb(-18))


def replay(logs: pd.DataFrame, details: pd.DataFrame) -> dict:
    """Apply each distinct log in (block_number, log_index) order, one at a time."""
    info = {int(r.order_id): r for r in details.itertuples(index=False)}
    logs = logs.drop_duplicates(["tx_hash", "log_index"]).sort_values(["block_number", "log_index"])
    orders: dict[int, dict] = {}
    for log in logs.itertuples(index=False):
        a = log.args
        oid = int(a["order_id"])
        if log.event == "OrderCreated":
            if oid in orders or oid not in info or scale(a["amount_in"]) is None:
                continue
            d = info[oid]
            orders[oid] = dict(
                id=oid, user_address=a["user"], token_in=a["token_in"], token_out=a["token_out"],
                amount_in=scale(a["amount_in"]), target_price=scale(d.target_price),
                min_amount_out=scale(d.min_amount_out), order_type=TYPES.get(d.order_type, "UNKNOWN"),
                is_long=None if pd.isna(d.is_long) else bool(d.is_long), status="PENDING",
                self_executable=bool(d.self_executable),
                created_at=dt.datetime.fromtimestamp(int(d.created_at), dt.timezone.utc).replace(tzinfo=None),
                updated_at=log.block_time, executed_at=None, tx_hash=log.tx_hash, block_number=log.block_number,
                executor_address=None, amount_out=None, execution_tx_hash=None)
        elif oid in orders:
            o = orders[oid]
            if log.event == "OrderExecuted":
                o.update(status="EXECUTED", executed_at=log.block_time, executor_address=a["executor"],
                         amount_out=scale(a["amount_out"]), execution_tx_hash=log.tx_hash)
            elif log.event == "OrderCancelled":
                o.update(status="CANCELLED", updated_at=log.block_time)
            elif log.event == "OrderModified":
                o.update(target_price=scale(a["new_target_price"]), min_amount_out=scale(a["new_min_amount_out"]),
                         updated_at=log.block_time)
    return orders


def _norm(v):
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _pandas(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").toPandas()


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_fold_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    logs = spark.read.schema(ORDER_LOGS).parquet(f"{root}/order_logs.parquet")
    pdf = logs.withColumn("args", F.col("args")).toPandas()
    pdf["args"] = [r.asDict() for r in pdf["args"]]
    pdf["block_time"] = [_norm(t) for t in pdf["block_time"]]
    expected = replay(pdf, _pandas(spark, root, "order_details"))
    got = {r.id: r.asDict() for r in order_plans.materialize_orders(spark, root).collect()}
    assert set(got) == set(expected)
    for oid, row in expected.items():
        mine = {k: _norm(v) for k, v in got[oid].items()}
        theirs = {k: _norm(row[k]) for k in ORDER_COLUMNS}
        assert mine == theirs, oid


def _log(event, block, index, order_id, **args):
    base = dict(order_id=order_id, user=None, token_in=None, token_out=None, amount_in=None, executor=None,
                amount_out=None, new_target_price=None, new_min_amount_out=None)
    base.update(args)
    return (event, block, index, f"0x{block:064x}", dt.datetime(2026, 2, 2) + dt.timedelta(seconds=12 * block),
            base)


DETAILS_SCHEMA = ("order_id bigint, target_price string, min_amount_out string, order_type int, is_long boolean,"
                  " created_at bigint, self_executable boolean")


def _fold(spark, rows, details):
    logs = spark.createDataFrame(rows, ORDER_LOGS)
    return {r.id: r for r in lc.materialize_orders(logs, spark.createDataFrame(details, DETAILS_SCHEMA)).collect()}


def test_cancel_after_execute_keeps_execution_fields(spark):
    details = [(5, "1000", "2000", 1, True, 1_770_000_000, False)]
    rows = [_log("OrderCreated", 1230, 0, 5, user="0xA", token_in="0xT", token_out="0xU", amount_in="20000000000000000"),
            _log("OrderExecuted", 1234, 1, 5, executor="0xE", amount_out="860356380000000000"),
            _log("OrderCancelled", 1240, 0, 5)]
    o = _fold(spark, rows, details)[5]
    assert o.status == "CANCELLED"
    assert o.executor_address == "0xE" and str(o.amount_out) == "0.860356380000000000"
    assert str(o.amount_in) == "0.020000000000000000" and o.order_type == "STOP_LOSS"


def test_update_before_creation_has_no_effect(spark):
    details = [(7, "1464384", "1", 0, None, 1_770_000_000, True)]
    rows = [_log("OrderExecuted", 10, 0, 7, executor="0xE", amount_out="5"),
            _log("OrderCreated", 11, 0, 7, user="0xA", token_in="0xT", token_out="0xU", amount_in="1"),
            _log("OrderModified", 9, 3, 7, new_target_price="9", new_min_amount_out="9")]
    o = _fold(spark, rows, details)[7]
    assert o.status == "PENDING" and o.executed_at is None
    assert format(o.target_price, "f") == "0.000000000001464384"


def test_rejected_creations_create_nothing_and_are_ledgered(spark):
    details = [(1, "1", "1", 9, True, 1_770_000_000, True)]
    rows = [_log("OrderCreated", 20, 0, 1, user="0xA", token_in="0xT", token_out="0xU", amount_in="9" * 40),
            _log("OrderCreated", 21, 0, 2, user="0xA", token_in="0xT", token_out="0xU", amount_in="1"),
            _log("OrderCreated", 22, 0, 1, user="0xB", token_in="0xT", token_out="0xU", amount_in="0")]
    logs = spark.createDataFrame(rows, ORDER_LOGS)
    details_df = spark.createDataFrame(details, DETAILS_SCHEMA)
    orders = {r.id: r for r in lc.materialize_orders(logs, details_df).collect()}
    assert list(orders) == [1] and orders[1].user_address == "0xB" and orders[1].order_type == "UNKNOWN"
    empty = spark.createDataFrame([], "tx_hash string, log_index int, event_type string, processed_at timestamp,"
                                      " block_number bigint, reject_reason string")
    ledger = {r.block_number: r.reject_reason for r in
              lc.event_ledger(lc.flatten_logs(logs), details_df, empty, dt.datetime(2026, 3, 4)).collect()}
    assert ledger == {20: "amount_out_of_range", 21: "details_unavailable", 22: None}
    audit = lc.order_audit_trail(lc.flatten_logs(logs), details_df).collect()
    assert [r.block_number for r in audit] == [22]


def test_fold_ignores_row_order_and_repeats(spark, small_root):
    logs = spark.read.schema(ORDER_LOGS).parquet(f"{small_root}/order_logs.parquet")
    details = spark.read.parquet(f"{small_root}/order_details.parquet")
    base = lc.materialize_orders(logs, details)
    shuffled = logs.unionByName(logs.sample(fraction=0.3, seed=random.Random(7).randint(0, 99))).repartition(5)
    assert base.exceptAll(lc.materialize_orders(shuffled, details)).count() == 0
    assert lc.materialize_orders(shuffled, details).count() == base.count()


def test_fold_onto_prior_table_applies_late_logs_on_top(spark):
    details = [(5, "1000", "2000", 0, True, 1_770_000_000, False), (6, "1", "1", 2, False, 1_770_000_000, True)]
    first = [_log("OrderCreated", 10, 0, 5, user="0xA", token_in="0xT", token_out="0xU", amount_in="1"),
             _log("OrderExecuted", 30, 0, 5, executor="0xE", amount_out="7")]
    late = [_log("OrderCancelled", 20, 0, 5),                       # missed earlier, applied on top
            _log("OrderCreated", 40, 0, 6, user="0xB", token_in="0xT", token_out="0xU", amount_in="2"),
            _log("OrderModified", 39, 0, 6, new_target_price="5", new_min_amount_out="5")]  # before its creation
    details_df = spark.createDataFrame(details, DETAILS_SCHEMA)
    prior = lc.materialize_orders(spark.createDataFrame(first, ORDER_LOGS), details_df)
    after = {r.id: r for r in lc.materialize_orders(spark.createDataFrame(late, ORDER_LOGS), details_df,
                                                    orders=prior).collect()}
    assert after[5].status == "CANCELLED" and after[5].executor_address == "0xE"
    assert after[5].updated_at == dt.datetime(2026, 2, 2) + dt.timedelta(seconds=12 * 20)
    assert after[6].status == "PENDING" and format(after[6].target_price, "f") == "0.000000000000000001"
    whole = {r.id: r for r in lc.materialize_orders(spark.createDataFrame(first + late, ORDER_LOGS), details_df).collect()}
    assert whole[5].status == "EXECUTED"  # a rebuild from empty orders by chain position instead
