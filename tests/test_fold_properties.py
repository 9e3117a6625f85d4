"""The order fold against the sequential replay on random event logs."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_lifecycle import DETAILS_SCHEMA, _log, _norm, replay

from marketlake.operators import lifecycle as lc
from marketlake.schemas import ORDER_COLUMNS, ORDER_LOGS

EVENTS = ["OrderCreated", "OrderExecuted", "OrderCancelled", "OrderModified"]

event = st.tuples(st.sampled_from(EVENTS), st.integers(1, 40), st.integers(0, 3), st.integers(0, 4),
                  st.sampled_from(["1", "20000000000000000", "9" * 37, "0"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_fold_matches_replay(spark, events):
    rows, seen = [], set()
    for kind, block, index, order_id, amount in events:
        if (block, index) in seen:
            continue
        seen.add((block, index))
        rows.append(_log(kind, block, index, order_id, user=f"0x{order_id}", token_in="0xT", token_out="0xU",
                         amount_in=amount, executor="0xE", amount_out=amount, new_target_price=amount,
                         new_min_amount_out="5"))
    rows = rows + rows[:3]  # repeated deliveries
    details = [(i, "7", "8", i % 5, i % 2 == 0, 1_770_000_000 + i, True) for i in range(4)]
    logs = spark.createDataFrame(rows, ORDER_LOGS)
    got = {r.id: {k: _norm(v) for k, v in r.asDict().items()}
           for r in lc.materialize_orders(logs, spark.createDataFrame(details, DETAILS_SCHEMA)).collect()}
    pdf = pd.DataFrame([dict(event=r[0], block_number=r[1], log_index=r[2], tx_hash=r[3], block_time=r[4], args=r[5])
                        for r in rows])
    want = replay(pdf, pd.DataFrame(details, columns=["order_id", "target_price", "min_amount_out", "order_type",
                                                      "is_long", "created_at", "self_executable"]))
    assert set(got) == set(want)
    for oid, row in want.items():
        assert got[oid] == {k: _norm(row[k]) for k in ORDER_COLUMNS}
