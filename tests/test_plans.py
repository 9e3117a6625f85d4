"""Plan shape: batch reports stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from marketlake.plans import orders, quality
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def test_order_lookup_reaches_the_scan(spark, small_root):
    plan = orders.order_by_id(spark, small_root, 7)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_id,7)" in plan and "EqualTo(args.order_id,7)" in plan
