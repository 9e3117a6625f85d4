"""Data-quality reports: table inventory and one combined monitoring report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import books as book_ops
from marketlake.operators import candles as candle_ops
from marketlake.operators import lifecycle as lc
from marketlake.operators import orders as order_ops
from marketlake.plans import market, orders, processing
from marketlake.tables import read_table

REPORT_AS_OF = market.REPORT_AS_OF


def _inventory_row(name: str, df: DataFrame, time: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("records"), F.min(time).alias("min_time"),
                  F.max(time).alias("max_time")).select(F.lit(name).alias("table_name"), "*")


def table_inventory(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One row per stored table: record count and time range."""
    ledger = lc.event_ledger(orders.flat_logs(spark, root), orders.details(spark, root),
                             read_table(spark, root, "processed_events"), as_of)
    parts = [
        _inventory_row("candles", market.stored_candles(spark, root), F.col("open_time")),
        _inventory_row("orderbook_data", market.stored_books(spark, root), F.timestamp_millis("timestamp")),
        _inventory_row("orders", orders.current_orders(spark, root), F.col("created_at")),
        _inventory_row("order_events", orders.audit_trail(spark, root), F.col("timestamp")),
        _inventory_row("processed_events", ledger, F.col("processed_at")),
        _inventory_row("collector_state", read_table(spark, root, "collector_state"), F.col("last_updated")),
        _inventory_row("system_state", read_table(spark, root, "system_state"), F.col("updated_at")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _metrics(check: str, df: DataFrame, subject: Column, metrics: dict[str, Column]) -> DataFrame:
    """Rows (check, subject, metric, value as text) from one report."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("string").alias("value"))
                                for k, v in metrics.items()]))
    return df.select(F.lit(check).alias("check"), subject.cast("string").alias("subject"),
                     pairs.alias("m")).select("check", "subject", "m.metric", "m.value")


def data_quality_checks(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One long-format monitoring report: candle coverage, book freshness,
    collector staleness, order nulls and domains, exponent text in landed
    volumes, landing rejects and processor health. Columns: check, subject,
    metric, value (text)."""
    candles = market.stored_candles(spark, root)
    current = orders.current_orders(spark, root)
    coverage = candle_ops.candle_coverage(candles)
    fresh = book_ops.book_freshness(market.stored_books(spark, root), as_of)
    stale = processing.collector_staleness(spark, root, as_of)
    nulls = order_ops.null_profile(current, ["executed_at", "is_long", "executor_address", "amount_out"])
    domains = order_ops.domain_audit(current)
    exponent = market.scientific_notation_audit(spark, root)
    kline_bad = market.kline_rejects(spark, root).groupBy("symbol", "reason").count()
    depth_bad = market.depth_rejects(spark, root).groupBy("symbol", "reason").count()
    health = processing.component_health(spark, root, as_of)
    parts = [
        _metrics("candle_coverage", coverage, F.col("symbol"),
                 {"bars": F.col("bars"), "first_timestamp": F.col("first_timestamp"),
                  "last_timestamp": F.col("last_timestamp")}),
        _metrics("book_freshness", fresh, F.col("symbol"),
                 {"snapshots": F.col("snapshots"), "seconds_ago": F.col("seconds_ago")}),
        _metrics("collector_staleness", stale, F.col("symbol"),
                 {"seconds_ago": F.col("seconds_ago"), "is_realtime": F.col("is_realtime")}),
        _metrics("order_nulls", nulls, F.col("column_name"), {"nulls": F.col("nulls"), "total": F.col("total")}),
        _metrics("order_domains", domains, F.concat_ws(":", "check_name", "value"), {"orders": F.col("orders")}),
        _metrics("exponent_volumes", exponent, F.col("symbol"), {"rows": F.col("row_count")}),
        _metrics("kline_rejects", kline_bad, F.concat_ws(":", "symbol", "reason"), {"bars": F.col("count")}),
        _metrics("depth_rejects", depth_bad, F.concat_ws(":", "symbol", "reason"), {"snapshots": F.col("count")}),
        _metrics("component_health", health, F.col("component_name"),
                 {"health": F.col("health"), "lag_blocks": F.col("lag_blocks"), "stale": F.col("stale"),
                  "overall_healthy": F.col("overall_healthy")}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
