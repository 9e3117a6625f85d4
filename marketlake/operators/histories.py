"""Histories: orders day by day, orders whose events make no sense, and gaps in
stored candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.lifecycle import creations, distinct_logs, seq
from marketlake.timeframes import MINUTE_MS


def daily_order_status(flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """(day, status, orders): how many orders stood in each status at the end of
    every UTC day from the first log to the last.

    An order enters PENDING with its creation and moves with the last execution or
    cancellation of a day, so only days on which a status changes count: one order
    more here, one fewer there. Running sums over the calendar give the rest. Blocks
    are mined in chain order, so an event's day never comes before that of an
    earlier event."""
    born = creations(flat_logs, details).select("order_id", seq().alias("born"), F.to_date("block_time").alias("day"))
    closing = F.col("event_type").isin("EXECUTED", "CANCELLED")
    closed = (flat_logs.filter(closing).select("order_id", seq().alias("seq"), F.to_date("block_time").alias("day"), F.col("event_type").alias("status"))
              .join(born.drop("day"), "order_id").filter(F.col("seq") > F.col("born")))
    events = born.select("order_id", "day", F.col("born").alias("seq"), F.lit("PENDING").alias("status")).unionByName(closed.drop("born"))
    by_day = events.groupBy("order_id", "day").agg(F.max_by("status", "seq").alias("status"))
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    moves = by_day.select("day", "status", before.alias("before")).select(
        "day", F.inline(F.array(F.struct(F.col("status"), F.lit(1).alias("change")), F.struct(F.col("before").alias("status"), F.lit(-1).alias("change")))))
    changes = moves.dropna(subset=["status"]).groupBy("day", "status").agg(F.sum("change").alias("change"))

    span = flat_logs.agg(F.to_date(F.min("block_time")).alias("first"), F.to_date(F.max("block_time")).alias("last")).dropna()
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    grid = calendar.select("day", F.explode(F.array(*map(F.lit, ("PENDING", "EXECUTED", "CANCELLED")))).alias("status"))
    running = F.sum("change").over(Window.partitionBy("status").orderBy("day"))
    return (grid.join(changes, ["day", "status"], "left").select("day", "status", F.coalesce(running, F.lit(0)).alias("orders"))
            .filter("orders > 0"))


def order_anomalies(flat_logs: DataFrame) -> DataFrame:
    """(order_id, anomaly, logs, first_block): orders without a creation, with
    events before it, with further creations, or with events after the order was
    first executed or cancelled; how many logs offend, and from which block on.

    The first creation and closing of each order are found first and then compared
    with its logs, so that no order has to be sorted in one place."""
    logs = distinct_logs(flat_logs.select("tx_hash", "log_index", "order_id", "block_number", "event_type")).filter(F.col("order_id").isNotNull())
    created = F.col("event_type") == "CREATED"
    firsts = logs.groupBy("order_id").agg(F.min(F.when(created, seq())).alias("created"),
                                          F.min(F.when(F.col("event_type").isin("EXECUTED", "CANCELLED"), seq())).alias("closed"))
    rules = {
        "no_creation": F.col("created").isNull(),
        "before_creation": ~created & (seq() < F.col("created")),
        "repeated_creation": created & (seq() > F.col("created")),
        "after_close": ~created & (seq() > F.col("closed")),
    }
    found = F.filter(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items())), lambda name: name.isNotNull())
    return (logs.join(firsts, "order_id").select("order_id", "block_number", F.explode(found).alias("anomaly"))
            .groupBy("order_id", "anomaly").agg(F.count(F.lit(1)).alias("logs"), F.min("block_number").alias("first_block")))


def candle_gaps(candles: DataFrame) -> DataFrame:
    """(symbol, gap_start, gap_end, missing_minutes): the longest runs of minutes
    without a bar between a symbol's first and last one, times in epoch ms.

    Runs within a UTC day are found day by day, so that no symbol has to be sorted in
    one place; those that reach over midnight from the first and last bars of
    its days."""
    minute = F.floor(F.col("timestamp") / MINUTE_MS).cast("bigint")
    minutes = candles.select("symbol", minute.alias("first"), minute.alias("last"), F.floor(minute / 1440).alias("day"))
    days = minutes.groupBy("symbol", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def between(stretches: DataFrame, *group: str) -> DataFrame:
        before = F.lag("last").over(Window.partitionBy("symbol", *group).orderBy("first"))
        return stretches.select("symbol", before.alias("before"), F.col("first").alias("after"))

    gaps = between(minutes, "day").unionByName(between(days)).filter("after - before > 1")
    return gaps.select("symbol", ((F.col("before") + 1) * MINUTE_MS).alias("gap_start"), ((F.col("after") - 1) * MINUTE_MS).alias("gap_end"),
                       (F.col("after") - F.col("before") - 1).alias("missing_minutes"))
