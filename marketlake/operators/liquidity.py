"""Trading days and what orders would have cost, from stored bars and books."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.books import book_spread
from marketlake.schemas import PRICE_SUM

ORDER_SIZES = (100, 1_000, 10_000)


def daily_report(candles: DataFrame, books: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per (day, symbol) with stored bars from ``first`` to ``last``: prices,
    sums, average price, change against the day before and mean spread.

    Both tables are filtered by their ``day`` column, candles from one day earlier
    on, so that stored tables are read for these days only. ``previous_close`` is
    null if the symbol has no bar on the day before."""
    before = first - dt.timedelta(days=1)
    days = candles.filter(F.col("day").between(F.lit(before), F.lit(last))).groupBy("day", "symbol").agg(
        F.min_by("open_price", "timestamp").alias("open_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max_by("close_price", "timestamp").alias("close_price"),
        *[F.sum(c).cast(PRICE_SUM).alias(c) for c in ("volume", "quote_volume")],
        F.sum(F.col("trades").cast("bigint")).alias("trades"), F.count(F.lit(1)).alias("bars"))
    # One row a day is left of each symbol here.
    earlier = Window.partitionBy("symbol").orderBy("day")
    previous = F.when(F.lag("day").over(earlier) == F.date_sub("day", 1), F.lag("close_price").over(earlier))
    spreads = (book_spread(books.filter(F.col("day").between(F.lit(first), F.lit(last))))
               .groupBy(F.to_date(F.timestamp_millis("timestamp")).alias("day"), "symbol")
               .agg((F.sum("spread_percent").cast("double") / F.nullif(F.count("spread_percent"), F.lit(0))).alias("mean_spread_percent")))
    change = (F.col("close_price") - F.col("previous_close")).cast("double")
    return (days.withColumn("previous_close", previous).filter(F.col("day") >= F.lit(first)).join(spreads, ["day", "symbol"], "left")
            .select("day", "symbol", "open_price", "high_price", "low_price", "close_price", "volume", "quote_volume", "trades", "bars",
                    (F.col("quote_volume").cast("double") / F.nullif(F.col("volume").cast("double"), F.lit(0.0))).alias("vwap"), "previous_close",
                    F.when(F.col("previous_close") == 0, 0.0).otherwise(change / F.nullif(F.col("previous_close").cast("double"), F.lit(0.0)) * 100)
                    .alias("change_percent"), "mean_spread_percent"))


def _units(value: Column) -> Column:
    """A decimal with eight places as a whole number of its last place."""
    return (value * F.lit(10 ** 8)).cast("decimal(20,0)")


def fill_cost(levels: Column, size: int, sign: int) -> Column:
    """What an order of ``size`` in quote currency pays above the first price of
    ``levels``, in percent (``sign`` -1: receives below it). It takes whole levels,
    and of the last what it still needs. Null if the levels don't hold enough."""
    wanted = F.lit(Decimal(size).scaleb(16)).cast("decimal(38,0)")

    def worth(level: Column) -> Column:
        # Levels beyond any need count as twice the size: their exact product may not fit.
        rough = level["price"].cast("double") * level["quantity"].cast("double")
        return F.when(rough > 2.0 * size, wanted * 2).otherwise(_units(level["price"]) * _units(level["quantity"])).cast("decimal(38,0)")

    def take(state: Column, level: Column) -> Column:
        need = wanted - state["spent"]
        part = F.when(worth(level) <= need, level["quantity"].cast("double")).otherwise(need.cast("double") / 1e16 / level["price"].cast("double"))
        return F.struct(F.least(state["spent"] + F.least(worth(level), wanted), wanted).cast("decimal(38,0)").alias("spent"), (state["taken"] + part).alias("taken"))

    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("spent"), F.lit(0.0).alias("taken"))
    filled = F.aggregate(levels, start, take)
    best = F.get(levels, F.lit(0))
    price = best["price"].cast("double")
    return (F.when(worth(best) >= wanted, F.lit(0.0))
            .when(filled["spent"] >= wanted, (F.lit(float(size)) / filled["taken"] - price) / price * 100 * sign))


def execution_costs(books: DataFrame, sizes: tuple[int, ...] = ORDER_SIZES) -> DataFrame:
    """Per day, symbol, side and order size: the stored books, how many of them fill
    a market order of that size, and its mean and worst cost in percent of the best
    price. A 'buy' takes asks, a 'sell' bids; levels without a price or quantity
    above 0 don't count."""
    usable = lambda side: F.filter(side, lambda level: (level["price"] > 0) & (level["quantity"] > 0))
    sides = books.select("day", "symbol", usable("asks").alias("buy"), usable("bids").alias("sell"))
    costs = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(size).alias("size"), fill_cost(F.col(side), size, sign).alias("cost"))
                      for side, sign in (("buy", 1), ("sell", -1)) for size in sizes])
    return sides.select("day", "symbol", F.inline(costs)).groupBy("day", "symbol", "side", "size").agg(
        F.count(F.lit(1)).alias("books"), F.count("cost").alias("filled"), F.avg("cost").alias("mean_cost_percent"), F.max("cost").alias("worst_cost_percent"))
