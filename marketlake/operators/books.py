"""Order-book snapshots: storing, cutting, spreads and ladders.

Snapshots keep their level order exactly as the exchange sent it (best level
first); nothing here re-sorts a side, and "best" always means element 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.decimals import percent_of

SUPPORTED_LEVELS = (5, 10, 20)
DEFAULT_LEVELS = 20


def latest_per_key(snapshots: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The stored book table: one snapshot per (symbol, timestamp).

    The snapshot with the greatest ``last_update_id`` wins, then the one whose
    payload text sorts last by bytes; identical landings count once. ``day``
    is the UTC date of the receive time, the partition column. A table that
    later snapshots are merged into also needs the ``payload``.
    """
    order = F.struct("last_update_id", "payload")
    value = F.struct("last_update_id", "bids", "asks", *(["payload"] if keep_payload else []))
    kept = snapshots.groupBy("symbol", "timestamp").agg(F.max_by(value, order).alias("v"))
    return kept.select("symbol", "timestamp", "v.*", F.to_date(F.timestamp_millis("timestamp")).alias("day"))


def newest_snapshots(snapshots: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Per symbol the snapshot with the greatest receive time (then update id,
    then payload text), cut to ``levels``. One aggregation straight from the
    parsed landings: each task sends one snapshot per symbol."""
    n = _check_levels(levels)
    newest = snapshots.groupBy("symbol").agg(F.max_by(
        F.struct("timestamp", "last_update_id", "bids", "asks"),
        F.struct("timestamp", "last_update_id", "payload")).alias("v"))
    return newest.select("symbol", "v.timestamp", "v.last_update_id",
                         F.slice("v.bids", 1, n).alias("bids"), F.slice("v.asks", 1, n).alias("asks"))


def _check_levels(levels: int) -> int:
    if levels not in SUPPORTED_LEVELS:
        raise ValueError(f"levels must be one of {SUPPORTED_LEVELS}, got {levels!r}")
    return levels


def book_depth(books: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Each snapshot cut to its first ``levels`` levels per side, order kept."""
    n = _check_levels(levels)
    return books.select("symbol", "timestamp", "last_update_id",
                        F.slice("bids", 1, n).alias("bids"), F.slice("asks", 1, n).alias("asks"))


def best_prices(books: DataFrame) -> DataFrame:
    """Best bid/ask (element 0 of each side), spread and spread percent.

    spread = ask - bid, exact (negative for a crossed book); spread_percent =
    spread / bid * 100, half-even to 8 places, NULL when the bid is 0.
    Snapshots with an empty side give NULLs.
    """
    bid = F.get("bids", 0).getField("price")
    ask = F.get("asks", 0).getField("price")
    spread = ask - bid
    return books.select("*", bid.alias("best_bid"), ask.alias("best_ask"),
                        spread.alias("spread"), percent_of(spread, bid).alias("spread_percent"))


def book_spread(books: DataFrame) -> DataFrame:
    """Best bid, best ask and spread of every snapshot with both sides present."""
    both = books.filter((F.size("bids") > 0) & (F.size("asks") > 0))
    return best_prices(both).select("symbol", "timestamp", "best_bid", "best_ask", "spread", "spread_percent")


def book_ladder(books: DataFrame) -> DataFrame:
    """One row per level: the n-th ask beside the n-th bid, the shorter side
    padded with NULLs. A snapshot with both sides empty gives no row."""
    rows = books.select("symbol", "timestamp",
                        F.posexplode(F.arrays_zip(F.col("asks").alias("a"), F.col("bids").alias("b")))
                        .alias("i", "lv"))
    return rows.select("symbol", "timestamp", (F.col("i") + 1).cast("int").alias("level"),
                       F.col("lv.a.price").alias("ask_price"), F.col("lv.a.quantity").alias("ask_quantity"),
                       F.col("lv.b.price").alias("bid_price"), F.col("lv.b.quantity").alias("bid_quantity"))


def latest_book(books: DataFrame, symbol: str | None = None, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Per symbol the snapshot with the greatest receive time, cut to ``levels``.

    A per-symbol aggregation (not a window), so a symbol with a large share of
    the snapshots is reduced map-side before the shuffle.
    """
    n = _check_levels(levels)
    if symbol is not None:
        books = books.filter(F.col("symbol") == symbol.strip().upper())
    value = F.struct("timestamp", "last_update_id", "bids", "asks")
    newest = books.groupBy("symbol").agg(F.max_by(value, "timestamp").alias("v"))
    return newest.select("symbol", "v.timestamp", "v.last_update_id",
                         F.slice("v.bids", 1, n).alias("bids"), F.slice("v.asks", 1, n).alias("asks"))


def book_freshness(books: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per symbol: snapshot count, newest snapshot time cut to whole seconds,
    and its age in whole seconds at ``as_of``."""
    as_of_s = int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp())
    newest_s = F.floor(F.max("timestamp") / 1000).cast("bigint")
    agg = books.groupBy("symbol").agg(F.count(F.lit(1)).alias("snapshots"), newest_s.alias("newest_s"))
    return agg.select("symbol", "snapshots", F.timestamp_seconds("newest_s").alias("newest"),
                      (F.lit(as_of_s) - F.col("newest_s")).cast("bigint").alias("seconds_ago"))
