"""Market-data reports over a data root of landed klines and depth snapshots.

Each function takes a Spark session and the folder holding the input tables
and returns a lazy DataFrame. The stored candles and book tables are derived
from the landings exactly as the ingest jobs store them (first sighting per
minute, newest update per snapshot key), so every report reads the whole
landing history and its work grows with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import decimals
from marketlake.operators import books as book_ops
from marketlake.operators import candles as candle_ops
from marketlake.operators import histories
from marketlake.operators import prices as price_ops
from marketlake.sources import landings
from marketlake.tables import read_table

UTC = dt.timezone.utc
REPORT_AS_OF = dt.datetime(2026, 3, 4, tzinfo=UTC)


def kline_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kline_landings")


def depth_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depth_landings")


def stored_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candles table as ingest stores it: first sighting per minute."""
    return candle_ops.first_sightings(landings.ranked_kline_sightings(kline_landings(spark, root)))


def stored_books(spark: SparkSession, root: str) -> DataFrame:
    """The book table as ingest stores it: newest update per (symbol, time)."""
    return book_ops.latest_per_key(landings.depth_snapshots(depth_landings(spark, root), keep_payload=True))


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing minutes in each symbol's stored candles."""
    return histories.candle_gaps(stored_candles(spark, root))


# ---------------------------------------------------------------- sources

def read_book_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed order-book snapshots of the message feed."""
    from marketlake.sources.messages import read_book_messages as decode
    return decode(read_table(spark, root, "feed_messages"))


def read_klines(spark: SparkSession, root: str) -> DataFrame:
    """Typed bar sightings of every kline landing."""
    return landings.read_klines(kline_landings(spark, root))


def read_depth(spark: SparkSession, root: str) -> DataFrame:
    """Typed book snapshots of every depth landing."""
    return landings.read_depth(depth_landings(spark, root))


def kline_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars that parsing drops, with the reason."""
    return landings.kline_rejects(kline_landings(spark, root))


def depth_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Depth landings that parsing drops, with the first reason."""
    return landings.depth_rejects(depth_landings(spark, root))


def _volume_cells(spark: SparkSession, root: str) -> DataFrame:
    return landings.kline_cell_text(kline_landings(spark, root), landings.VOLUME)


def normalize_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Every landed volume cell as text and as decimal(20,8) (invalid -> 0)."""
    return _volume_cells(spark, root).withColumn("value", decimals.price_or_zero("raw"))


def repair_scientific_notation(spark: SparkSession, root: str) -> DataFrame:
    """Every landed volume cell, exponent text rewritten as fixed-point."""
    return _volume_cells(spark, root).withColumn("repaired", decimals.repair_exponent_text("raw"))


def scientific_notation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, landed bars with a volume cell in exponent notation."""
    cells = landings.kline_cells(kline_landings(spark, root))
    flagged = F.exists(F.array(*[F.get("bar", p) for p in landings.EXPONENT_AUDIT_POSITIONS]),
                       lambda c: F.coalesce(decimals.has_exponent(c), F.lit(False)))
    return (cells.filter(flagged).groupBy("symbol").agg(F.count(F.lit(1)).alias("row_count")))


def with_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Epoch times of stored bars (ms) and order details (s) as timestamps
    with their UTC day."""
    from marketlake.functions.times import with_event_times as tag
    bars = tag(stored_candles(spark, root).select(F.lit("bar").alias("source"), F.col("symbol").alias("ref"),
                                                  F.col("timestamp").alias("epoch")), "epoch", "ms")
    details = read_table(spark, root, "order_details")
    orders = tag(details.select(F.lit("order").alias("source"), F.col("order_id").cast("string").alias("ref"),
                                F.col("created_at").alias("epoch")), "epoch", "s")
    return bars.unionByName(orders)


# ---------------------------------------------------------------- candles

def resample_candles(spark: SparkSession, root: str) -> DataFrame:
    """Stored minute bars rolled up to all thirteen timeframes."""
    return candle_ops.resample_candles(stored_candles(spark, root))


def minute_candles(spark: SparkSession, root: str, symbol: str = "kovrusdt",
                   start_date: str = "2026-02-17T00:00:00+00:00") -> DataFrame:
    """One symbol's stored minute bars from a start time."""
    return candle_ops.minute_candles(stored_candles(spark, root), symbol, start_date)


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored symbols, sorted."""
    return candle_ops.list_symbols(stored_candles(spark, root))


def get_candles(spark: SparkSession, root: str) -> DataFrame:
    """Two candle requests: the latest 24 hourly bars of KOVRUSDT, and the
    first 500 15-minute bars of it from 2026-02-10."""
    candles = stored_candles(spark, root)
    latest = candle_ops.get_candles(candles, "KOVRUSDT", "1H", None, 24)
    first = candle_ops.get_candles(candles, "kovrusdt", "15", "2026-02-10T00:00:00+00:00", 500)
    return (latest.select(F.lit("latest").alias("request"), "*")
            .unionByName(first.select(F.lit("from").alias("request"), "*")))


def candle_direction(spark: SparkSession, root: str) -> DataFrame:
    """Body size and up/down direction of every stored bar."""
    return candle_ops.candle_direction(stored_candles(spark, root))


def assign_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stored and live period starts of every bar for 45, 2H, 1W and 1M."""
    return candle_ops.assign_periods(stored_candles(spark, root), ["45", "2H", "1W", "1M"])


def candle_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol bar count and first/last bar time."""
    return candle_ops.candle_coverage(stored_candles(spark, root))


def export_candles(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars in the twelve-field text shape."""
    from marketlake.functions.export import export_candles as render
    return render(stored_candles(spark, root))


# ---------------------------------------------------------------- prices

def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol latest close against the previous bar."""
    return price_ops.price_change(stored_candles(spark, root))


def live_price(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol the open live bar against the newest earlier stored bar."""
    sightings = landings.ranked_kline_sightings(kline_landings(spark, root))
    return price_ops.live_price(sightings, stored_candles(spark, root))


def export_prices(spark: SparkSession, root: str) -> DataFrame:
    """The ticker of every symbol as text."""
    return price_ops.export_prices(price_ops.price_change(stored_candles(spark, root)))


def market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol price change beside the newest book's spread."""
    return price_ops.market_snapshot(stored_candles(spark, root), latest_book(spark, root))


# ---------------------------------------------------------------- books

def book_depth(spark: SparkSession, root: str, levels: int = 5) -> DataFrame:
    """Stored snapshots cut to their first ``levels`` levels."""
    return book_ops.book_depth(stored_books(spark, root), levels)


def book_spread(spark: SparkSession, root: str) -> DataFrame:
    """Best bid, ask and spread of every two-sided stored snapshot."""
    return book_ops.book_spread(stored_books(spark, root))


def book_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot as a ladder of levels."""
    return book_ops.book_ladder(stored_books(spark, root))


def latest_book(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot per symbol, 20 levels a side."""
    return book_ops.newest_snapshots(landings.depth_snapshots(depth_landings(spark, root), keep_payload=True))


def book_freshness(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol snapshot count, newest time and its age."""
    return book_ops.book_freshness(stored_books(spark, root), as_of)


# ---------------------------------------------------------------- messages

def write_messages(messages: DataFrame, sink: str) -> None:
    """Append messages to a message folder (JSON lines; any other batch or
    streaming sink takes the same rows)."""
    messages.write.mode("append").json(sink)


def read_message_folder(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("channel string, symbol string, timestamp bigint, value string").json(sink)


def publish_candles(spark: SparkSession, root: str) -> DataFrame:
    """Encode every stored bar on its symbol's and the all-symbols channel,
    write the messages to a sink and return them as written."""
    from marketlake.session import work_dir
    from marketlake.sources.messages import publish_candles as encode
    sink = work_dir(spark, "candle-messages")
    write_messages(encode(stored_candles(spark, root)), sink)
    return read_message_folder(spark, sink)


def publish_books(spark: SparkSession, root: str) -> DataFrame:
    """Encode every stored snapshot on its symbol's and the all-symbols
    channel, write the messages to a sink and return them as written."""
    from marketlake.session import work_dir
    from marketlake.sources.messages import publish_books as encode
    sink = work_dir(spark, "book-messages")
    write_messages(encode(stored_books(spark, root)), sink)
    return read_message_folder(spark, sink)


def route_updates(spark: SparkSession, root: str) -> DataFrame:
    """Deliver per-symbol candle and book messages to matching subscribers."""
    from marketlake.sources import messages as msg
    candles = msg.publish_candles(stored_candles(spark, root)).withColumn("type", F.lit("candles"))
    books = msg.publish_books(stored_books(spark, root)).withColumn("type", F.lit("orderbook"))
    updates = candles.unionByName(books).filter(~F.col("channel").endswith(f":{msg.ALL}"))
    return msg.route_updates(updates, read_table(spark, root, "subscriptions"))
