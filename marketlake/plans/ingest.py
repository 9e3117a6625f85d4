"""Loading landings into the stored candles and book tables.

The jobs are idempotent: a key already stored is never written twice, so a
job re-run after a failure, or on overlapping landings, leaves the tables as
one clean run would. Each job writes only the day slices that receive rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import books as book_ops
from marketlake.operators import candles as candle_ops
from marketlake.operators.joins import sized_side
from marketlake.plans import storage
from marketlake.plans.market import REPORT_AS_OF, kline_landings, depth_landings, stored_candles
from marketlake.schemas import BOOKS, CANDLES, COLLECTOR_STATE, MERGED_BOOKS, SIGHTED_CANDLES
from marketlake.session import scratch, work_dir
from marketlake.sources import landings
from marketlake.tables import read_table

UTC = dt.timezone.utc
SPLIT_MS = 1_771_113_600_000       # 2026-02-15 00:00 UTC: stored / new split of the load examples
OVERLAP_FROM_MS = 1_771_110_000_000  # one hour before the split
CANDLE_SORT = ["symbol", "timestamp"]
BOOK_SORT = ["symbol", "timestamp"]
CANDLE_OUT = ["symbol", "timestamp", "open_time", "close_time", "open_price", "high_price", "low_price",
              "close_price", "volume", "quote_volume", "trades", "taker_buy_volume", "taker_buy_quote_volume"]


# ---------------------------------------------------------------- candles

def replace_with_revisions(spark: SparkSession, revisions: DataFrame, table_path: str) -> None:
    """The other load mode: each minute takes its newest revision (most
    trades, then latest receive time, as ``candles.latest_revisions`` picks
    them); a stored minute is replaced when the new revision has more trades
    or the same trades and a later receive time. Only touched slices are
    rewritten, from a staged copy."""
    staging = work_dir(spark, "candles-revised")
    revisions.select(*CANDLES.fieldNames()).write.mode("overwrite").parquet(staging)
    incoming = spark.read.schema(CANDLES).parquet(staging)
    if not storage.table_exists(spark, table_path):
        storage.write_days(incoming, table_path, CANDLE_SORT, mode="append")
        return
    stored = storage.read_slices(spark, table_path, CANDLES, storage.touched_days(incoming))
    order = F.struct("trades", "created_at")
    both = stored.withColumn("_o", order).unionByName(incoming.withColumn("_o", order))
    newest = both.groupBy("symbol", "timestamp").agg(F.max_by(F.struct(*CANDLES.fieldNames()), "_o").alias("v"))
    storage.write_days(newest.select("v.*"), table_path, CANDLE_SORT)


def append_candles(spark: SparkSession, new_candles: DataFrame, table_path: str) -> DataFrame:
    """Append first-sighting candles whose (symbol, timestamp) the table does
    not hold; stored rows are never changed (first write wins). Only the day
    folders of the new rows receive files. Returns the rows appended (as
    written). ``replace_with_revisions`` is the newest-revision mode."""
    staging = work_dir(spark, "candles-new")
    new_candles.select(*CANDLES.fieldNames()).write.mode("overwrite").parquet(staging)
    fresh = spark.read.schema(CANDLES).parquet(staging)
    if storage.table_exists(spark, table_path):
        days = storage.touched_days(fresh)
        stored = storage.read_slices(spark, table_path, CANDLES, days).select("symbol", "timestamp", "day")
        kept = work_dir(spark, "candles-kept")
        fresh.join(stored, ["symbol", "timestamp", "day"], "left_anti").write.mode("overwrite").parquet(kept)
        fresh = spark.read.schema(CANDLES).parquet(kept)
    storage.write_days(fresh, table_path, CANDLE_SORT, mode="append")
    return fresh


def sighted_candles(landed: DataFrame) -> DataFrame:
    """First sightings of kline landings, with their place in the feed."""
    sightings = landings.ranked_kline_sightings(landed)
    value = F.struct("open_time", "close_time", *candle_ops.BAR_VALUES, "received_at", "position")
    first = sightings.groupBy("symbol", "timestamp").agg(
        F.min_by(value, F.struct("received_at", "position", "payload_rank")).alias("v"))
    return (first.select("symbol", "timestamp", "v.*")
            .withColumns({"created_at": F.timestamp_millis("received_at"), "day": F.to_date("open_time")})
            .select(*SIGHTED_CANDLES.fieldNames()))


def merge_candles(spark: SparkSession, sighted: DataFrame, path: str, folder: str) -> DataFrame:
    """Merge a load's first sightings into the table at ``path``: one is stored
    when its key is new, or replaces the stored one when it came earlier
    (received_at, then position). New keys are appended and slices with
    replacements are rewritten, in one step. Returns the load's sightings, with
    ``is_stored``: whether the table now holds them. A first load is read from the
    table itself, others from ``folder``, which keeps the intermediate tables."""
    if not storage.table_exists(spark, path):
        storage.write_days(sighted, path, CANDLE_SORT, mode="append")
        return storage.read_days(spark, path, SIGHTED_CANDLES).withColumn("is_stored", F.lit(True))
    sighted.write.parquet(f"{folder}/sighted")
    load = spark.read.schema(SIGHTED_CANDLES).parquet(f"{folder}/sighted")
    stored = storage.read_slices(spark, path, SIGHTED_CANDLES, storage.touched_days(load))
    keys = stored.select("symbol", "timestamp", "day", F.struct("received_at", "position").alias("place"))
    load.join(keys, ["symbol", "timestamp", "day"], "left").write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    new = compared.filter(F.col("place").isNull()).select(*load.columns)
    earlier = compared.filter(F.struct("received_at", "position") < F.col("place")).select(*load.columns)
    days = storage.touched_days(earlier)
    kept = (storage.read_slices(spark, path, SIGHTED_CANDLES, days)
            .join(earlier.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti"))
    inside = F.col("day").isin(days)
    replaced = kept.unionByName(earlier).unionByName(new.filter(inside)) if days else None
    storage.change_days(spark, path, CANDLE_SORT, replaced, new.filter(~inside))
    is_stored = F.col("place").isNull() | (F.struct("received_at", "position") <= F.col("place"))
    return compared.select(*load.columns, is_stored.alias("is_stored"))


def add_rejects(rejects: DataFrame, path: str) -> None:
    """Append quarantined rows, as often as they were landed, that the table
    does not hold yet; loading the same landings again adds none."""
    spark = rejects.sparkSession
    if storage.table_exists(spark, path):
        rejects = rejects.exceptAll(spark.read.schema(rejects.schema).parquet(path))
    rejects.write.mode("append").parquet(path)


def collector_state_after(state: DataFrame, loaded: DataFrame, is_realtime: bool,
                          as_of: dt.datetime) -> DataFrame:
    """Collector state after a load: per loaded symbol the greatest loaded
    bar time, the load mode and ``as_of``; other symbols keep their row.
    State symbols are matched after trimming and upper-casing; of several
    spellings of one symbol, the row updated last counts."""
    latest = loaded.groupBy(F.col("symbol").alias("key")).agg(F.max("timestamp").alias("loaded_ts"))
    row = F.struct("last_updated", "last_timestamp", "symbol", "is_realtime")
    known = state.groupBy(landings.normalize_symbol("symbol").alias("key")).agg(F.max(row).alias("row"))
    joined = known.select("key", "row.*").join(latest, "key", "full")
    was_loaded = F.col("loaded_ts").isNotNull()
    return joined.select(
        F.when(was_loaded, F.col("key")).otherwise(F.col("symbol")).alias("symbol"),
        F.when(was_loaded, F.col("loaded_ts")).otherwise(F.col("last_timestamp")).alias("last_timestamp"),
        F.when(was_loaded, F.lit(as_of).cast("timestamp")).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(was_loaded, F.lit(is_realtime)).otherwise(F.col("is_realtime")).alias("is_realtime"))


def save_collector_state(spark: SparkSession, state: DataFrame, path: str) -> None:
    """Write the (small) collector state table via a staged copy."""
    with scratch(spark, "collector-state") as staging:
        state.write.parquet(f"{staging}/state")
        spark.read.schema(COLLECTOR_STATE).parquet(f"{staging}/state").coalesce(1).write.mode("overwrite").parquet(path)


def advance_collector_state(spark: SparkSession, table_root: str, load: DataFrame, state: DataFrame,
                            is_realtime: bool, as_of: dt.datetime) -> None:
    """Move ``<table_root>/collector_state``, which starts as ``state``, to the
    newest stored bar of each symbol in the load. It goes by the table, so it
    does not matter in which order landings were loaded, or whether an earlier
    run stopped after storing the bars."""
    path = f"{table_root}/collector_state"
    if storage.table_exists(spark, path):
        state = spark.read.schema(COLLECTOR_STATE).parquet(path)
    newest = sized_side(load.groupBy("symbol").agg(F.max("day").alias("newest_day")))
    first_day = newest.agg(F.min("newest_day")).first()[0]
    stored = (storage.read_days(spark, f"{table_root}/candles", CANDLES).filter(F.col("day") >= F.lit(first_day))
              .join(newest, "symbol", "left_semi"))
    save_collector_state(spark, collector_state_after(state, stored, is_realtime, as_of), path)


def ingest_klines_job(spark: SparkSession, landed: DataFrame, table_root: str, state: DataFrame,
                      as_of: dt.datetime, is_realtime: bool = False) -> None:
    """Parse landings, merge first sightings into ``<table_root>/candles``,
    quarantine dropped bars in ``<table_root>/kline_rejects`` and write the
    collector state to ``<table_root>/collector_state``. Loads may come in any
    order, overlap, or be run again."""
    with scratch(spark, "klines") as folder:
        load = merge_candles(spark, sighted_candles(landed), f"{table_root}/candles", folder)
        add_rejects(landings.kline_rejects(landed), f"{table_root}/kline_rejects")
        advance_collector_state(spark, table_root, load, state, is_realtime, as_of)


def ingest_klines(spark: SparkSession, root: str) -> DataFrame:
    """Load every kline landing into a fresh candles table; return the table."""
    out = work_dir(spark, "ingest-klines")
    ingest_klines_job(spark, kline_landings(spark, root), out, read_table(spark, root, "collector_state"),
                      REPORT_AS_OF)
    return storage.read_days(spark, f"{out}/candles", CANDLES)


def kline_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined bars, written beside the candles table by the load."""
    out = work_dir(spark, "ingest-klines")
    ingest_klines_job(spark, kline_landings(spark, root), out, read_table(spark, root, "collector_state"),
                      REPORT_AS_OF)
    return spark.read.parquet(f"{out}/kline_rejects")


def append_candles_example(spark: SparkSession, root: str) -> DataFrame:
    """Store the landings before 2026-02-15, then append the sightings of the
    rest; the table equals a load of everything."""
    landed = kline_landings(spark, root)
    table = f"{work_dir(spark, 'append-candles')}/candles"
    before = landed.filter(F.col("received_at") < SPLIT_MS)
    after = landed.filter(F.col("received_at") >= SPLIT_MS)
    append_candles(spark, candle_ops.first_sightings(landings.ranked_kline_sightings(before)), table)
    append_candles(spark, candle_ops.first_sightings(landings.ranked_kline_sightings(after)), table)
    return storage.read_days(spark, table, CANDLES)


def update_collector_state(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Collector state after a backfill load of all stored bars."""
    return collector_state_after(read_table(spark, root, "collector_state"), stored_candles(spark, root),
                                 False, as_of)


def backfill_selection(candles: DataFrame, state: DataFrame, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Per symbol the bars after its saved high-water mark (or from ``start``
    without state), up to ``as_of``."""
    marks = sized_side(state.select(landings.normalize_symbol("symbol").alias("symbol"), "last_timestamp")
                       .groupBy("symbol").agg(F.max("last_timestamp").alias("mark")))
    start_ms, as_of_ms = int(start.timestamp() * 1000), int(as_of.timestamp() * 1000)
    lower = F.coalesce(F.col("mark") + F.lit(60_000), F.lit(start_ms))
    return (candles.filter(F.col("timestamp") <= as_of_ms).join(marks, "symbol", "left")
            .filter(F.col("timestamp") >= lower).drop("mark"))


def backfill_candles(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 2, 2, tzinfo=UTC),
                     as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Backfill from each symbol's high-water mark: append the selected bars
    to a candles table and advance the collector state; return the bars."""
    out = work_dir(spark, "backfill")
    state = read_table(spark, root, "collector_state")
    chosen = backfill_selection(stored_candles(spark, root), state, start, as_of)
    appended = append_candles(spark, chosen, f"{out}/candles")
    save_collector_state(spark, collector_state_after(state, appended, False, as_of), f"{out}/collector_state")
    return storage.read_days(spark, f"{out}/candles", CANDLES).select(*CANDLE_OUT)


def refresh_recent(spark: SparkSession, root: str, lookback_ms: int = 300_000) -> DataFrame:
    """Re-read the bars opened in the last five minutes up to the newest bar
    time (the stand-in for the clock) and append new keys to the table."""
    candles = stored_candles(spark, root)
    as_of = candles.select(F.max("timestamp")).scalar()
    recent = candles.filter((F.col("timestamp") >= as_of - F.lit(lookback_ms)) & (F.col("timestamp") <= as_of))
    table = f"{work_dir(spark, 'refresh')}/candles"
    append_candles(spark, recent, table)
    return storage.read_days(spark, table, CANDLES).select(*CANDLE_OUT)


def write_timeseries(spark: SparkSession, root: str,
                     start: dt.datetime = dt.datetime(2026, 2, 10, tzinfo=UTC),
                     end: dt.datetime = dt.datetime(2026, 2, 24, tzinfo=UTC)) -> DataFrame:
    """Store the candles in day slices and read a time range back."""
    table = f"{work_dir(spark, 'timeseries')}/candles"
    storage.write_days(stored_candles(spark, root), table, CANDLE_SORT)
    return storage.read_time_range(spark, table, CANDLES, "open_time", start, end)


# ---------------------------------------------------------------- books

def upsert_books(spark: SparkSession, new_books: DataFrame, table_path: str, folder: str) -> DataFrame:
    """Merge snapshots into the book table: of two with the same key, the one
    with the greatest update id stays, then the one whose payload text sorts
    last, whichever was loaded first. Only the day slices receiving rows are
    rewritten, from a copy under ``folder``. Returns those of the new snapshots that
    the table now holds."""
    new_books = new_books.select(*MERGED_BOOKS.fieldNames())
    if not storage.table_exists(spark, table_path):
        storage.write_days(new_books, table_path, BOOK_SORT)
        return storage.read_days(spark, table_path, MERGED_BOOKS)
    new_books.write.parquet(f"{folder}/new")
    new = spark.read.schema(MERGED_BOOKS).parquet(f"{folder}/new")
    days = storage.touched_days(new)
    stored = storage.read_slices(spark, table_path, MERGED_BOOKS, days)
    best = stored.unionByName(new).groupBy("symbol", "timestamp").agg(
        F.max_by(F.struct(*MERGED_BOOKS.fieldNames()[2:]), F.struct("last_update_id", "payload")).alias("v"))
    storage.write_days(best.select("symbol", "timestamp", "v.*"), table_path, BOOK_SORT)
    same = ["symbol", "timestamp", "last_update_id", "payload"]
    return storage.read_slices(spark, table_path, MERGED_BOOKS, days).join(new.select(*same), same, "left_semi")


def _books_of(landed: DataFrame) -> DataFrame:
    return book_ops.latest_per_key(landings.depth_snapshots(landed, keep_payload=True), keep_payload=True)


def ingest_depth_job(spark: SparkSession, landed: DataFrame, table_root: str) -> None:
    """Parse depth landings, merge them into ``<table_root>/orderbook_data``
    and quarantine dropped snapshots in ``<table_root>/depth_rejects``. Loads
    may come in any order, overlap, or be run again."""
    with scratch(spark, "depth") as folder:
        upsert_books(spark, _books_of(landed), f"{table_root}/orderbook_data", folder)
    add_rejects(landings.depth_rejects(landed), f"{table_root}/depth_rejects")


def ingest_depth(spark: SparkSession, root: str) -> DataFrame:
    """Load every depth landing into a fresh book table; return the table."""
    out = work_dir(spark, "ingest-depth")
    ingest_depth_job(spark, depth_landings(spark, root), out)
    return storage.read_days(spark, f"{out}/orderbook_data", BOOKS)


def depth_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined depth snapshots, written beside the book table by the load."""
    out = work_dir(spark, "ingest-depth")
    ingest_depth_job(spark, depth_landings(spark, root), out)
    return spark.read.parquet(f"{out}/depth_rejects")


def upsert_books_example(spark: SparkSession, root: str) -> DataFrame:
    """Store the snapshots before 2026-02-15, then merge those from one hour
    earlier on; the table equals a load of everything."""
    landed = depth_landings(spark, root)
    table = f"{work_dir(spark, 'upsert-books')}/orderbook_data"
    for part in (F.col("received_at") < SPLIT_MS, F.col("received_at") >= OVERLAP_FROM_MS):
        with scratch(spark, "depth") as folder:
            upsert_books(spark, _books_of(landed.filter(part)), table, folder)
    return storage.read_days(spark, table, BOOKS)


def compact_timeseries(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Store candles and books, compact aged slices (candles older than 7
    days, books older than 1), and return the candles read back."""
    out = work_dir(spark, "compact")
    candles_path, books_path = f"{out}/candles", f"{out}/orderbook_data"
    storage.write_days(stored_candles(spark, root), candles_path, CANDLE_SORT)
    storage.write_days(_books_of(depth_landings(spark, root)).drop("payload"), books_path, BOOK_SORT)
    storage.compact_days(spark, candles_path, CANDLES, (as_of - dt.timedelta(days=7)).date(), "symbol", "timestamp")
    storage.compact_days(spark, books_path, BOOKS, (as_of - dt.timedelta(days=1)).date(), "symbol", "timestamp")
    return storage.read_days(spark, candles_path, CANDLES)
