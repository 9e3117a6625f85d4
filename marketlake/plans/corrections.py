"""Repairs of stored tables: candles frozen at an unfinished sighting, and orders
that an earlier run left missing or wrong.

Each repair reports what it changed, rewrites only what differs, and finds nothing
when it is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import lifecycle as lc
from marketlake.operators.candles import BAR_VALUES
from marketlake.operators.joins import sized_side
from marketlake.plans import ingest, processing, storage
from marketlake.plans.market import REPORT_AS_OF, kline_landings
from marketlake.schemas import SIGHTED_CANDLES
from marketlake.session import scratch, work_dir
from marketlake.sources.landings import ranked_kline_sightings
from marketlake.tables import read_table

COMPARED = ["close_time", *BAR_VALUES]
SHOWN = {"close": "close_price", "volume": "volume", "trades": "trades"}


# ---------------------------------------------------------------- candles

def latest_candles(landed: DataFrame) -> DataFrame:
    """Every minute's latest revision in ``landed``: most trades, then received
    last, then placed last, then the payload that sorts last. Place in the feed is
    that of its first sighting, by which later loads recognise it."""
    values = F.struct("open_time", *COMPARED, F.timestamp_millis("received_at").alias("created_at"))
    latest = ranked_kline_sightings(landed).groupBy("symbol", "timestamp").agg(
        F.max_by(values, F.struct("trades", "received_at", "position", "payload_rank")).alias("v"), F.min(F.struct("received_at", "position")).alias("first"))
    return latest.select("symbol", "timestamp", "v.*", "first.*").withColumn("day", F.to_date("open_time")).select(*SIGHTED_CANDLES.fieldNames())


def correct_candles(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Bring the candles table at ``path`` up to the latest revisions in
    ``landed``. Returns the minutes inserted or updated, with old and new values.
    Days without such a minute stay untouched."""
    report = f"{work_dir(spark, 'candle-corrections')}/report"
    with scratch(spark, "corrections") as folder:
        latest, days = storage.staged_days(latest_candles(landed), f"{folder}/latest")
        stored = storage.read_slices(spark, path, SIGHTED_CANDLES, days)
        old = stored.select("symbol", "timestamp", "day", F.struct(*COMPARED).alias("old"))
        changed = latest.join(old, ["symbol", "timestamp", "day"], "left").filter(~F.struct(*COMPARED).eqNullSafe(F.col("old")))
        changed.write.parquet(f"{folder}/changed")
        changed = spark.read.parquet(f"{folder}/changed")
        (changed.select("symbol", "timestamp", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("action"),
                        *(F.col(source).alias(f"{age}_{name}") for name, column in SHOWN.items() for age, source in (("old", f"old.{column}"), ("new", column))))
         .write.parquet(report))
        days = storage.touched_days(changed)
        if days:
            kept = storage.read_slices(spark, path, SIGHTED_CANDLES, days).join(changed.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti")
            storage.write_days(kept.unionByName(changed.drop("old")), path, ingest.CANDLE_SORT)
    return spark.read.parquet(report)


def correct_stored_candles(spark: SparkSession, root: str) -> DataFrame:
    """Load the kline landings, then correct the stored candles by all landings,
    late ones included; return the corrections."""
    out = work_dir(spark, "corrected-candles")
    landed = kline_landings(spark, root)
    ingest.ingest_klines_job(spark, landed, out, read_table(spark, root, "collector_state"), REPORT_AS_OF)
    return correct_candles(spark, landed.unionByName(read_table(spark, root, "late_landings")), f"{out}/candles")


# ---------------------------------------------------------------- orders

def wrong_orders(logs: DataFrame, applied: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a run that handled only the logs in ``applied`` (tx_hash, log_index)
    got wrong: a row for each order that is missing or differs, and the right
    order rows of these. Only orders with a log that was not applied are folded."""
    key = ["tx_hash", "log_index"]
    skipped = logs.dropDuplicates(key).join(applied, key, "left_anti").groupBy(F.col("args.order_id").alias("id")).agg(F.count(F.lit(1)).alias("unapplied_logs"))
    skipped = sized_side(skipped)
    own = logs.join(skipped, F.col("args.order_id") == F.col("id"), "left_semi")
    own_details = details.join(skipped, F.col("order_id") == F.col("id"), "left_semi")
    right = lc.materialize_orders(own, own_details)
    kept = lc.materialize_orders(own.join(applied, key, "left_semi").select(*logs.columns), own_details)
    both = right.select("id", F.struct(*right.columns).alias("right")).join(kept.select("id", F.struct(*kept.columns).alias("kept")), "id", "left")
    wrong = both.filter(~F.col("right").eqNullSafe(F.col("kept"))).join(skipped, "id")
    findings = wrong.select("id", F.when(F.col("kept").isNull(), "missing").otherwise("wrong").alias("finding"),
                            F.col("kept.status").alias("kept_status"), F.col("right.status").alias("right_status"), "unapplied_logs")
    return findings, wrong.select("right.*")


def repair_orders_job(spark: SparkSession, store: str, logs: DataFrame, ledger: DataFrame, details: DataFrame, state: DataFrame,
                      as_of: dt.datetime) -> DataFrame:
    """Find the orders that logs up to the saved cursor left missing or wrong
    because ``ledger`` skipped or rejected them. Their right rows, the missed audit
    and ledger rows go to ``store`` in one commit, which keeps the cursor where it
    is. Returns the findings."""
    saved = state.filter(F.col("component_name") == processing.PROCESSOR).agg(F.max("last_processed_block")).first()[0]
    cursor = logs.agg(F.max("block_number")).first()[0] if saved is None else saved
    due = logs.filter(F.col("block_number") <= F.lit(cursor).cast("bigint"))
    applied = ledger.filter(F.col("reject_reason").isNull())
    findings, orders = wrong_orders(due, applied.select("tx_hash", "log_index").distinct(), details)
    report = f"{work_dir(spark, 'order-repairs')}/findings"
    findings.write.parquet(report)
    processing.commit_batch(spark, store, 0, lc.flatten_logs(due), details, as_of, cursor_block=F.lit(cursor), prior_ledger=applied,
                            orders=lambda *_: orders)
    return spark.read.parquet(report)


def repair_orders(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Repair the orders of the earlier run that the given ledger describes."""
    tables = (read_table(spark, root, name) for name in ("order_logs", "processed_events", "order_details", "system_state"))
    return repair_orders_job(spark, work_dir(spark, "order-store"), *tables, as_of)
