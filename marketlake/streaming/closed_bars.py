"""Closed bars with a watermark for each symbol, and what comes too late for them.

Spark's own watermark is one time for the whole stream: a busy symbol would close
the bars of one whose feed lags. Here a symbol's bars close by its own newest
minute. Between batches the job keeps the newest minute of every symbol, the
latest revision of every minute that is not in a bar yet, and, as a record of
what was sent, the minutes that went into bars. A revision that arrives after its
bar is listed as late, with whether it would have changed its minute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.candles import BAR_VALUES, resample
from marketlake.schemas import CANDLES
from marketlake.session import scratch
from marketlake.sources.landings import read_klines
from marketlake.streaming.batches import collected, put, snapshot
from marketlake.timeframes import MINUTE_MS, bucket_start_ms, width_minutes

RANK = ["trades", "received_at", "position"]
_TYPES = {f.name: f.dataType.simpleString() for f in CANDLES.fields}
VALUES = ["open_time", "close_time", *(v for v in BAR_VALUES if v != "trades")]
MINUTE = ", ".join(["symbol string", "timestamp long", "period long", "trades int", "received_at long", "position int",
                    *(f"{v} {_TYPES[v]}" for v in VALUES)])
MARKS = "symbol string, newest long"


def latest_minutes(sightings: DataFrame) -> DataFrame:
    """The latest revision of every minute: most trades, then received and
    placed last. Revisions alike in these are told apart by their values."""
    best = sightings.groupBy("symbol", "timestamp", "period").agg(F.max(F.struct(*RANK, *VALUES)).alias("best"))
    return best.select("symbol", "timestamp", "period", "best.*")


def closing_writer(store: str, timeframe: str = "5", lateness_minutes: int = 6) -> Callable[[DataFrame, int], None]:
    """foreachBatch function over kline landings that adds to the tables
    ``bars``, ``minutes`` (those in bars) and ``late`` of ``store``."""
    width, lateness = width_minutes(timeframe) * MINUTE_MS, lateness_minutes * MINUTE_MS

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch(spark, "sightings") as folder:
            noted = Observation()
            sighted(batch, timeframe).observe(noted, F.min("period").alias("first"), F.max("period").alias("last")).write.parquet(f"{folder}/rows")
            sightings = spark.read.schema(MINUTE).parquet(f"{folder}/rows")
            # Only bars in the time that this batch covers can have late revisions.
            covered = noted.get["first"], noted.get["last"]
            sent = (collected(spark, store, "minutes", MINUTE, batch_id)
                    .where(F.col("period").between(*(F.lit(ms).cast("long") for ms in covered)))
                    .select("symbol", "period", "timestamp", F.struct(*RANK).alias("kept")))
            bars_sent = sent.select("symbol", "period").distinct()
            put(sightings.join(bars_sent, ["symbol", "period"], "left_semi").join(sent.drop("period"), ["symbol", "timestamp"], "left")
                .withColumn("changes_minute", F.coalesce(F.struct(*RANK) > F.col("kept"), F.lit(True))).drop("kept"), store, "late", batch_id)

            marks = put(snapshot(spark, store, "marks", MARKS, batch_id).union(sightings.groupBy("symbol").agg(F.max("timestamp")))
                        .groupBy("symbol").agg(F.max("newest").alias("newest")), store, "marks", batch_id)
            in_time = sightings.join(bars_sent, ["symbol", "period"], "left_anti")
            minutes = latest_minutes(snapshot(spark, store, "open", MINUTE, batch_id).unionByName(in_time)).join(marks, "symbol")
            minutes.write.parquet(f"{folder}/minutes")
            minutes = spark.read.schema(f"{MINUTE}, newest long").parquet(f"{folder}/minutes")
            closed = F.col("period") + width <= F.col("newest") - lateness
            put(minutes.where(~closed).drop("newest"), store, "open", batch_id)
            done = put(minutes.where(closed).drop("newest"), store, "minutes", batch_id)
            put(resample(done, timeframe), store, "bars", batch_id)
    return write


def sighted(landed: DataFrame, timeframe: str = "5") -> DataFrame:
    """Bar sightings of kline landings with the start of their period."""
    names = [column.split(" ")[0] for column in MINUTE.split(", ")]
    return read_klines(landed).withColumn("period", bucket_start_ms(F.col("timestamp"), timeframe)).select(*names)


def late_revisions(spark: SparkSession, store: str) -> DataFrame:
    """Every revision that came after its bar was sent."""
    return collected(spark, store, "late", f"{MINUTE}, changes_minute boolean").select(
        "symbol", "received_at", "position", "timestamp", F.timestamp_millis("period").alias("period_start"), "trades", "changes_minute")


def wrong_bars(spark: SparkSession, store: str, landed: DataFrame, timeframe: str = "5") -> DataFrame:
    """Bars, sent or still open, that differ from a roll-up of all revisions in
    ``landed`` that were not late; none if no revision was lost or counted twice."""
    late = collected(spark, store, "late", f"{MINUTE}, changes_minute boolean").drop("changes_minute", "batch")
    expected = resample(latest_minutes(sighted(landed, timeframe).exceptAll(late)), timeframe)
    sent = spark.read.schema(expected.schema).parquet(f"{store}/bars").select(*expected.columns)
    found = sent.unionByName(resample(snapshot(spark, store, "open", MINUTE), timeframe))
    # Counted together, so that the landings are read once and not for each direction.
    counted = expected.withColumn("n", F.lit(1)).unionByName(found.withColumn("n", F.lit(-1)))
    return counted.groupBy(*expected.columns).agg(F.sum("n").alias("n")).filter("n <> 0").drop("n")
