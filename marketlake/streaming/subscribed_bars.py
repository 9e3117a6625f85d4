"""Live bars of coarser timeframes for their subscribers, from the candle feed.

The feed sends a minute many times, in any order and up to days late. The job
keeps the latest update of every minute in a day-sliced table. A batch merges its
updates into the days that they touch and rolls up again only the periods whose
minutes changed; every live period lies within one UTC day. Each such bar is sent
once a batch, so that a five-second trigger sends an open bar at most every five
seconds. A bar is sent once more when the feed's clock passes the end of its
period, and again whenever a late update corrects it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.joins import sized_side
from marketlake.plans import storage
from marketlake.schemas import PRICE, PRICE_SUM
from marketlake.session import scratch
from marketlake.sources.messages import ALL, CANDLE_FIELDS, normalized_subscriptions, read_candle_feed
from marketlake.streaming.batches import collected, put, snapshot
from marketlake.streaming.sources import state_partitions
from marketlake.timeframes import MINUTE_MS, TIMEFRAMES, clock_period_start

RANK = ["trades", "sent_at", "message_id"]
MINUTES = T.StructType([T.StructField("symbol", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("timestamp", *RANK)),
                        *(T.StructField(c, PRICE) for c in CANDLE_FIELDS), T.StructField("day", T.DateType())])
KEYS = ["symbol", "timeframe", "timestamp"]
BAR = {"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE, "volume": PRICE_SUM, "quote_volume": PRICE_SUM, "trades": T.LongType()}
BARS = "symbol string, timeframe string, timestamp long, " + ", ".join(f"{name} {kind.simpleString()}" for name, kind in BAR.items())
# How long the live rule's periods last: those without a grid of their own take an hour.
PERIOD_MINUTES = {tf: width if width <= 60 or tf in ("4H", "1D") else 60 for tf, width in TIMEFRAMES.items()}


def coarse_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Who gets rolled-up bars of which symbol and timeframe."""
    return (normalized_subscriptions(subscriptions)
            .filter((F.col("type") == "candles") & (F.col("symbol") != ALL) & (F.col("timeframe") != "1"))
            .select("client_id", "symbol", "timeframe"))


def _latest(updates: DataFrame) -> DataFrame:
    value = F.struct(*RANK, *CANDLE_FIELDS, "day")
    return updates.groupBy("symbol", "timestamp").agg(F.max(value).alias("v")).select("symbol", "timestamp", "v.*")


def _periods(minutes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Minutes by every period of a wanted timeframe of their symbol."""
    starts = F.array(*(F.struct(F.lit(tf).alias("timeframe"), clock_period_start(F.col("timestamp"), tf).alias("period")) for tf in TIMEFRAMES if tf != "1"))
    return minutes.select("*", F.inline(starts)).join(wanted, ["symbol", "timeframe"], "left_semi")


def _rolled_up(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy("symbol", "timeframe", "period").agg(
        F.min_by("open_price", "timestamp").alias("open"), F.max("high_price").alias("high"), F.min("low_price").alias("low"),
        F.max_by("close_price", "timestamp").alias("close"), F.sum("volume").cast(PRICE_SUM).alias("volume"),
        F.sum("quote_volume").cast(PRICE_SUM).alias("quote_volume"), F.sum("trades").alias("trades")).withColumnRenamed("period", "timestamp")


def bar_writer(store: str, subscriptions: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch function over feed messages that keeps ``minutes`` and adds
    what it sends to each subscriber to ``sent``."""
    subscribers = coarse_subscriptions(subscriptions)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch(spark, "feed") as folder:
            updates = _latest(read_candle_feed(batch).withColumn("day", F.to_date(F.timestamp_millis("timestamp"))))
            updates.select(*MINUTES.fieldNames()).write.parquet(f"{folder}/updates")
            updates = spark.read.schema(MINUTES).parquet(f"{folder}/updates")
            days = storage.touched_days(updates)
            if days:
                stored = storage.read_slices(spark, f"{store}/minutes", MINUTES, days)
                storage.write_days(_latest(stored.unionByName(updates)).select(*MINUTES.fieldNames()), f"{store}/minutes", ["symbol", "timestamp"])

            # Not only changed minutes count: a batch that runs again finds its updates stored.
            wanted = sized_side(subscribers.select("symbol", "timeframe").distinct())
            touched = _periods(updates, wanted).select("symbol", "timeframe", "period").distinct()
            minutes = storage.read_slices(spark, f"{store}/minutes", MINUTES, days)
            bars = _rolled_up(_periods(minutes, wanted).join(touched, ["symbol", "timeframe", "period"], "left_semi"))
            clock = put(snapshot(spark, store, "clock", "now long", batch_id).union(batch.select("sent_at")).agg(F.max("now").alias("now")),
                        store, "clock", batch_id).first().now
            waiting = snapshot(spark, store, "open", BARS, batch_id).join(bars, KEYS, "left_anti")
            ends = F.col("timestamp") + F.create_map(*(F.lit(x) for tf, width in PERIOD_MINUTES.items() for x in (tf, width * MINUTE_MS)))[F.col("timeframe")]
            due = (bars.withColumn("is_new", F.lit(True)).unionByName(waiting.withColumn("is_new", F.lit(False)))
                   .withColumn("is_over", F.coalesce(ends <= F.lit(clock).cast("long"), F.lit(False))))
            due.write.parquet(f"{folder}/due")
            due = spark.read.schema(f"{BARS}, is_new boolean, is_over boolean").parquet(f"{folder}/due")
            put(due.filter(~F.col("is_over")).drop("is_new", "is_over"), store, "open", batch_id)
            put(due.filter("is_new or is_over").drop("is_new").join(sized_side(subscribers), ["symbol", "timeframe"]), store, "sent", batch_id)
    return write


def delivered_bars(spark: SparkSession, store: str) -> DataFrame:
    """The bars that subscribers hold now: of each, what was sent last."""
    sent = collected(spark, store, "sent", f"{BARS}, is_over boolean, client_id string")
    last = sent.groupBy("client_id", *KEYS).agg(F.max_by(F.struct(*BAR), "batch").alias("bar"))
    return last.select("client_id", *KEYS, "bar.*")


def start_subscribed_bars(feed: DataFrame, subscriptions: DataFrame, store: str, checkpoint: str, every: str = "5 seconds"):
    """Serve subscribers continuously, with one batch ``every`` five seconds."""
    with state_partitions(feed.sparkSession):
        return (feed.writeStream.foreachBatch(bar_writer(store, subscriptions)).option("checkpointLocation", checkpoint)
                .trigger(processingTime=every).start())
