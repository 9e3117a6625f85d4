"""Continuous loads: landings into the market tables, the order log into the
order store. Both run as ``foreachBatch`` jobs over a file stream with a
checkpoint, and every batch is idempotent, so a batch replayed after a stop
or an executor loss leaves the tables as one clean run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import books as book_ops
from marketlake.operators.lifecycle import flatten_logs
from marketlake.plans import ingest, storage
from marketlake.plans.processing import commit_batch
from marketlake.schemas import CANDLES
from marketlake.session import scratch
from marketlake.sources import landings, messages
from marketlake.streaming.sources import state_partitions

UTC = dt.timezone.utc


def _put_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def kline_batch_writer(tables: str, state: DataFrame):
    """foreachBatch function storing one micro-batch of kline landings; the
    collector state starts as ``state``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch(spark, "kline-batch") as folder:
            landed = storage.staged(landings.parsed_klines(batch), f"{folder}/landed")
            load = ingest.merge_candles(spark, ingest.sighted_candles(landed), f"{tables}/candles", folder)
            _put_batch(landings.kline_rejects(landed), f"{tables}/kline_rejects", batch_id)
            ingest.advance_collector_state(spark, tables, load, state, True, dt.datetime.now(UTC))
            _put_batch(messages.publish_candles(load.filter("is_stored").dropna(subset=["symbol", "received_at"])),
                       f"{tables}/messages", batch_id)
    return write


def depth_batch_writer(tables: str):
    """foreachBatch function storing one micro-batch of depth landings."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch(spark, "depth-batch") as folder:
            landed = storage.staged(landings.parsed_depth(batch), f"{folder}/landed")
            snapshots = landings.depth_snapshots(landed, keep_payload=True)
            stored = ingest.upsert_books(spark, book_ops.latest_per_key(snapshots, keep_payload=True), f"{tables}/orderbook_data", folder)
            _put_batch(landings.depth_rejects(landed), f"{tables}/depth_rejects", batch_id)
            _put_batch(messages.publish_books(stored.dropna(subset=["symbol", "timestamp"])), f"{tables}/book_messages", batch_id)
    return write


def start_market_ingest(kline_stream: DataFrame, depth_stream: DataFrame, state: DataFrame, tables: str,
                        checkpoints: str, available_now: bool = True, processing_time: str | None = None):
    """Start the kline and depth loads; returns the two streaming queries."""
    queries = []
    for name, stream, writer in (("klines", kline_stream, kline_batch_writer(tables, state)),
                                 ("depth", depth_stream, depth_batch_writer(tables))):
        w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoints}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
        with state_partitions(stream.sparkSession):
            queries.append(w.start())
    return queries


def stored_stream_candles(spark: SparkSession, tables: str) -> DataFrame:
    return storage.read_days(spark, f"{tables}/candles", CANDLES)


# ---------------------------------------------------------------- orders

def order_batch_writer(store: str, details: DataFrame):
    """foreachBatch function applying one micro-batch of order logs to the
    order store as one atomic, idempotent commit (see ``plans.processing``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.sparkSession, store, batch_id, flatten_logs(batch), details, dt.datetime.now(UTC))
    return write


def start_order_stream(log_stream: DataFrame, details: DataFrame, store: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None):
    w = log_stream.writeStream.foreachBatch(order_batch_writer(store, details)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
    with state_partitions(log_stream.sparkSession):
        return w.start()
