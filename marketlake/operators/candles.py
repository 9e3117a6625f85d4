"""One-minute candles: storing first sightings and rolling bars up.

Every operator works on all symbols at once; one symbol is only a filter.
Roll-ups are hash aggregations keyed by (symbol, bucket): partial
aggregation runs before the shuffle, so a symbol holding a large share of
the rows still ships only one partial bar per bucket and map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import PRICE, PRICE_SUM
from marketlake.timeframes import (
    MINUTE_MS, TIMEFRAMES, bucket_close_time, bucket_start_ms, clock_period_start, width_minutes,
)

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "quote_volume",
              "trades", "taker_buy_volume", "taker_buy_quote_volume"]
SUMMED = ["volume", "quote_volume", "taker_buy_volume", "taker_buy_quote_volume"]


def first_sightings(sightings: DataFrame) -> DataFrame:
    """The stored candles table from bar sightings: first write wins.

    Per (symbol, timestamp) the sighting with the least received_at, then the
    least position, then the least ``payload_rank`` is kept, so loading the
    same landings twice, or in any split or order, gives the same table.
    ``created_at`` is the receive time of the kept sighting; ``day`` its UTC
    date of ``open_time``, the partition column of the stored table.
    """
    order = F.struct("received_at", "position", "payload_rank")
    value = F.struct("open_time", "close_time", *BAR_VALUES, "received_at")
    kept = (sightings.groupBy("symbol", "timestamp")
            .agg(F.min_by(value, order).alias("v")))
    return kept.select(
        "symbol", "timestamp", "v.open_time", "v.close_time", *[f"v.{c}" for c in BAR_VALUES],
        F.timestamp_millis("v.received_at").alias("created_at"),
        F.to_date("v.open_time").alias("day"))


def latest_revisions(sightings: DataFrame) -> DataFrame:
    """Per (symbol, timestamp) the latest revision of a minute: the sighting
    with the most trades, then the greatest received_at, then position."""
    order = F.struct("trades", "received_at", "position")
    value = F.struct("open_time", "close_time", *BAR_VALUES)
    kept = sightings.groupBy("symbol", "timestamp").agg(F.max_by(value, order).alias("v"))
    return kept.select("symbol", "timestamp", "v.open_time", "v.close_time",
                       *[f"v.{c}" for c in BAR_VALUES])


def _as_rollup_input(bars: DataFrame) -> DataFrame:
    """Minute bars in the shape roll-ups consume: sums widened, trades bigint."""
    return bars.select(
        "symbol", F.col("timestamp").alias("ts"), "open_price", "high_price", "low_price", "close_price",
        *[F.col(c).cast(PRICE_SUM).alias(c) for c in ["volume", "quote_volume"]],
        F.col("trades").cast("bigint").alias("trades"),
        *[F.col(c).cast(PRICE_SUM).alias(c) for c in ["taker_buy_volume", "taker_buy_quote_volume"]])


def _rollup(rows: DataFrame, timeframe: str) -> DataFrame:
    """One aggregation step: rows keyed by (symbol, ts) into ``timeframe`` buckets.

    ``ts`` of the input is the start of a bar or of a finer bucket; the first
    open and last close are taken by it, which is exact because a finer
    bucket lies wholly inside one coarser bucket.
    """
    start = bucket_start_ms(F.col("ts"), timeframe).alias("bucket")
    agg = rows.groupBy("symbol", start).agg(*_rollup_aggs())
    return agg.withColumnRenamed("bucket", "ts")


def _rollup_aggs() -> list[Column]:
    return [F.min_by("open_price", "ts").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "ts").alias("close_price"),
            *[F.sum(c).cast(PRICE_SUM).alias(c) for c in ["volume", "quote_volume"]],
            F.sum("trades").alias("trades"),
            *[F.sum(c).cast(PRICE_SUM).alias(c) for c in ["taker_buy_volume", "taker_buy_quote_volume"]]]


def _present(rows: DataFrame, timeframe: str) -> DataFrame:
    return rows.select(
        "symbol", F.col("ts").alias("timestamp"), F.timestamp_millis("ts").alias("open_time"),
        bucket_close_time(F.col("ts"), timeframe).alias("close_time"), *BAR_VALUES)


def rollup_bars(bars: DataFrame, timeframe: str) -> DataFrame:
    """Bars of any timeframe (timestamp = bar start) rolled up to a coarser
    ``timeframe`` whose buckets are unions of whole input bars."""
    rows = bars.select("symbol", F.col("timestamp").alias("ts"), "open_price", "high_price", "low_price",
                       "close_price", *[F.col(c).cast(PRICE_SUM).alias(c) for c in ["volume", "quote_volume"]],
                       F.col("trades").cast("bigint").alias("trades"),
                       *[F.col(c).cast(PRICE_SUM).alias(c) for c in ["taker_buy_volume", "taker_buy_quote_volume"]])
    return _present(_rollup(rows, timeframe), timeframe)


def resample(candles: DataFrame, timeframe: str) -> DataFrame:
    """Minute bars rolled up to one timeframe, one row per (symbol, bucket).

    Buckets are [origin + k*w, origin + (k+1)*w) from 2000-01-03 00:00 UTC;
    timestamp and open_time are the bucket start, close_time the start plus
    the width minus one second. Empty buckets give no row.
    """
    width_minutes(timeframe)
    return _present(_rollup(_as_rollup_input(candles), timeframe), timeframe)


def resample_candles(candles: DataFrame, timeframes: list[str] | None = None) -> DataFrame:
    """Minute bars rolled up to every timeframe, tagged with ``timeframe``.

    Each bar is tagged with its bucket in every timeframe and all buckets are
    aggregated in one hash aggregation: partial aggregation runs before the
    single shuffle, so each map task ships one partial bar per (timeframe,
    symbol, bucket) it saw, and the landings are parsed once for all
    timeframes.
    """
    wanted = list(TIMEFRAMES) if timeframes is None else timeframes
    keys = F.array(*[F.struct(F.lit(tf).alias("timeframe"),
                              F.lit(width_minutes(tf) * MINUTE_MS).alias("width"),
                              bucket_start_ms(F.col("ts"), tf).alias("bucket")) for tf in wanted])
    tagged = _as_rollup_input(candles).select("*", F.inline(keys))
    agg = tagged.groupBy("timeframe", "width", "symbol", "bucket").agg(*_rollup_aggs())
    return agg.select("timeframe", "symbol", F.col("bucket").alias("timestamp"),
                      F.timestamp_millis("bucket").alias("open_time"),
                      F.timestamp_millis(F.col("bucket") + F.col("width") - F.lit(1000)).alias("close_time"),
                      *BAR_VALUES)


def _utc_millis(value: dt.datetime | str) -> int:
    if isinstance(value, str):
        try:
            value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        except ValueError as exc:
            raise ValueError(f"malformed start date {value!r}") from exc
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def _since(candles: DataFrame, start_ms: int) -> DataFrame:
    """Bars opened at or after ``start_ms``; the day predicate prunes stored slices."""
    start_day = dt.datetime.fromtimestamp(start_ms / 1000, dt.timezone.utc).date()
    out = candles.filter(F.col("timestamp") >= F.lit(start_ms))
    if "day" in candles.columns:
        out = out.filter(F.col("day") >= F.lit(start_day))
    return out


def minute_candles(candles: DataFrame, symbol: str, start_date: dt.datetime | str | None = None) -> DataFrame:
    """The stored one-minute bars of one symbol (upper-cased before matching),
    optionally from ``start_date``, with the twelve bar columns."""
    out = candles.filter(F.col("symbol") == symbol.strip().upper())
    if start_date is not None:
        out = _since(out, _utc_millis(start_date))
    return out.select("timestamp", "open_time", "close_time", *BAR_VALUES)


MAX_CANDLE_LIMIT = 5000


def get_candles(candles: DataFrame, symbol: str, timeframe: str = "1",
                start_date: dt.datetime | str | None = None, limit: int = 500) -> DataFrame:
    """One symbol's candles for a timeframe.

    Without ``start_date`` the newest ``limit`` bars, newest first; with it,
    only minutes from that time are bucketed (a first bucket may be partial)
    and the first ``limit`` bars are returned, oldest first. Timeframe "1"
    serves the stored minutes with their own close time. A limit outside
    1-5000, an unknown timeframe or a malformed date raises ValueError.
    """
    if not isinstance(limit, int) or not 1 <= limit <= MAX_CANDLE_LIMIT:
        raise ValueError(f"limit must be an integer in 1-{MAX_CANDLE_LIMIT}, got {limit!r}")
    width_minutes(timeframe)
    sym = symbol.strip().upper()
    bars = candles.filter(F.col("symbol") == sym)
    if start_date is not None:
        bars = _since(bars, _utc_millis(start_date))
    if timeframe == "1":
        rolled = bars.select(
            "symbol", "timestamp", "open_time", "close_time",
            *[F.col(c).cast(PRICE_SUM).alias(c) if c in SUMMED else
              F.col(c).cast("bigint").alias(c) if c == "trades" else F.col(c) for c in BAR_VALUES])
    else:
        rolled = resample(bars, timeframe)
    order = F.col("timestamp").asc() if start_date is not None else F.col("timestamp").desc()
    return rolled.orderBy(order).limit(limit)


def list_symbols(candles: DataFrame) -> DataFrame:
    """Distinct symbols with stored bars, in ascending byte order."""
    return candles.select("symbol").distinct().orderBy("symbol")


def candle_direction(candles: DataFrame) -> DataFrame:
    """Per bar the body (close - open, exact) and 'up' when it is >= 0, else 'down'."""
    change = (F.col("close_price") - F.col("open_price"))
    return candles.select("symbol", "timestamp", change.alias("change"),
                          F.when(change >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


def assign_periods(candles: DataFrame, timeframes: list[str], alignments: tuple[str, ...] = ("origin", "clock")) -> DataFrame:
    """Each bar tagged with the start of its period per timeframe and alignment.

    'origin' is the stored rule (origin-aligned buckets), 'clock' the live
    wall-clock rule in UTC.
    """
    rules: list[Column] = []
    for tf in timeframes:
        for alignment in alignments:
            if alignment == "origin":
                start = bucket_start_ms(F.col("timestamp"), tf)
            elif alignment == "clock":
                start = clock_period_start(F.col("timestamp"), tf)
            else:
                raise ValueError(f"unknown alignment {alignment!r}")
            rules.append(F.struct(F.lit(tf).alias("timeframe"), F.lit(alignment).alias("alignment"),
                                  F.timestamp_millis(start).alias("period_start")))
    return (candles.select("symbol", "timestamp", F.explode(F.array(*rules)).alias("p"))
            .select("symbol", "timestamp", "p.timeframe", "p.alignment", "p.period_start"))


def candle_coverage(candles: DataFrame) -> DataFrame:
    """Per symbol: number of stored bars and the first and last bar time (epoch ms)."""
    return candles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))


__all__ = ["PRICE", "first_sightings", "latest_revisions", "resample", "resample_candles",
           "minute_candles", "get_candles", "list_symbols", "candle_direction", "assign_periods",
           "candle_coverage"]
