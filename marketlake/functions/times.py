"""Epoch numbers to timestamps, and timestamps to ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def epoch_to_timestamp(epoch: Column | str, unit: str) -> Column:
    """Epoch milliseconds ('ms') or seconds ('s') as a UTC timestamp."""
    col = F.col(epoch) if isinstance(epoch, str) else epoch
    if unit == "ms":
        return F.timestamp_millis(col)
    if unit == "s":
        return F.timestamp_seconds(col)
    raise ValueError(f"unit must be 'ms' or 's', got {unit!r}")


def with_event_times(df: DataFrame, epoch_col: str, unit: str) -> DataFrame:
    """Adds ``event_time`` (the epoch as a timestamp) and its UTC ``day``."""
    ts = epoch_to_timestamp(epoch_col, unit)
    return df.withColumn("event_time", ts).withColumn("day", F.to_date("event_time"))


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 UTC text: 'YYYY-MM-DDTHH:MM:SS', then '.ffffff' only when the
    fraction is non-zero, then '+00:00'. NULL stays NULL."""
    col = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.when(F.pmod(F.unix_micros(col), F.lit(1_000_000)) != 0,
                      F.concat(F.lit("."), F.date_format(col, "SSSSSS"))).otherwise(F.lit(""))
    return F.concat(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))
