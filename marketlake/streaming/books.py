"""Streaming order books: the newest snapshot per symbol, kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.operators.books import DEFAULT_LEVELS, newest_snapshots
from marketlake.sources.landings import depth_snapshots


def latest_books(depth_stream: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The newest snapshot of each symbol as an update-mode aggregation: the
    state is one row per symbol, and a snapshot arriving after a newer one
    never wins."""
    return newest_snapshots(depth_snapshots(depth_stream, keep_payload=True), levels)
