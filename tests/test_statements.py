"""Each DuckDB statement in ``plans.sql_statements`` against the Spark
report it states, over the odd-rows data root."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from marketlake.plans import ingest, orders, sql_statements
TABLES = ["kline_landings", "depth_landings", "order_logs", "order_details", "processed_events", "system_state"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


@pytest.fixture(scope="module")
def duck(odd_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_root}/{t}.parquet'")
    return con


def test_loaded_table_matches_statement(spark, duck, odd_root):
    want = duck.execute(sql_statements.INGESTED_CANDLES).fetchall()
    got = ingest.ingest_klines(spark, odd_root).collect()
    assert sorted(tuple(_norm(v) for v in r) for r in got) == sorted(tuple(_norm(v) for v in r) for r in want)
