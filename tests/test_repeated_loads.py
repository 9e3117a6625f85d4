"""Loads that come in any order, overlap, or are run again; order runs with
nothing to do. All landings and logs here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions.decimals import percent_of
from marketlake.plans import ingest, storage
from marketlake.schemas import (
    BOOKS, CANDLES, COLLECTOR_STATE, DEPTH_LANDINGS, KLINE_LANDINGS,
)
from marketlake.session import work_dir
from marketlake.sources import landings
from marketlake.streaming.ingest import depth_batch_writer, kline_batch_writer

AS_OF = dt.datetime(2026, 3, 4)
MINUTE = 1_771_113_600_000


def bars(*rows):
    return json.dumps([[ms, "1", "1", "1", "1", volume, ms + 59_999, "1", 1, "1", "1", "0"] for ms, volume in rows])


def loaded(spark, name, loads, state):
    out = work_dir(spark, name)
    for rows in loads:
        ingest.ingest_klines_job(spark, spark.createDataFrame(rows, KLINE_LANDINGS), out, state, AS_OF)
    tables = {"candles": storage.read_days(spark, f"{out}/candles", CANDLES),
              "collector_state": spark.read.schema(COLLECTOR_STATE).parquet(f"{out}/collector_state"),
              "kline_rejects": spark.read.schema("symbol string, received_at long, position int, reason string").parquet(f"{out}/kline_rejects")}
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def test_kline_loads_in_any_order_give_the_same_tables(spark):
    first = [("aa", MINUTE, bars((MINUTE, "1"))), ("bb", MINUTE, "no json")]
    later = [("AA", MINUTE + 60_000, bars((MINUTE, "2"), (MINUTE + 60_000, "3")))]
    state = spark.createDataFrame([("aa ", 5, AS_OF, True), ("AA", 7, None, True), ("cc", None, None, None)], COLLECTOR_STATE)
    whole = loaded(spark, "t-whole", [first + later], state)
    assert loaded(spark, "t-reversed", [later, first, later, first + later], state) == whole
    assert [("AA" in r, "cc" in r) for r in whole["collector_state"]] == [(True, False), (False, True)]
    assert len(whole["candles"]) == 2 and len(whole["kline_rejects"]) == 1


def test_an_older_book_never_replaces_a_newer_one(spark):
    book = '{"lastUpdateId": %d, "bids": [["%s", "1"]], "asks": []}'
    rows = [("AA", MINUTE, book % (101, "1")), ("AA", MINUTE, book % (100, "2")), ("AA", MINUTE, book % (101, "3"))]
    for order in ((0, 1, 2), (2, 1, 0), (1, 2, 0)):
        out = work_dir(spark, "t-books")
        for i in order:
            ingest.ingest_depth_job(spark, spark.createDataFrame([rows[i]], DEPTH_LANDINGS), out)
        kept = storage.read_days(spark, f"{out}/orderbook_data", BOOKS).collect()
        assert [(r.last_update_id, r.bids[0].price) for r in kept] == [(101, Decimal(3))]


def published(spark, path, batch_id):
    rows = spark.read.parquet(path).filter((F.col("batch") == batch_id) & F.col("channel").endswith(":all")).collect()
    return sorted((r.symbol, r.timestamp, next(v for k, v in json.loads(r.value).items() if k in ("volume", "last_update_id"))) for r in rows)


def test_a_batch_publishes_what_it_stored_also_when_it_runs_again(spark):
    out = work_dir(spark, "t-published")
    write = kline_batch_writer(out, spark.createDataFrame([], COLLECTOR_STATE))
    batches = [[("aa", 5, bars((MINUTE, "5"))), ("AA", 6, bars((MINUTE, "6"))), ("NONE", None, bars((MINUTE, "1")))],
               [("AA", 4, bars((MINUTE, "4"), (MINUTE + 60_000, "7"))), ("AA", 4, "no json"), ("AA", 3, "[]")],
               [("AA", 9, bars((MINUTE, "9")))]]
    want = [[("AA", MINUTE, "5.00000000")], [("AA", MINUTE, "4.00000000"), ("AA", MINUTE + 60_000, "7.00000000")], []]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            write(spark.createDataFrame(rows, KLINE_LANDINGS), batch_id)
            assert published(spark, f"{out}/messages", batch_id) == want[batch_id]
    assert sorted((r.symbol, int(r.volume)) for r in storage.read_days(spark, f"{out}/candles", CANDLES).collect()) == [("AA", 4), ("AA", 7), ("NONE", 1)]

    write = depth_batch_writer(out)
    for batch_id, (ids, want_ids) in enumerate((((2, 3, 3), [3]), ((1,), []), ((4,), [4]))):
        for _ in range(2):
            write(spark.createDataFrame([("aa", MINUTE, '{"lastUpdateId": %d, "bids": []}' % i) for i in ids], DEPTH_LANDINGS), batch_id)
            assert published(spark, f"{out}/book_messages", batch_id) == [("AA", MINUTE, i) for i in want_ids]


def test_landings_parsed_before_are_not_parsed_again(spark):
    path = f"{work_dir(spark, 't-parsed')}/landed"
    rows = [("aa", 1, bars((MINUTE, "1"))), ("aa", 2, "no json"), (None, None, None), ("aa", 3, "[]"), ("aa", 4, "[[1], null]"), ("aa", 5, "[[1]]")]
    spark.createDataFrame(rows, KLINE_LANDINGS).write.parquet(path)
    landed = spark.read.schema(KLINE_LANDINGS).parquet(path)
    rejects = landings.kline_rejects(landed)
    assert rejects._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(map(tuple, rejects.collect()), key=str) == [
        ("AA", 2, None, "bad_payload"), ("AA", 4, None, "bad_payload"), ("AA", 5, 0, "short_row"), (None, None, None, "bad_payload")]
    parsed = landings.parsed_klines(landed)
    parsed.write.parquet(f"{path}-parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{path}-parsed")
    for read in (landings.kline_rejects, landings.read_klines, landings.ranked_kline_sightings):
        again = read(parsed)
        assert "from_json" not in again._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(str, again.collect())) == sorted(map(str, read(landed).collect()))


def test_spread_percent_is_rounded_once(spark):
    rows = [("77110.04838532", "0.00395189", "0.00000513"), ("2", "0.0000000001", "0E-8"), ("0", "1", None),
            ("800", "0.00000004", "0E-8"), ("800", "0.00000012", "0.00000002"), ("800", "-0.00000012", "-0.00000002"),
            ("0.00000001", "999999999999", "9999999999990000000000")]
    df = spark.createDataFrame(rows, "base string, part string, want string").select(
        percent_of(F.col("part").cast("decimal(21,8)"), F.col("base").cast("decimal(20,8)")).alias("got"), "want")
    assert [r.got for r in df.collect()] == [None if w is None else Decimal(w) for _, _, w in rows]


def order_log(event, block, order_id, **args):
    names = ("order_id", "user", "token_in", "token_out", "amount_in", "executor", "amount_out",
             "new_target_price", "new_min_amount_out")
    return (event, block, 0, f"0x{block}", AS_OF, tuple({"order_id": order_id, "amount_in": "5", **args}.get(n) for n in names))
