"""Day-sliced tables: round trips, pruning, idempotent loads, compaction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import candles as candle_ops
from marketlake.plans import ingest, market, storage
from marketlake.schemas import CANDLES
from marketlake.session import work_dir
from marketlake.sources import landings

UTC = dt.timezone.utc


def test_range_read_prunes_days_and_changes_nothing(spark, small_root):
    candles = market.stored_candles(spark, small_root)
    table = f"{work_dir(spark, 'test-ts')}/candles"
    storage.write_days(candles, table, ["symbol", "timestamp"])
    start, end = dt.datetime(2026, 2, 10, tzinfo=UTC), dt.datetime(2026, 2, 24, tzinfo=UTC)
    back = storage.read_time_range(spark, table, CANDLES, "open_time", start, end)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = candles.filter((F.col("open_time") >= F.lit(start)) & (F.col("open_time") < F.lit(end)))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_split_loads_equal_one_load_and_repeat_changes_nothing(spark, small_root):
    whole = market.stored_candles(spark, small_root)
    split = ingest.append_candles_example(spark, small_root)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    table = f"{work_dir(spark, 'test-append')}/candles"
    again = candle_ops.first_sightings(landings.ranked_kline_sightings(market.kline_landings(spark, small_root)))
    ingest.append_candles(spark, again, table)
    first_count = storage.read_days(spark, table, CANDLES).count()
    ingest.append_candles(spark, again, table)
    assert storage.read_days(spark, table, CANDLES).count() == first_count == whole.count()


def test_book_merge_equals_one_load(spark, small_root):
    whole = market.stored_books(spark, small_root)
    merged = ingest.upsert_books_example(spark, small_root)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_compaction_keeps_rows(spark, small_root):
    whole = market.stored_candles(spark, small_root)
    back = ingest.compact_timeseries(spark, small_root)
    assert back.exceptAll(whole).count() == 0 and whole.exceptAll(back).count() == 0


def test_revision_mode_keeps_newest_revision(spark, small_root):
    from marketlake.operators import candles as ops
    sightings = landings.ranked_kline_sightings(market.kline_landings(spark, small_root))
    table = f"{work_dir(spark, 'test-revised')}/candles"
    early = sightings.filter(F.col("received_at") < 1_771_113_600_000)
    late = sightings.filter(F.col("received_at") >= 1_771_113_600_000)

    def newest(s):
        rev = ops.latest_revisions(s.withColumn("created_at", F.timestamp_millis("received_at")))
        best = s.groupBy("symbol", "timestamp").agg(F.max_by("received_at", F.struct("trades", "received_at", "position"))
                                                   .alias("received_at"))
        return (rev.join(best, ["symbol", "timestamp"])
                .withColumn("created_at", F.timestamp_millis("received_at"))
                .withColumn("day", F.to_date("open_time")).drop("received_at"))

    ingest.replace_with_revisions(spark, newest(early), table)
    ingest.replace_with_revisions(spark, newest(late), table)
    got = storage.read_days(spark, table, CANDLES).select("symbol", "timestamp", "trades", "volume")
    want = ops.latest_revisions(sightings).select("symbol", "timestamp", "trades", "volume")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def day_rows(spark, *rows):
    return spark.createDataFrame([(symbol, volume, dt.date(2026, 2, day)) for symbol, volume, day in rows], "symbol string, volume int, day date")


def test_a_write_stopped_at_any_step_leaves_the_old_table(spark, monkeypatch):
    table = f"{work_dir(spark, 'test-stopped')}/rows"
    first = day_rows(spark, ("A", 1, 1), ("B", 2, 1), ("A", 3, 2))
    storage.write_days(first, table, ["symbol"])
    old = sorted(storage.read_days(spark, table, first.schema).collect())

    def stopped(*_):
        raise RuntimeError("stopped")

    new = day_rows(spark, ("A", 9, 1))
    fails_halfway = new.withColumn("volume", F.raise_error(F.lit("lost")).cast("int"))
    for step in ("rows", "manifest"):
        with monkeypatch.context() as patch:
            if step == "manifest":
                patch.setattr(storage, "_commit", stopped)
            with pytest.raises(Exception, match="lost|stopped"):
                storage.change_days(spark, table, ["symbol"], new if step == "manifest" else fails_halfway, day_rows(spark, ("C", 4, 3)))
        assert sorted(storage.read_days(spark, table, first.schema).collect()) == old
    storage.change_days(spark, table, ["symbol"], new, day_rows(spark, ("C", 4, 2)))
    assert {(r.symbol, r.volume) for r in storage.read_days(spark, table, first.schema).collect()} == {("A", 9), ("A", 3), ("C", 4)}


def test_versions_can_be_read_and_restored(spark):
    table = f"{work_dir(spark, 'test-versions')}/rows"
    first, second = day_rows(spark, ("A", 1, 1)), day_rows(spark, ("A", 2, 1))
    storage.write_days(first, table, ["symbol"])
    storage.write_days(second, table, ["symbol"])
    storage.write_days(first.limit(0), table, ["symbol"])
    assert storage.versions(spark, table) == [0, 1]
    assert [[r.volume for r in storage.read_days(spark, table, first.schema, v).collect()] for v in (0, 1, None)] == [[1], [2], [2]]
    storage.restore(spark, table, 0)
    assert [r.volume for r in storage.read_days(spark, table, first.schema).collect()] == [1]
    with pytest.raises(ValueError):
        storage.read_days(spark, table, first.schema, 7)


def test_two_writers_cannot_take_the_same_version(spark):
    table = f"{work_dir(spark, 'test-writers')}/rows"
    storage.write_days(day_rows(spark, ("A", 1, 1)), table, ["symbol"])
    with pytest.raises(Exception, match="exists"):
        storage._commit(spark, table, 0, {})
    assert storage.slices_of(spark, table)
