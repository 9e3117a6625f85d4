"""Dealing documents to training shards of equal length, copies together.

Balanced label propagation: documents start in shards dealt by hash. In every
round a text's copies, which link its documents, are counted per shard, and
documents move to the shard where most of their copies are, as far as that
shard has room; fuller shards attract less. A last step evens the shards out to at most one row of
difference, moving documents without copies first, so that it cuts few links.

Everything is joins and aggregations of built-in functions over a narrow table
of ids and hashes; the texts themselves are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import written
from marketlake.operators.ranking import rank_within
from marketlake.tables import read_table

ROUNDS = 5


def _share(*columns: str):
    """A number from 0 to 1 that follows from the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _propagate(nodes: DataFrame, room: float) -> DataFrame:
    """One round over (row_id, link, shard): rows move to the shard that holds
    the largest part of their link, less the part of its room that is taken,
    while it has room for all that want to come."""
    held = written(nodes.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")), "held")
    load = held.groupBy("shard").agg(F.sum("n").alias("load"))
    whole = held.groupBy("link").agg(F.sum("n").alias("n_linked"))
    appeal = F.col("n") / F.col("n_linked") - F.col("load") / room
    wanted = (held.join(whole, "link").join(load, "shard").groupBy("link")
              .agg(F.max_by("shard", F.struct(appeal, F.xxhash64("link", "shard"))).alias("best")))
    moving = held.join(wanted, "link").where("shard != best")
    quota = (moving.groupBy("best").agg(F.sum("n").alias("arriving")).join(load.withColumnRenamed("shard", "best"), "best")
             .join(moving.groupBy(F.col("shard").alias("best")).agg(F.sum("n").alias("leaving")), "best", "left")
             .select("best", ((room - F.col("load") + F.coalesce("leaving", F.lit(0))) / F.col("arriving")).alias("accepted")))
    moves = (F.col("shard") != F.col("best")) & (_share("link", "best") < F.col("accepted"))
    return (nodes.join(wanted, "link").join(quota, "best", "left")
            .select("row_id", "link", F.when(moves, F.col("best")).otherwise(F.col("shard")).alias("shard")))


def _even_out(nodes: DataFrame, n_shards: int, total: int) -> DataFrame:
    """(row_id, shard, slot) with shard sizes at most one apart. ``nodes`` has
    row_id, link, single, shard; single rows go first where one is too full."""
    quota = F.lit(total // n_shards) + (F.col("shard") < total % n_shards).cast("long")
    placed = written(rank_within(nodes, ["shard"], ["single", "link", "row_id"], "place"), "placed")
    kept = placed.where(F.col("place") <= quota).select("row_id", "shard", (F.col("place") - 1).cast("long").alias("slot"))
    loads = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("load"))
    shards = nodes.sparkSession.range(n_shards).select(F.col("id").cast("int").alias("shard"))
    free = (shards.join(loads, "shard", "left").withColumn("load", F.coalesce("load", F.lit(0)))
            .withColumn("free", F.greatest(quota - F.col("load"), F.lit(0))).where("free > 0")
            .withColumn("before", F.sum("free").over(Window.orderBy("shard")) - F.col("free")))  # a row per shard
    slots = free.select("shard", "load", "before", F.explode(F.sequence(F.lit(0), F.col("free") - 1)).alias("i")).select(
        (F.col("before") + F.col("i") + 1).alias("place"), "shard", (F.col("load") + F.col("i")).cast("long").alias("slot"))
    spilled = rank_within(placed.where(F.col("place") > quota).select("row_id", "link"), [], ["link", "row_id"], "place")
    return kept.union(spilled.join(slots, "place").select("row_id", "shard", "slot"))


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``
    (doc_id, text; other columns are ignored).

    Shards 0 to ``n_shards`` - 1 differ by one row at most, and slots count up
    from 0 in each. ``size`` is the UTF-8 length of the text plus 16. Null
    texts link nothing; rows that repeat a doc_id are placed one by one."""
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("link"), F.col("text").isNull().alias("blank")), "rows")
    total = rows.count()
    copied = rows.where("not blank").groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    start = F.pmod(F.xxhash64("doc_id", "row_id"), F.lit(n_shards)).cast("int").alias("shard")
    room = max(1.0, total / n_shards)
    # Copies of one text that would fill more than half a shard move in parts.
    part = F.pmod(F.xxhash64("row_id"), F.ceil(F.coalesce("n", F.lit(1)) / F.lit(max(1.0, room / 2))))
    marked = written(rows.join(copied, "link", "left").select(
        "row_id", F.xxhash64("link", part).alias("link"), (F.col("n").isNull() | F.col("blank")).alias("single"), start), "marked")
    linked = marked.where("not single").select("row_id", "link", "shard")
    for _ in range(ROUNDS):
        linked = written(_propagate(linked, room), "linked")
    nodes = linked.select("row_id", "link", F.lit(False).alias("single"), "shard").union(
        marked.where("single").select("row_id", "link", "single", "shard"))
    return rows.join(_even_out(nodes, n_shards, total), "row_id").select("doc_id", "size", "text_crc32", "shard", "slot")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards with row counts at most one apart."""
    placed = shard_documents(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
