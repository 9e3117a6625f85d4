"""Mixing sources to target weights by dependent rounding.

A source that should make up more or less of the mix than it holds has every
document copied a fractional number of times. Pivotal rounding turns these
fractions into whole copies: two documents pass mass between them, at random
but without changing the number of words taken, until one of them is whole.
What is left of a group of documents goes on to the next level of a reduction
tree, so only the last document of a source is rounded by itself, and each
source meets its target up to the size of one document.

All random draws are hashes of the rows, and groups follow from row counts, so
a rerun gives the same mix on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import partitions, written
from marketlake.llm.words import column_bytes, slices, word_spans
from marketlake.operators.ranking import rank_within
from marketlake.tables import read_table

# Rows of one source that meet at a node of the tree, on average.
FAN_IN = 2_000
UNIT = ["source_rank", "doc_id", "text_key", "n_rows", "size", "share", "node"]
UNIT_SCHEMA = "source_rank int, doc_id long, text_key long, n_rows long, size long, share double, node long"


def _counted(batches):
    for batch in slices(batches):
        data, bounds = column_bytes(batch["text"])
        sizes = np.diff(word_spans(data, bounds)[2])
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "source", "text_key")), pa.array(sizes)],
                                         ["doc_id", "source", "text_key", "size"])


def source_targets(sizes: DataFrame, weights: list[float], volume: float, most: float) -> DataFrame:
    """(source, source_rank, source_size, target) for a table of source,
    source_size. Sources take ``weights`` in turn, by code point and null last,
    and share ``volume`` times all words; none gets more than ``most`` times its
    size, and the others share what it leaves."""
    ranked = rank_within(sizes.withColumn("no_name", F.col("source").isNull()), [], ["no_name", "source"], "source_rank")
    turn = F.array(*(F.lit(float(w)) for w in weights))
    table = written(ranked.select("source", "source_rank", "source_size",
                                  F.element_at(turn, (F.col("source_rank") - 1) % len(weights) + 1).alias("weight")), "sources")
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * volume
    full, level = F.lit(False), 0.0
    limit = F.col("source_size") * most
    while True:
        taken, weight, capped = table.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                                          F.count(F.when(full, 1))).first()
        level = max(level, (total - taken) / weight) if weight else level
        full = F.col("weight") * level > limit
        if not weight or table.where(full).count() == capped:
            break
    return table.select("source", "source_rank", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def _draw(*parts: int) -> float:
    """A number from 0 to 1 that follows from the row."""
    x = 0
    for part in parts:
        x = (x ^ (part & 0xFFFFFFFFFFFFFFFF)) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
        x = (x ^ x >> 31) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
        x ^= x >> 29
    return (x >> 11) / (1 << 53)


def pass_mass(p: float, q: float, size_p: float, size_q: float, draw: float) -> tuple[float, float]:
    """Move expected words between two fractional documents until one of them
    is 0 or 1, keeping p * size_p + q * size_q and both expectations."""
    up, down = min((1 - p) * size_p, q * size_q), min(p * size_p, (1 - q) * size_q)
    if draw * (up + down) < down:
        return (1.0, q - up / size_q) if (1 - p) * size_p <= q * size_q else (p + up / size_p, 0.0)
    return (0.0, q + down / size_q) if p * size_p <= (1 - q) * size_q else (p - down / size_p, 1.0)


def _rounded(level: int, last: bool) -> Callable:
    """Round the rows of each (source_rank, node), which come one after
    another; one fractional row may be left, and is rounded alone on the last
    level."""
    def run(batches):
        held, key = None, None

        def alone(row):
            if last:
                row["share"] = float(_draw(level, row["text_key"], row["doc_id"] or 0, 1) < row["share"])
            return row

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if key != (row["source_rank"], row["node"]):
                    if held:
                        out.append(alone(held))
                    held, key = None, (row["source_rank"], row["node"])
                if not 1e-9 < row["share"] < 1 - 1e-9:
                    row["share"] = round(row["share"])
                    out.append(row)
                elif not row["size"]:
                    row["share"] = float(_draw(level, row["text_key"], row["doc_id"] or 0) < row["share"])
                    out.append(row)
                elif held is None:
                    held = row
                else:
                    held["share"], row["share"] = pass_mass(held["share"], row["share"], held["size"], row["size"],
                                                            _draw(level, row["text_key"], row["doc_id"] or 0))
                    whole, held = (held, row) if held["share"] in (0.0, 1.0) else (row, held)
                    out.append(whole)
            yield pa.RecordBatch.from_pylist(out, batch.schema)
        if held:
            yield pa.RecordBatch.from_pylist([alone(held)], batch.schema)
    return run


def copies(docs: DataFrame, weights: list[float], volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source) goes into the mix:
    doc_id, text_key, n_rows, size, source_size, target, n_copies.

    ``size`` counts the words of the text (null: none). Rows that agree in
    doc_id, source and text are one row here, with their number in ``n_rows``,
    and get equally many copies each. Without any words, nothing is taken."""
    sized = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _counted, "doc_id long, source string, text_key long, size long")
    units = written(sized.groupBy("source", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("size").alias("size")), "units")
    per_source = written(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_units")), "sources")
    targets = written(source_targets(per_source.select("source", "source_size"), weights, volume, most)
                      .join(per_source.select(F.col("source").alias("name"), "n_units"), F.col("source").eqNullSafe(F.col("name")))
                      .drop("name"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate + 1e-9)).withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    nodes = F.ceil(F.col("n_units") / FAN_IN)
    level_rows = (units.withColumnRenamed("source", "name").join(targets, F.col("source").eqNullSafe(F.col("name")))
                  .withColumn("node", F.pmod(F.xxhash64("doc_id", "text_key"), nodes)).select(*UNIT))
    widest = targets.agg(F.max(nodes)).first()[0] or 1
    decided, level = None, 0
    while True:
        last = widest <= 1
        rounded = written(level_rows.repartition(partitions(docs), "source_rank", "node")
                          .sortWithinPartitions("source_rank", "node", "text_key", "doc_id")
                          .mapInArrow(_rounded(level, last), UNIT_SCHEMA), "rounded")
        whole = rounded.where("share in (0, 1)")
        decided = whole if decided is None else decided.union(whole)
        if last:
            break
        level_rows = rounded.where("share not in (0, 1)").withColumn("node", F.floor(F.col("node") / FAN_IN)).select(*UNIT)
        widest, level = -(-widest // FAN_IN), level + 1
    return (decided.drop("node").withColumnRenamed("share", "extra").join(targets, "source_rank")
            .select("doc_id", "source", "text_key", "n_rows", (F.col("size") / F.col("n_rows")).cast("long").alias("size"),
                    "source_size", "target", (F.col("whole") + F.col("extra")).cast("long").alias("n_copies")))


def _times(n: Column) -> Column:
    return F.explode(F.array_repeat(F.lit(1), n.cast("int")))


def mixed(docs: DataFrame, weights: list[float], volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``docs``, all columns, as often as it is
    taken."""
    plan = copies(docs, weights, volume, most).where("n_copies > 0").select(
        F.struct("doc_id", "source", "text_key").alias("_row"), F.col("n_copies").alias("_copies"))
    keyed = docs.withColumn("_row", F.struct("doc_id", "source", F.xxhash64("text").alias("text_key")))
    return (keyed.join(plan.withColumnRenamed("_row", "_taken"), F.col("_row").eqNullSafe(F.col("_taken")))
            .withColumn("_copy", _times(F.col("_copies"))).select(*docs.columns))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, with sources weighted 5, 2 and 1 in turn."""
    plan = copies(read_table(spark, root, "documents"), [5, 2, 1])
    return plan.withColumn("_row", _times(F.col("n_rows"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))
