"""Hard negatives: vectors of other labels that score close to an anchor's
positives, but not too close.

Vectors lie in Parquet blocks along a Hilbert curve through the dimensions that
vary most, so that a block holds near vectors. A *zone map* gives each block the
least and greatest value of every dimension. Interval arithmetic on it bounds the
inner products that an anchor can reach in the block from both sides, and only
blocks whose bounds meet one of the anchor's score windows are looked into. A
window closes from below while it fills, since only its best scores are wanted.

The search runs twice: with one open window for each anchor's positives, and
with a window below each positive for its negatives. Anchors travel to the blocks
in chunks; a task holds the blocks of one stretch of the curve and one chunk, and
passes on the best of each window. Scores are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import partitions, written

CURVE_DIMENSIONS, CURVE_BITS = 8, 7
BLOCK_ROWS = 1024
CHUNK_ROWS = 512
# Vectors in one stretch of the curve, which a task holds; more make more stretches.
STRETCH_ROWS = 500_000
INT = np.int32


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells (rows of coordinates below 2^bits) along the Hilbert
    curve, after Skilling (2004)."""
    x = cells.astype(np.int64).copy()
    dimensions = x.shape[1]
    for bit in reversed(range(1, bits)):
        q = 1 << bit
        for i in range(dimensions):
            high = (x[:, i] & q) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, i] ^= swap
            x[:, 0] ^= np.where(high, q - 1, swap)
    for i in range(1, dimensions):
        x[:, i] ^= x[:, i - 1]
    turned = np.zeros(len(x), np.int64)
    for bit in range(1, bits):
        turned ^= np.where(x[:, -1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turned[:, None]
    keys = np.zeros(len(x), np.int64)
    for bit in reversed(range(bits)):
        for i in range(dimensions):
            keys = keys << 1 | (x[:, i] >> bit & 1)
    return keys


def _usable(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector, the rows that have one without nulls, infinities
    and NaN, and their components in whole steps of 1 / ``scale``."""
    vectors = batch["embedding"]
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    flat = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(np.nan))
    begins = np.cumsum(lengths) - lengths
    labelled = np.asarray(batch["label_key"].is_valid()) & np.asarray(batch["vec_id"].is_valid())
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero((lengths == length) & labelled)
        values = flat[begins[rows][:, None] + np.arange(length)]
        finite = np.isfinite(values).all(axis=1)
        limit = np.iinfo(INT).max
        yield rows[finite], np.clip(np.floor(values[finite] * scale), -limit, limit).astype(INT)


def _spread(scale: int) -> Callable:
    """Number, range, sum and sum of squares of each dimension's values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _usable(batch, scale):
                if len(x):
                    wide = x.astype(float)
                    columns = (np.full(x.shape[1], x.shape[1]), np.arange(x.shape[1]), np.full(x.shape[1], len(x)), x.min(axis=0).astype(np.int64),
                               x.max(axis=0).astype(np.int64), wide.sum(axis=0), (wide * wide).sum(axis=0))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "dimension", "n", "low", "high", "total", "squares"])
    return run


def _placed(scale: int, length: int, dimensions: np.ndarray, low: np.ndarray, high: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _usable(batch, scale):
                if x.shape[1] == length and len(x):
                    cells = (x[:, dimensions] - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)
                    at = pa.array(rows)
                    yield pa.RecordBatch.from_arrays([batch["vec_id"].take(at), batch["label_key"].take(at), batch["is_anchor"].take(at),
                                                      pa.array(hilbert_keys(cells, CURVE_BITS)), pa.array([v.tobytes() for v in x], pa.binary())],
                                                     ["vec_id", "label_key", "is_anchor", "curve", "vector"])
    return run


def _packed(names: list[str], kinds: list[type], rows: int, length: int) -> Callable:
    """Rows packed into arrays, ``rows`` at a time, with the zone map of their
    vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), rows):
                part = batch.slice(low, rows)
                x = np.frombuffer(b"".join(part["vector"].to_pylist()), INT).reshape(-1, length)
                arrays = [np.array(part[name].to_pylist(), kind).tobytes() for name, kind in zip(names, kinds)]
                values = [*arrays, x.tobytes(), x.min(axis=0).tobytes(), x.max(axis=0).tobytes()]
                yield pa.RecordBatch.from_arrays([part["stretch"].slice(0, 1), *(pa.array([v], pa.binary()) for v in values)], ["stretch", *names, "vectors", "lows", "highs"])
    return run


class Block:
    """One row of packed vectors with its ids and labels."""

    def __init__(self, row: dict, length: int):
        self.ids, self.labels = (np.frombuffer(row[name], np.int64) for name in ("vec_id", "label_key"))
        self.vectors = np.frombuffer(row["vectors"], INT).reshape(-1, length)
        self.low, self.high = (np.frombuffer(row[name], INT) for name in ("lows", "highs"))


class Best:
    """The ``keep`` best rows so far in every score window of a chunk of anchors:
    highest scores first, ties by smaller id."""

    def __init__(self, windows: np.ndarray, keep: int):
        self.low, self.high, self.keep = windows[:, 0], windows[:, 1], keep
        self.window, self.ids, self.scores = (np.zeros(0, kind) for kind in (np.int64, np.int64, np.float64))
        self.least, self.least_id = self.low.copy(), np.full(len(windows), np.iinfo(np.int64).max)

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each of ``windows`` and a column for each id."""
        least = self.least[windows, None]
        better = ((scores > least) | ((scores == least) & (ids < self.least_id[windows, None]))) & (scores <= self.high[windows, None])
        row, column = np.nonzero(better)
        window, found, score = (np.r_[old, new] for old, new in ((self.window, windows[row]), (self.ids, ids[column]), (self.scores, scores[row, column])))
        order = np.lexsort((found, -score, window))
        window = window[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept = order[place < self.keep]
        self.window, self.ids, self.scores = (np.r_[old, new][kept] for old, new in
                                              ((self.window, windows[row]), (self.ids, ids[column]), (self.scores, scores[row, column])))
        full = order[place == self.keep - 1]
        full_windows = window[place == self.keep - 1]
        self.least[full_windows], self.least_id[full_windows] = score[full], found[full]


def best_in_windows(blocks: list[Block], vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, windows: np.ndarray, keep: int, same_label: bool) -> Best:
    """The best rows of ``blocks`` in every window (low, high) of every anchor;
    ``windows`` is anchors by windows by 2. Blocks whose zone map rules a window
    out aren't looked into for it."""
    anchors, per_anchor = windows.shape[:2]
    best = Best(windows.reshape(-1, 2), keep)
    rising, falling = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
    lows, highs = (np.array([getattr(b, side) for b in blocks], float).T for side in ("low", "high"))
    most, least = rising @ highs + falling @ lows, rising @ lows + falling @ highs
    for number in np.argsort(-most.max(axis=0), kind="stable"):
        block = blocks[number]
        owner = np.repeat(np.arange(anchors), per_anchor)
        open_windows = np.flatnonzero((most[owner, number] >= best.least) & (least[owner, number] <= best.high))
        if not len(open_windows):
            continue
        readers, place = np.unique(owner[open_windows], return_inverse=True)
        scores = vectors[readers].astype(float) @ block.vectors.T.astype(float)
        allowed = ((labels[readers, None] == block.labels) == same_label) & (ids[readers, None] != block.ids)
        best.add(open_windows, np.where(allowed, scores, np.nan)[place], block.ids)
    return best


def _searched(length: int, keep: int, same_label: bool) -> Callable:
    """Blocks of a stretch, which come first, against all chunks of anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, blocks = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["stretch"] != stretch:
                    stretch, blocks = row["stretch"], []
                if row["windows"] is None:
                    blocks.append(Block(row, length))
                elif blocks:
                    chunk = Block(row, length)
                    windows = np.frombuffer(row["windows"], np.float64).reshape(len(chunk.ids), -1, 2)
                    best = best_in_windows(blocks, chunk.vectors, chunk.ids, chunk.labels, windows, keep, same_label)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (chunk.ids[best.window // windows.shape[1]], best.window % windows.shape[1],
                                                                            best.ids, best.scores.astype(np.int64))], ["anchor_id", "window", "vec_id", "score"])
    return run


def _search(blocks: DataFrame, anchors: DataFrame, length: int, stretches: int, keep: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the ``keep`` best rows of each
    window of ``anchors`` (vec_id, label_key, curve, vector, windows)."""
    names = ["vec_id", "label_key", "windows"]
    schema = "stretch long, vec_id binary, label_key binary, windows binary, vectors binary, lows binary, highs binary"
    chunks = (anchors.repartitionByRange(partitions(anchors), "curve", "vec_id").sortWithinPartitions("curve", "vec_id").withColumn("stretch", F.lit(0).cast("long"))
              .mapInArrow(_packed(names, [np.int64, np.int64, np.float64], CHUNK_ROWS, length), schema))
    chunks = chunks.withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stretches - 1).cast("long"))))
    both = blocks.withColumn("windows", F.lit(None).cast("binary")).select(*chunks.columns).union(chunks)
    found = (both.repartition(stretches, "stretch").sortWithinPartitions("stretch", F.col("windows").isNotNull())
             .mapInArrow(_searched(length, keep, same_label), "anchor_id long, window long, vec_id long, score long"))
    best_first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): for each row of ``vectors`` (vec_id, embedding, label; other
    columns are ignored) where ``is_anchor`` holds, and each of its ``positives``
    best rows of the same label, the ``negatives`` best rows of other labels that
    score ``low_percent`` to ``high_percent`` of that positive.

    Scores are inner products of vectors in whole steps of 1 / ``scale``, rounded
    down. Equal scores are ranked by smaller vec_id. Rows take no part if vec_id,
    label, vector or a component is null, or a component isn't finite; nor do
    vectors of another length than most. A row with the vec_id of an anchor is
    neither its positive nor its negative. Rows that repeat a vec_id are separate
    candidates, but only one of them is an anchor. A positive with a negative
    score has no negatives."""
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label_key"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), "embedding")
    spread = (keyed.mapInArrow(_spread(scale), "length long, dimension long, n long, low long, high long, total double, squares double")
              .groupBy("length", "dimension").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
              .orderBy(F.desc("n"), "length", "dimension"))
    most = spread.first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    length, count = most.length, most.n
    ranges = spread.where(F.col("length") == length).collect()
    widest = sorted(ranges, key=lambda r: (-round(r.squares / r.n - (r.total / r.n) ** 2, 3), r.dimension))[:CURVE_DIMENSIONS]
    dimensions, low, high = (np.array([getattr(r, name) for r in widest], np.int64) for name in ("dimension", "low", "high"))
    stretches = max(partitions(vectors), -(-count // STRETCH_ROWS))

    placed = written(keyed.mapInArrow(_placed(scale, length, dimensions, low, high), "vec_id long, label_key long, is_anchor boolean, curve long, vector binary"), "vectors")
    blocks = written(placed.repartitionByRange(stretches, "curve", "vec_id").sortWithinPartitions("curve", "vec_id").withColumn("stretch", F.spark_partition_id().cast("long"))
                     .mapInArrow(_packed(["vec_id", "label_key"], [np.int64] * 2, BLOCK_ROWS, length), "stretch long, vec_id binary, label_key binary, vectors binary, lows binary, highs binary"), "blocks")
    anchors = placed.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("curve", "label_key", "vector")).alias("row")).select("vec_id", "row.*")
    everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    best = written(_search(blocks, anchors.withColumn("windows", everything), length, stretches, positives, True), "positives")
    score = F.col("score").cast("double")
    window = F.struct("rank", (F.ceil(score * low_percent / 100)).cast("double").alias("low"), F.floor(score * high_percent / 100).cast("double").alias("high"))
    windows = F.sort_array(F.collect_list(window))
    filled = F.concat(windows, F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(float("inf")).alias("low"), F.lit(float("-inf")).alias("high")), F.lit(positives) - F.size(windows)))
    below = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.flatten(F.transform(filled, lambda w: F.array(w["low"], w["high"]))).alias("windows"))
    found = _search(blocks, anchors.join(below, "vec_id"), length, stretches, negatives, False)
    return (found.select("anchor_id", (F.col("window") + 1).cast("int").alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(best.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


OUTPUT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
