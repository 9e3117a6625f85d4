"""Finding benchmark items in a corpus, so that a model is not tested on its
training data.

Every benchmark item has a 64-bit SimHash of its weighted word shingles. Where
a document shares a shingle with any item, the item-sized window around it gets
a SimHash too, and all items whose fingerprint differs in at most ``RADIUS``
bits are looked up: of eight blocks of eight bits, one must then differ in at
most two, so the items that are that close in any block are all there can be.
Each is verified by the exact weighted Jaccard similarity of the shingles.

A shingle weighs one over the number of different items that hold it, so stock
phrases that many items share count for little. What stands in a document in
place of an item's shingles weighs no more than these do. Shingles are counted
over the whole benchmark, which is then read in blocks of bounded size; the
documents are scanned once for each and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.words import hashed_words, slices, windows
from marketlake.tables import read_table

# Bytes of benchmark text that go out to every task at a time.
BLOCK_BYTES = 16_000_000
# Weighted sets of similarity 0.8 differ in about 10 of 64 bits, with a
# standard deviation of 3.
RADIUS = 23
FILTER_BITS = 22


@dataclass
class ItemIndex:
    """One block of benchmark items, ready for lookups."""
    ids: np.ndarray
    n_words: np.ndarray
    shingles: np.ndarray   # distinct shingle hashes of all items, sorted
    weights: np.ndarray    # of each distinct shingle
    begins: np.ndarray     # where the postings of each shingle begin
    items: np.ndarray      # postings: item,
    offsets: np.ndarray    # and place of the shingle in it
    sets: list             # of each item: sorted distinct shingles, and how often each occurs
    totals: np.ndarray     # weight of each item
    prints: np.ndarray     # SimHash of each item
    near: list             # [block of bits][value]: items within RADIUS // 8 bits of it
    size: int

    def __post_init__(self):
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.shingles & np.uint64(len(self.seen) - 1)] = True


def weights_of(shingles: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of shingles; those that no item holds weigh as much as the others
    do on average."""
    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    held = known[place] == shingles
    return np.where(held, weights[place], weights[place[held]].mean() if held.any() else 1.0)


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.uint64:
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(weights @ bits > weights.sum() / 2).view(np.uint64)[0]


def build_index(rows: list[tuple], size: int, shared: tuple[np.ndarray, np.ndarray]) -> ItemIndex | None:
    """Index (item_id, text) rows; items shorter than a shingle are left out.
    ``shared`` has the sorted shingles that several items of the whole benchmark
    hold, and how many do."""
    words, firsts = hashed_words(pa.array([text for _, text in rows], pa.string()), lower=True)
    grams = windows(words, size)
    kept = [i for i in range(len(rows)) if firsts[i + 1] - firsts[i] >= size]
    if not kept:
        return None
    own = [grams[firsts[i]:firsts[i + 1] - size + 1] for i in kept]
    sets = [np.unique(g, return_counts=True) for g in own]
    shingles = np.unique(np.concatenate([s for s, _ in sets]))
    held_by = np.ones(len(shingles))
    _, own_place, place = np.intersect1d(shingles, shared[0], assume_unique=True, return_indices=True)
    held_by[own_place] = shared[1][place]
    weights = 1.0 / held_by
    every, items = np.concatenate(own), np.repeat(np.arange(len(own)), [len(g) for g in own])
    order = np.argsort(every, kind="stable")
    prints = np.array([simhash(s, n * weights_of(s, shingles, weights)) for s, n in sets])
    far = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
    blocks = prints.view(np.uint8).reshape(-1, 8)
    near = [[np.flatnonzero(far[value][blocks[:, b]] <= RADIUS // 8) for value in range(256)] for b in range(8)]
    return ItemIndex(np.array([rows[i][0] for i in kept]), np.diff(firsts)[kept], shingles, weights,
                     np.r_[np.searchsorted(every[order], shingles), len(every)], items[order],
                     np.concatenate([np.arange(len(g)) for g in own])[order], sets,
                     np.array([n @ weights_of(s, shingles, weights) for s, n in sets]), prints, near, size)


def _similarity(index: ItemIndex, item: int, shingles: np.ndarray, counts: np.ndarray) -> float:
    """Weighted Jaccard similarity of a window and an item. Each shingle that
    only the window has weighs at most as much as those it lacks on average."""
    other, other_counts = index.sets[item]
    _, x, y = np.intersect1d(shingles, other, assume_unique=True, return_indices=True)
    both = np.minimum(counts[x], other_counts[y])
    shared = float(both @ weights_of(other[y], index.shingles, index.weights)) if len(x) else 0.0
    extra = counts.copy()
    extra[x] -= both
    lacking = int(other_counts.sum() - both.sum())
    most = (index.totals[item] - shared) / lacking if lacking else 0.0
    place = np.minimum(np.searchsorted(index.shingles, shingles), len(index.shingles) - 1)
    own = np.where(index.shingles[place] == shingles, index.weights[place], 1.0)
    return shared / (index.totals[item] + float(extra @ np.minimum(own, most)))


def _matches(index: ItemIndex, grams: np.ndarray, first: int, end: int, hits: np.ndarray, similarity: float) -> dict:
    """For the text with words first..end and shared shingles at ``hits``:
    item -> (similarity, -start, words) of its best window."""
    place = np.searchsorted(index.shingles, grams[hits])
    times = np.diff(index.begins)[place]
    postings = np.repeat(index.begins[place] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
    items = index.items[postings]
    starts = np.maximum(np.repeat(hits, times) - index.offsets[postings], first)
    stops = np.minimum(starts + index.n_words[items], end)
    # Items of which the text holds enough are compared whatever their SimHash.
    own, place_of = np.unique(items, return_inverse=True)
    enough = np.bincount(place_of, np.repeat(index.weights[place], times)) >= similarity * index.totals[own] - 1e-9
    likely = enough[place_of]
    aligned: dict[tuple, set] = {}
    for start, stop, item in zip(starts[likely].tolist(), stops[likely].tolist(), items[likely].tolist()):
        aligned.setdefault((start, stop), set()).add(item)
    best: dict[int, tuple] = {}
    for start, stop in np.unique(np.c_[starts, stops], axis=0).tolist():
        shingles, counts = np.unique(grams[start:stop - index.size + 1], return_counts=True)
        if not len(shingles):
            continue
        print_ = simhash(shingles, counts * weights_of(shingles, index.shingles, index.weights))
        blocks = np.array([print_]).view(np.uint8)
        close = np.unique(np.concatenate([index.near[b][value] for b, value in enumerate(blocks)]))
        close = close[np.bitwise_count(index.prints[close] ^ print_) <= RADIUS].tolist()
        for item in aligned.get((start, stop), set()).union(close):
            found = _similarity(index, item, shingles, counts)
            if found >= similarity:
                best[item] = max(best.get(item, (0.0,)), (found, first - start, stop - start))
    return best


def _found(index: ItemIndex, batch: pa.RecordBatch, similarity: float) -> Iterator[tuple[int, dict]]:
    """(row, matches) of the texts of a slice that hold any item."""
    words, firsts = hashed_words(batch["text"], lower=True)
    grams = windows(words, index.size)
    maybe = np.flatnonzero(index.seen[grams & np.uint64(len(index.seen) - 1)])
    maybe = maybe[np.isin(grams[maybe], index.shingles)]
    texts = np.searchsorted(firsts, maybe, side="right") - 1
    inside = maybe + index.size <= firsts[texts + 1]
    maybe, texts = maybe[inside], texts[inside]
    for row in np.unique(texts).tolist():
        if best := _matches(index, grams, int(firsts[row]), int(firsts[row + 1]), maybe[texts == row], similarity):
            yield row, best


def _report(index: ItemIndex, similarity: float) -> Callable:
    def run(batches):
        for batch in slices(batches):
            rows = [(batch["doc_id"][row].as_py(), index.ids[item].item(), -start, n, found)
                    for row, best in _found(index, batch, similarity) for item, (found, start, n) in sorted(best.items())]
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "first_word", "n_words", "similarity"), r)) for r in rows],
                                             pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                                                        ("n_words", pa.int64()), ("similarity", pa.float64())]))
    return run


def _clean(index: ItemIndex, similarity: float) -> Callable:
    def run(batches):
        for batch in slices(batches):
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, _ in _found(index, batch, similarity)]] = False
            yield batch.filter(pa.array(keep))
    return run


def _item_shingles(size: int) -> Callable:
    def run(batches):
        for batch in slices(batches):
            words, firsts = hashed_words(batch["text"], lower=True)
            grams = windows(words, size)
            own = [np.unique(grams[low:max(low, high - size + 1)]) for low, high in zip(firsts[:-1], firsts[1:])]
            # Equal items have equal words, whatever their white space and case.
            keys = [windows(words[low:high], high - low)[0] if len(s) else np.uint64(0) for s, low, high in zip(own, firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(keys, np.uint64), [len(s) for s in own]).view(np.int64)),
                                              pa.array(np.concatenate(own).view(np.int64))], ["item", "shingle"])
    return run


def shared_shingles(items: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingles that several different items hold, and how many do."""
    held = items.select("text").mapInArrow(_item_shingles(size), "item long, shingle long").distinct()
    rows = held.groupBy("shingle").count().where("count > 1").toArrow()
    shingles, counts = np.asarray(rows["shingle"]).astype(np.int64).view(np.uint64), np.asarray(rows["count"])
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def indexes(benchmark: DataFrame, shingle_words: int) -> Iterator[ItemIndex]:
    """The benchmark (item_id, text) as indexes of bounded size."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    shared = shared_shingles(items, shingle_words)
    rows, held = [], 0
    for item_id, text in items.toLocalIterator():
        rows.append((item_id, text))
        held += len(text)
        if held >= BLOCK_BYTES:
            yield build_index(rows, shingle_words, shared)
            rows, held = [], 0
    yield build_index(rows, shingle_words, shared) if rows else None


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the best window of
    every document for each item it holds, the earliest of equally good ones.

    Words are split at white space and compared with A-Z in lower case. Null,
    empty and very short texts match nothing, nor do items with fewer words
    than a shingle or without an id. Repeated rows are reported each."""
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark, shingle_words):
        if index:
            out = out.union(texts.mapInArrow(_report(index, similarity), schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    for index in indexes(benchmark, shingle_words):
        if index:
            docs = docs.mapInArrow(_clean(index, similarity), docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold benchmark items, with the items and where."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
