"""Removing passages that occur more than once in a corpus.

A passage of ``window`` words counts as repeated when the same words also
start anywhere else, in another document or in the same one. Every word that
such a passage covers goes.

1. *Anchors.* Each text is cut into non-overlapping blocks of half a window;
   wherever a window lies, it holds one whole block. All blocks are indexed by
   hash, and every run of that many words, at any place of any text, is looked
   up among them. Two equal windows therefore always give a hit in each.
2. *Extension.* Around each hit the full windows that contain it are compared
   by hash, so that a hit grows to the whole repeated passage and chance hits
   fall away.

Both steps shuffle packed arrays of hashes. A passage may occur in any share
of all documents: its occurrences stream through a task that holds it once.
Windows are compared by 64-bit hashes within the bucket of an independent
hash, which leaves less than ten chance matches in a hundred terabytes of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.packed import by_bucket, gathered, runs
from marketlake.llm.storage import partitions, written
from marketlake.llm.words import SECOND_WORD_BASE, hashed_words, slices, windows
from marketlake.tables import read_table

BLOCK_ROWS, PROBE_ROWS = 0, 1
# Hits name a place in a text by bucket and order within it.
PLACE_BITS = 40


def _runs_of(grams: np.ndarray, firsts: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text number of every run of ``size`` words in texts that are
    long enough to hold a window."""
    texts = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[:len(grams)]
    starts = np.arange(len(grams))
    inside = (starts + size <= firsts[texts + 1]) & (firsts[texts + 1] - firsts[texts] >= window)
    return starts[inside], texts[inside]


def _packed_anchors(window: int, buckets: int) -> Callable:
    size = (window + 1) // 2

    def run(batches):
        for batch in slices(batches):
            words, firsts = hashed_words(batch["text"])
            grams = windows(words, size)
            starts, texts = _runs_of(grams, firsts, size, window)
            hashes, text_keys = grams[starts], np.asarray(batch["text_key"])
            block = (starts - firsts[texts]) % size == 0
            low = (hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | block
            order, begins = by_bucket(hashes, buckets)
            rows = {"bucket": [], "kind": [], "hashes": [], "texts": [], "counts": []}
            for bucket in np.flatnonzero(np.diff(begins)).tolist():
                own = order[begins[bucket]:begins[bucket + 1]]
                ids, counts = runs(texts[own])
                blocks = low[own[block[own]]]
                for kind, *arrays in ((BLOCK_ROWS, blocks, ids[:0], counts[:0]), (PROBE_ROWS, low[own], text_keys[ids], counts)):
                    for name, value in zip(rows, (bucket, kind, *(a.tobytes() for a in arrays))):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, pa.schema(
                [("bucket", pa.int32()), ("kind", pa.int32()), *((n, pa.binary()) for n in ("hashes", "texts", "counts"))]))
    return run


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look runs up among the blocks of the same bucket. The rows of a task
    come with all blocks first."""
    held, index, repeated = [], None, None
    for batch in batches:
        found_texts, found_places = [], []
        for bucket, kind, hashes, texts, counts in zip(*(batch[n] for n in ("bucket", "kind", "hashes", "texts", "counts"))):
            bucket = bucket.as_py()
            values = np.frombuffer(hashes.as_buffer(), np.uint32)
            keys = values.astype(np.uint64) >> np.uint64(1) | np.uint64(bucket << 32)
            if kind.as_py() == BLOCK_ROWS:
                held.append(keys)
                continue
            if index is None:
                index, times = np.unique(np.concatenate(held), return_counts=True)
                repeated = times > 1
            if not len(index):  # no block of any text fell to this task
                continue
            place = np.minimum(np.searchsorted(index, keys), len(index) - 1)
            # A block finds itself; it is a hit only if there is another one like it.
            hit = np.flatnonzero((index[place] == keys) & (repeated[place] | (values & 1 == 0)))
            if len(hit):
                counts = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                ends = np.cumsum(counts)
                text = np.searchsorted(ends, hit, side="right")
                found_texts.append(np.frombuffer(texts.as_buffer(), np.int64)[text])
                found_places.append(hit - (ends - counts)[text] + (bucket << PLACE_BITS))
        if found_texts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found_texts)), pa.array(np.concatenate(found_places))],
                                             ["text_key", "place"])


def _lowest(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes."""
    low, reach = grams, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return low


def _packed_windows(window: int, buckets: int) -> Callable:
    """All windows around hits. They are dealt by the smallest hash among the
    runs they contain, which neighbours share, so that repeats come back as
    stretches."""
    size = (window + 1) // 2

    def run(batches):
        for batch in slices(batches):
            words, firsts = hashed_words(batch["text"])
            grams = windows(words, size)
            whole, lowest = windows(words, window, SECOND_WORD_BASE), _lowest(grams, window - size + 1)
            starts, owners = [], []
            for text, (text_key, places) in enumerate(zip(batch["text_key"].to_pylist(), batch["places"])):
                first, end = int(firsts[text]), int(firsts[text + 1])
                places = np.asarray(places.values)
                order, begins = by_bucket(grams[first:end - size + 1], buckets)
                hits = order[begins[places >> PLACE_BITS] + (places & (1 << PLACE_BITS) - 1)]
                near = np.zeros(end - first + window, np.int32)  # how many hits' reach each start lies in
                np.add.at(near, np.maximum(hits - (window - size), 0), 1)
                np.add.at(near, hits + 1, -1)
                near = np.flatnonzero(np.cumsum(near)[:end - first - window + 1] > 0)
                starts.append(near + first)
                owners.append(np.full(len(near), text))
            if not starts:
                continue
            starts, owners = np.concatenate(starts), np.concatenate(owners)
            text_keys = np.asarray(batch["text_key"])
            order, begins = by_bucket(lowest[starts], buckets)
            rows = {"bucket": [], "windows": [], "starts": [], "texts": [], "counts": []}
            for bucket in np.flatnonzero(np.diff(begins)).tolist():
                own = order[begins[bucket]:begins[bucket + 1]]
                ids, counts = runs(owners[own])
                arrays = whole[starts[own]], (starts[own] - firsts[owners[own]]).astype(np.int32), text_keys[ids], counts
                for name, value in zip(rows, (bucket, *(a.tobytes() for a in arrays))):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, pa.schema(
                [("bucket", pa.int32()), *((n, pa.binary()) for n in ("windows", "starts", "texts", "counts"))]))
    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of window starts whose windows have been seen before. Of each
    different window only the first place is held; it is reported when the
    second one comes."""
    known, texts, starts, told = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
    types = {"windows": np.uint64, "starts": np.int32, "texts": np.int64, "counts": np.uint32}
    for part in gathered(batches, types):
        part_texts = np.repeat(part["texts"], part["counts"])
        every, firsts, times = np.unique(np.r_[known, part["windows"]], return_index=True, return_counts=True)
        texts, starts = np.r_[texts, part_texts], np.r_[starts, part["starts"]]
        told = np.r_[told, np.zeros(len(part_texts), bool)]
        place = np.searchsorted(every, part["windows"])
        again = (times[place] > 1) & (firsts[place] != np.arange(len(known), len(texts)))
        late = (times > 1) & ~told[firsts]
        out_texts = np.r_[part_texts[again], texts[firsts[late]]]
        out_starts = np.r_[part["starts"][again], starts[firsts[late]]]
        known, texts, starts, told = every, texts[firsts], starts[firsts], told[firsts] | (times > 1)
        if len(out_texts):
            order = np.lexsort((out_starts, out_texts))
            out_texts, out_starts = out_texts[order], out_starts[order]
            gap = np.flatnonzero(np.r_[True, (out_texts[1:] != out_texts[:-1]) | (np.diff(out_starts) > 1)])
            last = np.r_[gap[1:], len(order)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(out_texts[gap]), pa.array(out_starts[gap]), pa.array(out_starts[last])],
                                             ["text_key", "first", "last"])


def _without(window: int, with_text: bool) -> Callable:
    def run(batches):
        for batch in slices(batches):
            rows = []
            for text, stretches in zip(batch["text"], batch["stretches"]):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                kept, done = [], 0
                for first, last in sorted((s["first"], s["last"]) for s in stretches.as_py() or ()):
                    kept += words[done:first]
                    done = max(done, last + window)
                kept = kept + words[done:] if done else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            counts = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]
            last = pa.array([r[2].decode() for r in rows], pa.string()) if with_text else pa.array(
                [hashlib.sha256(r[2]).hexdigest() for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, last], ["doc_id", "n_words", "n_removed", "kept"])
    return run


def repeated_stretches(texts: DataFrame, window: int) -> DataFrame:
    """(text_key, first, last): the windows that start at words first to last
    of the text are repeated. ``texts`` has a row per document: text_key, text."""
    n = partitions(texts)
    hits = (texts.mapInArrow(_packed_anchors(window, 4 * n), "bucket int, kind int, hashes binary, texts binary, counts binary")
            .repartition(n, "bucket").sortWithinPartitions("kind").mapInArrow(_hits, "text_key long, place long"))
    places = written(hits.distinct().groupBy("text_key").agg(F.collect_list("place").alias("places")), "hits")
    return (texts.join(places, "text_key")
            .mapInArrow(_packed_windows(window, 4 * n), "bucket int, windows binary, starts binary, texts binary, counts binary")
            .repartition(n, "bucket").mapInArrow(_repeats, "text_key long, first int, last int"))


def without_repeats(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id,
    text; other columns are ignored).

    ``kept`` holds the words outside repeated passages of ``window`` words,
    joined by single spaces, or their SHA-256 as hex digits if ``with_text`` is
    off. Words are split at white space and compared as they are. A null text
    has no words; texts shorter than a window lose nothing. Rows that repeat a
    document are repeats of each other, whatever their doc_id."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    stretches = written(repeated_stretches(texts.select("text_key", "text"), window).distinct().groupBy("text_key")
                        .agg(F.collect_list(F.struct("first", "last")).alias("stretches")), "repeats")
    return (texts.join(stretches, "text_key", "left").select("doc_id", "text", "stretches")
            .mapInArrow(_without(window, with_text), "doc_id long, n_words long, n_removed long, kept string"))


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and digests of all documents without the passages of 35
    words that the corpus holds more than once."""
    out = without_repeats(read_table(spark, root, "documents"), window=35, with_text=False)
    return out.withColumnRenamed("kept", "kept_sha256")
