"""Exact Jaccard self-join of a corpus on word shingles.

Two documents link when the distinct word shingles they share make up at
least ``percent`` of those that either has. The join is exact and never
compares all documents of a size, nor all members of a group of copies:

1. Sets are cut into *tiles*. Sets of similar size fall into one band, and a
   band divides the hash range into one more part than two linked sets of its
   size can have differing shingles. Linked sets therefore agree in at least
   one whole part, and meet in that tile. Some parts more make them meet in as
   many further tiles. Each set can therefore leave as many of its largest tiles,
   which are those of passages that unrelated texts share.
2. In each tile every set is compared with the tile's first set only. Links
   found so far make groups.
3. Members of a tile that are still in different groups are compared with each
   other, the likeliest pair of two groups first, so no link between groups is
   missed.

Before shingles are compared, a bitmap signature bounds the overlap: every
shingle flips one bit, so two sets differ in at least as many shingles as their
bitmaps do in bits. All sets have 512 bits; pairs that pass are looked at again
with four bits a shingle. What is left is settled by intersecting the sorted
shingle arrays.

Sets are known by a 64-bit hash of their content, so equal sets are one from
the start; among ten billion different documents two or three pairs would be
taken for equal by chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.packed import by_bucket, gathered, runs
from marketlake.llm.storage import partitions, written
from marketlake.llm.words import hashed_words, mix, shingle_set, slices, windows
from marketlake.operators.joins import sized_side
from marketlake.session import scratch
from marketlake.tables import read_table

BITMAP_WORDS = 8
LEADING_ROUNDS = 2
BITMAP = [f"bits{i}" for i in range(BITMAP_WORDS)]


def _largest_sizes() -> np.ndarray:
    """The largest set size of every size band; each is a quarter above the last."""
    sizes = [9]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 5 // 4 + 1)
    return np.array(sizes)


BANDS = _largest_sizes()
BAND_BITS = len(BANDS).bit_length()


def set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64)) if len(shingles) else 0


@lru_cache(maxsize=None)
def _parts(band: int, percent: int) -> tuple[int, int, int]:
    """Number of parts in a band; how many of a set's parts may be empty before
    they count; and in how many tiles linked sets meet besides the one that they
    need. No parts where only equal sets can link."""
    needed = int(2 * BANDS[band] * (100 - percent) // (100 + percent)) + 1
    if needed == 1:
        return 0, 0, 0
    more = needed // 8 + 1
    empty = (needed + more) * math.exp(-(BANDS[band - 1] if band else 1) / (needed + more))
    spare = int(2 * empty) + 2
    return needed + spare + more, spare, more


def tile_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key for each part of the set, in the band of its size and in every
    further band that a linked set can be large enough to fall into. The lowest
    bits of a key are its band."""
    size = len(shingles)
    smallest, largest = (int(np.searchsorted(BANDS, n)) for n in (size, size * 100 // percent))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    keys = []
    for band in range(smallest, largest + 1):
        parts, spare, _ = _parts(band, percent)
        if parts:
            step = (1 << 64) // parts + 1
            cuts = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * np.uint64(step))
            cuts = np.r_[0, cuts, size]
            place = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
            part_keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(place)) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band)
            filled = np.diff(cuts) > 0
            # Sets that agree in empty parts only have more than ``spare`` of them.
            keys.append(part_keys[filled] if parts - filled.sum() <= spare else part_keys)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 bits, whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_bitmap(shingles: np.ndarray) -> np.ndarray:
    """The same with at least four bits for every shingle."""
    n_bits = 1 << max(9, (4 * len(shingles)).bit_length())
    return np.packbits((np.bincount((shingles & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1).astype(np.uint8))


def differing_bits(x: np.ndarray, y: np.ndarray) -> int:
    """A lower bound of how many shingles two sets differ in. The longer bitmap
    is folded to the length of the shorter one."""
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _sets_of(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    words, firsts = hashed_words(batch["text"], lower=True)
    grams = windows(words, size)
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        yield shingle_set(words, grams, first, end, size)


def _sizes(size: int) -> Callable:
    def run(batches):
        for batch in slices(batches):
            sets = [(len(s), set_key(s), bitmap(s)) for s in _sets_of(batch, size)]
            bits = np.array([b for _, _, b in sets]).reshape(-1, BITMAP_WORDS)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array([n for n, _, _ in sets], pa.int64()),
                pa.array([k for _, k, _ in sets], pa.int64()), *(pa.array(bits[:, i]) for i in range(BITMAP_WORDS))],
                ["doc_id", "text_key", "n_shingles", "set_key", *BITMAP])
    return run


def _packed_tiles(size: int, percent: int, buckets: int) -> Callable:
    def run(batches):
        for batch in slices(batches):
            sets = {set_key(s): s for s in _sets_of(batch, size) if len(s)}
            keys = [tile_keys(s, percent) for s in sets.values()]
            if not keys:
                continue
            owners = np.repeat(np.fromiter(sets, np.int64), [len(k) for k in keys])
            keys = np.concatenate(keys)
            order, begins = by_bucket(keys, buckets)
            rows = {"bucket": [], "tiles": [], "sets": [], "counts": []}
            for bucket in np.flatnonzero(np.diff(begins)).tolist():
                own = order[begins[bucket]:begins[bucket + 1]]
                ids, counts = runs(owners[own])
                for name, value in zip(rows, (bucket, keys[own].astype(np.uint32).tobytes(), ids.tobytes(), counts.tobytes())):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, pa.schema(
                [("bucket", pa.int32()), *((n, pa.binary()) for n in ("tiles", "sets", "counts"))]))
    return run


def _tile_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every set that meets another one in a tile, with the first set seen
    there. Only the first set of each tile is held, so a tile may have any
    number of members."""
    tiles, leaders = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in gathered(batches, {"tiles": np.uint32, "sets": np.int64, "counts": np.uint32}):
        keys, members = part["tiles"], np.repeat(part["sets"], part["counts"])
        every, firsts = np.unique(np.r_[tiles, keys], return_index=True)
        tiles, leaders = every, np.r_[leaders, members][firsts]
        leader = leaders[np.searchsorted(tiles, keys)]
        other = leader != members
        yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (keys.view(np.int64), members, leader)],
                                         ["tile", "member", "leader"])


def _shingle_arrays(size: int) -> Callable:
    def run(batches):
        for batch in slices(batches):
            sets = list(_sets_of(batch, size))
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()),
                                              pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([fine_bitmap(s).tobytes() for s in sets], pa.binary()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["set_key", "n_shingles", "bits", "shingles"])
    return run


def _close(percent: int) -> Callable:
    def run(batches):
        for batch in batches:
            keep = []
            for left, right, size in zip(batch["left"], batch["right"], batch["size"].to_pylist()):
                bits = differing_bits(*(np.frombuffer(b.as_buffer(), np.uint8) for b in (left, right)))
                keep.append(bits * (100 + percent) <= size * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(percent: int) -> Callable:
    def run(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _bits_apart():
    return sum(F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in BITMAP)


def _may_link(percent: int):
    """The bitmaps allow enough overlap: the sets of rows ``x`` and ``y``
    differ in at least as many shingles as their bitmaps in bits."""
    return _bits_apart() * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)


def _verified(pairs: DataFrame, texts: DataFrame, signs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set keys that link. Short bitmaps, then
    long ones, tell most others apart before shingle arrays are moved; the
    arrays are deleted as soon as the links are known."""
    with scratch(pairs.sparkSession, "verified") as folder:
        near = written(pairs.join(signs.alias("x"), F.col("a") == F.col("x.set_key")).join(signs.alias("y"), F.col("b") == F.col("y.set_key"))
                       .where(_may_link(percent)).select("a", "b"), "near", folder)
        wanted = near.select(F.col("a").alias("set_key")).union(near.select("b")).distinct()
        chosen = sized_side(signs.join(wanted, "set_key").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
        arrays = written(texts.join(chosen, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
                         .select("text").mapInArrow(_shingle_arrays(size), "set_key long, n_shingles long, bits binary, shingles binary"), "sets", folder)
        x, y = (arrays.select(F.col("set_key").alias(key), F.col("n_shingles").alias(f"n_{key}"), F.col("bits").alias(side))
                for key, side in (("a", "left"), ("b", "right")))
        close = written(near.join(x, "a").join(y, "b").select("a", "b", "left", "right", (F.col("n_a") + F.col("n_b")).alias("size"))
                        .mapInArrow(_close(percent), "a long, b long"), "close", folder)
        both = (close.join(arrays.select(F.col("set_key").alias("a"), F.col("shingles").alias("left")), "a")
                .join(arrays.select(F.col("set_key").alias("b"), F.col("shingles").alias("right")), "b"))
        return written(both.select("a", "b", "left", "right").mapInArrow(_linked(percent), "a long, b long"), "links")


def _apart(tiles: DataFrame, links: DataFrame | None) -> DataFrame:
    """The rows of ``tiles`` (tile, member) in tiles whose members are not all
    connected yet, with the component of each."""
    if links is None:
        return tiles.withColumn("component", F.col("member"))
    grouped = (tiles.join(connected_components(links), F.col("member") == F.col("node"), "left")
               .select(*tiles.columns, F.coalesce("component", "member").alias("component")))
    mixed = grouped.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return written(grouped.join(mixed.select("tile"), "tile", "left_semi"), "apart")


def _leading_pairs(apart: DataFrame) -> DataFrame:
    """Each member with one set of another component: of those that share the
    most tiles with others in one of its tiles, the one it meets most often."""
    busy = apart.join(apart.groupBy("member").agg(F.count(F.lit(1)).alias("n_tiles")), "member")
    leaders = busy.groupBy("tile").agg(F.max(F.struct("n_tiles", "member", "component")).alias("lead"))
    met = (apart.join(leaders, "tile").where("component != lead.component")
           .groupBy("member", F.col("lead.member").alias("leader")).agg(F.count(F.lit(1)).alias("n")))
    return met.groupBy("member").agg(F.max_by("leader", F.struct("n", "leader")).alias("b")).select(F.col("member").alias("a"), "b")


def _telling(tiles: DataFrame, percent: int) -> DataFrame:
    """The rows of ``tiles`` without the largest tiles of each set: as many in
    each band as linked sets share besides one. The smallest tile that two linked
    sets share is never among them, for either set."""
    band = F.col("tile").bitwiseAND((1 << BAND_BITS) - 1)
    more = F.element_at(F.array(*(F.lit(_parts(b, percent)[2]) for b in range(len(BANDS)))), (band + 1).cast("int"))
    largest_first = Window.partitionBy("member", band).orderBy(F.desc("n"), "tile")
    sized = tiles.join(tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("n")), "tile")
    return sized.withColumn("place", F.row_number().over(largest_first)).where(F.col("place") > more).select("tile", "member")


def _different(tiles: DataFrame) -> DataFrame:
    """One of all tiles that have the same members; near copies share dozens."""
    marked = tiles.groupBy("tile").agg(F.bit_xor(F.xxhash64("member")).alias("mark"), F.count(F.lit(1)).alias("n"))
    return written(tiles.join(marked.groupBy("mark", "n").agg(F.min("tile").alias("tile")).select("tile"), "tile", "left_semi"), "tiles")


def _pairs_across(apart: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """Members (a, b) of the same tile but of different components (low, high)
    whose bitmaps allow a link, with the number of bits that differ."""
    signed = written(apart.join(signs, F.col("member") == F.col("set_key")).select("tile", "member", "component", "n_shingles", *BITMAP), "signed")
    x, y = signed.alias("x"), signed.alias("y")
    meet = (F.col("x.tile") == F.col("y.tile")) & (F.col("x.component") < F.col("y.component")) & _may_link(percent)
    return x.join(y, meet).select(F.col("x.member").alias("a"), F.col("y.member").alias("b"), F.col("x.component").alias("low"),
                                  F.col("y.component").alias("high"), _bits_apart().alias("bits"))


def _set_links(texts: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between different sets; those left out connect sets that
    the others connect already."""
    n = partitions(texts)
    members = written(
        texts.select("text").mapInArrow(_packed_tiles(size, percent, 4 * n), "bucket int, tiles binary, sets binary, counts binary")
        .repartition(n, "bucket").mapInArrow(_tile_members, "tile long, member long, leader long"), "members")
    met = written(members.select("tile", "member").union(members.select("tile", "leader")).distinct(), "met")
    tiles = _different(written(_telling(met, percent), "telling"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n_shingles", *BITMAP)).alias("first")
    signs = written(sizes.join(tiles.select(F.col("member").alias("set_key")).distinct(), "set_key", "left_semi")
                    .groupBy("set_key").agg(first).select("set_key", "first.*"), "signs")
    links = None
    for _ in range(LEADING_ROUNDS):
        found = _verified(_leading_pairs(_apart(tiles, links)), texts, signs, size, percent)
        links = found if links is None else links.union(found)
    for last in (False, True):
        pairs = _pairs_across(_apart(tiles, links), signs, percent)
        if not last:  # one pair joins two components as well as many do
            pairs = pairs.groupBy("low", "high").agg(F.min(F.struct("bits", "a", "b")).alias("pair")).select("pair.a", "pair.b")
        links = links.union(_verified(pairs.select("a", "b").distinct(), texts, signs, size, percent))
    return links


def _with_component(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row as doc_id, text_key, n_shingles, set_key, and the component of
    each set_key that is not of an empty set."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sizes = written(texts.mapInArrow(_sizes(shingle_words), "doc_id long, text_key long, n_shingles long, set_key long, "
                                     + ", ".join(f"{b} long" for b in BITMAP)), "sizes")
    full = sizes.where("n_shingles > 0")
    links = _set_links(texts, full, shingle_words, percent)
    classes = (full.groupBy("set_key").agg(F.min("doc_id").alias("low"))
               .join(connected_components(links), F.col("set_key") == F.col("node"), "left")
               .select("set_key", "low", F.coalesce("component", "set_key").alias("component")))
    return sizes, classes


def jaccard_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id,
    text; other columns are ignored).

    ``n_shingles`` is the size of the document's set and ``component_id`` the
    smallest doc_id that links lead to, its own included. Words are split at
    white space and compared with A-Z in lower case. A text with fewer than
    ``shingle_words`` words is one shingle; a null or blank text has none and
    is linked with nothing. Rows that repeat a doc_id are compared one by one;
    a row without a doc_id can link others, and has no component_id unless it
    is linked with a row that has one."""
    sizes, classes = _with_component(docs, shingle_words, percent)
    names = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = classes.join(names, "component").select("set_key", "component_id")
    return (sizes.where("n_shingles > 0").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
            .union(sizes.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def one_of_each_class(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group that
    links connect: the one with the smallest doc_id. Blank texts are linked
    with nothing and stay. Rows that agree in doc_id and text count once."""
    sizes, classes = _with_component(docs, shingle_words, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    kept = (sizes.join(classes.select("set_key", "component"), "set_key").groupBy("component").agg(F.min(row).alias("row"))
            .select("row._id", "row._key").union(sizes.where("n_shingles = 0").select("doc_id", "text_key").distinct()))
    found = docs.join(kept, (F.xxhash64("text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return found.dropDuplicates(["_key", "_id"]).select(*docs.columns)


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles overlap by 90%."""
    return jaccard_classes(read_table(spark, root, "documents"), shingle_words=3, percent=90)
