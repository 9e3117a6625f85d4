import random
import re

import numpy as np

from marketlake.llm.jaccard_join import (
    BAND_BITS, _packed_tiles, _parts, _telling, _tile_members, differing_bits, fine_bitmap, jaccard_classes, near_copy_classes, tile_keys,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            names[g] = min(doc_id, names.get(g, doc_id))
    return sorted(((d, len(s), names.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def classes(df):
    return sorted((tuple(r)[:3] for r in df.collect()), key=str)


def test_classes_equal_brute_force_on_mutated_copies(spark):
    random.seed(7)
    words = [f"w{i}" for i in range(300)] + ["Éa", "THE", "the"]
    rows = []
    for family in range(12):
        original = random.choices(words, k=random.choice([1, 2, 4, 12, 40, 150, 600]))
        for _ in range(12):
            copy = [random.choice(words) if random.random() < random.choice([0, .004, .02, .08]) else w for w in original]
            rows.append((len(rows) * 7 % 1009, random.choice([" ", "\n", "\t "]).join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (None, rows[0][1]), (5, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_shingles", "1 AS component")
    for size, percent in ((3, 90), (5, 80)):
        assert classes(jaccard_classes(docs, size, percent)) == by_brute_force(rows, size, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_classes(docs).collect() == []


def test_corpus_classes_equal_brute_force(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    assert classes(near_copy_classes(spark, small_root)) == by_brute_force(rows, 3, 90)


def test_bitmaps_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    for size in (1, 60, 700, 5000):
        x = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        y = np.unique(np.r_[x[size // 5:], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64)])
        different = len(np.setxor1d(x, y))
        assert 0.7 * different <= differing_bits(fine_bitmap(x), fine_bitmap(y)) <= different


def test_linked_sets_share_a_tile_that_neither_leaves():
    rng = np.random.default_rng(6)
    for percent in (50, 60, 75, 80, 90):
        for size in range(5, 60):
            for more in range(size + 1, size * 100 // percent + 1):
                large = np.sort(rng.integers(0, 1 << 63, more, dtype=np.uint64))
                small = np.sort(rng.permutation(large)[:size])
                shared = np.intersect1d(tile_keys(small, percent), tile_keys(large, percent))
                bands, times = np.unique(shared & np.uint64((1 << BAND_BITS) - 1), return_counts=True)
                assert any(n > _parts(int(band), percent)[2] for band, n in zip(bands, times)), (percent, size, more)


def test_unrelated_texts_with_a_common_passage_meet_in_no_tile(spark):
    """Texts that share a tenth of their words, in numbers that would make many pairs."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    rows = [(i, " ".join([*passage, *(f"w{rng.randrange(10**9)}" for _ in range(540))])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    members = docs.select("text").mapInArrow(_packed_tiles(5, 80, 8), "bucket int, tiles binary, sets binary, counts binary").repartition(4, "bucket").mapInArrow(
        _tile_members, "tile long, member long, leader long")
    met = members.select("tile", "member").union(members.select("tile", "leader")).distinct().cache()
    assert met.count() > 0
    assert _telling(met, 80).count() < met.count() / 10
    met.unpersist()
