import random
import zlib
from collections import Counter, defaultdict

from marketlake.llm.sharding import shard_documents


def test_shards_are_even_and_hold_copies_together(spark):
    random.seed(9)
    texts = [f"text {i}" for i in range(600)] + [f"copy É {i}" for i in range(60) for _ in range(5)] + ["hot"] * 400 + [None, None, ""]
    random.shuffle(texts)
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS link", "3 AS size")
    out = shard_documents(docs, 8).collect()
    assert len(out) == len(rows)
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    text_of = dict(rows)
    shards = defaultdict(set)
    for r in out:
        if r.doc_id is not None:
            text = text_of[r.doc_id]
            assert (r.size, r.text_crc32) == (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
            shards[text].add(r.shard)
    split = [t for t, s in shards.items() if t and t.startswith("copy") and len(s) > 1]
    assert len(split) <= 8
    assert len(shards["hot"]) <= 6


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, text string")
    assert sorted(r.shard for r in shard_documents(docs, 8).collect()) == [0, 1, 2]
    assert shard_documents(docs.limit(0), 8).count() == 0
