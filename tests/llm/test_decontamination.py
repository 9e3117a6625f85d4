import random
from collections import Counter

import pytest

from marketlake.llm import decontamination
from marketlake.llm.decontamination import benchmark_matches, without_benchmark


def weighted_similarity(x, y, held_by):
    """Of a window x and an item y. What only x has weighs at most as much as
    what it lacks does on average."""
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (x, y))
    weigh = lambda c: sum(n / held_by.get(s, 1) for s, n in c.items())
    lacking = y - x
    most = weigh(lacking) / lacking.total() if lacking else 0
    return weigh(x & y) / (weigh(y) + sum(n * min(most, 1 / held_by.get(s, 1)) for s, n in (x - y).items()))


@pytest.fixture(scope="module")
def tables():
    random.seed(11)
    words = [f"w{i}" for i in range(400)]
    stock = random.choices(words, k=9)
    items = [random.choices(words, k=random.randrange(14, 60)) + (stock if i % 3 else []) for i in range(30)]
    docs = []
    for doc_id in range(280):
        text = random.choices(words, k=random.randrange(120))
        if doc_id % 4 == 0:
            part = list(random.choice(items))
            if doc_id % 8 == 0:
                part[random.randrange(len(part))] = "changed"
            at = random.randrange(len(text) + 1)
            text[at:at] = part
        docs.append(text)
    return docs, items


def test_matches_equal_brute_force(spark, tables):
    docs, items = tables
    held_by = Counter(s for item in items for s in {tuple(item[i:i + 5]) for i in range(len(item) - 4)})
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if any(weighted_similarity(doc[at:at + len(item)], item, held_by) >= 0.8
                       for at in range(max(1, len(doc) - 4)))}
    assert len(expected) > 40
    left = spark.createDataFrame([(d, " ".join(doc).upper()) for d, doc in enumerate(docs)] + [(None, None), (1000, ""), (1001, "w1 w2")],
                                 "doc_id long, text string").selectExpr("*", "7 AS item_id")
    right = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(None, "a b c d e"), (99, None), (98, "w1")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(left, right).collect()} == expected
    kept = without_benchmark(left, right)
    assert kept.columns == left.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        [d for d in range(len(docs)) if d not in {x for x, _ in expected}] + [None, 1000, 1001])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, items).count() == 0
    assert without_benchmark(docs, items).count() == 1
    assert benchmark_matches(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_repeated_items_and_blocks(spark, monkeypatch):
    stock, own = ([f"{c}{i}" for i in range(54)] for c in "so")
    items = [(1, " ".join(own)), (2, " ".join(own).upper())] + [(i, " ".join([f"x{i}"] + stock)) for i in range(3, 9)]
    copies = [own, [*own], ["x5"] + stock]
    copies[1][25] = copies[2][25] = "changed"
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    found = [(r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_matches(docs, benchmark).collect()]
    assert {f[:2] for f in found} == {(0, 1), (0, 2), (1, 1), (1, 2), (2, 5)}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    assert sorted(found) == sorted((r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_matches(docs, benchmark).collect())
