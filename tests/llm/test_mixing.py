import random

import pytest

from marketlake.llm import mixing


def expected_targets(sizes, weights, volume=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = volume * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in names if s not in full) if len(full) < len(names) else 0
        over = {s for s in names if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 20)  # three levels of the tree
    random.seed(5)
    rows = [(i, "word " * random.randrange(40), random.choice(["a", "a", "a", "b", "É", "c", None])) for i in range(3000)]
    rows += [(None, "x y", "a"), (7, None, "a"), (8, "same row", "b"), (8, "same row", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS share")
    plan = mixing.copies(docs, [5, 2, 1]).collect()
    assert sum(r.n_rows for r in plan) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = expected_targets(sizes, [5, 2, 1])
    for source, target in targets.items():
        own = [r for r in plan if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.n_rows * r.n_copies for r in own) - target) <= 40
    assert max(r.n_copies for r in plan) <= 2
    again = mixing.copies(docs.repartition(3), [5, 2, 1]).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    mix = mixing.mixed(docs, [5, 2, 1])
    assert mix.columns == docs.columns and mix.count() == sum(r.n_rows * r.n_copies for r in plan)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.copies(docs, [1]).count() == 0 and mixing.mixed(docs, [1]).count() == 0
