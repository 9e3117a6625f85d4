import hashlib
import random
import re
from collections import Counter

from marketlake.llm.repeated_spans import unrepeated_words, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(rows, window):
    texts = [(d, WORD.findall(t or "")) for d, t in rows]
    times = Counter(tuple(w[i:i + window]) for _, w in texts for i in range(len(w) - window + 1))
    out = []
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - window + 1) if times[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_repeats_equal_brute_force(spark):
    random.seed(3)
    words = ["a", "b", "É", "dog", "Dog"] + [f"w{i}" for i in range(40)]
    passages = [random.choices(words, k=k) for k in (7, 8, 9, 15, 30, 60)]
    rows = []
    for doc_id in range(150):
        text = []
        for _ in range(random.randrange(5)):
            text += random.choices(words, k=random.randrange(12)) + random.choice(passages)[random.randrange(3):]
        rows.append((doc_id, " ".join(text)))
    rows += [(1, None), (None, ""), (900, "x " * 30), (901, "y " * 8), (902, "z " * 9), (None, rows[5][1]), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept", "0 AS text_key")
    for window in (8, 9):
        assert sorted(map(tuple, without_repeats(docs, window).collect()), key=str) == by_brute_force(rows, window)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_short_text_over_many_partitions(spark):
    text = " ".join(f"w{i}" for i in range(40))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), 35).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [tuple(r) for r in found] == [(1, 40, 0, text)]


def test_corpus_equals_brute_force(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(d, n, m, hashlib.sha256(t.encode()).hexdigest()) for d, n, m, t in by_brute_force(rows, 35)]
    assert sorted(map(tuple, unrepeated_words(spark, small_root).collect()), key=str) == sorted(expected, key=str)
