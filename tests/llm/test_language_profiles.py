import random
import re
from collections import Counter

import numpy as np

from marketlake.llm.language_profiles import distance, judged_texts, running_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def by_brute_force(text):
    words = WORD.findall(text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {g for g, n in Counter(grams).items() if n > 1}
    covered = {i + step for i, g in enumerate(grams) if g in often for step in range(3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_equal_brute_force(spark):
    random.seed(3)
    pieces = ["a", "b", "é", "词", "#x", "<p>", "the", "\U0001f600", "A", "5%"]
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c a b c", "x\nx\nx \n\nx", "a\x0bb\x85c d", "word " * 200, "é\n" * 60]
    texts += ["".join(random.choice(pieces) + random.choice([" ", "\n", "\t ", "\r\n"]) for _ in range(random.choice([3, 30, 90, 400]))) for _ in range(60)]
    rows = [(None if i == 4 else i % 50, text, random.choice(["en", None])) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS kept", "2 AS weight")
    found = [(r.doc_id, *(r[c] for c in COUNTS)) for r in judged_texts(docs).collect()]
    assert sorted(found, key=str) == sorted(((i, *by_brute_force(text)) for i, text, _ in rows), key=str)


def test_text_longer_than_a_slice(spark):
    text = "\n".join(f"line {i % 40_000} of many" for i in range(120_000)) + "\n" + "long line " * 250_000
    row = judged_texts(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).first()
    assert tuple(row[c] for c in COUNTS) == by_brute_force(text)


def test_running_text_stays_and_other_text_goes(spark):
    random.seed(5)
    common = {"en": "the of and to in is that it was for".split(), "de": "der die und in den von zu das mit sich".split()}

    def prose(lang):
        return " ".join(random.choice(common[lang]) if random.random() < 0.5 else "".join(random.choices("etaoinshrdlu", k=6)) for _ in range(300))

    # Made up for the test: a dump of keys, and a table of numbers labelled as English.
    dump = " ".join("".join(random.choices("0123456789ABCDEF", k=12)) for _ in range(300))
    table = " ".join(f"{random.random():.6f}" for _ in range(300))
    rows = [(i, prose("en" if i % 2 else "de"), None if i % 5 == 0 else "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, dump, None), (101, table, "en"), (102, "Too short to tell 123", "en")]
    kept = {r.doc_id for r in judged_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(60))


def test_empty_table(spark):
    assert judged_texts(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_distance_by_hand():
    assert np.allclose(distance(np.array([[2, 2], [0, 4], [0, 0]]), np.array([1, 1])), [0, 0.558, 0.707], atol=1e-3)


def test_corpus_verdicts_agree_with_its_labels(spark, small_root):
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    judged = running_texts(spark, small_root).where("not base_failed").join(labels, "doc_id")
    good, bad = (judged.where(f"quality = {q}").selectExpr("avg(int(kept))").first()[0] for q in (1, 0))
    assert good > 0.98 and bad < 0.2
