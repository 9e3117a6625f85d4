import hashlib
import random

from marketlake.llm.secret_scan import candidates, find_secrets


def test_held_out_findings(spark):
    random.seed(4)
    words = ["the", "then", "house", "water", "stone", "mountain", "river", "and", "with"]
    rows, labels, secrets = [], [], set()
    for doc_id in range(600):
        # Keys and long words are made up for the test.
        secret = doc_id % 3 == 0
        value = "".join(random.choices("0123456789abcdef", k=40)) if secret else "".join(random.choices(words, k=6))
        text = " ".join(random.choices(words, k=20)) + (f' key = "{value}" ' if secret or doc_id % 6 == 1 else f" {value} ") + "the end"
        rows.append((doc_id, text, f"src{doc_id % 5}"))
        if doc_id % 2:
            labels.append((doc_id, value, secret))
        if secret:
            secrets.add((doc_id, hashlib.sha256(value.encode()).hexdigest()))
    rows += [(None, None, None), (1000, "", "x"), (1001, "short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS value", "2 AS label")
    known = spark.createDataFrame(labels, "doc_id long, value string, is_secret boolean")
    found = {(r.doc_id, r.value_sha256) for r in find_secrets(docs, known).collect()}
    assert len(found & secrets) >= 0.98 * len(secrets) and len(found - secrets) <= 4
    assert find_secrets(docs, known.limit(0)).where("probability is null").count() >= 600
    assert find_secrets(docs.limit(0), known).count() == 0


def test_long_words_are_in_the_dictionary(spark):
    # The key is made up for the test.
    texts = ["The mountain has a waterfall, and every waterfall a mountain."] * 5 + ["see mountain-waterfall-mountain", "see 7c72db563d7f6e50cec00950f7bab1f2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'web' AS source")
    covered = {r.doc_id: r.coverage for r in candidates(docs).collect()}
    assert covered[5] > 0.9 and covered[6] == 0
