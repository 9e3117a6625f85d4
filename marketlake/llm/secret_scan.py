"""Finding leaked secrets, with a random forest that rejects false positives.

Every long token that mixes characters like a key is a candidate. The forest
decides by its length, by how unlikely its character transitions are in the
corpus, by how much of it common words cover, by where the document came from,
and by the words around it. It is trained on findings that people have
labelled. Transitions and words are counted over all texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import written
from marketlake.llm.words import column_bytes, slices

CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{16,}")
# The commonest words make up the dictionary.
DICTIONARY_WORDS = 10_000
WORD = r"(?<![\p{L}\p{N}])[a-z]{3,}+(?![\p{L}\p{N}])"
# Labelled findings that the forest is trained on at most.
TRAINING_ROWS = 50_000
FEATURES = ["length", "surprise", "classes", "coverage", "digits", "quoted", "assigned", "before", "after", "path"]

# Letters in either case are 1-26, digits 27, other characters 0.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[48:58] = 27
_PAIRS = 28 * 28


def _counts(batches):
    """How often each pair of characters occurs."""
    total = np.zeros(_PAIRS, np.int64)
    for batch in slices(batches):
        code = _CODE[column_bytes(batch["text"])[0]]
        total += np.bincount(code[:-1] * 28 + code[1:], minlength=_PAIRS) if len(code) else 0
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "n"])


def corpus_statistics(docs: DataFrame) -> tuple[np.ndarray, dict[int, frozenset[str]]]:
    """Negative log probability of each transition, and the dictionary: words by
    their length, the longest first."""
    pairs = np.ones((28, 28))
    for place, n in docs.select("text").mapInArrow(_counts, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        pairs[divmod(place, 28)] += n
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").count()
    common = [r.word for r in words.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]
    sizes = sorted({len(word) for word in common}, reverse=True)
    return -np.log(pairs / pairs.sum(1, keepdims=True)), {n: frozenset(w for w in common if len(w) == n) for n in sizes}


def _covered(value: str, dictionary: dict[int, frozenset[str]]) -> float:
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n, words in dictionary.items() if value[at:at + n] in words), 0)
        covered, at = covered + size, at + (size or 1)
    return covered / len(value)


def describe(text: str, start: int, end: int, source: str | None, surprise: np.ndarray, dictionary: dict[int, frozenset[str]]) -> list[float]:
    """The features of the candidate at start..end of a text."""
    value, left, right = text[start:end], text[max(0, start - 40):start], text[end:end + 40]
    code = _CODE[np.frombuffer(value.encode(), np.uint8)]
    before = re.findall(r"\w+", left.lower())
    after = re.findall(r"\w+", right.lower())
    bucket = lambda word, n: zlib.crc32(word.encode()) % n
    kinds = np.where(code == 0, 0, np.where(code == 27, 1, 2))
    return [math.log(len(value)), float(surprise[code[:-1], code[1:]].mean()), float((np.diff(kinds) != 0).mean()),
            _covered(value, dictionary), float((code == 27).mean()), float(left[-1:] in "\"'`" and left != ""),
            float(re.search(r"[=:]\s*[\"'`]?$", left) is not None), float(bucket(before[-1], 64) if before else -1),
            float(bucket(after[0], 64) if after else -1), float(bucket(source or "", 16))]


def _found(surprise: np.ndarray, dictionary: dict[int, frozenset[str]]) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("value", pa.string()), *((f, pa.float64()) for f in FEATURES)])

    def run(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text, source in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "source"))):
                for match in CANDIDATE.finditer(text or ""):
                    rows.append((doc_id, match.start(), match[0], *describe(text, *match.span(), source, surprise, dictionary)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    return run


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text, source) with its features."""
    return written(docs.select("doc_id", "text", "source").mapInArrow(
        _found(*corpus_statistics(docs)), "doc_id long, start long, value string, " + ", ".join(f"{f} double" for f in FEATURES)), "candidates")


def find_secrets(docs: DataFrame, labelled: DataFrame, trees: int = 40) -> DataFrame:
    """(doc_id, start, value_sha256, probability) for each candidate in
    ``docs`` that is likelier a secret than not. The secret itself is not
    repeated; ``start`` counts characters from 0.

    ``labelled`` (doc_id, value, is_secret) holds judged findings of these
    documents; at least one of each kind is needed, else every candidate is
    returned, with a null probability. Null and empty texts hold nothing."""
    found = candidates(docs)
    judged = labelled.where("is_secret is not null").select("doc_id", "value", F.col("is_secret").cast("double").alias("label")).dropDuplicates(["doc_id", "value"])
    known = written(found.join(judged, ["doc_id", "value"]).orderBy(F.xxhash64("doc_id", "start")).limit(TRAINING_ROWS), "findings")
    result = ["doc_id", "start", F.sha2("value", 256).alias("value_sha256")]
    if known.select("label").distinct().count() < 2:
        return found.select(*result, F.lit(None).cast("double").alias("probability"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1, maxBins=64)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)
    return (model.transform(found).withColumn("chance", vector_to_array("probability")[1]).where("chance >= 0.5")
            .select(*result, F.col("chance").alias("probability")))
