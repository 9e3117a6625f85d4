"""Quality scores of documents by a quadratic discriminant.

Each text is described by a few statistics of its words, both over the whole
text and in its worst stretch of 16 words, so that a junk paragraph shows in a
long document. Each class of labelled documents gets the mean and covariance
of the transformed statistics; a covariance is shrunk towards that of both
classes together. The score grows with the difference of the two log
densities, whose Mahalanobis terms come from Cholesky factors made once.

The moments of the classes are summed by Spark over all labelled rows, so
nothing but a few hundred sums reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import written
from marketlake.llm.words import IS_SPACE, column_bytes, hashed_words, slices, word_spans
from marketlake.tables import read_table

STRETCH = 16
# Share of the joint covariance in that of each class.
SHRINKAGE = 0.02

_BYTE = np.arange(256)
UPPER = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
DIGIT = (_BYTE >= ord("0")) & (_BYTE <= ord("9"))
LETTER = UPPER | (_BYTE >= ord("a")) & (_BYTE <= ord("z")) | (_BYTE >= 128)
# Full stops and commas belong to sentences; in a short one they weigh much.
SYMBOL = ~(LETTER | DIGIT | IS_SPACE | np.isin(_BYTE, [ord("."), ord(",")]))
N_STATISTICS = 10


def statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for every text; zeros for one without
    words."""
    data, bounds = column_bytes(column)
    out = np.zeros((len(column), N_STATISTICS))
    starts, ends, firsts = word_spans(data, bounds)
    if not len(starts):
        return out
    words, _ = hashed_words(column)

    def per_word(kind: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(kind[data])]
        return total[ends] - total[starts]

    length = ends - starts
    letters, upper = per_word(LETTER), per_word(UPPER)
    first_of_text = np.zeros(len(starts) + 1, bool)
    first_of_text[firsts] = True
    marks = np.c_[
        per_word(SYMBOL) / length,
        (upper == letters) & (letters > 1),
        np.r_[False, words[1:] == words[:-1]] & ~first_of_text[:-1],
        (letters == 0) & (per_word(DIGIT) == 0),
    ].astype(float)

    full = np.flatnonzero(np.diff(firsts))
    first, count = firsts[full], np.diff(firsts)[full]
    mean = np.add.reduceat(marks, first) / count[:, None]
    place = np.arange(len(starts)) - np.repeat(first, count)
    cuts = np.flatnonzero(place % STRETCH == 0)
    stretch = np.add.reduceat(marks, cuts) / STRETCH
    worst = np.maximum.reduceat(stretch, np.searchsorted(cuts, first))
    mean_length = np.add.reduceat(length, first) / count
    shares = np.c_[mean, worst]
    out[full] = np.c_[np.log1p(count), np.arcsin(np.sqrt(np.clip(shares, 0, 1))), np.log1p(np.minimum(mean_length, 40))]
    return out


def _described(batches):
    for batch in slices(batches):
        rows = statistics(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r.tobytes() for r in rows], pa.binary())],
                                         ["doc_id", "statistics"])


def _moments(batches):
    """Sums of 1, x and x x' for each class, one value a row."""
    n = N_STATISTICS + 1
    total = np.zeros((2, n, n))
    for batch in batches:
        if batch.num_rows:
            x = np.c_[np.ones(batch.num_rows), [np.frombuffer(r.as_buffer()) for r in batch["statistics"]]]
            good = np.asarray(batch["good"])
            for label in (0, 1):
                own = x[good == label]
                total[label] += own.T @ own
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


class Discriminant:
    """Two Gaussian classes; higher scores mean that class 1 is likelier."""

    def __init__(self, moments: np.ndarray, shrinkage: float = SHRINKAGE):
        joint = moments.sum(0)
        self.known = bool(joint[0, 0])
        if not self.known:
            return
        common = self._covariance(joint) + 1e-4 * np.eye(N_STATISTICS)
        self.classes = []
        for own in moments:
            # A class with few or no labels leans on the joint moments.
            count = own[0, 0]
            mean = own[0, 1:] / count if count else joint[0, 1:] / joint[0, 0]
            weight = max(shrinkage, N_STATISTICS / (count + N_STATISTICS))
            covariance = (1 - weight) * self._covariance(own) + weight * common if count else common
            factor = np.linalg.cholesky(covariance)
            prior = np.log((count + 1) / (joint[0, 0] + 2))
            self.classes.append((mean, np.linalg.inv(factor), prior - np.log(np.diag(factor)).sum()))

    @staticmethod
    def _covariance(m: np.ndarray) -> np.ndarray:
        mean = m[0, 1:] / m[0, 0]
        return m[1:, 1:] / m[0, 0] - np.outer(mean, mean)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if not self.known:
            return np.full(len(rows), 0.5)
        low, high = (base - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(1) for mean, inverse, base in self.classes)
        gap = high - low
        return 0.5 + 0.5 * gap / (10 + np.abs(gap))  # keeps the order of very likely and unlikely rows


def describe(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").mapInArrow(_described, "doc_id long, statistics binary")


def fit(described: DataFrame, labels: DataFrame) -> Discriminant:
    """A discriminant from the documents that ``labels`` (doc_id, good: 0 or 1)
    marks; rows with a null in either column are left out."""
    known = described.join(labels.where("good in (0, 1)").select("doc_id", F.col("good").cast("int").alias("good")), "doc_id")
    sums = known.select("statistics", "good").mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value"))
    moments = np.zeros(2 * (N_STATISTICS + 1) ** 2)
    for place, value in sums.collect():
        moments[place] = value
    return Discriminant(moments.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1))


def _scored(model: Discriminant) -> Callable:
    def run(batches):
        for batch in batches:
            rows = np.array([np.frombuffer(r.as_buffer()) for r in batch["statistics"]]).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(rows))], ["doc_id", "score"])
    return run


def _good(model: Discriminant) -> Callable:
    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(model.scores(statistics(batch["text"])) >= 0.5))
    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text; other columns
    are ignored), from 0 to 1; at 0.5 and above the document is likelier good.

    Null and blank texts are scored like any other, as texts without words.
    Without any labels every score is 0.5."""
    described = written(describe(docs), "statistics")
    return described.mapInArrow(_scored(fit(described, labels)), "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that score 0.5 or more."""
    return docs.mapInArrow(_good(fit(describe(docs), labels)), docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents. A third of them, by a hash of the id,
    is held out: their labels are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    scores = quality_scores(read_table(spark, root, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
