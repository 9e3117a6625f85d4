"""Quality rules from how far a text's character and word mix is from its
language.

Every language of the corpus gets a reference: how its texts divide over
character classes, and over its commonest words and all others. A document
whose own histograms are far from those of every language, by Jensen-Shannon
distance (0: equal, 1: nothing shared), isn't running text: tables, key dumps,
word lists, markup. Histograms of short texts say little, so each comparison has
a least length, below which it lets a document pass.

The references count whole texts of the whole corpus. Each document weighs the
same in them, whatever its length, and weights are integers, so that a rerun on
other partitions gives the same numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.words import (
    BYTE_BASE, BYTE_VALUES, IS_SPACE, SLICE_BYTES, column_bytes, hashed_words, mix, run_sums, slices, windows, word_spans,
)
from marketlake.tables import read_table

COMMON_WORDS = 100
# A column with more values than this does not hold languages; the commonest count.
MAX_LANGUAGES = 500
# What a document adds to the reference of its language, over all its words or characters.
WEIGHT = 1_000_000
# Distinct words that a task holds before it passes them on.
HELD_WORDS = 500_000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _character_classes() -> np.ndarray:
    """A class for every first byte of a character: vowels, other letters and
    capitals, digits, white space, punctuation of sentences, brackets and
    quotes, other ASCII, and blocks of other scripts by their first byte. Bytes
    that continue a character have none (255)."""
    classes = np.full(256, 7, np.uint8)
    for number, characters in enumerate((b"aeiou", b"bcdfghjklmnpqrstvwxyz", bytes(range(65, 91)), b"0123456789",
                                         b" \t\n\v\f\r", b".,;:!?-", b"'\"()")):
        classes[list(characters)] = number
    classes[0x80:0xC0] = 255
    for number, first in enumerate((0xC0, 0xC3, 0xC4, 0xD0, 0xE0, 0xF0), 8):
        classes[first:] = number
    return classes


CLASSES = _character_classes()
N_CLASSES = 14


@dataclass(frozen=True)
class Limits:
    """The farthest distances that pass, and the least lengths to look at."""
    characters: float = 0.25
    words: float = 0.55
    min_characters: int = 300
    min_words: int = 50
    max_repeat_percent: int = 50


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    filled = bounds[1:] > bounds[:-1]
    out = np.zeros(len(bounds) - 1, np.int64)
    if filled.any():
        out[filled] = np.add.reduceat(flags, bounds[:-1][filled], dtype=np.int64)
    return out


def _line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal keys for equal lines; long stretches are summed piece by piece."""
    keys = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + SLICE_BYTES, side="right")))
        if ends[low] - origin > SLICE_BYTES:
            digest = hashlib.blake2b(data[origin:ends[low]].tobytes(), digest_size=8).digest()
            keys[low] = np.frombuffer(digest, np.uint64)[0]
        else:
            keys[low:high] = run_sums(BYTE_VALUES[data[origin:ends[high - 1]]], starts[low:high] - origin, ends[low:high] - origin, BYTE_BASE)
        low = high
    return mix(keys + (ends - starts).astype(np.uint64))


def _repeats(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key, whether its owner has it more than once, and whether it
    is not the first such one."""
    own = mix(keys ^ mix(owners.astype(np.uint64)))
    _, first, inverse, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(own), bool)
    later[first] = False
    return counts[inverse] > 1, later


def repeated_lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.r_[bounds[:-1], breaks + 1], kind="stable")
    ends = np.sort(np.r_[bounds[1:], breaks], kind="stable")
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    owners = np.searchsorted(bounds, starts, side="right") - 1
    _, later = _repeats(owners, _line_keys(data, starts, ends))
    return np.bincount(owners[later], minlength=len(bounds) - 1)


def repeated_words(words: np.ndarray, firsts: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, its words inside windows of ``size`` words that the text holds
    more than once."""
    grams = windows(words, size)
    owners = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    whole = np.flatnonzero(owners[:len(grams)] == owners[size - 1:])
    twice, _ = _repeats(owners[whole], grams[whole])
    covered = np.zeros(len(words), bool)
    for step in range(size):
        covered[whole[twice] + step] = True
    return np.bincount(owners[covered], minlength=len(firsts) - 1)


def class_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts by character classes."""
    classes = CLASSES[data]
    return np.stack([per_text(classes == c, bounds) for c in range(N_CLASSES)], axis=1)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of every row of ``counts`` from ``reference``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(spread.sum(axis=1) / 2, 0, 1))


@dataclass(frozen=True)
class Language:
    """Reference of one language: weights of the character classes, hashes of
    its commonest words in order, their weights, and that of all other words."""
    classes: np.ndarray
    words: np.ndarray
    weights: np.ndarray


def _weights(min_words: int) -> Callable:
    """Per language, kind ('class' or 'word') and item, what the documents of a
    task add to the reference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        size = 0

        def emptied():
            for lang, (classes, keys, sums) in held.items():
                items = np.r_[np.arange(N_CLASSES), keys.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(items), pa.string()), pa.array(np.arange(len(items)) >= N_CLASSES), pa.array(items),
                     pa.array(np.r_[classes, sums])], ["lang", "is_word", "item", "weight"])
            held.clear()

        for batch in slices(batches):
            words, firsts = hashed_words(batch["text"], lower=True)
            lengths = np.diff(firsts)
            classes = class_counts(*column_bytes(batch["text"]))
            langs = np.array(batch["lang"].to_pylist(), object)
            usable = (lengths >= min_words) & np.asarray(batch["lang"].is_valid())
            for lang in set(langs[usable]):
                own = np.flatnonzero(usable & (langs == lang))
                share = WEIGHT * classes[own] // np.maximum(classes[own].sum(axis=1, keepdims=True), 1)
                inside = np.concatenate([np.arange(firsts[i], firsts[i + 1]) for i in own])
                before = held.get(lang, (0, np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                keys, place = np.unique(np.r_[before[1], words[inside]], return_inverse=True)
                added = np.r_[before[2], np.repeat(WEIGHT // lengths[own], lengths[own])]
                sums = np.zeros(len(keys), np.int64)
                np.add.at(sums, place, added)
                held[lang] = (before[0] + share.sum(axis=0), keys, sums)
            size = sum(len(keys) for _, keys, _ in held.values())
            if size > HELD_WORDS:
                yield from emptied()
        yield from emptied()
    return run


def language_references(docs: DataFrame, min_words: int = 50) -> list[Language]:
    """References of the languages of ``docs`` (text, lang) that have a text of
    at least ``min_words`` words. Only ``COMMON_WORDS`` words a language reach
    the driver."""
    weights = (docs.select("lang", "text").mapInArrow(_weights(min_words), "lang string, is_word boolean, item long, weight long")
               .groupBy("lang", "is_word", "item").agg(F.sum("weight").alias("weight")))
    by_weight = Window.partitionBy("lang", "is_word").orderBy(F.desc("weight"), "item")
    top = weights.withColumn("place", F.row_number().over(by_weight)).where(F.col("place") <= COMMON_WORDS)
    rows = top.collect()
    total = {}
    for r in rows:
        total[r.lang] = total.get(r.lang, 0) + (0 if r.is_word else r.weight)
    languages = []
    for lang in sorted(total, key=lambda name: (-total[name], name))[:MAX_LANGUAGES]:
        classes = np.zeros(N_CLASSES, np.int64)
        for r in rows:
            if r.lang == lang and not r.is_word:
                classes[r.item] = r.weight
        common = sorted((np.uint64(r.item % (1 << 64)), r.weight) for r in rows if r.lang == lang and r.is_word)
        known = np.array([weight for _, weight in common], np.int64)
        languages.append(Language(classes, np.array([item for item, _ in common], np.uint64), np.r_[known, max(0, classes.sum() - known.sum())]))
    return languages


def _nearest(languages: list[Language], classes: np.ndarray, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each text from the language whose words are nearest: of its
    characters, and of its words."""
    owners = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    best = np.full((2, len(firsts) - 1), np.inf)
    for language in languages:
        n = len(language.words)
        place = np.minimum(np.searchsorted(language.words, words), n - 1)
        place = np.where(language.words[place] == words, place, n)
        counts = np.bincount(owners * (n + 1) + place, minlength=(len(firsts) - 1) * (n + 1)).reshape(-1, n + 1)
        found = np.stack([distance(classes, language.classes), distance(counts, language.weights)])
        best = np.where(found[1] < best[1], found, best)
    return best[0], best[1]


def _judged(languages: list[Language], limits: Limits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = column_bytes(batch["text"])
            if not len(data):
                bounds = np.zeros(len(batch) + 1, np.int64)
            words, firsts = hashed_words(batch["text"])
            n_words = np.diff(firsts)
            n_repeats = repeated_words(words, firsts)
            failed = (n_words < limits.min_words) | (100 * n_repeats > limits.max_repeat_percent * n_words)
            first_bytes = (data & 0xC0) != 0x80
            classes = class_counts(data, bounds)
            far = np.full((2, len(batch)), np.nan)
            long_enough = np.flatnonzero(n_words >= limits.min_words)
            if len(long_enough) and languages:
                lowered, _ = hashed_words(batch["text"].take(pa.array(long_enough)), lower=True)
                far[:, long_enough] = _nearest(languages, classes[long_enough], lowered, np.r_[0, np.cumsum(n_words[long_enough])])
            strange = (((classes.sum(axis=1) >= limits.min_characters) & (far[0] > limits.characters)) | (far[1] > limits.words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x) for x in (
                    n_words, per_text(first_bytes & ~IS_SPACE[data], bounds), per_text(SYMBOLS[data], bounds),
                    repeated_lines(data, bounds, word_spans(data, bounds)[0]), n_repeats, failed, ~failed & ~strange)),
                 *(pa.array(x, from_pandas=True) for x in far)],
                ["doc_id", *OUTPUT])
    return run


OUTPUT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]


def judged_texts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang; other columns are
    ignored): counts of words, their characters, symbols, repeated lines and
    words in repeated three-word windows, whether these alone fail the document,
    and whether it is kept.

    A document is kept if it has ``min_words`` words, at most
    ``max_repeat_percent`` of them in repeated windows, and is near a language
    of the corpus. ``lang`` only says which reference a text adds to: documents
    with a null or wrong one are compared with all languages like any other. A
    null text has no words and fails, as does an empty one; its distances are
    null. If no text has a language, only the counts decide."""
    languages = language_references(docs, limits.min_words)
    kinds = ["long"] * 5 + ["boolean"] * 2 + ["double"] * 2
    return docs.select("doc_id", "text").mapInArrow(
        _judged(languages, limits), ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}",
                                               *(f"{name} {kind}" for name, kind in zip(OUTPUT, kinds))]))


def running_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with those marked that are running text of a language."""
    return judged_texts(read_table(spark, root, "documents"))
