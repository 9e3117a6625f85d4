"""From raw documents to training shards, one stage after another.

Every stage takes (spark, docs, root): the documents that the stage before it
kept, and the folder with the tables it needs besides. All but the last return
documents; the last one places them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontamination import without_benchmark
from marketlake.llm.jaccard_join import one_of_each_class
from marketlake.llm.mixing import mixed
from marketlake.llm.quality import good_documents
from marketlake.llm.sharding import shard_documents
from marketlake.llm.storage import written
from marketlake.tables import read_table

SOURCE_WEIGHTS = [5, 2, 1]
N_SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    return good_documents(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word
    shingles."""
    return one_of_each_class(docs, shingle_words=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixed(docs, SOURCE_WEIGHTS)


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the mix to shards of equal length, copies of a text together."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``. What a stage keeps is written
    to the shared folder, and the next one starts from there."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
