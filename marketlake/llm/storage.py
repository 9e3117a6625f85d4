"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import work_dir

# Shuffle files go once the table they led to is written. Batches for Python are
# bounded by size, since a few long texts or arrays weigh as much as thousands of
# others.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written as Parquet and read back, under the shared checkpoint
    folder or in the given ``folder``. Later steps start from the files, so that
    neither a lost executor nor a second use of the table computes it again, and
    the shuffle files that led to it are deleted."""
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else work_dir(spark, name)
    before = {key: spark.conf.get(key, None) for key in WRITE_CONF}
    for key, value in WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """How many partitions the session deals shuffled rows to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
