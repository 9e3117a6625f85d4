"""Spark session settings and shared work folders.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be shared storage (HDFS,
S3, a mounted volume) so that a lost executor's work can be recomputed or
re-read by any other executor. Only a local-mode session without that
setting gets a private scratch folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC everywhere, adaptive execution for
# runtime partition coalescing and skew splitting, ANSI arithmetic so that a
# decimal overflow fails loudly instead of turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[*]", app_name: str = "marketlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the session-level settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; a local-mode session without one gets a fresh
    scratch folder of its own. A cluster session without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    # Setting the folder again would nest a new one in it.
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the checkpoint root for intermediate tables, deleted
    when the block ends. What leaves the block must not read from it."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
