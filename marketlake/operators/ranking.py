"""Row numbers within groups without sending a group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` puts every row of
a group into one task; one group holding a third of the rows would then
hold a third of the work. Here the rows are range-partitioned on (g, k)
instead, so a large group spans many partitions. Each partition is sorted,
a row's place inside its partition comes from
``monotonically_increasing_id`` (which counts rows in partition order), and
the rows of the same group in earlier partitions are added from a small
per-(group, partition) count table.

The order keys must be unique within a group, so the numbering is a total
order. The tagged rows are checkpointed to the shared checkpoint folder
before they are used twice (for the counts and for the numbering): range
bounds are sampled per exchange, so two separate exchanges of the same rows
could cut the ranges differently, while the checkpointed copy is one fixed
partitioning that also survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root


def rank_within(df: DataFrame, group_by: list[str], order_by: list, name: str = "rank",
                num_partitions: int | None = None, size_name: str | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based place of each row within its group,
    by the ``order_by`` columns (Column expressions or names; use
    ``F.col(c).desc()`` for descending). An empty ``group_by`` ranks the
    whole frame. With ``size_name``, the number of rows of the group is
    added as well, from the same small count table."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(g) for g in group_by] + order_cols
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    checkpoint_root(df.sparkSession)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    group_cols = list(group_by)
    counts = tagged.groupBy(*group_cols, "_pid").agg(F.min("_mid").alias("_first_mid"),
                                                     F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(*group_cols, "_pid", "_first_mid",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(whole).alias("_size"))
    joined = tagged.join(offsets, [*group_cols, "_pid"])
    rank = (F.col("_mid") - F.col("_first_mid") + F.col("_before") + 1).cast("int")
    out = joined.withColumn(name, rank)
    if size_name:
        out = out.withColumn(size_name, F.col("_size").cast("bigint"))
    return out.drop("_pid", "_mid", "_first_mid", "_before", "_size")
