"""Time-series tables on Parquet, in slices of one UTC day.

Every write puts its rows into a new folder ``load=<id>/day=<date>`` and then
adds a *manifest*: a small file that lists, for each day, the folders that make
up its slice. Readers follow the newest manifest, so a write takes effect in one
step, when its manifest gets its name. A run that stops before leaves the table as
it was, with a folder that nothing refers to. Each manifest is a version of the
table that can still be read or restored. The storage must rename a file in one
step and refuse to replace another, as HDFS does.

Slices are sorted by key and time so that Parquet min/max statistics let a
time-range read skip row groups; reads of a time range always add the ``day``
predicate as well, which Spark turns into partition pruning (a filter on the
timestamp column alone would not prune folders).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTS = "_manifests"


def _hadoop(spark: SparkSession, path: str) -> tuple:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path, fs = _hadoop(spark, path)
    return fs.exists(jvm_path)


def _children(spark: SparkSession, path: str) -> list:
    jvm_path, fs = _hadoop(spark, path)
    return list(fs.listStatus(jvm_path)) if fs.exists(jvm_path) else []


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it is missing)."""
    return [child.getPath().getName() for child in _children(spark, path) if child.isDirectory()]


# ---------------------------------------------------------------- versions

def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's versions, oldest first."""
    names = (child.getPath().getName() for child in _children(spark, f"{path}/{MANIFESTS}"))
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def slices_of(spark: SparkSession, path: str, version: int | None = None) -> dict[str, list[str]]:
    """The folders of each day slice in a version (default: the newest), as
    {``day=<date>``: [``load=<id>``, ...]}. One short entry a day."""
    known = versions(spark, path)
    if version is None and not known:
        return {}
    if version is not None and version not in known:
        raise ValueError(f"{path} has no version {version}")
    jvm_path, fs = _hadoop(spark, f"{path}/{MANIFESTS}/{known[-1] if version is None else version:08d}.json")
    stream = fs.open(jvm_path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, version: int, slices: dict[str, list[str]]) -> None:
    """Make ``slices`` the given version. If another run took that number in the
    meantime, this one fails and changes nothing."""
    draft, fs = _hadoop(spark, f"{path}/{MANIFESTS}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(slices, indent=0, sort_keys=True).encode()))
    stream.close()
    final = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{MANIFESTS}/{version:08d}.json")
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context.rename(fs.makeQualified(draft), fs.makeQualified(final), never_replace)


def restore(spark: SparkSession, path: str, version: int) -> None:
    """Make an earlier version the newest again, as a version of its own."""
    _commit(spark, path, versions(spark, path)[-1] + 1, slices_of(spark, path, version))


# ---------------------------------------------------------------- writing

def _written(df: DataFrame, path: str, keys: list) -> dict[str, list[str]]:
    """Write rows into a new folder, each slice sorted by ``keys``. Rows are
    range-partitioned on (day, *keys), so a large day, or a large symbol within
    it, is written by many tasks."""
    load = f"load={uuid.uuid4().hex[:12]}"
    df.repartitionByRange("day", *keys).sortWithinPartitions("day", *keys).write.partitionBy("day").parquet(f"{path}/{load}")
    return {day: [load] for day in child_dirs(df.sparkSession, f"{path}/{load}") if day.startswith("day=")}


def change_days(spark: SparkSession, path: str, sort_by: list, replaced: DataFrame | None = None, added: DataFrame | None = None) -> None:
    """In one step, replace the day slices that ``replaced`` has rows of and add
    the rows of ``added`` to theirs. Both may be derived from the table. Nothing
    happens if they are empty."""
    known = versions(spark, path)
    before = slices_of(spark, path)
    after = dict(before)
    if replaced is not None:
        after |= _written(replaced, path, sort_by)
    if added is not None:
        for day, loads in _written(added, path, sort_by).items():
            after[day] = after.get(day, []) + loads
    if after != before or not known:
        _commit(spark, path, known[-1] + 1 if known else 0, after)


def write_days(df: DataFrame, path: str, sort_by: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` in slices sorted by ``sort_by``. With mode 'overwrite', the
    days that ``df`` has rows of are replaced; 'append' adds to them. Other days
    stay as they are."""
    change_days(df.sparkSession, path, sort_by, **{"overwrite": {"replaced": df}, "append": {"added": df}}[mode])


def compact_days(spark: SparkSession, path: str, schema: T.StructType, before: dt.date,
                 cluster_by: str, time_col: str) -> None:
    """Rewrite the day slices older than ``before`` clustered by
    ``cluster_by``, newest first within it, each into one folder. Rows do not
    change; newer slices are not touched.
    """
    aged = read_days(spark, path, schema).filter(F.col("day") < F.lit(before))
    change_days(spark, path, [F.col(cluster_by), F.col(time_col).desc()], replaced=aged)


# ---------------------------------------------------------------- reading

def read_days(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """A day-sliced table with its declared schema, as of its newest version or
    an earlier one."""
    folders = [f"{path}/{load}/{day}" for day, loads in slices_of(spark, path, version).items() for load in loads]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def read_time_range(spark: SparkSession, path: str, schema: T.StructType, time_col: str,
                    start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= time_col < end``; only the day folders of the
    range are read."""
    first_day, last_day = start.date(), (end - dt.timedelta(microseconds=1)).date()
    table = read_days(spark, path, schema)
    return (table.filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
            .filter((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end))))


def touched_days(rows: DataFrame) -> list:
    """The distinct ``day`` values of ``rows``: a short list of dates (one per
    day folder), used as a static partition filter so that merges read only
    the slices they change."""
    return sorted(r.day for r in rows.select("day").distinct().collect())


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write rows that a job reads several times, and read them back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_days(df: DataFrame, path: str) -> tuple[DataFrame, list]:
    """``staged`` rows and their ``touched_days``, which are noted while the rows
    are written instead of read from them."""
    noted = Observation()
    rows = staged(df.observe(noted, F.collect_set("day").alias("days")), path)
    return rows, sorted(noted.get["days"])


def read_slices(spark: SparkSession, path: str, schema: T.StructType, days: list) -> DataFrame:
    """Only the given day slices of a day-sliced table."""
    return read_days(spark, path, schema).filter(F.col("day").isin(days))
