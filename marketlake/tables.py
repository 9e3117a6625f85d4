"""Reading the input tables of a data root.

A data root is a folder holding one Parquet table per name
(``<root>/<name>.parquet``, a file or a folder of files). Every read uses
the explicit schema from ``marketlake.schemas``; columns a query does not
touch are pruned by Catalyst at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import TABLE_SCHEMAS
from marketlake.session import apply_conf


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the data root, read with its declared schema.

    Reading a data root also applies the session settings every job relies
    on (UTC session time, ANSI arithmetic, adaptive execution; see
    ``session.RECOMMENDED_CONF``), so a caller's own session computes the
    same times and decimals as one built with ``build_session``."""
    apply_conf(spark)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))
