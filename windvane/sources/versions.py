"""Tables that are replaced as a whole: every run writes a new version beside the earlier ones.

Readers take the latest complete version, so a run that fails leaves the table
as it was, and a rerun replaces its content without removing any file. Old
versions can be deleted once nothing reads them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """The versions of a table, and whether each one is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("v=")]
    return {int(f.getName()[2:]): fs.exists(f.suffix("/_SUCCESS")) for f in folders}


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The latest complete version, or None."""
    complete = [v for v, done in _versions(spark, table).items() if done]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(posixpath.join(table, f"v={max(complete)}")) if complete else None


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table, in folders by ``partition_by``, and return what was written."""
    path = posixpath.join(table, f"v={max(_versions(df.sparkSession, table), default=-1) + 1}")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
