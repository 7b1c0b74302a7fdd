"""Append-only tables keyed by record position, written idempotently.

A write adds only the rows whose key the table does not hold yet, so running
a job again on the same input, or replaying a micro-batch, leaves the table
as it was. Nothing is deleted. The existing rows are looked up only in the
table partitions the new rows fall into: those partitions are listed from the
new rows (one row each) and joined to the table on its partition columns;
AQE broadcasts that short list and dynamic partition pruning skips the
other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``, be it by a job that did not end or left no success marker."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def gathered(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``rows`` dealt out so that each table partition's rows are together, but large ones over several tasks."""
    return rows.hint("rebalance", *[F.col(c) for c in partition_by])


def insert_missing(rows: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> None:
    """Append the rows of ``rows`` whose ``keys`` are not in the table at ``path`` yet.

    ``keys`` must include ``partition_by``; ``rows`` must hold one row per key.
    """
    spark = rows.sparkSession
    if has_table(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path).select(*keys)
        touched = rows.select(*partition_by).distinct()
        existing = existing.join(touched, partition_by, "left_semi")
        rows = rows.join(existing, keys, "left_anti")
    gathered(rows, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
