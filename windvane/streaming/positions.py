"""Start positions for streams over topic folders.

Kafka's ``startingOffsets=latest`` starts a new query at the end of the log.
The file source has no such option, so on the first start the largest offset
of every (topic, partition) already stored is saved beside the checkpoint,
and records at or below it are filtered out through a join with that small
snapshot; restarts reuse the saved snapshot. Partitions absent from it are
read in full.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from windvane.session import bounded_broadcast

SNAPSHOT_SCHEMA = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                              StructField("start_after", LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def latest_snapshot(spark: SparkSession, stored: DataFrame, checkpoint: str) -> DataFrame:
    """The saved end-of-log offsets for a query's first start (written once, then reused)."""
    path = posixpath.join(checkpoint + "-start", "offsets")
    if not _exists(spark, posixpath.join(path, "_SUCCESS")):
        (stored.groupBy("topic", "partition").agg(F.max("offset").alias("start_after"))
         .write.mode("overwrite").parquet(path))
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def after_snapshot(stream: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stream rows past the saved end-of-log offsets of their partition."""
    joined = stream.join(bounded_broadcast(snapshot, stored=True), ["topic", "partition"], "left")
    return joined.filter(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))) \
        .drop("start_after")
