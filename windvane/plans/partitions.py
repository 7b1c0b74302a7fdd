"""Rewriting a topic into another number of partitions."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.operators.ordered import offset_bucket
from windvane.operators.records import of_topic
from windvane.schemas import ENVELOPE_COLUMNS, RAW_TOPIC
from windvane.session import job_folder
from windvane.sources import tables


def partition_of(key: Column, partitions: int, otherwise: Column) -> Column:
    """The partition of a key, which depends on its bytes and the number of partitions only; ``otherwise`` spreads records without one."""
    return F.pmod(F.when(F.length(key) > 0, F.xxhash64(key)).otherwise(F.xxhash64(otherwise)), F.lit(partitions)).cast("int")


def repartitioned(records: DataFrame, partitions: int, range_width: int = 1 << 18) -> DataFrame:
    """The distinct records of one topic in new partitions, with gap-free new offsets from 0.

    Within a new partition records stay in the order of their old partition
    and offset, so those of a key do. ``source_partition`` and
    ``source_offset`` say where each one stood.

    Nothing is numbered across a whole partition. Records are put in order by
    ranges of ``range_width`` old offsets, and a first pass over the keys
    alone counts the records of each range; the sums of the counts before it
    say where a range begins. So a partition with one hot key is written by
    as many tasks as it has ranges.
    """
    place = ["partition", "source_partition", "range"]
    placed = records.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"}).withColumn(
        "partition", partition_of(F.col("key"), partitions, F.col("source_offset"))).withColumn(
        "range", offset_bucket(F.col("source_offset"), range_width))
    counts = placed.select(*place, "source_offset").distinct().groupBy(*place).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("partition").orderBy("source_partition", "range").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    in_order = Window.partitionBy(*place).orderBy("source_offset")
    numbered = placed.withColumn("number", F.dense_rank().over(in_order)).withColumn("before", F.lag("source_offset").over(in_order))
    # A copy of a record follows it and has the same number.
    once = numbered.filter(F.col("before").isNull() | (F.col("before") != F.col("source_offset")))
    return once.join(begins, place).withColumn("offset", F.col("begin") + F.col("number") - 1).select(
        *ENVELOPE_COLUMNS, "source_partition", "source_offset")


def repartition_topic(spark: SparkSession, folder: str, topic: str = RAW_TOPIC, partitions: int = 12) -> DataFrame:
    """Write the topic anew in ``partitions`` partitions, beside the old one, and return the new records."""
    path = posixpath.join(job_folder(spark, "repartition"), "topics", f"{topic}-{partitions}")
    repartitioned(of_topic(tables.envelopes(spark, folder), topic), partitions).write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "key", "value", "timestamp", "source_partition", "source_offset")
