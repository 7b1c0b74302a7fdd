"""A ledger of what a stream has read, to find records that expired before it got to them.

A stream over a topic folder goes on when files it has not read yet are gone
(see ``sources.topics.read_records_stream``). The ledger tells what that cost:
every micro-batch notes the positions it read, an inventory notes the
positions that the topic held, and what is in the inventory, but neither read
nor stored any more, is lost.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from windvane.plans.retention import LOG, runs_of
from windvane.sources.topics import read_epochs, read_records, write_epoch

_POSITION = [*LOG, "offset"]
_POSITIONS = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType())])


def start_with_ledger(records: DataFrame, step: Callable[[DataFrame, int], None], out: str, available_now: bool = True) -> StreamingQuery:
    """Give each micro-batch of ``records`` to ``step`` and note what was read; ``out`` holds the ledger and the checkpoint."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        # Kept, so that the step and the ledger see the same records even if files go in between.
        batch.persist()
        try:
            step(batch, epoch_id)
            write_epoch(batch.select(*_POSITION), posixpath.join(out, "read"), epoch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", posixpath.join(out, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def take_inventory(spark: SparkSession, topic_folder: str, out: str) -> None:
    """Note the positions that a topic folder holds now; to be run before records expire."""
    path = posixpath.join(out, "inventory")
    known = read_epochs(spark, path, _POSITIONS)
    read_records(spark, topic_folder).select(*_POSITION).distinct().join(known, _POSITION, "left_anti").write.mode("append").parquet(path)


def lost_ranges(spark: SparkSession, topic_folder: str, out: str) -> DataFrame:
    """Runs of records that are gone from the topic and were never read: ``topic, partition, first_offset, last_offset, records``."""
    had = read_epochs(spark, posixpath.join(out, "inventory"), _POSITIONS).distinct()
    seen = read_epochs(spark, posixpath.join(out, "read"), _POSITIONS).union(read_records(spark, topic_folder).select(*_POSITION))
    found = had.join(seen.distinct().withColumn("safe", F.lit(True)), _POSITION, "left")
    return runs_of(found.withColumn("lost", F.col("safe").isNull()), LOG, "lost")
