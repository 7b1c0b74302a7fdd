"""Alerts on raw-topic records that the relay did not copy in time.

Records and copies arrive as two streams, in any order. Spark's own keyed
streaming state holds, for each position of the raw topic, the record's time
and its earliest copy, and hands on the positions that a micro-batch changed.
Only those are appended to the alert table. A position's rows merge to its
latest state in any order, so a replayed or differently cut stream gives the
same alerts, and a copy that turns up late but was stamped in time withdraws
an alert.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from windvane.functions.payloads import VALID, with_payload_check
from windvane.operators.records import of_topic
from windvane.schemas import RAW_TOPIC, RELAY_LOG_SCHEMA
from windvane.session import job_folder, use_utc
from windvane.sources.topics import read_epochs, read_stored_stream, write_epoch

_STATE = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                     StructField("record_time", TimestampType()), StructField("relayed_at", TimestampType()),
                     StructField("seen", TimestampType())])


def start_unrelayed_alerts(records: DataFrame, relay_log: DataFrame, out: str, topic: str = RAW_TOPIC,
                           available_now: bool = True) -> StreamingQuery:
    """Follow both streams and keep the alert table below ``out``; a restart resumes from the checkpoint there.

    Rows without a position (payloads that are not relayed, copies whose
    source is unknown) only move the clock that alerts fire on.
    """
    checked = with_payload_check(of_topic(records, topic).select("partition", "offset", "timestamp", "value"))
    due, never = F.col("value_class") == VALID, F.lit(None).cast("timestamp")
    sources = checked.select(F.when(due, F.col("partition")).alias("partition"), F.when(due, F.col("offset")).alias("offset"),
                             F.when(due, F.col("timestamp")).alias("record_time"), never.alias("relayed_at"), F.col("timestamp").alias("seen"))
    known = F.col("source_partition").isNotNull() & F.col("source_offset").isNotNull()
    copies = relay_log.select(F.when(known, F.col("source_partition")).alias("partition"), F.when(known, F.col("source_offset")).alias("offset"),
                              never.alias("record_time"), F.when(known, F.col("timestamp")).alias("relayed_at"), F.col("timestamp").alias("seen"))
    state = sources.unionByName(copies).groupBy("partition", "offset").agg(
        F.max("record_time").alias("record_time"), F.min("relayed_at").alias("relayed_at"), F.max("seen").alias("seen"))

    def append(changed: DataFrame, epoch_id: int) -> None:
        write_epoch(changed, posixpath.join(out, "alerts"), epoch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", posixpath.join(out, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_unrelayed_alerts(spark: SparkSession, out: str, minutes: int = 10) -> DataFrame:
    """The alerts as they stand: records older than ``minutes`` without a copy stamped by then.

    ``relayed_at`` is the time of a copy that came too late, null if there is none.
    """
    changes = read_epochs(spark, posixpath.join(out, "alerts"), _STATE)
    now = changes.agg(F.max("seen")).scalar()
    alert_at = F.col("record_time") + F.make_dt_interval(mins=F.lit(minutes))
    latest = changes.filter(F.col("partition").isNotNull()).groupBy("partition", "offset").agg(
        F.max("record_time").alias("record_time"), F.min("relayed_at").alias("relayed_at"))
    return latest.withColumn("alert_at", alert_at).filter(
        (F.col("alert_at") < now) & (F.col("relayed_at").isNull() | (F.col("relayed_at") > F.col("alert_at")))).select(
        "partition", "offset", "record_time", "alert_at", "relayed_at")


def stream_unrelayed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over the stored raw topic and relay log, both read as streams to their end."""
    use_utc(spark)
    out = job_folder(spark, "unrelayed_alerts")
    relay_log = read_stored_stream(spark, folder, "relay_log", RELAY_LOG_SCHEMA)
    start_unrelayed_alerts(read_stored_stream(spark, folder), relay_log, out).awaitTermination()
    return read_unrelayed_alerts(spark, out)
