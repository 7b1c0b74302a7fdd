"""The relay: copy valid records of the raw topic to the relay topic.

Every record read is audited; empty payloads are dropped, malformed ones are
quarantined, valid ones are forwarded with their key and value bytes
unchanged. Forwarding is off when no target is given or the target equals the
source, so a relay never feeds itself. The relay is one stateless streaming
query with no shuffle: each micro-batch is checked once, cached, and written
to the three outputs, each written once per batch id so that a replayed
batch adds no rows. The checkpoint is the consumer
group's saved position: a restart resumes after it.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from windvane.functions.payloads import EMPTY, MALFORMED, VALID, key_text, malformed_reason, with_payload_check
from windvane.operators.records import RECORD_ID, distinct_records, of_topic
from windvane.operators.streams import message_digest
from windvane.schemas import DLQ_TOPIC, RAW_TOPIC, RELAY_TOPIC
from windvane.session import bounded_broadcast, job_folder, stable_folder, use_utc
from windvane.sources import tables
from windvane.sources.topics import read_epochs, read_stored_stream, send_to_kafka, write_epoch

log = logging.getLogger(__name__)

FORWARDED_SCHEMA = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()),
    StructField("topic", StringType()), StructField("source_partition", IntegerType()),
    StructField("source_offset", LongType()), StructField("timestamp", TimestampType()),
])
AUDIT_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("key", StringType()),
    StructField("value_bytes", IntegerType()), StructField("action", StringType()),
    StructField("target", StringType()), StructField("value_class", StringType()),
    StructField("value_text", StringType()),
])
TOTALS_SCHEMA = StructType([
    StructField(name, LongType()) for name in ("records", "forwarded", "dropped_empty", "quarantined", "value_bytes")])
QUARANTINE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("key", BinaryType()),
    StructField("value", BinaryType()), StructField("timestamp", TimestampType()),
    StructField("reason", StringType()),
])

_ACTIONS = {"empty": "dropped_empty", "malformed": "quarantined", "valid": "forwarded"}


def forwarding_target(source: str, target: str | None) -> tuple[str | None, str | None]:
    """The topic to forward to, or None with the reason forwarding is off."""
    if not target:
        return None, "forwarding is disabled"
    if target == source:
        return None, "target equals the source topic; forwarding disabled to avoid a loop"
    return target, None


def classify(records: DataFrame) -> DataFrame:
    """Records with ``value_class`` and ``json_type`` added."""
    return with_payload_check(records, "value")


def audit_rows(checked: DataFrame, target: str | None) -> DataFrame:
    """One audit row per record read: coordinates, key, size and what the relay did.

    Only a relay that forwards nothing keeps the payload as text; otherwise it stands on the target topic.
    """
    action = F.create_map(*[F.lit(x) for kv in _ACTIONS.items() for x in kv])[F.col("value_class")]
    forwarded = F.lit(target is not None) & (F.col("value_class") == VALID)
    return checked.select(
        "topic", "partition", "offset", key_text(F.col("key")).alias("key"),
        F.length("value").cast("int").alias("value_bytes"),
        F.when(forwarded | (F.col("value_class") != VALID), action)
        .otherwise(F.lit("not_forwarded")).alias("action"),
        F.when(forwarded, F.lit(target)).alias("target"),
        "value_class", *([] if target else [F.col("value").cast("string").alias("value_text")]))


def _totals(target: str | None) -> list[Column]:
    """What the relay counts of the records that pass it."""
    count = lambda test: F.count(F.when(test, 1))
    return [F.count(F.lit(1)).alias("records"), count(F.lit(target is not None) & (F.col("value_class") == VALID)).alias("forwarded"),
            count(F.col("value_class") == EMPTY).alias("dropped_empty"), count(F.col("value_class") == MALFORMED).alias("quarantined"),
            F.coalesce(F.sum(F.length("value").cast("long")), F.lit(0)).alias("value_bytes")]


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("value_class") == MALFORMED).select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        malformed_reason(F.col("value"), F.col("value_class")).alias("reason"))


def forwarded_rows(checked: DataFrame, target: str) -> DataFrame:
    """Valid records as messages to ``target``: key bytes (null for an empty key) and value bytes."""
    return (checked.filter(F.col("value_class") == VALID)
            .select(F.when(F.length("key") > 0, F.col("key")).alias("key"), "value",
                    F.lit(target).alias("topic"), F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset"), "timestamp")
            .sortWithinPartitions("source_partition", "source_offset"))


def start_relay(source: DataFrame, out: str, source_topic: str = RAW_TOPIC,
                target_topic: str | None = RELAY_TOPIC, group: str = "weather-group",
                available_now: bool = True, on_malformed: str = "quarantine", servers: str | None = None):
    """Start the relay over a stream of records; returns the StreamingQuery.

    Outputs below ``out``: ``topics/<target>`` (forwarded messages), ``audit``,
    ``quarantine`` and ``totals``, which are counted while the audit is
    written; the group's position is ``checkpoints/<group>``. If ``servers``
    names a broker, the messages go to its topic instead, where a batch that is
    repeated after a failure can send them twice. With
    ``on_malformed="fail"`` a malformed payload stops the query instead of
    being quarantined; the failed batch is not committed, so a restart reads
    it again.
    """
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError("on_malformed must be 'quarantine' or 'fail'")
    target, why_off = forwarding_target(source_topic, target_topic)
    paths = relay_paths(out, target)
    if why_off:
        log.warning("relay from %s: %s", source_topic, why_off)
        spark = source.sparkSession
        spark.createDataFrame([(source_topic, target_topic, why_off)],
                              "source string, target string, reason string").write.mode("ignore").parquet(
            paths["forwarding_off"])

    def relay_batch(batch: DataFrame, epoch_id: int) -> None:
        checked = classify(of_topic(batch, source_topic))
        if on_malformed == "fail":
            checked = checked.withColumn("value_class", F.when(
                F.col("value_class") == MALFORMED,
                F.raise_error(F.format_string("malformed payload at %s partition %d offset %d",
                                              F.col("topic"), F.col("partition"), F.col("offset")))
            ).otherwise(F.col("value_class")).cast("string"))
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counted = Observation()
            written = write_epoch(audit_rows(checked.observe(counted, *_totals(target)), target), paths["audit"], epoch_id)
            write_epoch(quarantine_rows(checked), paths["quarantine"], epoch_id)
            if target is not None and servers:
                send_to_kafka(forwarded_rows(checked, target), servers, target)
            elif target is not None:
                write_epoch(forwarded_rows(checked, target), paths["target"], epoch_id)
            # A repeated batch whose audit was complete has to be counted anew.
            totals = counted.get if written else checked.agg(*_totals(target)).first().asDict()
            write_epoch(checked.sparkSession.createDataFrame([totals], TOTALS_SCHEMA), paths["totals"], epoch_id)
        finally:
            checked.unpersist()

    writer = (source.writeStream.foreachBatch(relay_batch)
              .option("checkpointLocation", posixpath.join(out, "checkpoints", group)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def relay_paths(out: str, target: str | None) -> dict[str, str]:
    return {"audit": posixpath.join(out, "audit"), "quarantine": posixpath.join(out, "quarantine"),
            "totals": posixpath.join(out, "totals"),
            "target": posixpath.join(out, "topics", target or "_none"),
            "forwarding_off": posixpath.join(out, "forwarding_off")}


def read_relay_totals(spark: SparkSession, out: str) -> DataFrame:
    """One row: what a relay read, forwarded, dropped as empty and quarantined so far, and the payload bytes read."""
    totals = read_epochs(spark, relay_paths(out, None)["totals"], TOTALS_SCHEMA)
    return totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS_SCHEMA.fieldNames()])


def _envelope_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored_stream(spark, folder)


def relay_messages(spark: SparkSession, folder: str, source_topic: str = RAW_TOPIC,
                   target_topic: str = RELAY_TOPIC) -> DataFrame:
    """Run the relay over the stored raw topic and return what it forwarded.

    Columns: topic (the target), key as text (null for a null or empty key),
    value bytes, source_partition, source_offset.
    """
    use_utc(spark)
    out = job_folder(spark, "relay")
    query = start_relay(_envelope_stream(spark, folder), out, source_topic, target_topic)
    query.awaitTermination()
    fwd = read_epochs(spark, relay_paths(out, target_topic)["target"], FORWARDED_SCHEMA)
    return fwd.select("topic", key_text(F.col("key")).alias("key"), "value",
                      "source_partition", "source_offset")


def relay_audit_only(spark: SparkSession, folder: str, source_topic: str = RAW_TOPIC,
                     target_topic: str | None = None) -> DataFrame:
    """The relay with forwarding off: every record read and reported, nothing forwarded."""
    use_utc(spark)
    if forwarding_target(source_topic, target_topic)[0] is not None:
        raise ValueError("an audit-only run needs no target or a target equal to the source")
    out = job_folder(spark, "relay_audit")
    start_relay(_envelope_stream(spark, folder), out, source_topic, target_topic).awaitTermination()
    audit = read_epochs(spark, relay_paths(out, None)["audit"], AUDIT_SCHEMA)
    return audit.select("topic", "partition", "offset", "key", "value_class", "value_text",
                        F.lit(False).alias("forwarded"))


def envelope_audit(spark: SparkSession, folder: str, source_topic: str = RAW_TOPIC,
                   target_topic: str = RELAY_TOPIC) -> DataFrame:
    """Audit table of a relay run from the raw topic to the relay topic, as written."""
    use_utc(spark)
    out = job_folder(spark, "relay")
    start_relay(_envelope_stream(spark, folder), out, source_topic, target_topic).awaitTermination()
    audit = read_epochs(spark, relay_paths(out, target_topic)["audit"], AUDIT_SCHEMA)
    return audit.select("topic", "partition", "offset", "key", "value_bytes", "action", "target")


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored record's payload class and top-level JSON type."""
    return distinct_records(classify(tables.envelopes(spark, folder).select(*RECORD_ID, "value")).select(
        *RECORD_ID, "value_class", "json_type"))


def quarantine_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every distinct record whose payload cannot be decoded to a quarantine table."""
    use_utc(spark)
    out = job_folder(spark, "quarantine")
    distinct_records(quarantine_rows(classify(tables.envelopes(spark, folder)))).write.parquet(out)
    return spark.read.parquet(out)


def relay_reconciliation(spark: SparkSession, folder: str, source_topic: str = RAW_TOPIC,
                         target_topic: str = RELAY_TOPIC) -> DataFrame:
    """(key, value) pairs whose count differs between the forwardable source and the target.

    Both sides are tagged and grouped together by a digest of key and value,
    which keeps null keys equal to each other. Only the bytes of the pairs that
    differ are looked up again.
    """
    env = tables.envelopes(spark, folder).filter(F.col("topic").isin(source_topic, target_topic)).withColumn(
        "digest", message_digest(F.col("key"), F.col("value")))
    in_target, due = F.col("topic") == target_topic, (F.col("topic") == source_topic) & (F.col("value_class") == VALID)
    records = distinct_records(classify(env.select(*RECORD_ID, "digest", "value")).filter(in_target | due).select(*RECORD_ID, "digest"))
    count = lambda topic: F.count(F.when(F.col("topic") == topic, 1))
    differ = bounded_broadcast(records.groupBy("digest").agg(count(source_topic).alias("source_records"), count(target_topic).alias("target_records"))
                               .filter("source_records <> target_records"))
    return env.select("digest", "key", "value").join(differ, "digest").dropDuplicates(["digest"]).drop("digest").withColumn(
        "status", F.when(F.col("source_records") > F.col("target_records"), F.lit("missing_in_target"))
        .otherwise(F.lit("extra_in_target")))


def start_dlq_replay(source: DataFrame, out: str, dlq_topic: str = DLQ_TOPIC, target_topic: str = RAW_TOPIC,
                     available_now: bool = True):
    """Send valid JSON-object records of the dead-letter topic to ``<out>/topics/<target_topic>``.

    The checkpoint below ``out`` holds what was read, and a position that was
    sent before is not sent again, in whatever batch it is delivered.
    """
    target_path = posixpath.join(out, "topics", target_topic)

    def replay_batch(batch: DataFrame, epoch_id: int) -> None:
        sent = read_epochs(batch.sparkSession, target_path, FORWARDED_SCHEMA, before=epoch_id).select(
            F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"))
        records = distinct_records(of_topic(batch, dlq_topic)).join(sent, ["partition", "offset"], "left_anti")
        checked = with_payload_check(records, "value")
        replay = checked.filter((F.col("value_class") == VALID) & (F.col("json_type") == "object"))
        rows = replay.select("key", "value", F.lit(target_topic).alias("topic"),
                             F.col("partition").alias("source_partition"),
                             F.col("offset").alias("source_offset"), "timestamp")
        write_epoch(rows.sortWithinPartitions("source_partition", "source_offset"), target_path, epoch_id)

    writer = source.writeStream.foreachBatch(replay_batch).option("checkpointLocation", posixpath.join(out, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def dlq_replay(spark: SparkSession, folder: str, dlq_topic: str = DLQ_TOPIC, target_topic: str = RAW_TOPIC) -> DataFrame:
    """Send the decodable records of the dead-letter topic back to the raw topic; returns all that was ever sent.

    Every run over the same folder resumes from the same checkpoint, so a rerun replays nothing twice.
    """
    use_utc(spark)
    out = stable_folder(spark, "dlq_replay", folder)
    start_dlq_replay(_envelope_stream(spark, folder), out, dlq_topic, target_topic).awaitTermination()
    sent = read_epochs(spark, posixpath.join(out, "topics", target_topic), FORWARDED_SCHEMA)
    return sent.select("topic", "key", "value", "source_partition", "source_offset")
