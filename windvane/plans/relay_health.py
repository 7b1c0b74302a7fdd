"""How well the relay keeps up: delays and losses between the raw topic and what the relay wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.clock import utc_hour
from windvane.functions.payloads import VALID, with_payload_check
from windvane.operators.ranks import percentiles
from windvane.operators.records import of_topic
from windvane.schemas import RAW_TOPIC
from windvane.session import materialize, use_utc
from windvane.sources import tables


def forwardable(records: DataFrame) -> DataFrame:
    """``partition, offset, record_time`` of the distinct records that a relay copies; payloads are checked before the shuffle."""
    checked = with_payload_check(records.select("partition", "offset", F.col("timestamp").alias("record_time"), "value"))
    return checked.filter(F.col("value_class") == VALID).select("partition", "offset", "record_time").distinct()


def first_copies(relay_log: DataFrame) -> DataFrame:
    """``partition, offset`` of each source record that the log names, and ``relayed_at``, when it was first copied."""
    named = relay_log.filter(F.col("source_partition").isNotNull() & F.col("source_offset").isNotNull())
    return named.groupBy(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")).agg(
        F.min("timestamp").alias("relayed_at"))


def latency_by_hour(records: DataFrame, relay_log: DataFrame) -> DataFrame:
    """Per UTC hour of the source records: how many there are, how many were relayed, and how long that took.

    ``p50_seconds`` and ``p95_seconds`` are exact: the smallest latency that
    so many percent of the hour's latencies do not exceed.
    """
    waited = F.unix_micros("relayed_at") - F.unix_micros("record_time")
    each = materialize(forwardable(records).join(first_copies(relay_log), ["partition", "offset"], "left").select(
        utc_hour(F.col("record_time")).alias("hour"), waited.alias("micros")))
    totals = each.groupBy("hour").agg(F.count("*").alias("records"), F.count("micros").alias("relayed"), F.max("micros").alias("max"))
    ranks = percentiles(each, ["hour"], "micros", {"p50": 50, "p95": 95})
    return totals.join(ranks, "hour", "left").select(
        "hour", "records", "relayed", (F.col("records") - F.col("relayed")).alias("unrelayed"),
        *[(F.col(c) / 1e6).alias(f"{c}_seconds") for c in ("p50", "p95", "max")])


def relay_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delays and losses of the relay from the raw topic."""
    use_utc(spark)
    return latency_by_hour(of_topic(tables.envelopes(spark, folder), RAW_TOPIC), tables.read_table(spark, folder, "relay_log"))
