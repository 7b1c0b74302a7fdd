"""Ingest: provider responses to keyed observation messages, and lookup health reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.clock import utc_day
from windvane.functions.observation import encode_observation, message_key, minute_stamp
from windvane.operators.responses import flatten, with_body_number
from windvane.schemas import OBSERVATION_FIELDS, RAW_TOPIC, RESPONSE_PATHS
from windvane.session import job_folder, use_utc
from windvane.sources import tables
from windvane.sources.lookup import Provider, stored_provider
from windvane.sources.topics import append_messages, send_to_kafka

FIELDS7 = [name for name, _, _ in RESPONSE_PATHS]


def _flat(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``response_id``, the ``columns`` and the drop ``reason`` of each response, once if it was written twice.

    Bodies are reduced to what is asked of them before copies are removed, so
    none is shuffled.
    """
    known = [c for c in ("location_id", "query", "fetched_at") if c in columns]
    responses = tables.provider_responses(spark, folder).select("response_id", *known, "status", "body")
    return flatten(responses).select("response_id", *columns, "reason").distinct()


def flatten_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct response flattened into the seven fields, with the reason it would be dropped."""
    return _flat(spark, folder, "location_id", "query", "fetched_at", "status", *FIELDS7).select(
        "response_id", "location_id", "query", "fetched_at", "status", "reason", *FIELDS7)


def lookup_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups per UTC day and outcome ('kept' or the drop reason)."""
    return (_flat(spark, folder, "fetched_at").groupBy(utc_day(F.col("fetched_at")).alias("day"),
                                                       F.coalesce("reason", F.lit("kept")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lookups")))


def lookup_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and UTC day: lookups, kept lookups and their ratio."""
    agg = (_flat(spark, folder, "location_id", "fetched_at").groupBy("location_id", utc_day(F.col("fetched_at")).alias("day"))
           .agg(F.count(F.lit(1)).alias("lookups"),
                F.count(F.when(F.col("reason").isNull(), 1)).alias("kept")))
    return agg.withColumn("success_rate", F.col("kept") / F.col("lookups"))


def retry_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose latest lookup (by fetch time, then response id) was dropped."""
    latest = _flat(spark, folder, "location_id", "fetched_at", "status").groupBy("location_id").agg(F.max_by(
        F.struct("fetched_at", "status", "reason"), F.struct("fetched_at", "response_id")).alias("last"))
    failed = latest.filter(F.col("last.reason").isNotNull())
    locs = tables.locations(spark, folder).select("location_id", "query")
    return failed.join(locs, "location_id", "left").select(
        "location_id", "query", F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.status").alias("last_status"), F.col("last.reason").alias("reason"))


def provider_observation_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How old the provider's reading is when fetched, per location and UTC day."""
    resp = tables.provider_responses(spark, folder).filter(F.col("status") < 400)
    epoch = with_body_number(resp.select("response_id", "location_id", "fetched_at", "body"), ("current", "last_updated_epoch"),
                             "epoch").select("response_id", "location_id", "fetched_at", "epoch").distinct()
    lag = epoch.filter(F.col("epoch").isNotNull()) \
        .withColumn("lag", F.unix_micros("fetched_at") / F.lit(1e6) - F.col("epoch"))
    return (lag.groupBy("location_id", utc_day(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("responses"), F.avg("lag").alias("mean_lag_seconds"),
                 F.max("lag").alias("max_lag_seconds")))


def observation_rows(responses: DataFrame) -> DataFrame:
    """Every response with its drop reason, message key, seven fields and minute stamp."""
    return flatten(responses).select(
        "response_id", "location_id", "query", "fetched_at", "status", "reason",
        message_key(F.col("query")).alias("key"), *FIELDS7,
        minute_stamp(F.col("fetched_at")).alias("timestamp"))


def publish(responses: DataFrame, out: str, topic: str = RAW_TOPIC, servers: str | None = None) -> DataFrame:
    """Publish kept lookups as keyed JSON messages; returns the kept rows.

    The flattened lookups are written once and read back before being split,
    so that kept and dropped rows come from one evaluation of the input.
    Messages go to ``<out>/topics/<topic>``, or to the topic of a broker if
    ``servers`` names one; dropped lookups with their reasons to
    ``<out>/dropped``.
    """
    spark = responses.sparkSession
    lookups_path = posixpath.join(out, "lookups")
    observation_rows(responses).write.parquet(lookups_path)
    lookups = spark.read.parquet(lookups_path)
    kept = lookups.filter(F.col("reason").isNull())
    messages = kept.select(
        F.col("key").cast("binary").alias("key"),
        encode_observation(*[F.col(f) for f in OBSERVATION_FIELDS]).alias("value"),
        F.col("fetched_at").alias("timestamp"), "response_id")
    if servers:
        send_to_kafka(messages, servers, topic)
    else:
        append_messages(messages, posixpath.join(out, "topics", topic), topic)
    lookups.filter(F.col("reason").isNotNull()).select(
        "response_id", "location_id", "query", "fetched_at", "status", "reason"
    ).write.parquet(posixpath.join(out, "dropped"))
    return kept.select("response_id", "key", *OBSERVATION_FIELDS)


def publish_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored provider responses to the raw topic; returns the kept messages' fields."""
    use_utc(spark)
    return publish(tables.provider_responses(spark, folder), job_folder(spark, "publish"))


def ingest(locations: DataFrame, provider: Provider, out: str, topic: str = RAW_TOPIC, servers: str | None = None) -> DataFrame:
    """Look up every location, publish each answer and report each failure, in one run.

    One row per row of ``locations``: ``location_id``, the ``reason`` if its
    lookup failed, else the ``key`` and fields of its message. The provider is
    asked once; its answers are written below ``out`` before they are used
    (see ``publish``, which also says where messages and failures go).
    """
    publish(provider(locations.select("location_id", "query")), out, topic, servers)
    kept = F.col("reason").isNull()
    return locations.sparkSession.read.parquet(posixpath.join(out, "lookups")).select(
        "location_id", "reason", *[F.when(kept, F.col(c)).alias(c) for c in ["key", *OBSERVATION_FIELDS]])


def ingest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ingest of the stored location list, answered from the stored provider responses."""
    use_utc(spark)
    provider = stored_provider(tables.provider_responses(spark, folder))
    return ingest(tables.locations(spark, folder), provider, job_folder(spark, "ingest"))


def location_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored location with the conditions of its latest stored response, or why there are none."""
    use_utc(spark)
    locations = tables.locations(spark, folder)
    answers = stored_provider(tables.provider_responses(spark, folder))(locations)
    return observation_rows(answers).drop("response_id", "key", "timestamp")


def location_queries_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The location list collapsed to one row per normalized query text."""
    from windvane.functions.text import normalize_name
    locs = tables.locations(spark, folder)
    distinct_q = locs.select("query").distinct().withColumn("query_norm", normalize_name(F.col("query")))
    joined = locs.join(distinct_q, "query")
    return joined.groupBy("query_norm").agg(
        F.min("location_id").alias("location_id"),
        F.sort_array(F.collect_list("location_id")).alias("location_ids"),
        F.coalesce(F.bool_or(F.col("active")), F.lit(False)).alias("any_active"))


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered location, how far its data gets: lookups, kept lookups, raw and relay records.

    One row per ``locations`` row. Lookups are distinct responses for its id;
    records are distinct records whose key is ``weather-`` plus its query
    exactly, on the raw topic and on the relay topic. Each side is reduced
    to one row per location or key before the joins.
    """
    from windvane.operators.records import RECORD_ID, distinct_records
    from windvane.schemas import KEY_PREFIX, RELAY_TOPIC
    lookups = _flat(spark, folder, "location_id").groupBy("location_id").agg(F.count(F.lit(1)).alias("lookups"),
                                              F.count(F.when(F.col("reason").isNull(), 1)).alias("kept_lookups"))
    env = tables.envelopes(spark, folder).filter(F.col("topic").isin(RAW_TOPIC, RELAY_TOPIC)
                                                 & F.col("key").isNotNull())
    records = distinct_records(env.select(*RECORD_ID, "key", "timestamp")).groupBy("key").agg(
        F.count(F.when(F.col("topic") == RAW_TOPIC, 1)).alias("raw_records"),
        F.count(F.when(F.col("topic") == RELAY_TOPIC, 1)).alias("relayed_records"),
        F.max(F.when(F.col("topic") == RELAY_TOPIC, F.col("timestamp"))).alias("last_relayed_at"))
    locs = tables.locations(spark, folder).select(
        "location_id", "query", F.concat(F.lit(KEY_PREFIX), F.col("query")).cast("binary").alias("key"))
    out = locs.join(lookups, "location_id", "left").join(records, "key", "left")
    return out.select("location_id", "query", F.coalesce("lookups", F.lit(0)).alias("lookups"),
                      F.coalesce("kept_lookups", F.lit(0)).alias("kept_lookups"),
                      F.coalesce("raw_records", F.lit(0)).alias("raw_records"),
                      F.coalesce("relayed_records", F.lit(0)).alias("relayed_records"), "last_relayed_at")
