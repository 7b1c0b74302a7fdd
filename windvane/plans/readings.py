"""Readings that the observation messages leave out, taken from the provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.operators.asof import latest_before
from windvane.operators.records import of_topic
from windvane.operators.responses import with_body_numbers
from windvane.operators.sphere import nearest_places
from windvane.schemas import KEY_PREFIX, RAW_TOPIC
from windvane.session import materialize
from windvane.sources import tables

#: Measures of a response that its message does not carry.
DROPPED_MEASURES = ["pressure_mb", "precip_mm", "gust_kph", "feelslike_c", "cloud"]


def restore_measures(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Raw-topic records with the ``DROPPED_MEASURES`` of the latest successful lookup of their query before them.

    One row per distinct record whose key names a query: ``partition, offset,
    query, record_time``, then that lookup's ``response_id``, ``fetched_at``
    and measures; all null if there was no lookup yet. The bodies are reduced
    to their numbers before anything is shuffled, and the payloads of the
    records are not read.
    """
    key, start = F.col("key").cast("string"), len(KEY_PREFIX)
    named = F.is_valid_utf8(key) & key.startswith(KEY_PREFIX)
    observed = records.filter(named).select(
        "partition", "offset", F.substring(key, start + 1, 1 << 30).alias("query"), F.col("timestamp").alias("record_time")).distinct()
    lookups = with_body_numbers(responses.filter("status < 400").select("response_id", "query", "fetched_at", "body"),
                                {m: ("current", m) for m in DROPPED_MEASURES}).filter("is_object").drop("body", "is_object")
    found = latest_before(observed, lookups, ["query"], "record_time", "fetched_at", ["response_id"])
    return found.select("partition", "offset", "query", "record_time",
                        *[F.col(f"latest.{c}").alias(c) for c in ["response_id", "fetched_at", *DROPPED_MEASURES]])


def restore_dropped_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure, rain, gusts, felt temperature and cloud for each record of the raw topic."""
    return restore_measures(of_topic(tables.envelopes(spark, folder), RAW_TOPIC), tables.provider_responses(spark, folder))


def latest_readings(responses: DataFrame) -> DataFrame:
    """Per location its latest lookup (``fetched_at``, ``temperature_c``, whether it is ``usable``) and last known ``lat``, ``lon``.

    A lookup is usable if it succeeded and has a position and a temperature.
    """
    read = with_body_numbers(responses.select("location_id", "response_id", "fetched_at", "status", "body"), {
        "lat": ("location", "lat"), "lon": ("location", "lon"), "temperature_c": ("current", "temp_c")})
    placed = F.coalesce(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180), F.lit(False))
    usable = placed & F.coalesce(F.col("status") < 400, F.lit(False)) & F.col("temperature_c").isNotNull()
    order = F.struct("fetched_at", "response_id")
    return read.withColumn("usable", usable).withColumn("place", F.when(placed, F.struct("lat", "lon"))).groupBy("location_id").agg(
        F.max_by(F.struct("fetched_at", "temperature_c", "usable"), order).alias("last"),
        F.max_by("place", F.when(placed, order)).alias("place")).select("location_id", "last.*", "place.*")


def fallback_readings(spark: SparkSession, folder: str) -> DataFrame:
    """For each location whose latest lookup gave no temperature, the latest reading of the nearest location that has one."""
    latest = materialize(latest_readings(tables.provider_responses(spark, folder)))
    usable, silent = latest.filter("usable"), latest.filter("not usable")
    nearest = nearest_places(silent, usable.withColumnRenamed("location_id", "id")).withColumnRenamed("id", "neighbour_id")
    readings = usable.select(F.col("location_id").alias("neighbour_id"), "temperature_c", "fetched_at")
    return silent.select("location_id", "lat", "lon").join(nearest, ["lat", "lon"], "left").join(readings, "neighbour_id", "left").select(
        "location_id", "neighbour_id", "distance_km", "temperature_c", "fetched_at")
