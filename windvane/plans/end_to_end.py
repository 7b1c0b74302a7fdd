"""The whole flow: provider responses to the raw topic, relay topic and typed observations.

Three hops, each with its own checkpoint: a batch publish of the kept lookups
to the raw topic, the streaming relay to the relay topic, and the streaming
parse of the relay topic. Each hop is a narrow plan; no hop shuffles.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from windvane.plans.ingest import publish
from windvane.plans.relay import start_relay
from windvane.schemas import RAW_TOPIC, RELAY_TOPIC
from windvane.session import job_folder, use_utc
from windvane.sources import tables
from windvane.sources.topics import read_records_stream
from windvane.streaming.parse import start_parse_stream

# Topic folders hold Parquet files, some in per-batch subfolders.
_MESSAGE_FILES = "*.parquet"


def run_end_to_end(responses: DataFrame, out: str) -> DataFrame:
    """Publish ``responses`` to the raw topic, relay it, parse the relay topic; returns the parsed rows.

    Topic folders, checkpoints (one per hop), audit, quarantine and dropped
    lookups are written below ``out``.
    """
    spark = responses.sparkSession
    publish(responses, out, RAW_TOPIC)
    raw = read_records_stream(spark, posixpath.join(out, "topics", RAW_TOPIC), file_name=_MESSAGE_FILES)
    start_relay(raw, out, RAW_TOPIC, RELAY_TOPIC, group="weather-group").awaitTermination()
    relayed = read_records_stream(spark, posixpath.join(out, "topics", RELAY_TOPIC), file_name=_MESSAGE_FILES)
    sink = posixpath.join(out, "observations")
    start_parse_stream(relayed, sink, posixpath.join(out, "checkpoints", "spark-weather-stream")).awaitTermination()
    return spark.read.parquet(sink)


def weather_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, relay and parse the stored provider responses; returns the nine typed columns."""
    use_utc(spark)
    return run_end_to_end(tables.provider_responses(spark, folder), job_folder(spark, "end_to_end"))
