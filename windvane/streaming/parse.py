"""The stream job: read the relay topic and turn each record into its key and eight typed columns.

One stateless projection per micro-batch: the key bytes as text, the value
parsed leniently against the observation schema and lifted to columns. No
row is dropped and nothing is deduplicated. The sink format is a parameter:
``console`` (cells untruncated) to watch, a file format to keep.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.observation import select_parsed
from windvane.functions.payloads import key_text
from windvane.operators.records import topic_matches
from windvane.schemas import ENVELOPE_SCHEMA, OBSERVATION_FIELDS, RELAY_TOPIC
from windvane.session import job_folder, use_utc
from windvane.sources import tables
from windvane.sources.topics import read_records, read_records_stream
from windvane.streaming.positions import after_snapshot, latest_snapshot


def parse_records(records: DataFrame) -> DataFrame:
    """``key`` (text; zero bytes give '') and the eight parsed observation columns."""
    return select_parsed(records, [key_text(F.col("key"), empty_as_null=False).alias("key")], F.col("value"),
                         OBSERVATION_FIELDS)


def start_parse_stream(records: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                       available_now: bool = True):
    """Append each parsed micro-batch to ``sink``; the checkpoint makes a restart emit only new records."""
    writer = (parse_records(records).writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint))
    if fmt == "console":
        writer = writer.option("truncate", "false")
    else:
        writer = writer.option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_topic(spark: SparkSession, topic_folder: str, pattern: str, checkpoint: str,
                 starting: str = "latest") -> DataFrame:
    """Records of topics matching ``pattern`` in a folder, as a stream starting at ``starting``."""
    stream = read_records_stream(spark, topic_folder).filter(topic_matches(pattern))
    if starting == "latest":
        stored = read_records(spark, topic_folder).filter(topic_matches(pattern))
        stream = after_snapshot(stream, latest_snapshot(spark, stored, checkpoint))
    return stream


def stream_parse_observations(spark: SparkSession, folder: str, pattern: str = RELAY_TOPIC) -> DataFrame:
    """Start the stream job at the end of an empty topic, let the stored records arrive, parse them.

    The first run only saves the start position; the stored records of the
    matching topics then land in the topic folder, and the restarted query
    parses exactly those. Returns the sink's rows.
    """
    use_utc(spark)
    out = job_folder(spark, "stream_parse")
    topic_folder, sink, checkpoint = (posixpath.join(out, "topic"), posixpath.join(out, "sink"),
                                      posixpath.join(out, "checkpoint"))
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(topic_folder)
    start_parse_stream(stream_topic(spark, topic_folder, pattern, checkpoint), sink, checkpoint).awaitTermination()
    tables.envelopes(spark, folder).filter(topic_matches(pattern)).write.mode("append").parquet(topic_folder)
    start_parse_stream(stream_topic(spark, topic_folder, pattern, checkpoint), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)
