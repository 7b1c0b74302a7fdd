"""Stateful stream jobs over topics.

Each job has two halves. ``start_<job>(records, out)`` starts a streaming
query over any stream of envelope records (a topic folder through the file
source, or a Kafka subscription) and returns the ``StreamingQuery``.
``read_<job>(spark, out)`` reads the job's output. The ``<job>(spark,
folder)`` functions run a job over a stored envelope table to the end of its
input (``availableNow``) and return that output.

A micro-batch appends only what it adds or changes, once per batch id, to
tables below ``out`` beside the checkpoint. The rows of a key merge to its
result in any order, so nothing is rewritten, and a replayed batch changes
nothing. Where a batch depends on earlier ones, it looks up only the hours of
record time that it touches itself.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from windvane.functions.clock import utc_minute
from windvane.functions.observation import select_parsed
from windvane.functions.payloads import key_text
from windvane.operators.records import of_topic
from windvane.operators.streams import (drop_late, finish_windows, first_copies, merge_partials, merge_stretches,
                                        message_digest, silence_alerts, window_partials)
from windvane.plans.weather import latest_per_location
from windvane.schemas import (ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, OBSERVATION_FIELDS, OBSERVATION_SCHEMA,
                              RAW_TOPIC, RELAY_TOPIC)
from windvane.session import job_folder, use_utc
from windvane.sources.keyed import has_table, insert_missing
from windvane.sources.topics import read_epochs, read_stored_stream, write_epoch


def envelope_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored envelope table of a data folder as a stream of records."""
    return read_stored_stream(spark, folder)


def observation_stream(records: DataFrame, topic: str = RELAY_TOPIC) -> DataFrame:
    """Typed observations of one topic: records whose key is neither null nor empty."""
    rows = of_topic(records, topic).filter(F.col("key").isNotNull() & (F.length("key") > 0))
    return select_parsed(rows, ["partition", "offset", key_text(F.col("key")).alias("location"),
                                F.col("timestamp").alias("record_time")], F.col("value"), OBSERVATION_FIELDS)


def _start(df: DataFrame, step, out: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(step)
              .option("checkpointLocation", posixpath.join(out, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _observation_fields() -> list[StructField]:
    return [OBSERVATION_SCHEMA[f] for f in OBSERVATION_FIELDS]


# Current conditions -------------------------------------------------------

_CURRENT = StructType([StructField("location", StringType()), StructField("record_time", TimestampType()),
                       StructField("partition", IntegerType()), StructField("offset", LongType()),
                       *_observation_fields()])


def start_current_conditions(records: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep each location's latest observation (record time, then offset) in a table below ``out``.

    A streaming aggregation holds the latest observation per location in the
    checkpointed state store and hands on the locations that a micro-batch
    updated.
    """
    table = posixpath.join(out, "table")
    obs = observation_stream(records)
    cols = ["record_time", "partition", "offset", *OBSERVATION_FIELDS]
    latest = obs.groupBy("location").agg(F.max_by(F.struct(*cols), F.struct("record_time", "offset")).alias("o"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("location", "o.*"), table, epoch_id)

    return _start(latest, upsert, out, "update", available_now)


def read_current_conditions(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_location(read_epochs(spark, posixpath.join(out, "table"), _CURRENT)).select(
        "location", "record_time", *OBSERVATION_FIELDS)


def stream_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """A live table of each location's latest relayed observation."""
    use_utc(spark)
    out = job_folder(spark, "current_conditions_stream")
    start_current_conditions(envelope_stream(spark, folder), out).awaitTermination()
    return read_current_conditions(spark, out)


# Topic throughput ---------------------------------------------------------

_THROUGHPUT = StructType([StructField("topic", StringType()), StructField("minute", TimestampType()),
                          StructField("records", LongType()), StructField("value_bytes", LongType()),
                          StructField("null_values", LongType())])


def start_topic_throughput(records: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Per topic and UTC minute of record time: records, value bytes and null values, every row counted.

    Each micro-batch adds the counts of its own rows, so a row arriving long
    after its minute still counts and no per-minute state has to be kept.
    """
    def add(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy("topic", utc_minute(F.col("timestamp")).alias("minute")).agg(
            F.count(F.lit(1)).alias("records"), F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long")
            .alias("value_bytes"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
        write_epoch(counts, posixpath.join(out, "counts"), epoch_id)

    return _start(records, add, out, "append", available_now)


def read_topic_throughput(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, posixpath.join(out, "counts"), _THROUGHPUT).groupBy("topic", "minute").agg(
        *[F.sum(m).cast("long").alias(m) for m in ("records", "value_bytes", "null_values")])


def stream_topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute record and byte counts of every topic, from the stored records as a stream."""
    use_utc(spark)
    out = job_folder(spark, "topic_throughput")
    start_topic_throughput(envelope_stream(spark, folder), out).awaitTermination()
    return read_topic_throughput(spark, out)


# Seen positions -------------------------------------------------------------

_SEEN = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                    StructField("timestamp", TimestampType()),
                    StructField("digest", StructType([StructField("a", LongType()), StructField("b", LongType())])),
                    StructField("hour", LongType())])
_HOUR_US = 3_600_000_000


def _seen_near(spark: SparkSession, path: str, batch: DataFrame, epoch_id: int, minutes: int = 0) -> DataFrame:
    """Positions that earlier batches noted, of the hours that lie within ``minutes`` of the batch's record times.

    Deliveries of one position are equal, record time included, so no other
    hour can hold it.
    """
    if epoch_id == 0:
        return spark.createDataFrame([], _SEEN)
    reach = F.lit(minutes * 60_000_000)
    hour = lambda us: F.floor(us / F.lit(_HOUR_US)).cast("long")
    us = F.unix_micros("timestamp")
    hours = batch.select(F.explode(F.sequence(hour(us - reach), hour(us + reach))).alias("hour")).distinct()
    return read_epochs(spark, path, _SEEN, before=epoch_id).join(hours, "hour", "left_semi")


def _note_seen(rows: DataFrame, path: str, epoch_id: int) -> None:
    hour = F.floor(F.unix_micros("timestamp") / F.lit(_HOUR_US)).cast("long")
    write_epoch(rows.withColumn("hour", hour).select(*_SEEN.fieldNames()).sortWithinPartitions("hour"), path, epoch_id)


# Windowed averages --------------------------------------------------------

_ENDS = StructType([StructField("partition", IntegerType()), StructField("max_time", TimestampType())])
_PARTIALS = StructType([StructField("location", StringType()), StructField("window_start", TimestampType()),
                        StructField("n", LongType()), StructField("sum_t", DoubleType()), StructField("n_t", LongType()),
                        StructField("sum_h", DoubleType()), StructField("n_h", LongType()),
                        StructField("max_w", DoubleType()), StructField("partition", IntegerType())])


def _window_paths(out: str) -> dict[str, str]:
    return {k: posixpath.join(out, k) for k in ("partials", "ends", "seen", "emitted")}


def start_windowed_averages(records: DataFrame, out: str, window_minutes: int = 10, lateness_minutes: int = 30,
                            available_now: bool = True) -> StreamingQuery:
    """Tumbling windows per location with average measures; records too late for their partition left out.

    A record is late when it is more than the lateness behind the largest
    record time at smaller offsets of its partition. Each micro-batch adds
    what it puts into a window. A window is emitted once, when its
    partition's largest record time passes the window's end plus the
    lateness. A position delivered again never counts twice.
    """
    spark = records.sparkSession
    paths = _window_paths(out)
    close_after = F.make_dt_interval(mins=F.lit(window_minutes + lateness_minutes))

    def ends(before: int) -> DataFrame:
        return read_epochs(spark, paths["ends"], _ENDS, before).groupBy("partition").agg(F.max("max_time").alias("max_time"))

    def step(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.distinct().withColumn("timestamp", F.col("record_time")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.join(_seen_near(spark, paths["seen"], batch, epoch_id), ["partition", "offset"], "left_anti")
            kept = drop_late(rows.drop("timestamp"), lateness_minutes, ends(epoch_id))
            write_epoch(window_partials(kept, window_minutes), paths["partials"], epoch_id)
            write_epoch(rows.groupBy("partition").agg(F.max("record_time").alias("max_time")), paths["ends"], epoch_id)
            _emit(epoch_id)
            # Written last: a batch whose positions are known has written all else.
            _note_seen(rows.withColumn("digest", F.lit(None).cast(_SEEN["digest"].dataType)), paths["seen"], epoch_id)
        finally:
            batch.unpersist()

    def _emit(epoch_id: int) -> None:
        moved = ends(epoch_id + 1).join(ends(epoch_id).withColumnRenamed("max_time", "before"), "partition", "left")
        least = moved.agg(F.when(F.count("*") == F.count("before"), F.min("before")).alias("least")).first()["least"]
        partials = read_epochs(spark, paths["partials"], _PARTIALS, epoch_id + 1)
        if least is not None:  # windows that had closed before are not read again
            partials = partials.filter(F.col("window_start") > F.lit(least) - close_after)
        closes = F.col("window_start") + close_after
        closed = merge_partials(partials).join(moved, "partition").filter(
            (closes <= F.col("max_time")) & (F.col("before").isNull() | (closes > F.col("before"))))
        write_epoch(finish_windows(closed, window_minutes), paths["emitted"], epoch_id)

    return _start(observation_stream(records), step, out, "append", available_now)


def read_windowed_averages(spark: SparkSession, out: str, window_minutes: int = 10) -> DataFrame:
    """All windows: those that were emitted, and those still open with what they hold so far."""
    return finish_windows(merge_partials(read_epochs(spark, _window_paths(out)["partials"], _PARTIALS)), window_minutes)


def stream_windowed_averages(spark: SparkSession, folder: str, window_minutes: int = 10,
                             lateness_minutes: int = 30) -> DataFrame:
    """10-minute windows per location over the relayed observations, tolerating 30 minutes of lateness."""
    use_utc(spark)
    out = job_folder(spark, "windowed_averages")
    start_windowed_averages(envelope_stream(spark, folder), out, window_minutes, lateness_minutes).awaitTermination()
    return read_windowed_averages(spark, out, window_minutes)


# Re-sent copies -----------------------------------------------------------

def start_dedupe_messages(records: DataFrame, out: str, topic: str = RAW_TOPIC, horizon_minutes: int = 10,
                          available_now: bool = True) -> StreamingQuery:
    """The topic's records without re-sent copies, appended per micro-batch below ``out``.

    A record is dropped when its (partition, offset) was seen before, or when
    a record at a smaller offset of its partition carries the same key and
    value bytes within the horizon of its record time. Of every record its
    position, time and a digest of its bytes are remembered for good, so a
    copy is found however late it comes.
    """
    spark = records.sparkSession
    emitted, positions = posixpath.join(out, "emitted"), posixpath.join(out, "positions")
    place = ["partition", "offset"]

    def step(batch: DataFrame, epoch_id: int) -> None:
        rows = of_topic(batch, topic).select(*ENVELOPE_COLUMNS).distinct().withColumn(
            "digest", message_digest(F.col("key"), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            near = _seen_near(spark, positions, rows, epoch_id, horizon_minutes).select(*place, "timestamp", "digest")
            fresh = rows.join(near, place, "left_anti")
            messages = fresh.select(*near.columns, F.lit(True).alias("new")).unionByName(near.withColumn("new", F.lit(False)))
            kept = first_copies(messages, horizon_minutes).filter("new")
            write_epoch(fresh.join(kept, place, "left_semi").select(*ENVELOPE_COLUMNS), emitted, epoch_id)
            # Written last: a batch whose positions are known has written all else.
            _note_seen(fresh, positions, epoch_id)
        finally:
            rows.unpersist()

    return _start(records, step, out, "append", available_now)


def read_dedupe_messages(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, posixpath.join(out, "emitted"), ENVELOPE_SCHEMA)


def stream_dedupe_messages(spark: SparkSession, folder: str, topic: str = RAW_TOPIC,
                           horizon_minutes: int = 10) -> DataFrame:
    """The raw topic stream without re-sent copies within a ten-minute horizon."""
    use_utc(spark)
    out = job_folder(spark, "stream_dedupe")
    start_dedupe_messages(envelope_stream(spark, folder), out, topic, horizon_minutes).awaitTermination()
    return read_dedupe_messages(spark, out)


# Silence alerts -----------------------------------------------------------

_STRETCHES = StructType([StructField("location", StringType()), StructField("first_seen", TimestampType()),
                         StructField("last_seen", TimestampType())])


def start_stale_alerts(records: DataFrame, out: str, gap_hours: int = 2, topic: str = RELAY_TOPIC,
                       available_now: bool = True) -> StreamingQuery:
    """An alert whenever a location goes ``gap_hours`` of record time without an observation.

    Each micro-batch adds its locations' stretches without such a gap, and the
    latest record time overall is the clock that alerts fire on. Alerts are
    read off the merged stretches, so a late observation that fills a gap
    withdraws its alert.
    """
    keyed = of_topic(records, topic).filter(F.col("key").isNotNull() & (F.length("key") > 0)).select(
        key_text(F.col("key")).alias("location"), F.col("timestamp").alias("first_seen"),
        F.col("timestamp").alias("last_seen")).filter(F.col("first_seen").isNotNull())

    def step(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(merge_stretches(batch, gap_hours), posixpath.join(out, "stretches"), epoch_id)

    return _start(keyed, step, out, "append", available_now)


def read_stale_alerts(spark: SparkSession, out: str, gap_hours: int = 2) -> DataFrame:
    stretches = read_epochs(spark, posixpath.join(out, "stretches"), _STRETCHES)
    return silence_alerts(merge_stretches(stretches, gap_hours), gap_hours)


def stream_stale_alerts(spark: SparkSession, folder: str, gap_hours: int = 2) -> DataFrame:
    """Silence alerts per location over the relay topic, from the stored records as a stream."""
    use_utc(spark)
    out = job_folder(spark, "stale_alerts")
    start_stale_alerts(envelope_stream(spark, folder), out, gap_hours).awaitTermination()
    return read_stale_alerts(spark, out, gap_hours)


# Observation sink ---------------------------------------------------------

_SINK = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                    StructField("record_time", TimestampType()), StructField("key", StringType()),
                    StructField("offset_range", LongType()), *_observation_fields()])
_SINK_COLUMNS = ["partition", "offset", "record_time", "key", *OBSERVATION_FIELDS]


def start_observation_sink(records: DataFrame, out: str, topic: str = RELAY_TOPIC, bucket_width: int = 1 << 20,
                           available_now: bool = True) -> StreamingQuery:
    """Parsed observations upserted into a table keyed by (partition, offset) below ``out``.

    The table is stored by partition and offset range; each micro-batch keeps
    only positions absent from the ranges it touches (only those are read)
    and appends them, so repeats, replayed batches and restarts never add a
    second row for a position.
    """
    table = posixpath.join(out, "table")
    rows = select_parsed(of_topic(records, topic), [
        "partition", "offset", F.col("timestamp").alias("record_time"),
        key_text(F.col("key"), empty_as_null=False).alias("key"),
        F.floor(F.col("offset") / F.lit(bucket_width)).cast("long").alias("offset_range")],
        F.col("value"), OBSERVATION_FIELDS)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        insert_missing(batch.distinct(), table, ["partition", "offset_range", "offset"], ["partition", "offset_range"])

    return _start(rows, upsert, out, "append", available_now)


def read_observation_sink(spark: SparkSession, out: str) -> DataFrame:
    table = posixpath.join(out, "table")
    if not has_table(spark, table):
        return spark.createDataFrame([], _SINK).select(*_SINK_COLUMNS)
    return spark.read.schema(_SINK).parquet(table).select(*_SINK_COLUMNS)


def idempotent_observation_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed relay-topic observations in a table keyed by record position, without duplicates."""
    use_utc(spark)
    out = job_folder(spark, "observation_sink")
    start_observation_sink(envelope_stream(spark, folder), out).awaitTermination()
    return read_observation_sink(spark, out)
