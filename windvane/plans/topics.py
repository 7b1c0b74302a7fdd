"""Topic maintenance: copies, compaction, retention, archives, bounded reads and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.observation import select_parsed
from windvane.functions.payloads import key_text
from windvane.operators.records import RECORD_ID, distinct_records, of_topic, topic_matches
from windvane.functions.clock import utc_day
from windvane.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, OBSERVATION_FIELDS, RAW_TOPIC, RELAY_TOPIC
from windvane.session import bounded_broadcast, job_folder, stable_folder, use_utc
from windvane.sources import tables
from windvane.sources.keyed import gathered
from windvane.sources.versions import replace_table


def dedupe_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored record, (topic, partition, offset)."""
    return distinct_records(tables.envelopes(spark, folder))


def dedupe_observation_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once (same topic, key and value bytes) collapsed to their first copy."""
    records = distinct_records(tables.envelopes(spark, folder).select(*RECORD_ID, "key", "value", "timestamp"))
    groups = records.groupBy("topic", "key", "value").agg(
        F.min(F.struct("partition", "offset", "timestamp")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    return groups.select("topic", "key", "value", "first.partition", "first.offset", "first.timestamp", "copies")


def compact_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record per key in each topic partition; a null value (tombstone) removes the key."""
    env = tables.envelopes(spark, folder).filter(F.col("key").isNotNull())
    latest = env.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "value", "timestamp")).alias("last"))
    return latest.filter(F.col("last.value").isNotNull()).select(
        "topic", "partition", "key", "last.offset", "last.value", "last.timestamp")


def retained(envelopes: DataFrame, hours: int = 168, now=None) -> DataFrame:
    """Rows young enough to still be kept: timestamp after ``now`` minus the retention."""
    if now is None:
        now_col = envelopes.agg(F.max("timestamp")).scalar()
        return envelopes.filter(F.col("timestamp") > now_col - F.make_dt_interval(hours=F.lit(hours)))
    return envelopes.filter(F.col("timestamp") > F.lit(now) - F.make_dt_interval(hours=F.lit(hours)))


def apply_retention(spark: SparkSession, folder: str, hours: int = 168, now=None) -> DataFrame:
    """Rewrite the stored topics without expired records; returns the retained rows."""
    use_utc(spark)
    out = job_folder(spark, "retention")
    retained(tables.envelopes(spark, folder), hours, now).write.partitionBy("topic").parquet(out)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out).select(*ENVELOPE_COLUMNS)


def archive_topic_by_hour(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive every distinct record into folders by topic, UTC date and hour.

    A rerun replaces the archive by what the input holds then.
    """
    use_utc(spark)
    records = distinct_records(tables.envelopes(spark, folder)).withColumn(
        "record_date", utc_day(F.col("timestamp"))).withColumn("record_hour", F.hour("timestamp"))
    part = ("topic", "record_date", "record_hour")
    return replace_table(gathered(records, part), out or stable_folder(spark, "archive", folder), part)


def parsed_records(records: DataFrame) -> DataFrame:
    return select_parsed(records, [
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        utc_day(F.col("timestamp")).alias("record_date"),
        key_text(F.col("key"), empty_as_null=False).alias("key")], F.col("value"), OBSERVATION_FIELDS)


def backfill_parsed_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse every distinct stored record into a typed table partitioned by topic and day.

    A rerun replaces the table, so it also corrects what an earlier parser got wrong.
    """
    use_utc(spark)
    typed = parsed_records(distinct_records(tables.envelopes(spark, folder))).select(
        "topic", "partition", "offset", "record_time", "record_date", "key", *OBSERVATION_FIELDS)
    part = ("topic", "record_date")
    return replace_table(gathered(typed, part), out or stable_folder(spark, "backfill", folder), part)


def topic_read(spark: SparkSession, folder: str, topic: str = RAW_TOPIC) -> DataFrame:
    """Every stored row of one named topic, as a consumer of that topic receives it."""
    return of_topic(tables.envelopes(spark, folder), topic)


def start_position(spark: SparkSession, folder: str) -> DataFrame:
    """Where a new reader of each topic partition starts: at the oldest record or past the newest.

    ``earliest_offset`` is the smallest stored offset, ``latest_offset`` one
    past the largest; a reader with no saved position starts at the first
    with ``earliest`` and at the second with ``latest`` (reading only new
    records). ``records_skipped_by_latest`` is what the latter never sees.
    """
    offsets = tables.envelopes(spark, folder).select("topic", "partition", "offset").distinct()
    return offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("latest_offset"),
        F.count(F.lit(1)).alias("records_skipped_by_latest"))


def topic_pattern_read(spark: SparkSession, folder: str, pattern: str = RELAY_TOPIC) -> DataFrame:
    """Every row of the topics whose whole name matches ``pattern`` (not escaped, case-sensitive)."""
    return tables.envelopes(spark, folder).filter(topic_matches(pattern))


def replay_offset_range(spark: SparkSession, folder: str, topic: str = RAW_TOPIC,
                        from_offset: int | None = None, to_offset: int | None = None) -> DataFrame:
    """Distinct records of one topic with ``from_offset <= offset < to_offset`` in every partition."""
    rows = of_topic(tables.envelopes(spark, folder), topic)
    if from_offset is not None:
        rows = rows.filter(F.col("offset") >= from_offset)
    if to_offset is not None:
        rows = rows.filter(F.col("offset") < to_offset)
    return distinct_records(rows)


def read_by_time_range(spark: SparkSession, folder: str, topic: str = RAW_TOPIC,
                       from_ts: str = "2026-03-05 00:00:00", to_ts: str = "2026-03-06 00:00:00") -> DataFrame:
    """Records of one topic between two instants, seeking per partition as a broker does.

    Per partition the read starts at the first offset stamped at or after
    ``from_ts`` and stops before the first offset stamped at or after
    ``to_ts``; records in between by offset are kept whatever their stamp.
    """
    use_utc(spark)
    rows = of_topic(tables.envelopes(spark, folder), topic)
    lo, hi = F.to_timestamp(F.lit(from_ts)), F.to_timestamp(F.lit(to_ts))
    bounds = rows.groupBy("partition").agg(
        F.min(F.when(F.col("timestamp") >= lo, F.col("offset"))).alias("_start"),
        F.min(F.when(F.col("timestamp") >= hi, F.col("offset"))).alias("_end"))
    # One row per partition of one topic: small whatever the data volume.
    joined = rows.join(bounded_broadcast(bounds), "partition")
    kept = joined.filter((F.col("offset") >= F.col("_start")) &
                         (F.col("_end").isNull() | (F.col("offset") < F.col("_end"))))
    return distinct_records(kept.select(*ENVELOPE_COLUMNS))


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's position per topic partition: its latest commit, ties to the larger offset."""
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset"))


def read_from_committed_offsets(spark: SparkSession, folder: str, group: str = "weather-group",
                                reset: str = "earliest") -> DataFrame:
    """What a consumer group has not consumed yet, from its committed positions.

    A position beyond the end of its partition counts as none; partitions
    without a position start at the beginning (``earliest``) or give nothing
    (``latest``). Repeated rows are delivered as stored.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    commits = latest_commits(tables.group_offsets(spark, folder).filter(F.col("group_id") == group))
    topics = commits.select("topic").distinct()
    env = tables.envelopes(spark, folder).join(bounded_broadcast(topics), "topic", "left_semi")
    ends = env.groupBy("topic", "partition").agg(F.min("offset").alias("_first"),
                                                 (F.max("offset") + 1).alias("_end"))
    starts = ends.join(commits, ["topic", "partition"], "left").select(
        "topic", "partition", F.when(F.col("committed_offset") <= F.col("_end"), F.col("committed_offset"))
        .alias("_pos"), "_first")
    starts = starts.select("topic", "partition", (
        F.coalesce("_pos", F.col("_first")) if reset == "earliest" else F.col("_pos")).alias("_start"))
    # One row per topic partition: broadcast so the big side is not shuffled onto a few keys.
    rows = env.join(bounded_broadcast(starts), ["topic", "partition"]).filter(F.col("offset") >= F.col("_start"))
    return rows.select(F.lit(group).alias("group_id"), *ENVELOPE_COLUMNS)


def topic_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible random sample of each topic's distinct records.

    Each record is kept by a seeded hash of its coordinates, so copies of a
    record share one decision, the sample is the same on any partitioning,
    and copies are removed only from the sampled rows.
    """
    u = (F.xxhash64(F.col("topic"), F.col("partition"), F.col("offset"), F.lit(seed))
         .bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    return distinct_records(tables.envelopes(spark, folder).filter(u < F.lit(fraction)))


# The same results stated as DuckDB SQL over the stored tables (registered as views under
# their names); the tests compare each job with its statement.

DEDUPE_ENVELOPES_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", timestampType FROM envelopes
"""

DEDUPE_OBSERVATION_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM envelopes),
g AS (SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY partition, "offset") AS rn,
             count(*) OVER (PARTITION BY topic, key, value) AS copies FROM r)
SELECT topic, key, value, partition, "offset", "timestamp", copies FROM g WHERE rn = 1
"""

COMPACT_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, key, "offset", value, "timestamp" FROM envelopes WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, partition, key, "offset", value, "timestamp" FROM l WHERE rn = 1 AND value IS NOT NULL
"""

APPLY_RETENTION_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM envelopes
WHERE "timestamp" > (SELECT max("timestamp") FROM envelopes) - INTERVAL 168 HOUR
"""

TOPIC_PATTERN_READ_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM envelopes
WHERE regexp_full_match(topic, 'weather-spark-topic')
"""

REPLAY_OFFSET_RANGE_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", timestampType FROM envelopes
WHERE topic = 'weather-topic'
"""

READ_BY_TIME_RANGE_SQL = """
WITH t AS (SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", timestampType
           FROM envelopes WHERE topic = 'weather-topic'),
b AS (SELECT partition,
             min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' THEN "offset" END) AS s,
             min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00' THEN "offset" END) AS e
      FROM t GROUP BY partition)
SELECT t.key, t.value, t.topic, t.partition, t."offset", t."timestamp", t.timestampType
FROM t JOIN b ON t.partition = b.partition
WHERE t."offset" >= b.s AND (b.e IS NULL OR t."offset" < b.e)
"""

READ_FROM_COMMITTED_OFFSETS_SQL = """
WITH lc AS (SELECT topic, partition, committed_offset FROM (
              SELECT *, row_number() OVER (PARTITION BY topic, partition
                                           ORDER BY committed_at DESC, committed_offset DESC) AS rn
              FROM group_offsets WHERE group_id = 'weather-group') WHERE rn = 1),
e AS (SELECT * FROM envelopes WHERE topic IN (SELECT topic FROM group_offsets WHERE group_id = 'weather-group')),
b AS (SELECT topic, partition, min("offset") AS first_o, max("offset") + 1 AS end_o FROM e GROUP BY topic, partition),
s AS (SELECT b.topic, b.partition,
             coalesce(CASE WHEN lc.committed_offset <= b.end_o THEN lc.committed_offset END, b.first_o) AS start_o
      FROM b LEFT JOIN lc ON lc.topic = b.topic AND lc.partition = b.partition)
SELECT 'weather-group' AS group_id, e.key, e.value, e.topic, e.partition, e."offset", e."timestamp", e.timestampType
FROM e JOIN s ON e.topic = s.topic AND e.partition = s.partition WHERE e."offset" >= s.start_o
"""
