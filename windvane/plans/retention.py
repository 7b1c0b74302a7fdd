"""Records that expired before a consumer group had read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.operators.asof import latest_before
from windvane.operators.ordered import offset_bucket, time_bucket, with_running_max, with_running_sum
from windvane.session import materialize
from windvane.sources import tables

LOG = ["topic", "partition"]


def runs_of(records: DataFrame, group: list[str], lost: str, *more: Column) -> DataFrame:
    """Runs of consecutive ``lost`` records of each ``group``: ``first_offset, last_offset, records`` and what ``more`` aggregates.

    A record that isn't lost ends a run, a missing offset doesn't.
    """
    rows = with_running_sum(records.withColumn("_kept", F.when(F.col(lost), 0).otherwise(1)), group, ["offset"],
                            offset_bucket(F.col("offset")), "_kept", "_run")
    return rows.filter(lost).groupBy(*group, "_run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"), *more).drop("_run")


def lost_to_retention(records: DataFrame, commits: DataFrame, hours: int = 168) -> DataFrame:
    """Per consumer group, the runs of records that expired before any commit of the group had passed them.

    A record expires ``hours`` after its time. What counts is the farthest
    offset that the group had committed before then, so going back later
    undoes nothing. A group is held to every partition of the topics it has
    committed to.
    """
    positions = materialize(records.select(*LOG, "offset", (F.col("timestamp") + F.make_dt_interval(hours=F.lit(hours))).alias("expires_at")).distinct())
    now = positions.agg(F.max("expires_at") - F.make_dt_interval(hours=F.lit(hours))).scalar()
    commits = commits.select("group_id", *LOG, "committed_at", "committed_offset").distinct()
    log = ["group_id", *LOG]
    farthest = with_running_max(commits, log, ["committed_at", "committed_offset"], time_bucket(F.col("committed_at")), "committed_offset", "before")
    steps = farthest.select(*log, "committed_at", F.greatest("committed_offset", "before").alias("reached"))
    watched = positions.join(commits.select("group_id", "topic").distinct(), "topic")
    found = latest_before(watched, steps, log, "expires_at", "committed_at", ["reached"], strictly=True)
    unread = F.col("latest").isNull() | (F.col("latest.reached") <= F.col("offset"))
    return runs_of(found.select(*log, "offset", "expires_at", ((F.col("expires_at") <= now) & unread).alias("lost")), log, "lost",
                   F.min("expires_at").alias("first_expired_at"), F.max("expires_at").alias("last_expired_at"))


def expired_unread_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """What each consumer group lost to the topics' retention of 168 hours."""
    return lost_to_retention(tables.envelopes(spark, folder), tables.group_offsets(spark, folder))
