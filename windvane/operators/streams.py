"""Exact batch rules behind the stateful stream jobs.

Each rule works on any set of records (a micro-batch together with the state
carried from earlier batches) and stays parallel under skew: order-dependent
steps go through the bucketed helpers of ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windvane.operators.ordered import offset_bucket, with_running_max

WINDOW_US = 600_000_000


def message_digest(key: Column, value: Column) -> Column:
    """128 bits that stand for the bytes of a message; null and empty bytes differ."""
    parts = [key.isNull(), F.coalesce(key, F.lit(b"")), value.isNull(), F.coalesce(value, F.lit(b""))]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def first_copies(messages: DataFrame, horizon_minutes: int = 10) -> DataFrame:
    """The messages (``partition, offset, digest, timestamp``) that are not re-sent copies.

    A message is a re-sent copy when one at a smaller offset of its partition
    has the same digest and a record time at most the horizon apart. Messages
    are placed in horizon-wide time slots. Within one (partition, digest,
    slot) every message but the one with the smallest offset is a copy, since
    any two times in a slot are closer than the horizon; a hash aggregate with
    a map-side step finds that one, so a message re-sent any number of times
    collapses before the shuffle. Only those representatives are then checked
    against the messages of the two neighbouring slots: each message is
    offered to at most two of them, so the work stays linear, and a hot group
    is a skewed join that AQE splits.
    """
    width = F.lit(horizon_minutes * 60_000_000)
    group = ["partition", "digest", "_slot"]
    base = messages.withColumn("_us", F.unix_micros("timestamp")).withColumn("_slot", F.floor(F.col("_us") / width))
    rest = [c for c in messages.columns if c not in group]
    reps = base.groupBy(*group).agg(F.min_by(F.struct(*rest, "_us"), F.col("offset")).alias("_r")).select(*group, "_r.*")
    offered = base.select("partition", "digest", F.col("offset").alias("_o"), F.col("_us").alias("_at"),
                          F.explode(F.array(F.col("_slot") + 1, F.col("_slot") - 1)).alias("_slot"))
    hits = offered.join(reps.select(*group, "offset", "_us"), group).filter(
        (F.col("_o") < F.col("offset")) & (F.abs(F.col("_at") - F.col("_us")) <= width)).select(*group).distinct()
    return reps.join(hits, group, "left_anti").select(*messages.columns)


def drop_late(obs: DataFrame, lateness_minutes: int = 30, carried: DataFrame | None = None) -> DataFrame:
    """Observations not more than the lateness behind the largest record time at smaller offsets
    of their partition. ``carried`` holds a (partition, max_time) floor from earlier input."""
    scanned = with_running_max(obs, ["partition"], ["offset"], offset_bucket(F.col("offset")),
                               "record_time", "_max_before")
    if carried is not None:
        scanned = scanned.join(carried, "partition", "left").withColumn(
            "_max_before", F.greatest("_max_before", "max_time")).drop("max_time")
    late = F.col("_max_before") > F.col("record_time") + F.make_dt_interval(mins=F.lit(lateness_minutes))
    return scanned.filter(F.col("_max_before").isNull() | ~late).drop("_max_before")


def _not_nan(c):
    return F.when(~F.isnan(c), c)


def window_partials(obs: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Mergeable per (location, window) aggregates of kept observations."""
    width = window_minutes * 60_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("record_time") / F.lit(width)) * F.lit(width))
    ok = _not_nan
    return obs.groupBy("location", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(ok(F.col("temperature_c"))).alias("sum_t"),
        F.count(ok(F.col("temperature_c"))).alias("n_t"), F.sum(ok(F.col("humidity"))).alias("sum_h"),
        F.count(ok(F.col("humidity"))).alias("n_h"), F.max(ok(F.col("wind_kph"))).alias("max_w"),
        F.max("partition").alias("partition"))


def merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("location", "window_start").agg(
        F.sum("n").alias("n"), F.sum("sum_t").alias("sum_t"), F.sum("n_t").alias("n_t"),
        F.sum("sum_h").alias("sum_h"), F.sum("n_h").alias("n_h"), F.max("max_w").alias("max_w"),
        F.max("partition").alias("partition"))


def finish_windows(partials: DataFrame, window_minutes: int = 10) -> DataFrame:
    return partials.select(
        "location", "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("window_end"),
        F.col("n").alias("observations"),
        F.when(F.col("n_t") > 0, F.col("sum_t") / F.col("n_t")).alias("avg_temperature_c"),
        F.when(F.col("n_h") > 0, F.col("sum_h") / F.col("n_h")).alias("avg_humidity"),
        F.col("max_w").alias("max_wind_kph"))


def merge_stretches(stretches: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Stretches of time (``location, first_seen, last_seen``) joined where less than ``gap_hours`` lie between them.

    Stretches that begin within one slot of that length belong together, so
    they are merged by a hash aggregate first; only one row per location and
    slot is then put in order.
    """
    slot = F.floor(F.unix_micros("first_seen") / F.lit(gap_hours * 3_600_000_000))
    merged = stretches.groupBy("location", slot.alias("_slot")).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    ordered = Window.partitionBy("location").orderBy("_slot")
    before = F.max("last_seen").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("first_seen") >= before + F.make_dt_interval(hours=F.lit(gap_hours)))
    return (merged.withColumn("_opens", opens.cast("int")).withColumn("_stretch", F.sum("_opens").over(ordered))
            .groupBy("location", "_stretch").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .drop("_stretch"))


def silence_alerts(stretches: DataFrame, gap_hours: int = 2) -> DataFrame:
    """An alert after each of a location's merged stretches, but for a last one that ends less than
    ``gap_hours`` before the latest time of all locations."""
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    following = F.lead("first_seen").over(Window.partitionBy("location").orderBy("first_seen"))
    end = stretches.agg(F.max("last_seen")).scalar()
    return (stretches.withColumn("_next", following)
            .filter(F.col("_next").isNotNull() | (end >= F.col("last_seen") + gap))
            .select("location", "last_seen", (F.col("last_seen") + gap).alias("alert_at")))
