"""Weather reports over the typed observations of the relay topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.functions.clock import seconds_between, utc_day, utc_hour
from windvane.functions.text import normalize_name, squeeze_lower, trim_lower
from windvane.operators.ordered import time_bucket, top_k, with_previous, with_running_sum
from windvane.operators.records import RECORD_ID, distinct_records, finite, not_nan, observations, of_topic
from windvane.schemas import KEY_PREFIX, MEASURES, OBSERVATION_FIELDS, RELAY_TOPIC
from windvane.session import job_folder, materialize, stable_folder, use_utc
from windvane.sources import tables
from windvane.sources.versions import read_latest, replace_table

_HOUR = 3600


def _obs(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    return observations(tables.envelopes(spark, folder), RELAY_TOPIC, fields)


def city_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and UTC day: observations, temperature range and mean, mean humidity, max wind."""
    obs = _obs(spark, folder, MEASURES)
    t = not_nan(F.col("temperature_c"))
    return obs.groupBy("location", utc_day(F.col("record_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.min(t).alias("min_temperature_c"),
        F.max(t).alias("max_temperature_c"), F.avg(t).alias("avg_temperature_c"),
        F.avg(not_nan(F.col("humidity"))).alias("avg_humidity"),
        F.max(not_nan(F.col("wind_kph"))).alias("max_wind_kph"))


def country_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and UTC hour: observations, reporting locations and mean measures."""
    obs = _obs(spark, folder, ["country", *MEASURES])
    return obs.groupBy("country", utc_hour(F.col("record_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("location").alias("locations"),
        *[F.avg(not_nan(F.col(m))).alias(f"avg_{m}") for m in MEASURES])


def condition_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per country, UTC day and normalized condition text."""
    obs = _obs(spark, folder, ["country", "condition"]).filter(F.col("condition").isNotNull())
    return obs.groupBy("country", utc_day(F.col("record_time")).alias("day"),
                       squeeze_lower(F.col("condition")).alias("condition_norm")).agg(
        F.count(F.lit(1)).alias("observations"))


def condition_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of normalized condition per location, in record-time order."""
    obs = _obs(spark, folder, ["condition"]).filter(F.col("condition").isNotNull()).select(
        "location", "record_time", "offset", trim_lower(F.col("condition")).alias("cond"))
    prev = with_previous(obs, ["location"], ["record_time", "offset"],
                         time_bucket(F.col("record_time"), _HOUR), ["cond"])
    changes = prev.filter(F.col("prev_cond").isNotNull() & (F.col("prev_cond") != F.col("cond")))
    return changes.select("location", F.col("record_time").alias("changed_at"),
                          F.col("offset").alias("change_offset"), F.col("prev_cond").alias("from_condition"),
                          F.col("cond").alias("to_condition"))


def hourly_resample_ffill(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's temperature on a regular UTC hourly grid, last reading carried forward."""
    obs = _obs(spark, folder, ["temperature_c"]).filter(not_nan(F.col("temperature_c")).isNotNull())
    hourly = materialize(obs.groupBy("location", utc_hour(F.col("record_time")).alias("hour")).agg(
        F.max_by("temperature_c", F.struct("record_time", "offset")).alias("_t")))
    span = hourly.groupBy("location").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    grid = span.select("location", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, ["location", "hour"], "left")
    w = Window.partitionBy("location").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("location", "hour", F.last("_t", ignorenulls=True).over(w).alias("temperature_c"),
                         F.col("_t").isNotNull().alias("observed"))


def _daily_max(obs: DataFrame) -> DataFrame:
    return obs.groupBy("location", utc_day(F.col("record_time")).alias("day")).agg(
        F.max(not_nan(F.col("temperature_c"))).alias("max_temperature_c"),
        F.max_by("country", F.struct("record_time", "offset")).alias("country"))


def daily_hottest_cities(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top ``k`` locations per country and UTC day by maximum temperature."""
    daily = _daily_max(_obs(spark, folder, ["country", "temperature_c"])).filter(
        F.col("max_temperature_c").isNotNull())
    ranked = top_k(daily, ["country", "day"], [F.col("max_temperature_c").desc(), F.col("location").asc()], k,
                   shard_by=["location"])
    return ranked.select("country", "day", F.col("rank").cast("int").alias("rank"), "location", "max_temperature_c")


def heat_wave_runs(spark: SparkSession, folder: str, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_days`` consecutive days whose maximum reaches ``threshold``."""
    obs = _obs(spark, folder, ["temperature_c"])
    daily = obs.groupBy("location", utc_day(F.col("record_time")).alias("day")).agg(
        F.max(not_nan(F.col("temperature_c"))).alias("tmax"))
    hot = daily.filter(F.col("tmax") >= threshold)
    island = F.date_sub(F.col("day"), F.row_number().over(Window.partitionBy("location").orderBy("day")).cast("int"))
    runs = hot.withColumn("_run", island).groupBy("location", "_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.max("tmax").alias("peak_temperature_c"))
    return runs.filter(F.col("days") >= min_days).drop("_run")


def temperature_anomalies(spark: SparkSession, folder: str, z_limit: float = 3.0, min_values: int = 10) -> DataFrame:
    """Observations more than ``z_limit`` population deviations from their location's mean temperature."""
    obs = materialize(_obs(spark, folder, ["temperature_c"]).withColumn("t", finite(F.col("temperature_c")))
                      .filter(F.col("t").isNotNull()))
    stats = obs.groupBy("location").agg(F.count(F.lit(1)).alias("_n"), F.avg("t").alias("_mean"),
                                        F.stddev_pop("t").alias("_sd")).filter(
        (F.col("_n") >= min_values) & (F.col("_sd") > 0))
    z = (F.col("t") - F.col("_mean")) / F.col("_sd")
    return obs.join(stats, "location").select("partition", "offset", "location", "temperature_c", z.alias("z")) \
        .filter(F.abs("z") > z_limit)


def null_field_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: observations and the share of nulls in each field (NaN is not null)."""
    obs = _obs(spark, folder)
    return obs.groupBy(utc_day(F.col("record_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.avg(F.col(f).isNull().cast("double")).alias(f"null_{f}") for f in OBSERVATION_FIELDS])


# Physical ranges of the measures, inclusive.
RANGES = {"temperature_c": (-90.0, 60.0), "humidity": (0.0, 100.0), "wind_kph": (0.0, 400.0)}


def range_check_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation and measure outside its physical range (NaN is outside, null unchecked)."""
    obs = _obs(spark, folder, MEASURES)
    checks = F.array(*[F.struct(F.lit(m).alias("field"), F.col(m).alias("value")) for m in RANGES])
    cells = obs.select("partition", "offset", "location", F.explode(checks).alias("c")).select(
        "partition", "offset", "location", "c.field", "c.value")
    lo = F.create_map(*[x for m, (a, _) in RANGES.items() for x in (F.lit(m), F.lit(a))])[F.col("field")]
    hi = F.create_map(*[x for m, (_, b) in RANGES.items() for x in (F.lit(m), F.lit(b))])[F.col("field")]
    bad = F.isnan("value") | (F.col("value") < lo) | (F.col("value") > hi)
    return cells.filter(F.col("value").isNotNull() & bad)


def key_city_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved city names per requested location, and whether they name the same place."""
    obs = _obs(spark, folder, ["city"]).filter(F.col("city").isNotNull())
    pairs = obs.groupBy("location", "city").agg(F.count(F.lit(1)).alias("observations"))
    requested = F.when(F.col("location").startswith(KEY_PREFIX),
                       F.substring(F.col("location"), len(KEY_PREFIX) + 1, 1 << 30)).otherwise(F.col("location"))
    return pairs.select("location", "city", "observations",
                        (normalize_name(requested) == normalize_name(F.col("city"))).alias("same_name"))


def enrich_observations_with_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation with the registered location its key names (smallest id) and the match count."""
    obs = _obs(spark, folder, ["city", "temperature_c"])
    locs = tables.locations(spark, folder).groupBy(F.concat(F.lit(KEY_PREFIX), F.col("query")).alias("location")) \
        .agg(F.min("location_id").alias("location_id"), F.count(F.lit(1)).alias("matches"))
    return obs.join(locs, "location", "left").select(
        "partition", "offset", "location", "city", "temperature_c", "location_id",
        F.coalesce("matches", F.lit(0)).alias("matches"))


def late_arrival_report(spark: SparkSession, folder: str, max_late_minutes: float = 60.0,
                        max_early_minutes: float = 5.0, producer_offset: str = "-05:00") -> DataFrame:
    """Observations whose own minute stamp (producer zone) is far from the record time."""
    obs = _obs(spark, folder, ["timestamp"])
    stamp = F.try_to_timestamp(F.concat(F.col("timestamp"), F.lit(" " + producer_offset)),
                               F.lit("yyyy-MM-dd HH:mm XXX"))
    with_lag = obs.select("partition", "offset", "location", stamp.alias("stamp_time"), "record_time").filter(
        F.col("stamp_time").isNotNull()).withColumn(
        "lag_minutes", seconds_between(F.col("record_time"), F.col("stamp_time")) / F.lit(60.0))
    return with_lag.filter((F.col("lag_minutes") > max_late_minutes) | (F.col("lag_minutes") < -max_early_minutes))


def stale_locations(spark: SparkSession, folder: str, hours: int = 6) -> DataFrame:
    """Active locations with no relay-topic record in the last ``hours`` before the topic's latest record."""
    records = distinct_records(of_topic(tables.envelopes(spark, folder), RELAY_TOPIC)
                               .filter(F.col("key").isNotNull()).select(*RECORD_ID, "key", "timestamp"))
    now = records.agg(F.max("timestamp")).scalar()
    last = records.groupBy("key").agg(F.max("timestamp").alias("last_seen"))
    locs = tables.locations(spark, folder).filter(F.col("active") == F.lit(True)).withColumn(
        "key", F.concat(F.lit(KEY_PREFIX), F.col("query")).cast("binary"))
    joined = locs.join(last, "key", "left")
    return joined.filter(F.col("last_seen").isNull() |
                         (F.col("last_seen") <= now - F.make_dt_interval(hours=F.lit(hours)))).select(
        "location_id", "query", "last_seen")


def approx_temperature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentile per country (an observed value each)."""
    obs = _obs(spark, folder, ["country", "temperature_c"]).withColumn("t", finite(F.col("temperature_c"))) \
        .filter(F.col("country").isNotNull() & F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.05, 0.5, 0.95], accuracy)
    return obs.groupBy("country").agg(F.count(F.lit(1)).alias("observations"), q.alias("q")).select(
        "country", "observations", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def location_versions(obs: DataFrame) -> DataFrame:
    """Versions of (city, region, country) per location: maximal runs of equal attributes in time order."""
    attrs = ["city", "region", "country"]
    bucket = time_bucket(F.col("record_time"), _HOUR)
    prev = with_previous(obs.withColumn("attrs", F.struct(*attrs)), ["location"], ["record_time", "offset"],
                         bucket, ["attrs"])
    starts = prev.withColumn("_new", F.when(F.col("prev_attrs").isNull() |
                                            ~F.col("prev_attrs").eqNullSafe(F.col("attrs")), 1).otherwise(0))
    numbered = with_running_sum(starts, ["location"], ["record_time", "offset"], bucket, "_new", "_version")
    versions = numbered.groupBy("location", "_version").agg(
        F.min(F.struct("record_time", "offset", "attrs")).alias("_first"), F.count(F.lit(1)).alias("observations"))
    versions = versions.select("location", "_version", F.col("_first.attrs.*"),
                               F.col("_first.record_time").alias("valid_from"), "observations")
    nxt = with_previous(versions, ["location"], ["_version"], F.floor(F.col("_version") / F.lit(4096)),
                        ["valid_from"], prefix="next_", descending=True)
    return nxt.select("location", *attrs, "valid_from", F.col("next_valid_from").alias("valid_to"),
                      F.col("next_valid_from").isNull().alias("is_current"), "observations")


def location_attribute_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Versioned history of the resolved city, region and country behind each requested location.

    The history table of the folder is replaced by what its records tell now:
    a late record can split or join versions that were written before.
    """
    return replace_table(location_versions(_obs(spark, folder, ["city", "region", "country"])),
                         table or stable_folder(spark, "location_history", folder))


def latest_per_location(obs: DataFrame) -> DataFrame:
    """Each location's observation with the latest record time, ties to the larger offset."""
    cols = [c for c in obs.columns if c != "location"]
    latest = obs.groupBy("location").agg(F.max_by(F.struct(*cols), F.struct("record_time", "offset")).alias("_o"))
    return latest.select("location", *[F.col(f"_o.{c}").alias(c) for c in cols])


CURRENT_COLUMNS = ["location", "record_time", "partition", "offset", *OBSERVATION_FIELDS]


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge observations into a current-conditions table; an older row never replaces a newer one."""
    rows = updates.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_per_location(rows).select(*CURRENT_COLUMNS)


def current_conditions_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the relayed observations into a current-conditions table keyed by location.

    The table at ``table`` (a fresh one by default) is read if it exists,
    merged with the observations and written as its next version.
    """
    use_utc(spark)
    table = table or job_folder(spark, "current_conditions")
    return replace_table(merge_current(read_latest(spark, table), _obs(spark, folder)), table)


# The same results stated as DuckDB SQL over the stored tables (registered as views under
# their names); the tests compare each job with its statement.

STALE_LOCATIONS_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", key, "timestamp" FROM envelopes
           WHERE topic = 'weather-spark-topic' AND key IS NOT NULL),
ls AS (SELECT key, max("timestamp") AS last_seen FROM r GROUP BY key)
SELECT l.location_id, l.query, ls.last_seen
FROM locations l LEFT JOIN ls ON ls.key = encode('weather-' || l.query)
WHERE l.active AND (ls.last_seen IS NULL OR ls.last_seen <= (SELECT max("timestamp") FROM r) - INTERVAL 6 HOUR)
"""
