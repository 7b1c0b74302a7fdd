"""Learned reports: climate clusters, a condition classifier and an hourly temperature forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.functions.clock import hour_of_day, utc_hour
from windvane.functions.text import trim_lower
from windvane.operators.records import finite, observations
from windvane.schemas import MEASURES, RELAY_TOPIC
from windvane.session import materialize
from windvane.sources import tables

SPLIT = "2026-03-12 00:00:00"
#: Condition texts that the classifier's forest tells apart.
CLASSES = 100


def _obs(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    return observations(tables.envelopes(spark, folder), RELAY_TOPIC, fields)


def _split_instant() -> F.Column:
    return F.to_timestamp(F.lit(SPLIT + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def _assign(features: list[str], centers: list[list[float]]) -> tuple[F.Column, list[F.Column]]:
    """Nearest center (squared Euclidean, ties to the smaller index) as literal arithmetic; no join."""
    dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best, dists


def city_climate_clusters(spark: SparkSession, folder: str, k: int = 5, min_obs: int = 5,
                          seed: int = 11) -> DataFrame:
    """Five climate groups of locations by standardized mean temperature, humidity and wind.

    Spark ML's k-means (k-means|| start) gives the first centers; Lloyd
    rounds then run until no location changes group, so that each center is
    the mean of its members and each location sits at its nearest center.
    Only the k centers reach the driver.
    """
    obs = _obs(spark, folder, MEASURES)
    ok = obs.filter(finite(F.col("temperature_c")).isNotNull() & finite(F.col("humidity")).isNotNull()
                    & finite(F.col("wind_kph")).isNotNull())
    per_loc = materialize(ok.groupBy("location").agg(F.count(F.lit(1)).alias("_n"), *[
        F.avg(m).alias(m) for m in MEASURES]).filter(F.col("_n") >= min_obs))
    stats = per_loc.agg(*[F.avg(m).alias(f"{m}_mu") for m in MEASURES],
                        *[F.stddev_pop(m).alias(f"{m}_sd") for m in MEASURES]).first()
    names = ["f_temperature", "f_humidity", "f_wind"]
    # One row per location, read by every round: written once.
    feats = materialize(per_loc.select("location", *[
        ((F.col(m) - F.lit(stats[f"{m}_mu"])) / F.lit(stats[f"{m}_sd"] or 1.0)).alias(n)
        for m, n in zip(MEASURES, names)]))
    model = KMeans(k=k, seed=seed, featuresCol="_v").fit(
        VectorAssembler(inputCols=names, outputCol="_v").transform(feats))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    previous = None
    while True:
        cluster, _ = _assign(names, centers)
        assigned = feats.withColumn("cluster", cluster)
        means = {r["cluster"]: [r[n] for n in names] for r in
                 assigned.groupBy("cluster").agg(*[F.avg(n).alias(n) for n in names]).collect()}
        new_centers = [means.get(j, centers[j]) for j in range(len(centers))]
        if previous is not None and max(abs(a - b) for p, q in zip(previous, new_centers)
                                        for a, b in zip(p, q)) < 1e-12:
            break
        previous, centers = new_centers, new_centers
    cluster, _ = _assign(names, centers)
    out = feats.withColumn("cluster", cluster.cast("int"))
    for i, n in enumerate(["c_temperature", "c_humidity", "c_wind"]):
        out = out.withColumn(n, F.element_at(F.array(*[F.lit(c[i]) for c in centers]), F.col("cluster") + 1))
    return out


def condition_classifier(spark: SparkSession, folder: str, trees: int = 40, depth: int = 8,
                         seed: int = 5) -> DataFrame:
    """Predict the normalized condition text from measures and UTC hour; label later observations.

    A random forest trained on observations before the split instant. Each
    of its nodes holds a count per class, so it tells the ``CLASSES`` most
    frequent labels apart and takes the others as one more class. Where that
    one gets most votes, the likeliest of the others is found by what its
    leaves hold, and predicted if it is likelier than each frequent label.
    """
    obs = _obs(spark, folder, ["condition", *MEASURES])
    rows = obs.select("partition", "offset", "record_time", trim_lower(F.col("condition")).alias("label"),
                      *[finite(F.col(m)).alias(m) for m in MEASURES],
                      hour_of_day(F.col("record_time")).cast("double").alias("hour"))
    rows = materialize(rows.dropna(subset=["label", *MEASURES]))
    train = rows.filter(F.col("record_time") < _split_instant())
    test = rows.filter(F.col("record_time") >= _split_instant())
    # A label is known by its first observation: texts may be long.
    labels = materialize(train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("partition", "offset")).alias("first")))
    common = [r["label"] for r in labels.orderBy(F.desc("n"), "label").select("label").limit(CLASSES).collect()]
    indexer = StringIndexerModel.from_labels(common, inputCol="label", outputCol="_y", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*MEASURES, "hour"], outputCol="_x")
    forest = RandomForestClassifier(featuresCol="_x", labelCol="_y", predictionCol="_p", leafCol="_leaves",
                                    numTrees=trees, maxDepth=depth, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    votes = vector_to_array("rawPrediction")
    known = F.slice(votes, 1, len(common))
    best = F.when(F.col("_p") < len(common), F.col("_p")).otherwise(F.array_position(known, F.array_max(known)) - 1.0)
    back = IndexToString(inputCol="_best", outputCol="predicted", labels=common)
    scored = back.transform(model.transform(test).withColumn("_best", best)).withColumnRenamed("label", "actual")
    columns = ["partition", "offset", "actual", "predicted"]
    if labels.count() == len(common):
        return scored.select(columns)
    rare = model.transform(train).filter(F.col("_y") == len(common)).join(labels.select("label", "first"), "label")
    unsure = scored.filter(F.col("_p") == len(common)).select(
        *columns, "_leaves", F.array_max(known).alias("known"), votes[len(common)].alias("others"))
    likeliest = _leaf_votes(unsure, rare).join(labels.select("first", "label"), "first")
    chosen = F.when(F.col("others") * F.col("share") > F.col("known"), F.col("label")).otherwise(F.col("predicted"))
    return scored.filter(F.col("_p") < len(common)).select(columns).union(
        unsure.join(likeliest, ["partition", "offset"], "left").select(*columns[:3], chosen.alias("predicted")))


def _leaf_votes(scored: DataFrame, seen: DataFrame) -> DataFrame:
    """``partition, offset, first, share``: for each ``scored`` row the likeliest label of ``seen``, and how likely it is among them.

    A tree votes for the most frequent label among the rows of ``seen`` in
    the same leaf, with that label's share of them; ties go to the label
    observed first.
    """
    leaves = F.posexplode(vector_to_array("_leaves")).alias("tree", "leaf")
    # One row per leaf, whatever the number of observations.
    votes = (seen.select("first", leaves).groupBy("tree", "leaf", "first").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("tree", "leaf").agg(F.min_by("first", F.struct(-F.col("n"), "first")).alias("first"),
                                          (F.max("n") / F.sum("n")).alias("share")))
    return (scored.select("partition", "offset", leaves).join(F.broadcast(votes), ["tree", "leaf"])
            .groupBy("partition", "offset", "first").agg(F.sum("share").alias("share"), F.count(F.lit(1)).alias("trees"))
            .groupBy("partition", "offset").agg(F.min_by("first", F.struct(-F.col("share"), "first")).alias("first"),
                                                (F.max("share") / F.sum("trees")).alias("share")))


def hourly_means(obs: DataFrame) -> DataFrame:
    return obs.withColumn("t", finite(F.col("temperature_c"))).filter(F.col("t").isNotNull()).groupBy(
        "location", utc_hour(F.col("record_time")).alias("hour")).agg(F.avg("t").alias("mean_t"))


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour mean temperature per location from earlier hours only, by a learned linear blend.

    Features of hour h, each from hours before h only: the means at h-1 and
    h-24, the location's mean over all earlier hours, and its mean over
    earlier hours at the same hour of day (missing ones fall back to the
    previous in that order). A linear regression fitted on hours before the
    split instant weighs them; rows are later hours whose previous hour has
    a mean. Hourly means are one row per location and hour, so the windows
    over a location's hours stay small whatever the number of records.
    """
    hourly = materialize(hourly_means(_obs(spark, folder, ["temperature_c"]))).withColumn(
        "hod", hour_of_day(F.col("hour")))
    earlier = Window.partitionBy("location").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    same_hour = Window.partitionBy("location", "hod").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    feats = hourly.select("location", "hour", "mean_t", F.avg("mean_t").over(earlier).alias("loc_mean"),
                          F.avg("mean_t").over(same_hour).alias("hod_mean"))
    for lag, name in ((1, "lag1"), (24, "lag24")):
        shifted = hourly.select("location", (F.col("hour") + F.make_dt_interval(hours=F.lit(lag))).alias("hour"),
                                F.col("mean_t").alias(name))
        feats = feats.join(shifted, ["location", "hour"], "left")
    filled = feats.filter(F.col("lag1").isNotNull()).select(
        "location", "hour", "mean_t", "lag1", F.coalesce("lag24", "lag1").alias("lag24"),
        F.coalesce("loc_mean", "lag1").alias("loc_mean"), F.coalesce("hod_mean", "loc_mean", "lag1").alias("hod_mean"))
    inputs = ["lag1", "lag24", "loc_mean", "hod_mean"]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_x"),
                             LinearRegression(featuresCol="_x", labelCol="mean_t", predictionCol="predicted")]) \
        .fit(filled.filter(F.col("hour") < _split_instant()))
    return model.transform(filled.filter(F.col("hour") >= _split_instant())).select(
        "location", "hour", F.col("mean_t").alias("actual"), "predicted")
