"""Approximate, sampled and learned jobs checked by their acceptance rules."""

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from brute import load
from windvane.operators.records import observations
from windvane.plans import models, topics, weather
from windvane.schemas import ENVELOPE_SCHEMA, RELAY_TOPIC
from windvane.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    from folders import data_root
    return data_root(request.param)


def _records(folder):
    seen, out = set(), []
    for r in load(folder, "envelopes"):
        rid = (r["topic"], r["partition"], r["offset"])
        if rid not in seen:
            seen.add(rid)
            out.append(r)
    return out


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    slack = max(0.01 * n, 1.0)  # ranks are whole numbers: allow one rank for very small groups
    lo, hi = q * n - slack, q * n + slack
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(lo <= r <= hi for r in ranks) or (ranks and min(ranks) <= hi and max(ranks) >= lo)


def test_temperature_quantiles_are_ranked_observations(spark, folder):
    obs = observations(tables.envelopes(spark, folder), fields=["country", "temperature_c"]).toPandas()
    obs = obs[obs["country"].notna() & np.isfinite(obs["temperature_c"].astype(float))]
    for row in weather.approx_temperature_quantiles(spark, folder).collect():
        vals = obs[obs["country"] == row.country]["temperature_c"].tolist()
        assert row.observations == len(vals)
        for q, v in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert _rank_ok(vals, v, q)


def test_topic_sample_is_reproducible_and_sized(spark, folder):
    a = topics.topic_sample(spark, folder)
    b = topics.topic_sample(spark, folder)
    rows_a = sorted((r.topic, r.partition, r.offset) for r in a.collect())
    assert rows_a == sorted((r.topic, r.partition, r.offset) for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    n = Counter(r["topic"] for r in _records(folder))
    got = Counter(t for t, _, _ in rows_a)
    for t, size in n.items():
        assert abs(got[t] - 0.01 * size) <= 4 * math.sqrt(0.0099 * size) + 2


def test_climate_clusters_laws(spark, folder):
    out = models.city_climate_clusters(spark, folder).toPandas()
    feats = out[["f_temperature", "f_humidity", "f_wind"]].to_numpy()
    cents = out[["c_temperature", "c_humidity", "c_wind"]].to_numpy()
    assert set(out["cluster"]) <= set(range(5))
    for c, g in out.groupby("cluster"):
        np.testing.assert_allclose(g[["f_temperature", "f_humidity", "f_wind"]].mean().to_numpy(),
                                   g[["c_temperature", "c_humidity", "c_wind"]].iloc[0].to_numpy(), atol=1e-9)
    centers = out.groupby("cluster")[["c_temperature", "c_humidity", "c_wind"]].first()
    for x, c in zip(feats, out["cluster"]):
        d = ((centers.to_numpy() - x) ** 2).sum(axis=1)
        assert d[list(centers.index).index(c)] <= d.min() + 1e-12
    np.testing.assert_allclose(feats.mean(axis=0), 0, atol=1e-9)
    assert cents.shape[0] == len(out)


def test_condition_classifier_beats_majority(spark, folder):
    out = models.condition_classifier(spark, folder).toPandas()
    obs = observations(tables.envelopes(spark, folder), fields=["condition"]).toPandas()
    train = obs[obs["record_time"] < np.datetime64("2026-03-12")]
    majority = train["condition"].str.strip().str.lower().value_counts().index[0]
    acc = (out["actual"] == out["predicted"]).mean()
    base = (out["actual"] == majority).mean()
    assert len(out) > 0 and acc >= 1.5 * base


def test_condition_classifier_with_many_labels(spark, tmp_path, monkeypatch):
    """A forest of bounded size, whatever the number of labels; those beyond its classes are predicted too."""
    # Made-up observations: 100 common texts, and in the frost one that comes twice among texts that come once.
    seen = [(f"sky {i}", 10 + i % 20) for i in range(100) for _ in range(3)]
    seen += [("hail", -50)] * 2 + [(f"hail. note {i}", -50) for i in range(30)]
    rows = [(b"weather-oslo", json.dumps({"condition": c, "temperature_c": t, "humidity": 50, "wind_kph": 5}).encode(),
             RELAY_TOPIC, 0, i, dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), 0)
            for i, (c, t, day) in enumerate([(*x, 10) for x in seen] + [("hail", -50, 13), ("sky 1", 11, 13)])]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "envelopes.parquet"))
    sizes, fit = [], RandomForestClassifier._fit

    def fitted(self, frame):
        model = fit(self, frame)
        sizes.append(model.numClasses)
        return model

    monkeypatch.setattr(RandomForestClassifier, "_fit", fitted)
    got = {r["actual"]: r["predicted"] for r in models.condition_classifier(spark, str(tmp_path)).collect()}
    assert sizes == [models.CLASSES + 1]
    assert got["hail"] == "hail" and got["sky 1"].startswith("sky ")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_temperature_forecast_beats_last_hour(spark, scale):
    from folders import data_root
    folder = data_root(scale)
    out = models.temperature_forecast(spark, folder)
    hourly = models.hourly_means(observations(tables.envelopes(spark, folder), fields=["temperature_c"]))
    prev = hourly.select("location", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.col("mean_t").alias("naive"))
    j = out.join(prev, ["location", "hour"]).toPandas()
    assert len(j) == out.count() > 0
    assert (j["actual"] - j["predicted"]).abs().mean() < (j["actual"] - j["naive"]).abs().mean()
