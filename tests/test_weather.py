"""Observation reports checked against plain pandas over the same typed observations."""

import math

import numpy as np
import pandas as pd
import pytest

from windvane.operators.records import observations
from windvane.plans import weather
from windvane.sources import tables

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    from folders import data_root
    folder = data_root(request.param)
    obs = observations(tables.envelopes(spark, folder)).toPandas()
    obs["record_time"] = pd.to_datetime(obs["record_time"], utc=True)
    return folder, obs


def _frame(df, key):
    out = df.toPandas()
    return out.sort_values(key).reset_index(drop=True)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) < 1e-6
    return a == b


def _same(got: pd.DataFrame, want: pd.DataFrame, key):
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in got.columns:
        for a, b in zip(want[c].tolist(), got[c].tolist()):
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            if isinstance(a, pd.Timestamp):
                a = a.tz_convert("UTC") if a.tzinfo else a.tz_localize("UTC")
                b = pd.Timestamp(b).tz_convert("UTC") if pd.Timestamp(b).tzinfo else pd.Timestamp(b).tz_localize("UTC")
            assert _close(a, b), (c, a, b)


def _clean(s: pd.Series) -> pd.Series:
    return s.where(~s.isna(), None).astype(float)


def test_condition_transitions(spark, case):
    folder, obs = case
    o = obs[obs["condition"].notna()].copy()
    o["cond"] = o["condition"].str.replace(r"^\s+|\s+$", "", regex=True).str.lower()
    o = o.sort_values(["location", "record_time", "offset"])
    o["prev"] = o.groupby("location")["cond"].shift()
    ch = o[o["prev"].notna() & (o["prev"] != o["cond"])]
    want = pd.DataFrame({"location": ch["location"], "changed_at": ch["record_time"], "change_offset": ch["offset"],
                         "from_condition": ch["prev"], "to_condition": ch["cond"]})
    _same(_frame(weather.condition_transitions(spark, folder), ["location", "changed_at", "change_offset"]), want,
          ["location", "changed_at", "change_offset"])


def test_location_attribute_history(spark, case):
    folder, obs = case
    o = obs.sort_values(["location", "record_time", "offset"]).copy()
    o["attrs"] = list(zip(o["city"].fillna("\0"), o["region"].fillna("\0"), o["country"].fillna("\0")))
    rows = []
    for loc, g in o.groupby("location", sort=False):
        versions = []
        for t, a, city, region, country in zip(g["record_time"], g["attrs"], g["city"], g["region"], g["country"]):
            if not versions or versions[-1]["a"] != a:
                versions.append({"a": a, "location": loc, "city": city, "region": region, "country": country,
                                 "valid_from": t, "observations": 0})
            versions[-1]["observations"] += 1
        for i, v in enumerate(versions):
            v["valid_to"] = versions[i + 1]["valid_from"] if i + 1 < len(versions) else pd.NaT
            v["is_current"] = i + 1 == len(versions)
            rows.append(v)
    want = pd.DataFrame(rows).drop(columns="a")
    _same(_frame(weather.location_attribute_history(spark, folder), ["location", "valid_from"]), want,
          ["location", "valid_from", "observations"])


def test_city_daily_summary(spark, case):
    folder, obs = case
    o = obs.copy()
    o["day"] = o["record_time"].dt.date
    g = o.groupby(["location", "day"])
    want = pd.DataFrame({
        "observations": g.size(), "min_temperature_c": g["temperature_c"].min(),
        "max_temperature_c": g["temperature_c"].max(), "avg_temperature_c": g["temperature_c"].mean(),
        "avg_humidity": g["humidity"].mean(), "max_wind_kph": g["wind_kph"].max()}).reset_index()
    _same(_frame(weather.city_daily_summary(spark, folder), ["location", "day"]), want, ["location", "day"])


def test_hourly_resample_ffill(spark, case):
    folder, obs = case
    o = obs[obs["temperature_c"].notna()].sort_values(["location", "record_time", "offset"]).copy()
    o["hour"] = o["record_time"].dt.floor("h")
    rows = []
    for loc, g in o.groupby("location"):
        last = g.groupby("hour")["temperature_c"].last()
        grid = pd.date_range(last.index.min(), last.index.max(), freq="h")
        filled = last.reindex(grid).ffill()
        for h in grid:
            rows.append({"location": loc, "hour": h, "temperature_c": filled[h], "observed": h in last.index})
    _same(_frame(weather.hourly_resample_ffill(spark, folder), ["location", "hour"]), pd.DataFrame(rows),
          ["location", "hour"])


def test_daily_hottest_cities(spark, case):
    folder, obs = case
    o = obs.sort_values(["record_time", "offset"]).copy()
    o["day"] = o["record_time"].dt.date
    g = o.groupby(["location", "day"])
    daily = pd.DataFrame({"max_temperature_c": g["temperature_c"].max(), "country": g["country"].last()})
    daily["country"] = g.apply(lambda x: x["country"].iloc[-1], include_groups=False)
    daily = daily.reset_index().dropna(subset=["max_temperature_c"])
    daily["ck"] = daily["country"].fillna("\0")
    daily = daily.sort_values(["ck", "day", "max_temperature_c", "location"], ascending=[True, True, False, True])
    daily["rank"] = daily.groupby(["ck", "day"]).cumcount() + 1
    want = daily[daily["rank"] <= 3].drop(columns="ck")
    got = _frame(weather.daily_hottest_cities(spark, folder), ["location", "day"])
    _same(got, want, ["location", "day", "rank"])


def test_heat_wave_runs(spark, case):
    folder, obs = case
    o = obs.copy()
    o["day"] = o["record_time"].dt.date
    daily = o.groupby(["location", "day"])["temperature_c"].max().reset_index()
    hot = daily[daily["temperature_c"] >= 25.0].sort_values(["location", "day"])
    rows = []
    for loc, g in hot.groupby("location"):
        run = []
        for d, t in zip(g["day"], g["temperature_c"]):
            if run and (d - run[-1][0]).days != 1:
                if len(run) >= 3:
                    rows.append((loc, run[0][0], run[-1][0], len(run), max(x[1] for x in run)))
                run = []
            run.append((d, t))
        if len(run) >= 3:
            rows.append((loc, run[0][0], run[-1][0], len(run), max(x[1] for x in run)))
    want = pd.DataFrame(rows, columns=["location", "start_day", "end_day", "days", "peak_temperature_c"])
    _same(_frame(weather.heat_wave_runs(spark, folder), ["location", "start_day"]), want, ["location", "start_day"])


def test_temperature_anomalies(spark, case):
    folder, obs = case
    o = obs[np.isfinite(obs["temperature_c"].astype(float))].copy()
    stats = o.groupby("location")["temperature_c"].agg(["count", "mean", lambda s: s.std(ddof=0)])
    stats.columns = ["n", "mean", "sd"]
    stats = stats[(stats["n"] >= 10) & (stats["sd"] > 0)]
    j = o.join(stats, on="location", how="inner")
    j["z"] = (j["temperature_c"] - j["mean"]) / j["sd"]
    want = j[j["z"].abs() > 3][["partition", "offset", "location", "temperature_c", "z"]]
    _same(_frame(weather.temperature_anomalies(spark, folder), ["partition", "offset"]), want, ["partition", "offset"])


def test_current_conditions_match_latest(spark, case):
    folder, obs = case
    latest = obs.sort_values(["record_time", "offset"]).groupby("location").tail(1)
    got = weather.current_conditions_upsert(spark, folder).toPandas()
    assert sorted(zip(got["location"], got["offset"])) == sorted(zip(latest["location"], latest["offset"]))


def test_country_hourly_summary(spark, case):
    folder, obs = case
    o = obs.copy()
    o["hour"] = o["record_time"].dt.floor("h")
    o["country"] = o["country"].fillna("\0")
    g = o.groupby(["country", "hour"])
    want = pd.DataFrame({"observations": g.size(), "locations": g["location"].nunique(),
                         "avg_temperature_c": g["temperature_c"].mean(), "avg_humidity": g["humidity"].mean(),
                         "avg_wind_kph": g["wind_kph"].mean()}).reset_index()
    got = weather.country_hourly_summary(spark, folder).toPandas()
    got["country"] = got["country"].fillna("\0")
    _same(got, want, ["country", "hour"])


def test_condition_daily_counts(spark, case):
    folder, obs = case
    o = obs[obs["condition"].notna()].copy()
    o["day"] = o["record_time"].dt.date
    o["condition_norm"] = (o["condition"].str.replace(r"^\s+|\s+$", "", regex=True)
                           .str.replace(r"\s+", " ", regex=True).str.lower())
    o["country"] = o["country"].fillna("\0")
    want = o.groupby(["country", "day", "condition_norm"]).size().rename("observations").reset_index()
    got = weather.condition_daily_counts(spark, folder).toPandas()
    got["country"] = got["country"].fillna("\0")
    _same(got, want, ["country", "day", "condition_norm"])


def test_null_field_rates(spark, case):
    # pandas holds a null double as NaN, so the measure columns are checked for totals only.
    folder, obs = case
    o = obs.copy()
    o["day"] = o["record_time"].dt.date
    text_fields = ["city", "region", "country", "condition", "timestamp"]
    g = o.groupby("day")
    want = pd.DataFrame({"observations": g.size(),
                         **{f"null_{f}": g[f].apply(lambda c: c.isna().mean()) for f in text_fields}}).reset_index()
    got = weather.null_field_rates(spark, folder).toPandas()
    _same(got[["day", "observations", *[f"null_{f}" for f in text_fields]]], want, ["day"])
    for f in ["temperature_c", "humidity", "wind_kph"]:
        assert ((got[f"null_{f}"] >= 0) & (got[f"null_{f}"] <= 1)).all()


def test_range_checks(spark, case):
    # Null and NaN both read as NaN in pandas, so only finite out-of-range values are compared.
    folder, obs = case
    ranges = {"temperature_c": (-90, 60), "humidity": (0, 100), "wind_kph": (0, 400)}
    want = set()
    for r in obs.itertuples():
        for f, (lo, hi) in ranges.items():
            v = getattr(r, f)
            if not pd.isna(v) and (v < lo or v > hi):
                want.add((r.partition, r.offset, f))
    rows = weather.range_check_observations(spark, folder).collect()
    assert {(r.partition, r.offset, r.field) for r in rows if not math.isnan(r.value)} == want


def test_key_city_mismatch(spark, case):
    import re
    import unicodedata
    folder, obs = case

    def norm(t):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", t).strip()).lower()

    o = obs[obs["city"].notna()]
    want = {}
    for (loc, city), g in o.groupby(["location", "city"]):
        req = loc[len("weather-"):] if loc.startswith("weather-") else loc
        want[(loc, city)] = (len(g), norm(req) == norm(city))
    got = {(r.location, r.city): (r.observations, r.same_name)
           for r in weather.key_city_mismatch(spark, folder).collect()}
    assert got == want


def test_late_arrival_report(spark, case):
    from datetime import datetime, timedelta, timezone
    folder, obs = case
    want = {}
    for r in obs.itertuples():
        if not isinstance(r.timestamp, str) or not re_stamp.fullmatch(r.timestamp):
            continue
        try:
            stamp = datetime.strptime(r.timestamp, "%Y-%m-%d %H:%M").replace(tzinfo=timezone(timedelta(hours=-5)))
        except ValueError:
            continue
        lag = (r.record_time.to_pydatetime() - stamp).total_seconds() / 60
        if lag > 60 or lag < -5:
            want[(r.partition, r.offset)] = round(lag, 6)
    got = {(r.partition, r.offset): round(r.lag_minutes, 6) for r in weather.late_arrival_report(spark, folder).collect()}
    assert got == want


re_stamp = __import__("re").compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}")
