"""Restored measures, fallback readings and the ingest run against plain versions over the stored tables."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from brute import flatten, load
from folders import data_root

from windvane.plans.ingest import ingest, ingest_locations, location_lookup, provider_observation_lag
from windvane.plans.readings import DROPPED_MEASURES, fallback_readings, restore_dropped_measures
from windvane.schemas import OBSERVATION_FIELDS, RAW_TOPIC
from windvane.sources.lookup import live_provider
from windvane.sources.topics import read_records

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def naive(t):
    return t and t.replace(tzinfo=None)


def json_object(body):
    try:
        found = json.loads(body) if body is not None else None
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def number(found, *path):
    for step in path:
        found = found.get(step) if isinstance(found, dict) else None
    good = isinstance(found, (int, float)) and not isinstance(found, bool) and math.isfinite(found)
    return float(found) if good else None


@pytest.mark.parametrize("name", FOLDERS)
def test_restore_dropped_measures(spark, name):
    folder = data_root(name)
    lookups = defaultdict(set)
    bodies = {}
    for r in load(folder, "provider_responses"):
        body = json_object(r["body"])
        if r["status"] is not None and r["status"] < 400 and body is not None:
            lookups[r["query"]].add((r["fetched_at"], r["response_id"]))
            bodies[r["response_id"]] = body
    expected = {}
    for r in load(folder, "envelopes"):
        try:
            key = r["key"].decode() if r["key"] else ""
        except UnicodeDecodeError:
            continue
        if r["topic"] == RAW_TOPIC and key.startswith("weather-"):
            query = key.removeprefix("weather-")
            at, found = max((x for x in lookups[query] if x[0] <= r["timestamp"]), default=(None, None))
            expected[r["partition"], r["offset"]] = (query, naive(r["timestamp"]), found, naive(at), *[
                number(bodies.get(found), "current", m) for m in DROPPED_MEASURES])
    got = restore_dropped_measures(spark, folder).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected
    assert any(r.response_id is not None for r in got)


def km(a, b):
    x, y = ([math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)),
             math.sin(math.radians(lat))] for lat, lon in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


@pytest.mark.parametrize("name", FOLDERS)
def test_fallback_readings(spark, name):
    by_location = defaultdict(dict)
    for r in load(data_root(name), "provider_responses"):
        body = json_object(r["body"])
        lat, lon = number(body, "location", "lat"), number(body, "location", "lon")
        place = (lat, lon) if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180 else None
        temperature = number(body, "current", "temp_c") if place and r["status"] is not None and r["status"] < 400 else None
        by_location[r["location_id"]][r["fetched_at"], r["response_id"]] = place, temperature
    latest = {i: max(found.items(), key=lambda x: x[0]) for i, found in by_location.items()}
    usable = {i: (place, t, naive(at)) for i, ((at, _), (place, t)) in latest.items() if t is not None}
    got = {r.location_id: r for r in fallback_readings(spark, data_root(name)).collect()}
    assert set(got) == set(latest) - set(usable)
    for i, r in got.items():
        place = next((p for _, (p, _) in sorted(by_location[i].items(), reverse=True) if p), None)
        if place is None:
            assert tuple(r[1:]) == (None,) * 4
        else:
            least = min(km(place, other) for other, _, _ in usable.values())
            assert r.distance_km == pytest.approx(least, abs=1e-5)
            assert km(place, usable[r.neighbour_id][0]) == pytest.approx(least, abs=1e-5)
            assert (r.temperature_c, r.fetched_at) == usable[r.neighbour_id][1:]


def same(row):
    return tuple(round(x, 9) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize("name", FOLDERS)
def test_ingest_locations(spark, name):
    folder, latest = data_root(name), {}
    for r in load(folder, "provider_responses"):
        held = latest.get(r["location_id"])
        if held is None or (r["fetched_at"], r["response_id"]) > (held["fetched_at"], held["response_id"]):
            latest[r["location_id"]] = r
    expected = Counter()
    for place in load(folder, "locations"):
        r = latest.get(place["location_id"], {"status": None, "body": None})
        reason, fields = flatten(r["status"], r["body"])
        row = (reason, *[None] * 9) if reason else (None, "weather-" + place["query"], *[fields[f] for f in OBSERVATION_FIELDS[:-1]],
                                                   r["fetched_at"].strftime("%Y-%m-%d %H:%M"))
        expected[place["location_id"], *same(row)] += 1
    got = ingest_locations(spark, folder).collect()
    assert Counter(map(same, got)) == expected
    looked_up = location_lookup(spark, folder).collect()
    assert Counter((r.location_id, r.reason) for r in looked_up) == Counter((r.location_id, r.reason) for r in got)


def test_one_run_publishes_and_reports(spark, tmp_path):
    """Each location is asked once, its answer is a message on the topic or a row of the failure report."""
    def fetch(query):  # a provider made up for the test
        if query == "Nowhere":
            raise TimeoutError
        if query == "Elsewhere":
            return 400, '{"error": {"code": 1006}}'
        return 200, ('{"location": {"name": "Oslo", "region": null, "country": "Norway"}, "current": {"temp_c": 3.5, '
                     '"condition": {"text": "Sunny"}, "humidity": 60, "wind_kph": "9"}}')

    places = spark.createDataFrame([(1, " oslo"), (2, "Nowhere"), (3, "Elsewhere"), (4, " oslo")], "location_id bigint, query string")
    got = {r.location_id: r for r in ingest(places, live_provider(fetch), str(tmp_path)).collect()}
    assert {i: r.reason for i, r in got.items()} == {1: None, 2: "transport_error", 3: "http_error", 4: None}
    assert (got[1].key, got[1].region, got[1].wind_kph, got[2].key) == ("weather- oslo", None, None, None)
    messages = read_records(spark, str(tmp_path / "topics" / RAW_TOPIC)).collect()
    assert [bytes(m.key) for m in messages] == [b"weather- oslo"] * 2
    assert json.loads(bytes(messages[0].value))["temperature_c"] == 3.5
    report = spark.read.parquet(str(tmp_path / "dropped")).collect()
    assert {(r.location_id, r.reason) for r in report} == {(2, "transport_error"), (3, "http_error")}


def test_a_reading_time_that_is_no_number_has_no_lag(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 12)
    bodies = ['{"current": {"last_updated_epoch": NaN}}', '{"current": {"last_updated_epoch": %d}}' % (at.replace(tzinfo=dt.timezone.utc).timestamp() - 60)]
    rows = [(i, 1, "x", at, 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "response_id bigint, location_id bigint, query string, fetched_at timestamp, status int, body string") \
        .write.parquet(str(tmp_path / "provider_responses.parquet"))
    got = provider_observation_lag(spark, str(tmp_path)).collect()
    assert [(r.responses, r.max_lag_seconds) for r in got] == [(1, 60.0)]
