"""The location lookup: one request per location on the executors, failures kept to their rows."""

import io
import urllib.parse

from windvane.sources import lookup, tables


def test_failures_stay_in_their_rows(spark, sf001):
    def fetch(query):
        # Made up for the test: a provider that fails for every third query length.
        if len(query) % 3 == 0:
            raise TimeoutError("no answer")
        return 200, '{"location": {"name": "%s"}}' % query.strip()

    locs = tables.locations(spark, sf001)
    out = lookup.lookup_locations(locs, fetch, partitions=4).toPandas()
    assert len(out) == locs.count()
    failed = out["query"].str.len() % 3 == 0
    assert (out[failed]["error"] == "TimeoutError").all() and out[failed]["status"].isna().all()
    assert (out[~failed]["status"] == 200).all() and out[~failed]["error"].isna().all()


def test_http_provider_encodes_parameters(monkeypatch):
    seen = {}

    class Answer(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen["url"], seen["timeout"] = url, timeout
        return Answer(b'{"ok": true}')

    monkeypatch.setattr(lookup.urllib.request, "urlopen", fake_urlopen)
    # A made-up key and endpoint, for the test only.
    provider = lookup.HttpProvider("https://provider.invalid/v1/current.json", "test-key", timeout=3.0)
    status, body = provider("São Paulo & co")
    params = urllib.parse.parse_qs(urllib.parse.urlsplit(seen["url"]).query)
    assert (status, body) == (200, '{"ok": true}')
    assert params["q"] == ["São Paulo & co"] and params["aqi"] == ["no"] and seen["timeout"] == 3.0


def test_lookups_are_published(spark, tmp_path):
    from windvane.plans.ingest import publish

    def fetch(query):  # a provider made up for the test
        if query == "Nowhere":
            raise TimeoutError
        return 200, ('{"location": {"name": "Oslo", "region": "", "country": "Norway"}, "current": {"temp_c": 3.5, '
                     '"condition": {"text": "Sunny"}, "humidity": 60, "wind_kph": 9.0}}')

    locations = spark.createDataFrame([(1, "oslo"), (2, "Nowhere")], "location_id bigint, query string")
    kept = publish(lookup.lookup_locations(locations, fetch), str(tmp_path / "out")).collect()
    assert [(r.key, r.city) for r in kept] == [("weather-oslo", "Oslo")]
