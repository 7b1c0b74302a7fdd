from collections import Counter

from brute import flatten, load
from windvane.plans.ingest import flatten_responses, lookup_failure_reasons, publish_observations


def _norm(x):
    return None if x is None else (round(x, 9) if isinstance(x, float) else x)


def test_flatten_matches_python(spark, sf001):
    expected = {}
    for r in load(sf001, "provider_responses"):
        reason, fields = flatten(r["status"], r["body"])
        expected[r["response_id"]] = (reason, tuple(_norm((fields or {}).get(k)) for k in
                                                    ["city", "region", "country", "temperature_c",
                                                     "humidity", "wind_kph", "condition"]))
    got = {r.response_id: (r.reason, tuple(_norm(v) for v in r[6:])) for r in flatten_responses(spark, sf001).collect()}
    assert got == expected


def test_failure_reasons_cover_every_distinct_response(spark, sf001):
    rows = load(sf001, "provider_responses")
    total = len({r["response_id"] for r in rows})
    assert sum(r.lookups for r in lookup_failure_reasons(spark, sf001).collect()) == total


def test_publish_keeps_repeats_and_keys_by_request(spark, sf001):
    rows = load(sf001, "provider_responses")
    kept = Counter("weather-" + r["query"] for r in rows if flatten(r["status"], r["body"])[0] is None)
    got = Counter(r.key for r in publish_observations(spark, sf001).collect())
    assert got == kept
