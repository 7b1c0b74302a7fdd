"""Location-list jobs against plain Python: normalization, resolution groups, key matches."""

import json
import unicodedata
import re

import pytest

from brute import load
from windvane.plans import relay, resolution, weather


def _norm(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).strip()).lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from folders import data_root
    return data_root(request.param)


def test_normalize_locations(spark, folder):
    groups = {}
    for r in load(folder, "locations"):
        groups.setdefault(_norm(r["query"]), []).append(r)
    want = {k: (min(x["location_id"] for x in g), sorted(x["location_id"] for x in g),
                any(x["active"] is True for x in g)) for k, g in groups.items()}
    got = {r.query_norm: (r.location_id, list(r.location_ids), r.any_active)
           for r in resolution.normalize_locations(spark, folder).collect()}
    assert got == want


def test_resolution_groups_match_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    queries = set()
    for r in load(folder, "provider_responses"):
        q = ("q", _norm(r["query"]))
        queries.add(q[1])
        find(q)
        if r["status"] is None or r["status"] >= 400 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        loc = doc.get("location") if isinstance(doc, dict) else None
        if not isinstance(loc, dict) or not isinstance(loc.get("name"), str) or not isinstance(loc.get("country"), str):
            continue
        region = loc.get("region")
        region = region if region is None or isinstance(region, str) else json.dumps(region, separators=(",", ":"))
        parent[find(q)] = find(("p", loc["name"], region, loc["country"]))
    comps = {}
    for q in queries:
        comps.setdefault(find(("q", q)), []).append(q)
    want = {q: (min(c), len(c)) for c in comps.values() for q in c}
    got = {r.query_norm: (r.group_key, r.group_queries)
           for r in resolution.location_resolution_groups(spark, folder).collect()}
    assert got == want


def test_enrich_counts_matching_locations(spark, folder):
    ids = {}
    for r in load(folder, "locations"):
        ids.setdefault("weather-" + r["query"], []).append(r["location_id"])
    for r in weather.enrich_observations_with_locations(spark, folder).collect():
        match = ids.get(r.location, [])
        assert r.matches == len(match)
        assert r.location_id == (min(match) if match else None)


def test_relay_audit_actions(spark, folder):
    from brute import value_class
    rows = [r for r in load(folder, "envelopes") if r["topic"] == "weather-topic"]
    action = {"empty": "dropped_empty", "malformed": "quarantined", "valid": "forwarded"}
    from collections import Counter
    want = Counter((r["partition"], r["offset"], action[value_class(r["value"])[0]]) for r in rows)
    got = Counter((r.partition, r.offset, r.action) for r in relay.envelope_audit(spark, folder).collect())
    assert got == want
