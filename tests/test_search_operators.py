"""Percentiles, latest rows before a time and nearest places, against plain versions on invented rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from windvane.operators.asof import latest_before
from windvane.operators.graph import connected_components
from windvane.operators.ranks import percentiles
from windvane.operators.sphere import nearest_places

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_percentiles(spark):
    rng = random.Random(1)
    groups = {"a": [rng.randint(-5000, 5000) for _ in range(997)], "b": [7], None: [3, 3, 9, 12], "c": [None, None], "d": [5] * 60}
    rows = [(g, v) for g, values in groups.items() for v in values]
    frame = spark.createDataFrame(rows, "g string, v long")
    for width in (1, 100, 1 << 20):
        got = {r.g: (r.p1, r.p50, r.p95, r.p100) for r in percentiles(
            frame, ["g"], "v", {"p1": 1, "p50": 50, "p95": 95, "p100": 100}, width).collect()}
        pick = lambda v, p: sorted(v)[max(1, -(-len(v) * p // 100)) - 1]
        assert got == {g: tuple(pick(v, p) for p in (1, 50, 95, 100)) for g, v in groups.items() if v != [None, None]}


@pytest.mark.parametrize("strictly", [False, True])
def test_latest_before(spark, strictly):
    """Times on slot borders, equal times, groups without rows on either side, and nulls."""
    rng = random.Random(2)
    times = [0, 599, 600, 601, 1200, 5000, 90_000]
    right = [(rng.choice("abc"), rng.choice([*times, rng.randint(0, 100_000)]), i) for i in range(80)] + [("e", 5, 1), (None, 1, 2), ("a", None, 3)]
    left = [(rng.choice("abcd"), rng.choice([*times, rng.randint(0, 100_000)]), i) for i in range(300)] + [(None, 9, 900), ("a", None, 901)]
    got = latest_before(spark.createDataFrame([(g, at(t), i) for g, t, i in left], "g string, t timestamp, i int"),
                        spark.createDataFrame([(g, at(t), i) for g, t, i in right], "g string, since timestamp, id int"),
                        ["g"], "t", "since", ["id"], strictly)
    got = {r.i: r.latest and r.latest.id for r in got.collect()}

    def plainly(g, t):
        held = [(s, i) for h, s, i in right if None not in (g, t, s) and h == g and (s < t if strictly else s <= t)]
        return max(held)[1] if held else None
    assert got == {i: plainly(g, t) for g, t, i in left}


def test_nearest_places(spark):
    """Dense towns, the date line, both poles, equal positions and a search far from everything."""
    rng = random.Random(3)
    spot = lambda: (round(math.degrees(math.asin(rng.uniform(-1, 1))), 3), round(rng.uniform(-180, 180), 3))
    near = lambda p: (max(-90.0, min(90.0, round(p[0] + rng.gauss(0, 0.01), 4))), round(p[1] + rng.gauss(0, 0.01), 4))
    towns = [(52.5, 13.4), (0.0, 179.99), (-89.99, 10.0), (90.0, 0.0)]
    places = [near(rng.choice(towns)) for _ in range(300)] + [spot() for _ in range(60)] + [(10.0, 180.0), (90.0, 77.0), (10.0, 180.0)]
    places = [(lat, (lon + 180) % 360 - 180 if abs(lon) > 180 else lon) for lat, lon in places]
    searches = [near(rng.choice(towns)) for _ in range(100)] + [spot() for _ in range(100)] + [(10.0, -180.0), (-90.0, 5.0), (90.0, 5.0), (-40.0, -120.0)]
    searches = [(lat, (lon + 180) % 360 - 180 if abs(lon) > 180 else lon) for lat, lon in searches]

    def km(a, b):
        x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])),
                 math.sin(math.radians(p[0]))] for p in (a, b))
        return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(places)] + [(999, None, 1.0)], "id int, lat double, lon double")
    got = {(r.lat, r.lon): r for r in nearest_places(spark.createDataFrame([*searches, searches[0], (None, None)], "lat double, lon double"), frame).collect()}
    assert set(got) == set(searches)
    for q, r in got.items():
        least = min(km(q, p) for p in places)
        assert r.distance_km == pytest.approx(least, abs=1e-5) and km(q, places[r.id]) == pytest.approx(least, abs=1e-5)
    assert nearest_places(frame, frame.limit(0)).count() == 0


def test_small_links_are_read_in_few_parts(spark):
    """A chain of links in 64 parts: each round of the search reads them in no more parts than there are cores."""
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        found = connected_components(spark.range(20).selectExpr("id a", "id + 1 b"))
        assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(21)}
        # The nodes that hang on others, then the distinct ones they hang on.
        assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 64
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
