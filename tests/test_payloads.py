import math
from collections import Counter

from pyspark.sql import functions as F

from brute import load, value_class
from windvane.functions.observation import parse_observation
from windvane.functions.payloads import with_payload_check
from windvane.plans.relay import classify_payloads
from windvane.schemas import OBSERVATION_SCHEMA

# Payloads made up for the test: dirty JSON of the kinds a topic carries.
EDGE = [
    (None, "empty", None), (b"", "empty", None), (b"null", "empty", None), (b" null \n", "empty", None),
    (b"{}", "valid", "object"), (b"[]", "valid", "array"), (b"0", "valid", "number"),
    (b"false", "valid", "boolean"), (b'""', "valid", "string"), (b" ", "malformed", None),
    (b"garbage", "malformed", None), (b'{"a":"x",', "malformed", None), (b"{'a':'x'}", "malformed", None),
    (b'"\xff"', "malformed", None), (b"\xff\xfe", "malformed", None),
    (b'{"a":"x","n":NaN}', "valid", "object"), (b'{"a":"x","a":"y"}', "valid", "object"),
    (b'{"a":"x"} junk', "malformed", None), (b'{"a":1}] x', "malformed", None),
    (b'{"a":1}, 0]', "malformed", None), (b'{"a":1} {"b":2}', "malformed", None),
    (b"-Infinity", "valid", "number"), (b'"a\tb"', "malformed", None), (b"01", "malformed", None),
]


def test_payload_classes_on_edge_cases(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in EDGE], "value binary")
    got = [(r.value_class, r.json_type) for r in with_payload_check(df, "value").collect()]
    assert got == [(c, t) for _, c, t in EDGE]


def test_payload_classes_match_python_json(spark, sf001):
    rows = load(sf001, "envelopes")
    expected = Counter()
    seen = set()
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        expected[(rid, *value_class(r["value"]))] += 1
    got = Counter((tuple(r[:3]), r[3], r[4]) for r in classify_payloads(spark, sf001).collect())
    assert got == expected


def test_lenient_parse_rules(spark):
    cases = [('{"city":"x","temperature_c":78}', "x", 78.0), ('{"city":"x"}', "x", None),
             ('{"city":"x","temperature_c":"18.5"}', "x", None), ('{"city":12,"temperature_c":1}', "12", 1.0),
             ('{"City":"x","temperature_c":1}', None, 1.0), ('{"city":"x","city":"y"}', "y", None),
             ("{'city':'x'}", "x", None), ('{"city":"x"} junk', "x", None), ("[]", None, None),
             ("null", None, None), ("", None, None), ('{"city":"x",', None, None)]
    df = spark.createDataFrame([(c.encode(),) for c, _, _ in cases], "value binary")
    parsed = df.select(parse_observation(F.col("value")).alias("o")).select("o.city", "o.temperature_c")
    got = [(r.city, r.temperature_c) for r in parsed.collect()]
    assert got == [(c, t) for _, c, t in cases]
    nan = spark.createDataFrame([(b'{"temperature_c":NaN}',)], "value binary").select(
        parse_observation(F.col("value"), OBSERVATION_SCHEMA).alias("o")).first().o.temperature_c
    assert math.isnan(nan)
