"""Encoding an observation and parsing it back gives the same values."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from windvane.functions.observation import encode_observation, parse_observation
from windvane.schemas import OBSERVATION_FIELDS, OBSERVATION_SCHEMA

text = st.one_of(st.none(), st.text(max_size=40))
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
row = st.tuples(text, text, text, number, number, number, text, text)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=20))
def test_encode_then_parse_round_trip(spark, rows):
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    encoded = df.select(encode_observation(*[F.col(f) for f in OBSERVATION_FIELDS]).alias("value"))
    back = encoded.select(parse_observation(F.col("value")).alias("o")).select("o.*").collect()
    assert len(back) == len(rows)
    for got, want in zip(back, rows):
        for g, w in zip(got, want):
            if isinstance(w, float):
                assert g is not None and math.isclose(g, w, rel_tol=0, abs_tol=0) or g == w
            else:
                assert g == w
