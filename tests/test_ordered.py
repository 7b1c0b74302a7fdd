"""The bucketed order helpers against plain pandas, with tiny buckets so state crosses many of them."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from windvane.operators.ordered import top_k, with_previous, with_running_max, with_running_sum


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up sequences: one hot group with most rows, gaps in the order key, ties broken by a second key.
    rnd = random.Random(11)
    data = []
    for i in range(600):
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        data.append((g, rnd.choice([1, 2, 3, 50, 51, 400, 1000]) + rnd.randint(0, 30), i, rnd.randint(-5, 5)))
    return data


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, t long, o long, v long")


def _pandas(rows):
    return pd.DataFrame(rows, columns=["g", "t", "o", "v"]).sort_values(["g", "t", "o"])


@pytest.mark.parametrize("width", [1, 7, 100])
def test_previous_and_next(spark, rows, width):
    df = _frame(spark, rows)
    bucket = F.floor(F.col("t") / F.lit(width))
    got = {(r.g, r.o): r.prev_v for r in with_previous(df, ["g"], ["t", "o"], bucket, ["v"]).collect()}
    got_next = {(r.g, r.o): r.next_v for r in
                with_previous(df, ["g"], ["t", "o"], bucket, ["v"], prefix="next_", descending=True).collect()}
    p = _pandas(rows)
    p["prev"] = p.groupby("g")["v"].shift(1)
    p["next"] = p.groupby("g")["v"].shift(-1)
    for r in p.itertuples():
        want_prev = None if pd.isna(r.prev) else int(r.prev)
        want_next = None if pd.isna(r.next) else int(r.next)
        assert got[(r.g, r.o)] == want_prev
        assert got_next[(r.g, r.o)] == want_next


@pytest.mark.parametrize("width", [1, 7, 100])
def test_running_max_and_sum(spark, rows, width):
    df = _frame(spark, rows)
    bucket = F.floor(F.col("t") / F.lit(width))
    mx = {(r.g, r.o): r.m for r in with_running_max(df, ["g"], ["t", "o"], bucket, "v", "m").collect()}
    sm = {(r.g, r.o): r.s for r in with_running_sum(df, ["g"], ["t", "o"], bucket, "v", "s").collect()}
    p = _pandas(rows)
    p["cummax_before"] = p.groupby("g")["v"].transform(lambda s: s.cummax().shift(1))
    p["cumsum"] = p.groupby("g")["v"].cumsum()
    for r in p.itertuples():
        assert mx[(r.g, r.o)] == (None if pd.isna(r.cummax_before) else int(r.cummax_before))
        assert sm[(r.g, r.o)] == int(r.cumsum)


def test_top_k_matches_a_full_sort(spark, rows):
    df = _frame(spark, rows)
    got = {(r.g, r.rank): (r.t, r.o) for r in
           top_k(df, ["g"], [F.col("t").desc(), F.col("o").asc()], 5, shard_by=["o"], shards=4).collect()}
    p = pd.DataFrame(rows, columns=["g", "t", "o", "v"]).sort_values(["g", "t", "o"], ascending=[True, False, True])
    want = {}
    for g, grp in p.groupby("g"):
        for i, r in enumerate(grp.head(5).itertuples(), start=1):
            want[(g, i)] = (r.t, r.o)
    assert got == want
