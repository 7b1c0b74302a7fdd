"""Stream jobs: final results against brute force, and restart behaviour."""

import os
from collections import Counter
from datetime import timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import load, value_class
from windvane.plans.relay import FORWARDED_SCHEMA, relay_paths, start_relay
from windvane.sources.topics import read_epochs, read_records_stream
from windvane.streaming import jobs
from windvane.streaming.parse import start_parse_stream, stream_topic


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    from folders import data_root
    return data_root(request.param)


def _utc(ts):
    """Naive UTC datetime from an aware or naive (already UTC) one."""
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _distinct(rows, topic):
    seen, out = set(), []
    for r in rows:
        if r["topic"] == topic and (r["partition"], r["offset"]) not in seen:
            seen.add((r["partition"], r["offset"]))
            out.append(r)
    return out


def test_stream_dedupe_matches_brute_force(spark, folder):
    rows = _distinct(load(folder, "envelopes"), "weather-topic")
    groups = {}
    for r in rows:
        groups.setdefault((r["partition"], r["key"], r["value"]), []).append(r)
    keep = set()
    for g in groups.values():
        for r in g:
            dup = any(o["offset"] < r["offset"] and abs(o["timestamp"] - r["timestamp"]) <= timedelta(minutes=10)
                      for o in g)
            if not dup:
                keep.add((r["partition"], r["offset"]))
    got = Counter((r.partition, r.offset) for r in jobs.stream_dedupe_messages(spark, folder).collect())
    assert got == Counter(keep)


def _observations(folder):
    rows = _distinct(load(folder, "envelopes"), "weather-spark-topic")
    return [r for r in rows if r["key"]]


def test_stream_windowed_averages_matches_brute_force(spark, folder):
    import math
    from windvane.operators.records import observations
    from windvane.sources import tables
    obs = observations(tables.envelopes(spark, folder)).toPandas()
    obs["record_time"] = pd.to_datetime(obs["record_time"], utc=True)
    kept = []
    for _, part in obs.sort_values("offset").groupby("partition"):
        top = None
        for r in part.itertuples():
            if top is None or top - r.record_time <= pd.Timedelta(minutes=30):
                kept.append(r)
            top = r.record_time if top is None else max(top, r.record_time)
    want = {}
    for r in kept:
        w = want.setdefault((r.location, r.record_time.floor("10min")), {"n": 0, "t": [], "h": [], "w": []})
        w["n"] += 1
        for k, v in (("t", r.temperature_c), ("h", r.humidity), ("w", r.wind_kph)):
            if not pd.isna(v):
                w[k].append(v)

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)

    got = jobs.stream_windowed_averages(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.location, pd.Timestamp(r.window_start).tz_localize("UTC")
                  if pd.Timestamp(r.window_start).tzinfo is None else pd.Timestamp(r.window_start))]
        assert r.observations == w["n"]
        assert same(r.avg_temperature_c, sum(w["t"]) / len(w["t"]) if w["t"] else None)
        assert same(r.avg_humidity, sum(w["h"]) / len(w["h"]) if w["h"] else None)
        assert same(r.max_wind_kph, max(w["w"]) if w["w"] else None)
        assert not math.isnan(r.observations)


def test_stream_stale_alerts_matches_brute_force(spark, folder):
    rows = _observations(folder)
    end = _utc(max(r["timestamp"] for r in rows))
    times = {}
    for r in rows:
        times.setdefault(r["key"].decode(), set()).add(_utc(r["timestamp"]))
    want = set()
    for loc, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if b - a >= timedelta(hours=2):
                want.add((loc, a))
        if end - ts[-1] >= timedelta(hours=2):
            want.add((loc, ts[-1]))
    got = {(r.location, _utc(r.last_seen)) for r in jobs.stream_stale_alerts(spark, folder).collect()}
    assert got == want


def test_stream_topic_throughput_counts_every_row(spark, folder):
    rows = load(folder, "envelopes")
    got = jobs.stream_topic_throughput(spark, folder).agg(F.sum("records"), F.sum("value_bytes"),
                                                          F.sum("null_values")).first()
    assert got[0] == len(rows)
    assert got[1] == sum(len(r["value"] or b"") for r in rows)
    assert got[2] == sum(1 for r in rows if r["value"] is None)
    want = Counter()
    for r in rows:
        minute = _utc(r["timestamp"]).replace(second=0, microsecond=0)
        want[(r["topic"], minute, "n")] += 1
        want[(r["topic"], minute, "b")] += len(r["value"] or b"")
        want[(r["topic"], minute, "z")] += r["value"] is None
    per_minute = Counter()
    for r in jobs.stream_topic_throughput(spark, folder).collect():
        m = _utc(r.minute)
        per_minute[(r.topic, m, "n")] += r.records
        per_minute[(r.topic, m, "b")] += r.value_bytes
        per_minute[(r.topic, m, "z")] += r.null_values
    assert +per_minute == +want


def test_stream_current_conditions_is_latest_per_location(spark, folder):
    rows = _observations(folder)
    latest = {}
    for r in rows:
        k = r["key"].decode()
        if k not in latest or (_utc(r["timestamp"]), r["offset"]) > latest[k]:
            latest[k] = (_utc(r["timestamp"]), r["offset"])
    got = {r.location: _utc(r.record_time) for r in jobs.stream_current_conditions(spark, folder).collect()}
    assert got == {k: v[0] for k, v in latest.items()}


def test_idempotent_sink_has_one_row_per_position(spark, folder):
    rows = _distinct(load(folder, "envelopes"), "weather-spark-topic")
    got = jobs.idempotent_observation_sink(spark, folder)
    assert got.count() == len(rows)
    assert got.select("partition", "offset").distinct().count() == len(rows)


def _land(spark, rows_df, path):
    rows_df.write.mode("append").parquet(path)


def test_parse_stream_resumes_and_starts_at_latest(spark, tmp_path, folder):
    env = spark.read.parquet(os.path.join(folder, "envelopes.parquet")).filter(F.col("topic") == "weather-spark-topic")
    cut = env.approxQuantile("offset", [0.5], 0.0)[0]
    first, second = env.filter(F.col("offset") < cut), env.filter(F.col("offset") >= cut)
    topic, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _land(spark, first, topic)
    # Latest: records stored before the first start are skipped.
    start_parse_stream(stream_topic(spark, topic, "weather-spark-topic", ckpt), sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 0
    _land(spark, second, topic)
    start_parse_stream(stream_topic(spark, topic, "weather-spark-topic", ckpt), sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == second.count()
    # Resume: a restart with nothing new adds nothing.
    start_parse_stream(stream_topic(spark, topic, "weather-spark-topic", ckpt), sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == second.count()
    # Earliest with a second checkpoint reads everything.
    sink2, ckpt2 = str(tmp_path / "sink2"), str(tmp_path / "ckpt2")
    start_parse_stream(stream_topic(spark, topic, "weather-spark-topic", ckpt2, starting="earliest"), sink2,
                       ckpt2).awaitTermination()
    assert spark.read.parquet(sink2).count() == env.count()


def test_relay_loop_guard_and_forwarding(spark, tmp_path, folder):
    src = read_records_stream(spark, folder, file_name="envelopes.parquet")
    out = str(tmp_path / "guard")
    start_relay(src, out, "weather-topic", "weather-topic").awaitTermination()
    assert not os.path.exists(relay_paths(out, "weather-topic")["target"])
    reason = spark.read.parquet(relay_paths(out, None)["forwarding_off"]).first().reason
    assert "loop" in reason
    audit = spark.read.parquet(relay_paths(out, None)["audit"])
    rows = [r for r in load(folder, "envelopes") if r["topic"] == "weather-topic"]
    assert audit.count() == len(rows)
    out2 = str(tmp_path / "relay")
    start_relay(read_records_stream(spark, folder, file_name="envelopes.parquet"), out2).awaitTermination()
    fwd = read_epochs(spark, relay_paths(out2, "weather-spark-topic")["target"], FORWARDED_SCHEMA)
    want = Counter((r["partition"], r["offset"]) for r in rows if value_class(r["value"])[0] == "valid")
    assert Counter((r.source_partition, r.source_offset) for r in fwd.collect()) == want
    # A restart on the same checkpoint forwards nothing again.
    start_relay(read_records_stream(spark, folder, file_name="envelopes.parquet"), out2).awaitTermination()
    fwd = read_epochs(spark, relay_paths(out2, "weather-spark-topic")["target"], FORWARDED_SCHEMA)
    assert fwd.count() == sum(want.values())


def test_archive_and_backfill_reruns_add_nothing(spark, tmp_path, folder):
    from windvane.plans import topics
    out_a, out_b = str(tmp_path / "archive"), str(tmp_path / "backfill")
    first = topics.archive_topic_by_hour(spark, folder, out_a).count()
    assert topics.archive_topic_by_hour(spark, folder, out_a).count() == first
    assert first == len({(r["topic"], r["partition"], r["offset"]) for r in load(folder, "envelopes")})
    once = topics.backfill_parsed_observations(spark, folder, out_b).count()
    assert topics.backfill_parsed_observations(spark, folder, out_b).count() == once == first


def test_observation_sink_survives_a_full_replay(spark, tmp_path, folder):
    import shutil
    out = str(tmp_path / "sink")
    jobs.start_observation_sink(jobs.envelope_stream(spark, folder), out).awaitTermination()
    first = jobs.read_observation_sink(spark, out).count()
    # Losing the checkpoint makes the next run read everything again; the table must not grow.
    shutil.move(os.path.join(out, "checkpoint"), str(tmp_path / "old-checkpoint"))
    jobs.start_observation_sink(jobs.envelope_stream(spark, folder), out).awaitTermination()
    again = jobs.read_observation_sink(spark, out)
    assert again.count() == first
    assert again.select("partition", "offset").distinct().count() == first


def test_parse_gives_the_same_rows_in_batch_and_stream(spark, tmp_path, folder):
    from windvane.streaming.parse import parse_records
    env = spark.read.parquet(os.path.join(folder, "envelopes.parquet"))
    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    batch = Counter(key(r) for r in parse_records(env.filter(F.col("topic") == "weather-spark-topic")).collect())
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stream = read_records_stream(spark, folder, file_name="envelopes.parquet").filter(
        F.col("topic") == "weather-spark-topic")
    start_parse_stream(stream, sink, ckpt).awaitTermination()
    assert Counter(key(r) for r in spark.read.parquet(sink).collect()) == batch


def test_relay_can_stop_on_malformed_payloads(spark, tmp_path, folder):
    from pyspark.errors import StreamingQueryException
    src = read_records_stream(spark, folder, file_name="envelopes.parquet")
    query = start_relay(src, str(tmp_path / "strict"), on_malformed="fail")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_first_copies_against_pairwise_rule(spark):
    import random
    from datetime import datetime
    from windvane.operators.streams import first_copies, message_digest
    # Made-up records: a few keys and values re-sent at chosen gaps, some exactly on the horizon.
    rnd = random.Random(3)
    base = datetime(2026, 3, 5, 11, 55)
    rows, offset = [], 0
    for _ in range(400):
        key = rnd.choice([None, b"", b"weather-A", b"weather-B"])
        value = rnd.choice([None, b"{}", b'{"t":1}'])
        ts = base + timedelta(seconds=rnd.choice([0, 1, 299, 300, 599, 600, 601, 1200, 3000]) * rnd.randint(0, 3))
        offset += rnd.randint(1, 3)
        rows.append((key, value, "weather-topic", rnd.randint(0, 1), offset, ts, 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    want = set()
    for r in rows:
        copied = any(o[3] == r[3] and o[0] == r[0] and o[1] == r[1] and o[4] < r[4]
                     and abs((o[5] - r[5]).total_seconds()) <= 600 for o in rows)
        if not copied:
            want.add((r[3], r[4]))
    got = {(r.partition, r.offset) for r in first_copies(df.select(
        "partition", "offset", "timestamp", message_digest(F.col("key"), F.col("value")).alias("digest")), 10).collect()}
    assert got == want
