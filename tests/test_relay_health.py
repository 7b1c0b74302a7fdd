"""Relay delays, alerts, lost ranges and new partitions against plain versions over the stored tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from brute import load, value_class
from folders import data_root

from windvane.plans.partitions import repartition_topic
from windvane.plans.relay_health import relay_latency
from windvane.plans.retention import expired_unread_ranges
from windvane.schemas import ENVELOPE_SCHEMA, RAW_TOPIC, RELAY_LOG_SCHEMA
from windvane.sources.topics import read_records_stream
from windvane.streaming.alerts import read_unrelayed_alerts, start_unrelayed_alerts, stream_unrelayed_alerts
from windvane.streaming.ledger import lost_ranges, start_with_ledger, take_inventory

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def raw_records(folder):
    return {(r["partition"], r["offset"]): r for r in load(folder, "envelopes") if r["topic"] == RAW_TOPIC}


def relayed(folder):
    """Source records that a relay copies, and the earliest copy of each position."""
    first = {}
    for r in load(folder, "relay_log"):
        at = r["source_partition"], r["source_offset"]
        if None not in at:
            first[at] = min(first.get(at, r["timestamp"]), r["timestamp"])
    return {p: r["timestamp"] for p, r in raw_records(folder).items() if value_class(r["value"])[0] == "valid"}, first


def naive(t):
    return t and t.replace(tzinfo=None)


@pytest.mark.parametrize("name", FOLDERS)
def test_relay_latency(spark, name):
    folder = data_root(name)
    sources, first = relayed(folder)
    hours, counts = defaultdict(list), Counter()
    for position, time in sources.items():
        hour = naive(time).replace(minute=0, second=0, microsecond=0)
        counts[hour] += 1
        if position in first:
            hours[hour].append((first[position] - time) / dt.timedelta(seconds=1))
    got = {r.hour: r for r in relay_latency(spark, folder).collect()}
    assert set(got) == set(counts)
    for hour, r in got.items():
        waits = sorted(hours[hour])
        assert (r.records, r.relayed, r.unrelayed) == (counts[hour], len(waits), counts[hour] - len(waits))
        expected = [waits[-(-len(waits) * p // 100) - 1] for p in (50, 95, 100)] if waits else [None] * 3
        assert [r.p50_seconds, r.p95_seconds, r.max_seconds] == pytest.approx(expected)
    if name == "sf0.01":  # the relay stands still at the end of the data
        assert got[max(got)].unrelayed > 0


def plain_alerts(folder):
    sources, first = relayed(folder)
    now = max([r["timestamp"] for r in raw_records(folder).values()] + [r["timestamp"] for r in load(folder, "relay_log")])
    due = {p: t + dt.timedelta(minutes=10) for p, t in sources.items()}
    return {(*p, naive(sources[p]), naive(at), naive(first.get(p))) for p, at in due.items() if at < now and not first.get(p, now) <= at}


@pytest.mark.parametrize("name", FOLDERS)
def test_unrelayed_alerts(spark, name):
    got = [tuple(r) for r in stream_unrelayed_alerts(spark, data_root(name)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_alerts(data_root(name))


def test_alerts_do_not_depend_on_batches_or_order(spark, sf001, tmp_path):
    """Both tables dealt at random over many micro-batches, with a restart between two parts of them."""
    folders = {n: str(tmp_path / n) for n in ("envelopes", "relay_log")}
    counts = []
    for seed in (1, 2):
        for name, path in folders.items():
            half = spark.read.parquet(f"{sf001}/{name}.parquet").randomSplit([1.0, 1.0], 5)[seed - 1]
            half.repartition(3).write.mode("append").parquet(path)
        streams = [read_records_stream(spark, folders[n], max_files_per_trigger=1, schema=schema)
                   for n, schema in (("envelopes", ENVELOPE_SCHEMA), ("relay_log", RELAY_LOG_SCHEMA))]
        start_unrelayed_alerts(*streams, str(tmp_path / "out")).awaitTermination()
        counts.append(read_unrelayed_alerts(spark, str(tmp_path / "out")).count())
    assert {tuple(r) for r in read_unrelayed_alerts(spark, str(tmp_path / "out")).collect()} == plain_alerts(sf001)
    assert len(os.listdir(tmp_path / "out" / "alerts")) >= 6 and counts[0] > counts[1]  # late copies withdrew alerts


@pytest.mark.parametrize("name", FOLDERS)
def test_expired_unread_ranges(spark, name):
    folder = data_root(name)
    stored = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in load(folder, "envelopes")}
    now, kept = max(stored.values()), dt.timedelta(hours=168)
    commits, expected = load(folder, "group_offsets"), set()
    for group, topic in {(c["group_id"], c["topic"]) for c in commits}:
        for partition in {p for t, p, _ in stored if t == topic}:
            mine = [(c["committed_at"], c["committed_offset"]) for c in commits if (c["group_id"], c["topic"], c["partition"]) == (group, topic, partition)]
            run = []
            for offset, time in [*sorted((o, ts) for (t, p, o), ts in stored.items() if (t, p) == (topic, partition)), (None, now)]:
                if time + kept <= now and not any(at < time + kept and reached > offset for at, reached in mine):
                    run.append((offset, naive(time + kept)))
                elif run:
                    expected.add((group, topic, partition, run[0][0], run[-1][0], len(run), min(e for _, e in run), max(e for _, e in run)))
                    run = []
    got = [tuple(r) for r in expired_unread_ranges(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_repartition_topic(spark, name):
    source = raw_records(data_root(name))
    got = repartition_topic(spark, data_root(name)).collect()
    assert {(r.source_partition, r.source_offset): (r.key, r.value, r.timestamp) for r in got} == {
        p: (r["key"], r["value"], naive(r["timestamp"])) for p, r in source.items()} and len(got) == len(source)
    offsets, keys = defaultdict(list), defaultdict(list)
    for r in got:
        offsets[r.partition].append(r.offset)
        if r.key:
            keys[bytes(r.key)].append((r.source_partition, r.source_offset, r.partition, r.offset))
    assert set(offsets) <= set(range(12)) and all(sorted(o) == list(range(len(o))) for o in offsets.values())
    for records in keys.values():
        assert len({r[2] for r in records}) == 1
        records = sorted(records)
        assert all(a[3] < b[3] for a, b in zip(records, records[1:]) if a[0] == b[0])


def test_ranges_number_a_hot_partition_in_parts(spark):
    """One key with all records: small ranges give the same offsets as one sort."""
    from windvane.plans.partitions import repartitioned
    rows = [(b"weather-x", b"{}", "t", p, o * 3, dt.datetime(2026, 3, 2), 0) for p in (0, 1) for o in range(500)]
    got = repartitioned(spark.createDataFrame(rows + rows[:50], ENVELOPE_SCHEMA), 4, range_width=64).collect()
    assert [(r.source_partition, r.source_offset) for r in sorted(got, key=lambda r: r.offset)] == [(r[3], r[4]) for r in rows]
    assert len({r.partition for r in got}) == 1


def test_stream_goes_on_when_unread_input_expires(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for part in range(4):
        rows = [(None, None, "t", 0, part * 10 + i * 2, dt.datetime(2026, 3, 2), 0) for i in range(5)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    take_inventory(spark, topic, out)
    file_of = {r[0]: r[1] for r in spark.read.parquet(topic).selectExpr("offset", "input_file_name()").collect()}
    read = []

    def step(batch, epoch_id):
        read.extend(r.offset for r in batch.collect())
        for offset in (12, 20):  # the test's own files expire while the first of the stream's batches runs
            path = file_of[offset].removeprefix("file://")
            if offset not in read and os.path.exists(path):
                os.remove(path)

    stream = read_records_stream(spark, topic, max_files_per_trigger=1)
    start_with_ledger(stream, step, out).awaitTermination()
    assert {0, 30} <= set(read) or len(read) == 10
    gone = sorted(set(range(0, 40, 2)) - set(read))
    got = {(r.first_offset, r.last_offset, r.records) for r in lost_ranges(spark, topic, out).collect()}
    assert sum(n for _, _, n in got) == len(gone) > 0 and min(f for f, _, _ in got) == gone[0] and max(e for _, e, _ in got) == gone[-1]
