"""Where messages and rows go: a broker's topic, the console, the relay's own counts."""

import datetime as dt
import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from brute import load, value_class
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

import windvane
from windvane.plans import topics
from windvane.plans.ingest import publish
from windvane.plans.relay import envelope_audit, read_relay_totals, start_relay
from windvane.schemas import ENVELOPE_SCHEMA, RAW_TOPIC, RELAY_TOPIC
from windvane.sources import tables
from windvane.sources.topics import read_stored_stream


def stand_in():
    """A data source that takes the connector's place for the test: it writes what a broker would get to files."""
    class Writer(DataSourceWriter):
        def __init__(self, options, names):
            self.options, self.names = options, names

        def write(self, iterator):
            with open(f"{self.options['kafka.bootstrap.servers']}/{uuid.uuid4().hex}", "w") as file:
                for row in iterator:
                    sent = {n: None if row[n] is None else bytes(row[n]).decode() for n in self.names}
                    file.write(json.dumps([self.options["topic"], sent]) + "\n")
            return WriterCommitMessage()

    class StandIn(DataSource):
        @classmethod
        def name(cls):
            return "broker_stand_in"

        def writer(self, schema, overwrite):
            return Writer(dict(self.options), schema.names)

    return StandIn


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """A folder that stands for the address of a broker, and a function that reads what was sent there."""
    spark.dataSource.register(stand_in())
    monkeypatch.setattr("windvane.sources.topics.KAFKA", "broker_stand_in")
    folder = tmp_path / "broker"
    folder.mkdir()
    return str(folder), lambda: [json.loads(line) for file in folder.iterdir() for line in file.read_text().splitlines()]


def test_publish_to_a_broker(spark, tmp_path, broker, sf001):
    address, sent = broker
    kept = publish(tables.provider_responses(spark, sf001), str(tmp_path / "out"), servers=address)
    assert sorted(m["key"] for _, m in sent()) == sorted(r.key for r in kept.collect())
    assert {t for t, _ in sent()} == {RAW_TOPIC} and {tuple(m) for _, m in sent()} == {("key", "value")}


def test_relay_to_a_broker_counts_while_it_writes(spark, tmp_path, broker, sf001):
    address, sent = broker
    start_relay(read_stored_stream(spark, sf001), str(tmp_path / "out"), servers=address).awaitTermination()
    rows = [r for r in load(sf001, "envelopes") if r["topic"] == RAW_TOPIC]
    kinds = [value_class(r["value"])[0] for r in rows]
    assert sorted(m["value"] for _, m in sent()) == sorted(r["value"].decode() for r, kind in zip(rows, kinds) if kind == "valid")
    assert {t for t, _ in sent()} == {RELAY_TOPIC}
    assert tuple(read_relay_totals(spark, str(tmp_path / "out")).first()) == (
        len(rows), kinds.count("valid"), kinds.count("empty"), kinds.count("malformed"), sum(len(r["value"] or b"") for r in rows))
    assert "value_text" not in spark.read.parquet(str(tmp_path / "out" / "audit")).columns


CONSOLE_JOB = """
import sys
from windvane.session import build_session
from windvane.sources.topics import read_records_stream
from windvane.streaming.parse import start_parse_stream
spark = build_session(master="local[2]", shuffle_partitions=2)
stream = read_records_stream(spark, sys.argv[1] + "/topic", max_files_per_trigger=1)
start_parse_stream(stream, "", sys.argv[1] + "/checkpoint", fmt="console").awaitTermination()
"""


def test_console_sink_prints_whole_cells(spark, tmp_path):
    """Two micro-batches, in a process whose output can be read; cells far longer than the usual 20 characters are not cut."""
    for part in range(2):  # records made up for the test
        rows = [(f"weather-{part}".encode(), json.dumps({"city": "x" * 90 + str(part)}).encode(), RELAY_TOPIC, 0, part, dt.datetime(2026, 3, 2), 0)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    path = os.pathsep.join([str(Path(windvane.__file__).parents[1]), os.environ.get("PYTHONPATH", "")])
    printed = subprocess.run([sys.executable, "-c", CONSOLE_JOB, str(tmp_path)], env=os.environ | {"PYTHONPATH": path},
                             capture_output=True, text=True, check=True).stdout
    assert "Batch: 0" in printed and "Batch: 1" in printed
    assert all("x" * 90 + str(part) in printed and f"weather-{part}" in printed for part in range(2))


def test_registered_reads_and_audit(spark, sf001):
    rows = load(sf001, "envelopes")
    raw = sorted((r["partition"], r["offset"]) for r in rows if r["topic"] == RAW_TOPIC)
    assert sorted((r.partition, r.offset) for r in topics.topic_read(spark, sf001).collect()) == raw
    ends = {}
    for r in rows:
        ends.setdefault((r["topic"], r["partition"]), []).append(r["offset"])
    got = {(r.topic, r.partition): (r.earliest_offset, r.latest_offset) for r in topics.start_position(spark, sf001).collect()}
    assert got == {k: (min(o), max(o) + 1) for k, o in ends.items()}
    action = {"valid": "forwarded", "empty": "dropped_empty", "malformed": "quarantined"}
    expected = sorted((r["partition"], r["offset"], None if r["value"] is None else len(r["value"]), action[value_class(r["value"])[0]])
                      for r in rows if r["topic"] == RAW_TOPIC)
    assert sorted((r.partition, r.offset, r.value_bytes, r.action) for r in envelope_audit(spark, sf001).collect()) == expected
