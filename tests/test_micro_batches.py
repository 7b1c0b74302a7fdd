"""Stateful streams fed file by file, with a restart, end like one batch over all files."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from windvane.schemas import ENVELOPE_SCHEMA, RAW_TOPIC, RELAY_TOPIC
from windvane.sources.topics import read_records_stream
from windvane.streaming import jobs

START = datetime(2024, 5, 1, 10, tzinfo=timezone.utc)


def _record(topic, offset, minute, value):
    """A record made up for the test."""
    return (b"weather-Oslo", json.dumps(value).encode(), topic, 0, offset, START + timedelta(minutes=minute), 0)


def _reading(offset, minute):
    return _record(RELAY_TOPIC, offset, minute, {"city": "Oslo", "temperature_c": float(offset), "humidity": 50})


READINGS = [
    [_reading(0, 0), _reading(1, 60), _reading(2, 120), _reading(3, 180)],
    [_reading(4, 30), _reading(3, 180), _reading(5, 175)],  # late, delivered again, slightly late
    [_reading(5, 175), _reading(6, 400), _reading(0, 0)],
]
MESSAGES = [
    [_record(RAW_TOPIC, 0, 0, "a"), _record(RAW_TOPIC, 1, 5, "a"), _record(RAW_TOPIC, 2, 60, "b")],
    [_record(RAW_TOPIC, 0, 0, "a"), _record(RAW_TOPIC, 3, 65, "b"), _record(RAW_TOPIC, 4, 90, "a")],
    [_record(RAW_TOPIC, 1, 5, "a"), _record(RAW_TOPIC, 2, 60, "b"), _record(RAW_TOPIC, 5, 95, "c")],
]


@pytest.mark.parametrize("start, read, batches, rows", [
    (jobs.start_stale_alerts, jobs.read_stale_alerts, READINGS, 1),
    (jobs.start_windowed_averages, jobs.read_windowed_averages, READINGS, 6),
    (jobs.start_dedupe_messages, jobs.read_dedupe_messages, MESSAGES, 4),
])
def test_batches_and_a_restart_change_nothing(spark, tmp_path, start, read, batches, rows):
    def write(records, folder):
        spark.createDataFrame(records, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))

    for batch in batches:  # the job stops after each file and is started again for the next one
        write(batch, tmp_path / "files")
        start(read_records_stream(spark, str(tmp_path / "files"), max_files_per_trigger=1), str(tmp_path / "many")).awaitTermination()
    write(sum(batches, []), tmp_path / "whole")
    start(read_records_stream(spark, str(tmp_path / "whole")), str(tmp_path / "one")).awaitTermination()
    many, one = (sorted(map(str, read(spark, str(tmp_path / out)).collect())) for out in ("many", "one"))
    assert many == one
    assert len(many) == rows
