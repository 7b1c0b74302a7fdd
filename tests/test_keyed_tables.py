"""Stored tables and streams whose input changes between runs: content is replaced, nothing is sent or kept twice."""

import datetime as dt

import pytest

from windvane.plans import relay, topics
from windvane.schemas import DLQ_TOPIC, ENVELOPE_SCHEMA, RAW_TOPIC
from windvane.sources.topics import read_records_stream
from windvane.streaming import jobs


def record(topic, offset, minute=0, value=b"{}"):
    """A record made up for the test."""
    return (b"k", value, topic, 0, offset, dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute), 0)


def store(spark, rows, path, mode="append"):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode(mode).parquet(str(path))


@pytest.mark.parametrize("job", [topics.archive_topic_by_hour, topics.backfill_parsed_observations])
def test_a_rerun_replaces_the_table(spark, tmp_path, job):
    """Also one whose last run left no success marker, and for topic names that look like numbers."""
    source, out = tmp_path / "envelopes.parquet", tmp_path / "out"
    store(spark, [record("007", i, 60 * i) for i in range(5)] * 2, source)
    again = [sorted((r.topic, r.offset) for r in job(spark, str(tmp_path), str(out)).collect()) for _ in range(2)]
    assert again == [[("007", i) for i in range(5)]] * 2
    (out / "v=1" / "_SUCCESS").unlink()
    store(spark, [record("008", 9)], source, "overwrite")
    assert [(r.topic, r.offset) for r in job(spark, str(tmp_path), str(out)).collect()] == [("008", 9)]


def test_late_copies_are_found_in_later_batches(spark, tmp_path):
    """A copy of a message from long before the latest one, and its position delivered again."""
    batches = [[record(RAW_TOPIC, 0, 0), record(RAW_TOPIC, 1, 30)], [record(RAW_TOPIC, 2, 5), record(RAW_TOPIC, 0, 0), record(RAW_TOPIC, 3, 50)]]
    for batch in batches:
        store(spark, batch, tmp_path / "topic")
        jobs.start_dedupe_messages(read_records_stream(spark, str(tmp_path / "topic")), str(tmp_path / "out")).awaitTermination()
    assert sorted(r.offset for r in jobs.read_dedupe_messages(spark, str(tmp_path / "out")).collect()) == [0, 1, 3]


def test_dead_letters_are_replayed_once(spark, tmp_path):
    """Over two runs, with a position delivered again in the second."""
    for batch in ([record(DLQ_TOPIC, 0), record(DLQ_TOPIC, 1, value=b"{")], [record(DLQ_TOPIC, 0), record(DLQ_TOPIC, 2), record(RAW_TOPIC, 5)]):
        store(spark, batch, tmp_path / "envelopes.parquet")
        sent = [r.source_offset for r in relay.dlq_replay(spark, str(tmp_path)).collect()]
    assert sorted(sent) == [0, 2]
    assert sorted(r.source_offset for r in relay.dlq_replay(spark, str(tmp_path)).collect()) == [0, 2]
