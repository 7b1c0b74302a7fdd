"""Stored records: distinct records and typed observations.

A record is identified by (topic, partition, offset); rows equal there are
copies of one record, equal in every column. Copies are therefore removed
with ``distinct()`` over the columns a job needs: a hash aggregate on the
whole row with a map-side partial step, so even a record copied a huge
number of times is collapsed within each task before the shuffle. (Keeping
one row per id with ``dropDuplicates`` would need ``first()`` of binary and
text columns, which Spark runs as a sort-based aggregate.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windvane.functions.observation import select_parsed
from windvane.functions.payloads import key_text
from windvane.schemas import OBSERVATION_FIELDS, RELAY_TOPIC

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); the frame holds the id and columns of the record only."""
    return envelopes.distinct()


def of_topic(envelopes: DataFrame, topic: str) -> DataFrame:
    return envelopes.filter(F.col("topic") == F.lit(topic))


def topic_matches(pattern: str) -> Column:
    """Whole-name, case-sensitive regex match of the topic; the pattern is not escaped."""
    return F.col("topic").rlike(f"^(?:{pattern})$")


def observations(envelopes: DataFrame, topic: str = RELAY_TOPIC,
                 fields: list[str] | None = None) -> DataFrame:
    """Typed observations of one topic.

    One row per distinct (partition, offset) whose key is neither null nor
    zero bytes: ``partition``, ``offset``, ``location`` (the key as text),
    ``record_time`` (the record timestamp) and the parsed observation fields.
    The payload is parsed before copies are removed so that only the typed
    fields a caller uses travel through the shuffle.
    """
    fields = fields or OBSERVATION_FIELDS
    rows = of_topic(envelopes, topic).filter(F.col("key").isNotNull() & (F.length("key") > 0))
    rows = select_parsed(rows, ["partition", "offset", key_text(F.col("key")).alias("location"),
                                F.col("timestamp").alias("record_time")], F.col("value"), fields)
    return rows.distinct()


def finite(c: Column) -> Column:
    """The value when it is neither null nor NaN nor infinite, else null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def not_nan(c: Column) -> Column:
    """The value unless it is NaN."""
    return F.when(~F.isnan(c), c)
