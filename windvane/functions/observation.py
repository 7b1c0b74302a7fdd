"""Encoding and lenient parsing of observation messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windvane.schemas import KEY_PREFIX, OBSERVATION_SCHEMA


def parse_observation(value: Column, schema: StructType = OBSERVATION_SCHEMA) -> Column:
    """Lenient parse of a payload into the observation struct; never drops a row.

    Spark's ``from_json`` in its default permissive mode: names are
    case-sensitive, a number field takes only a JSON number (NaN too), a text
    field takes a string or the JSON text of another value, extra fields are
    ignored, the last of repeated names wins, single quotes are accepted and
    text after the first object is ignored. Anything that is not an object
    gives a struct of nulls.
    """
    return F.from_json(value.cast("string"), schema)


def select_parsed(df: DataFrame, columns: list, value: Column, fields: list[str],
                  schema: StructType = OBSERVATION_SCHEMA) -> DataFrame:
    """``columns`` plus the observation ``fields`` parsed from ``value``, with one parse per row.

    The struct is built in its own projection and expanded in the next, so
    the optimizer keeps a single ``from_json`` over just the wanted fields
    instead of one parse per extracted field.
    """
    wanted = StructType([schema[f] for f in fields])
    staged = df.select(*columns, parse_observation(value, wanted).alias("_parsed"))
    return staged.select(*staged.columns[:len(columns)], *[F.col("_parsed")[f].alias(f) for f in fields])


def message_key(query: Column, prefix: str = KEY_PREFIX) -> Column:
    """Message key for a requested location: the prefix then the text exactly as requested."""
    return F.concat(F.lit(prefix), query)


def encode_observation(*fields: Column) -> Column:
    """UTF-8 JSON bytes of the given fields, in order, nulls written as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def minute_stamp(ts: Column) -> Column:
    """Instant as text to the minute in the session time zone, seconds cut off."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")
