"""Schemas, topic names and provider paths shared by the jobs."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Topic names of the default deployment.
RAW_TOPIC = "weather-topic"
RELAY_TOPIC = "weather-spark-topic"
DLQ_TOPIC = "weather-topic-dlq"

# Prefix of every message key; the requested location text follows it unchanged.
KEY_PREFIX = "weather-"

# Fields of one observation message, in the order they are written.
OBSERVATION_SCHEMA = StructType([
    StructField("city", StringType(), True),
    StructField("region", StringType(), True),
    StructField("country", StringType(), True),
    StructField("temperature_c", DoubleType(), True),
    StructField("humidity", DoubleType(), True),
    StructField("wind_kph", DoubleType(), True),
    StructField("condition", StringType(), True),
    StructField("timestamp", StringType(), True),
])
OBSERVATION_FIELDS = [f.name for f in OBSERVATION_SCHEMA.fields]
MEASURES = ["temperature_c", "humidity", "wind_kph"]

# Where each observation field sits in a provider response body.
RESPONSE_PATHS = [
    ("city", ("location", "name"), "string"),
    ("region", ("location", "region"), "string"),
    ("country", ("location", "country"), "string"),
    ("temperature_c", ("current", "temp_c"), "number"),
    ("humidity", ("current", "humidity"), "number"),
    ("wind_kph", ("current", "wind_kph"), "number"),
    ("condition", ("current", "condition", "text"), "string"),
]

# Columns of a stored topic record, as Spark's Kafka source delivers them.
ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Columns of the log that a relay keeps of what it appended to its target topic.
RELAY_LOG_SCHEMA = StructType([
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("key", BinaryType(), True),
    StructField("source_partition", IntegerType(), True),
    StructField("source_offset", LongType(), True),
])
