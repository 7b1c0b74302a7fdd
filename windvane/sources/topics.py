"""Topics as stored folders of envelope records, and the Kafka equivalents.

Two transports share one record layout (the columns of Spark's Kafka source):
Spark's Kafka connector, used where a broker is deployed, and folders of
Parquet files read and written through Spark's file source and sink. The
folder transport is not a broker: it assigns no offsets and carries along
the coordinates its input already has.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.schemas import ENVELOPE_SCHEMA


#: Spark's data source for a broker's topics.
KAFKA = "kafka"


def kafka_read_options(servers: str, topic_pattern: str | None = None, topic: str | None = None,
                       starting: str = "latest", fail_on_data_loss: bool = False,
                       max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of ``spark.readStream.format("kafka")`` for a subscription.

    ``topic_pattern`` is wrapped so that it must match the whole topic name.
    Missing (expired) input is tolerated unless ``fail_on_data_loss``.
    """
    opts = {"kafka.bootstrap.servers": servers, "startingOffsets": starting,
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if topic_pattern is not None:
        opts["subscribePattern"] = f"^(?:{topic_pattern})$"
    elif topic is not None:
        opts["subscribe"] = topic
    else:
        raise ValueError("give a topic or a topic pattern")
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_write_options(servers: str, topic: str) -> dict[str, str]:
    """Options of ``df.write(Stream).format("kafka")``; the frame must hold only key and value."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def read_kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """A Kafka subscription as a stream of envelopes (needs the Kafka connector on the class path)."""
    return spark.readStream.format(KAFKA).options(**kafka_read_options(**options)).load()


def topic_path(root: str, topic: str) -> str:
    return posixpath.join(root, topic)


def read_records_stream(spark: SparkSession, path: str, file_name: str | None = None,
                        tolerate_missing: bool = True, max_files_per_trigger: int | None = None,
                        schema=ENVELOPE_SCHEMA) -> DataFrame:
    """Stored records in a folder as a stream; new files are new records.

    ``file_name`` restricts the stream to files of that name pattern in the
    folder. With ``tolerate_missing`` a file that was listed but has expired
    before it was read is skipped instead of failing the query.
    """
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", str(tolerate_missing).lower())
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_stored_stream(spark: SparkSession, folder: str, name: str = "envelopes", schema=ENVELOPE_SCHEMA) -> DataFrame:
    """The stored table ``<folder>/<name>.parquet`` as a stream, whether it is one file or a folder of part files."""
    path = posixpath.join(folder, f"{name}.parquet")
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return read_records_stream(spark, path, schema=schema)
    return read_records_stream(spark, folder, file_name=f"{name}.parquet", schema=schema)


def read_records(spark: SparkSession, path: str, schema=ENVELOPE_SCHEMA) -> DataFrame:
    """Stored records of a topic folder in batch."""
    return spark.read.schema(schema).parquet(path)


def append_messages(df: DataFrame, path: str, topic: str) -> None:
    """Append keyed messages to a topic folder: binary ``key`` and ``value`` plus any coordinates."""
    df.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)


def send_to_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Send the binary ``key`` and ``value`` of each row to a topic of a broker (needs the Kafka connector)."""
    df.select("key", "value").write.format(KAFKA).options(**kafka_write_options(servers, topic)).mode("append").save()


def _committed(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_SUCCESS"))
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> bool:
    """Write one micro-batch's rows once: a replayed batch whose output is committed writes nothing.

    Only an uncommitted attempt of the same batch (no ``_SUCCESS``) is
    replaced. Tells whether anything was written.
    """
    target = posixpath.join(path, f"epoch={epoch_id}")
    if _committed(df.sparkSession, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def read_epochs(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Everything written by ``write_epoch`` below ``path``, or only by batches ``before`` one; empty if nothing was written."""
    try:
        found = spark.read.schema(schema).parquet(path)
    except Exception as err:  # an output that no batch wrote to yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        found = found.filter(F.col("epoch") < before)
    return found.select(*schema.fieldNames())
