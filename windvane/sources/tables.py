"""Reading the stored tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelopes")


def provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_responses")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def group_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "group_offsets")
