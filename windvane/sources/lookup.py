"""Current-conditions lookups for a table of locations.

A provider is a function from locations (``location_id, query``) to one
response row for each of them. ``live_provider`` asks a service over the
network, ``stored_provider`` answers from responses that were kept.

Live lookups run on the executors. Each location is one request; a failed request gives a row with a null
status and the error class, and never stops the others. Requests run inside
``mapInPandas`` tasks, a few at once in each, so concurrency is bounded by
that number times the running tasks. Task retries repeat requests, so callers
write the responses once before using them.
"""

from __future__ import annotations

import datetime as dt
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

RESPONSE_SCHEMA = StructType([
    StructField("location_id", LongType()), StructField("query", StringType()),
    StructField("fetched_at", TimestampType()), StructField("status", IntegerType()),
    StructField("body", StringType()), StructField("error", StringType()),
])

# A fetch function takes the requested text and returns (HTTP status, body text).
Fetch = Callable[[str], tuple[int, str]]
Provider = Callable[[DataFrame], DataFrame]


class HttpProvider:
    """Current conditions from an HTTP JSON provider: one GET per location, with a timeout.

    The query and the key travel as encoded parameters; neither appears in
    the returned rows or in error texts.
    """

    def __init__(self, base_url: str, api_key: str, timeout: float = 10.0, extra: dict[str, str] | None = None):
        self.base_url, self.api_key, self.timeout = base_url, api_key, timeout
        self.extra = {"aqi": "no", **(extra or {})}

    def __call__(self, query: str) -> tuple[int, str]:
        params = urllib.parse.urlencode({"key": self.api_key, "q": query, **self.extra})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{params}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _lookup_batches(fetch: Fetch, at_once: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def look_up(location_id: int, query: str) -> tuple:
        status, body, error = None, None, None
        try:
            status, body = fetch(query)
        except Exception as err:  # one failed lookup must not stop the others
            error = type(err).__name__
        return location_id, query, dt.datetime.now(dt.timezone.utc), status, body, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                rows = list(pool.map(look_up, batch["location_id"], batch["query"]))
                yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
    return run


def lookup_locations(locations: DataFrame, fetch: Fetch, partitions: int | None = None, at_once: int = 4) -> DataFrame:
    """One response row per location: ``location_id, query, fetched_at, status, body, error, response_id``.

    Each task has up to ``at_once`` requests open. The rows can be given to
    ``plans.ingest.publish`` as they are.
    """
    rows = locations.select("location_id", "query")
    if partitions:
        rows = rows.repartition(partitions)
    return rows.mapInPandas(_lookup_batches(fetch, at_once), RESPONSE_SCHEMA).withColumn(
        "response_id", F.xxhash64("location_id", "query", "fetched_at"))


def live_provider(fetch: Fetch, partitions: int | None = None, at_once: int = 4) -> Provider:
    """A provider that sends one request for each location."""
    return lambda locations: lookup_locations(locations, fetch, partitions, at_once)


def stored_provider(responses: DataFrame) -> Provider:
    """A provider that answers each location with its latest stored response, by fetch time and then response id.

    A location without one gets what a failed request gives: a null status.
    Of each location's responses only the latest is shuffled on from a task.
    """
    answer = ["response_id", "fetched_at", "status", "body"]
    latest = responses.groupBy("location_id").agg(
        F.max_by(F.struct(*answer), F.struct("fetched_at", "response_id")).alias("_answer"))
    return lambda locations: locations.select("location_id", "query").join(latest, "location_id", "left").select(
        "location_id", "query", *[F.col(f"_answer.{c}").alias(c) for c in answer])
