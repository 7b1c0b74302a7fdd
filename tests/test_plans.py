"""Plan shape: the properties the jobs rely on for large inputs."""

import os
import re

import pytest
from pyspark.sql import functions as F

from windvane.operators.records import observations
from windvane.plans import ingest, relay
from windvane.sources import tables
from windvane.streaming.parse import parse_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_stream_has_no_shuffle_and_no_python(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "envelopes.parquet"))
    plan = _plan(parse_records(records))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert plan.count("from_json") == 1


def test_observations_parse_once_with_pruned_schema(spark, sf001):
    obs = observations(tables.envelopes(spark, sf001), fields=["temperature_c"])
    plan = obs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "StructField(city" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    obs = observations(tables.envelopes(spark, sf001), fields=["temperature_c"])
    plan = _plan(obs)
    assert "EqualTo(topic,weather-spark-topic)" in plan
    assert "timestampType" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_payload_check_parses_each_wrapper_once(spark, sf001):
    from windvane.functions.payloads import with_payload_check
    df = with_payload_check(spark.read.parquet(os.path.join(sf001, "envelopes.parquet")), "value")
    plan = _plan(df.filter(F.col("value_class") == "valid"))
    assert plan.count("parseJson(concat([") == 1
    assert plan.count("EvalPython") == 1


@pytest.mark.parametrize("job", [
     relay.classify_payloads, ingest.flatten_responses,
    ingest.lookup_failure_reasons, ingest.lookup_success_rate, ingest.retry_failed_lookups, ingest.provider_observation_lag,
    ingest.ingest_funnel])
def test_payloads_are_reduced_before_they_are_shuffled(spark, sf001, job, capsys):
    job(spark, sf001).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any(re.search(r"\b(value|body)#", columns) for columns in shuffled)
