"""Location list quality: normalized duplicates and queries that resolve to the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions.payloads import VALID, with_payload_check
from windvane.functions.text import normalize_name
from windvane.operators.graph import bipartite_components
from windvane.plans.ingest import location_queries_normalized
from windvane.sources import tables


def normalize_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per normalized query: smallest id, all ids, and whether any is active."""
    return location_queries_normalized(spark, folder).select("query_norm", "location_id", "location_ids", "any_active")


def location_resolution_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized queries grouped when they resolve, directly or through each other, to one place.

    Places are the provider's (name, region, country) of successful lookups
    whose body is one JSON object with string name and country; a null
    region is a value of its own.
    """
    resp = tables.provider_responses(spark, folder).select("query", "status", "body")
    queries = resp.select("query").distinct().withColumn("query_norm", normalize_name(F.col("query")))
    checked = with_payload_check(resp.filter(F.col("status") < 400).select(
        "query", F.col("body").cast("binary").alias("body")), "body", with_variant=True).filter(
        (F.col("value_class") == VALID) & (F.col("json_type") == "object"))
    name = F.try_variant_get("variant", "$.location.name", "variant")
    country = F.try_variant_get("variant", "$.location.country", "variant")
    region = F.try_variant_get("variant", "$.location.region", "string")
    places = checked.filter((F.schema_of_variant(name) == "STRING") & (F.schema_of_variant(country) == "STRING")) \
        .select("query", F.to_json(F.struct(F.try_variant_get(name, "$", "string").alias("n"),
                                            region.alias("r"),
                                            F.try_variant_get(country, "$", "string").alias("c"))).alias("place"))
    edges = queries.join(places.distinct(), "query", "left").select("query_norm", "place")
    labels = bipartite_components(edges, "query_norm", "place")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_queries"))
    return labels.join(sizes, "label").select("query_norm", F.col("label").alias("group_key"), "group_queries")
