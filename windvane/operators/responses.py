"""Flattening provider responses into observation fields, with drop reasons.

A lookup is kept when its status is present and below 400, its body is
exactly one JSON object, and each of the seven observation paths exists (a
JSON null leaf exists and gives null). The reason for a drop is tested in the
order transport_error, http_error, not_json, missing_path.

Bodies are parsed once on the JVM as variants; the rare body that Spark's
strict parser rejects but a standard JSON reader accepts (``NaN``, repeated
names) is flattened by the same rules in Python, on Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from windvane.functions.payloads import strict_parse, with_payload_check
from windvane.operators.records import finite
from windvane.schemas import RESPONSE_PATHS

TRANSPORT_ERROR, HTTP_ERROR, NOT_JSON, MISSING_PATH = (
    "transport_error", "http_error", "not_json", "missing_path")

# Python hands numbers back as text: Arrow would turn a NaN into null.
_FLAT_FIELDS = [StructField("body_class", StringType())] + [
    StructField(name, StringType()) for name, _, _ in RESPONSE_PATHS]
_FLAT_SCHEMA = StructType(_FLAT_FIELDS)


def _py_flatten(text: str | None) -> dict:
    row = {f.name: None for f in _FLAT_FIELDS}
    if text is None:
        return row
    try:
        data = json.loads(text)
    except (ValueError, RecursionError):
        row["body_class"] = NOT_JSON
        return row
    if not isinstance(data, dict):
        row["body_class"] = NOT_JSON
        return row
    values = {}
    for name, path, kind in RESPONSE_PATHS:
        node = data
        for step in path:
            if not isinstance(node, dict) or step not in node:
                row["body_class"] = MISSING_PATH
                return row
            node = node[step]
        values[name] = node
    row["body_class"] = "ok"
    for name, _, kind in RESPONSE_PATHS:
        v = values[name]
        if kind == "number":
            row[name] = repr(float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif v is None or isinstance(v, str):
            row[name] = v
        else:
            row[name] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return row


@F.pandas_udf(_FLAT_SCHEMA)
def _python_flatten(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_py_flatten(b) for b in bodies], columns=[f.name for f in _FLAT_FIELDS])


# Non-deterministic only to keep filters on its result from being pushed below
# it, which would run it and the body parses twice per row.
_python_flatten = _python_flatten.asNondeterministic()


def _json_path(path: tuple[str, ...]) -> str:
    return "$" + "".join(f"['{step}']" for step in path)


def _is_json_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")


def with_flat_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_flat``: struct of ``body_class`` ('ok', 'not_json', 'missing_path') and the seven fields."""
    staged = strict_parse(df, F.col(body), "_rb_")
    is_object = F.regexp_extract(F.col(body), r"^[ \t\n\r]*(.)", 1) == "{"
    staged = staged.withColumn("_rb_obj", F.col("_rb_ok") & is_object)
    staged = staged.select("*", *[F.try_variant_get(F.col("_rb_doc"), _json_path(path), "variant").alias(f"_rb_{name}")
                                  for name, path, _ in RESPONSE_PATHS])
    all_present = F.lit(True)
    for name, _, _ in RESPONSE_PATHS:
        all_present = all_present & F.col(f"_rb_{name}").isNotNull()
    jvm_class = (F.when(~F.col("_rb_obj"), F.lit(NOT_JSON)).when(~all_present, F.lit(MISSING_PATH))
                 .otherwise(F.lit("ok")))
    staged = staged.withColumn("_rb_class", jvm_class)
    jvm_values = []
    for name, _, kind in RESPONSE_PATHS:
        leaf = F.col(f"_rb_{name}")
        if kind == "number":
            val = F.when(_is_json_number(leaf), F.try_variant_get(leaf, "$", "double"))
        else:
            val = F.try_variant_get(leaf, "$", "string")
        jvm_values.append(F.when(F.col("_rb_class") == "ok", val).alias(name))
    jvm = F.struct(F.col("_rb_class").alias("body_class"), *jvm_values)
    staged = staged.withColumn("_rb_py", _python_flatten(F.when(F.col(body).isNotNull() & ~F.col("_rb_ok"),
                                                                F.col(body))))
    py = F.col("_rb_py")
    fallback = F.struct(py["body_class"].alias("body_class"), *[
        (py[name].try_cast("double") if kind == "number" else py[name]).alias(name)
        for name, _, kind in RESPONSE_PATHS])
    missing = F.struct(F.lit(NOT_JSON).alias("body_class"),
                       *[F.lit(None).cast("double" if kind == "number" else "string").alias(name)
                         for name, _, kind in RESPONSE_PATHS])
    flat = F.when(F.col(body).isNull(), missing).when(F.col("_rb_ok"), jvm).otherwise(fallback)
    temps = ["_rb_ok", "_rb_doc", "_rb_obj", "_rb_class", "_rb_py", *[f"_rb_{n}" for n, _, _ in RESPONSE_PATHS]]
    return staged.withColumn("_flat", flat).drop(*temps)


def drop_reason(status: Column, body_class: Column) -> Column:
    """Why a lookup is dropped, or null when it is kept."""
    return (F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
            .when(status >= 400, F.lit(HTTP_ERROR))
            .when(body_class != "ok", body_class))


def flatten(responses: DataFrame) -> DataFrame:
    """Every response row with ``reason`` and the seven fields (null unless kept)."""
    flat = with_flat_body(responses)
    reason = drop_reason(F.col("status"), F.col("_flat.body_class"))
    cols = [c for c in responses.columns if c != "body"]
    return flat.select(*cols, reason.alias("reason"),
                       *[F.when(reason.isNull(), F.col(f"_flat.{name}")).alias(name)
                         for name, _, _ in RESPONSE_PATHS])


def with_body_numbers(df: DataFrame, paths: dict[str, tuple[str, ...]], body: str = "body") -> DataFrame:
    """Add, under each name, the finite JSON number at its path of a body that is exactly one JSON object, as double.

    The body is parsed once for all of them. ``is_object`` tells whether it
    was such an object. Bodies Spark's strict parser rejects are re-read by
    Python's ``json`` (NaN, repeated names) through the shared payload check.
    """
    staged = with_payload_check(df.withColumn("_bn_bytes", F.col(body).cast("binary")), "_bn_bytes",
                                with_variant=True).withColumn("is_object", F.coalesce(F.col("json_type") == "object", F.lit(False)))
    leaf = lambda path: F.when(F.col("is_object"), F.try_variant_get(F.col("variant"), _json_path(path), "variant"))
    staged = staged.withColumns({f"_bn_{name}": leaf(path) for name, path in paths.items()})
    numbers = {name: finite(F.when(_is_json_number(F.col(f"_bn_{name}")), F.try_variant_get(F.col(f"_bn_{name}"), "$", "double")))
               for name in paths}
    return staged.withColumns(numbers).drop("_bn_bytes", "value_class", "json_type", "variant", "json_text", *[f"_bn_{n}" for n in paths])


def with_body_number(df: DataFrame, path: tuple[str, ...], name: str, body: str = "body") -> DataFrame:
    """Add ``name``: the finite JSON number at ``path`` of a body that is exactly one JSON object, as double."""
    return with_body_numbers(df, {name: path}, body).drop("is_object")
