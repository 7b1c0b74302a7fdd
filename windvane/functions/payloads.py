"""Checks and decoding of message payloads.

A payload is *empty* when it is null, zero bytes or the JSON literal ``null``
with optional white space around it; *malformed* when its bytes are not valid
UTF-8 or the text is not exactly one JSON value (white space around it is
allowed, ``NaN`` and ``Infinity`` count as numbers, repeated names are
allowed); otherwise *valid*. This is the rule a strict consumer applies
before it forwards a record.

The check runs on the JVM. Spark's JSON parser stops after the first value,
so the text is parsed twice, wrapped as ``[text]`` and as ``{"k": text}``:
it holds exactly one value only if both parse and the array holds exactly
one element. Text after the value would have to start with ``,`` or ``]`` to
get past the array wrapper (a second element, or the wrapper closed early),
and ``]`` breaks the object wrapper. Spark's parser rejects
``NaN`` and repeated names, which the rule accepts, so the few texts that fail
the JVM check are decided by Python's ``json`` module in an Arrow batch UDF;
every other row passes a null to it.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# JSON white space: space, tab, line feed, carriage return.
_WS = "[ \\t\\n\\r]*"
NULL_LITERAL = f"^{_WS}null{_WS}$"

EMPTY, MALFORMED, VALID = "empty", "malformed", "valid"


def key_text(key: Column, empty_as_null: bool = True) -> Column:
    """A binary key as UTF-8 text; zero bytes become null unless ``empty_as_null`` is off."""
    text = key.cast("string")
    if empty_as_null:
        return F.when(F.length(key) > 0, text)
    return text


def is_empty_payload(value: Column) -> Column:
    """Null, zero bytes or the JSON literal null (with surrounding white space)."""
    return (value.isNull() | (F.length(value) == 0)
            | F.coalesce(value.cast("string").rlike(NULL_LITERAL), F.lit(False)))


def _json_kind(obj) -> str:
    if obj is None:
        return "null"
    if isinstance(obj, bool):
        return "boolean"
    if isinstance(obj, (int, float)):
        return "number"
    if isinstance(obj, str):
        return "string"
    if isinstance(obj, list):
        return "array"
    return "object"


# Spark's parser reads a number beyond the range of doubles as infinite.
_BEYOND_DOUBLES = 10 ** 400


def _finite(obj):
    """Replace non-finite numbers so that Spark's parser accepts the text and still reads them as non-finite numbers."""
    if isinstance(obj, float) and not math.isfinite(obj):
        return _BEYOND_DOUBLES
    if isinstance(obj, dict):
        return {k: _finite(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_finite(v) for v in obj]
    return obj


_FALLBACK_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("canonical", StringType()),
])


@F.pandas_udf(_FALLBACK_SCHEMA)
def _python_json(texts: pd.Series) -> pd.DataFrame:
    """Decide texts the JVM check could not: their JSON kind and a text Spark can parse."""
    kinds, canon = [], []
    for text in texts:
        if text is None:
            kinds.append(None)
            canon.append(None)
            continue
        try:
            obj = json.loads(text)
        except (ValueError, RecursionError):
            kinds.append(MALFORMED)
            canon.append(None)
            continue
        kinds.append(_json_kind(obj))
        canon.append(json.dumps(_finite(obj), ensure_ascii=False))
    return pd.DataFrame({"kind": kinds, "canonical": canon})


# Declared non-deterministic only so that the optimizer never pushes a filter
# on its result below it: that would evaluate the UDF, and the JSON parses
# feeding it, a second time per row.
_python_json = _python_json.asNondeterministic()


def _kind_from_first_char(text: Column) -> Column:
    first = F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null").otherwise("number"))


def strict_parse(df: DataFrame, text: Column, prefix: str) -> DataFrame:
    """Add ``<prefix>ok`` (text is exactly one JSON value by Spark's parser) and ``<prefix>doc``.

    Each wrapper is parsed once, in its own projection, so later expressions
    read the parsed values instead of parsing again.
    """
    arr, ok, doc = f"{prefix}arr", f"{prefix}ok", f"{prefix}doc"
    staged = df.withColumn(arr, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))).withColumn(
        f"{prefix}mem", F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull())
    staged = staged.withColumn(doc, F.try_variant_get(F.col(arr), "$[0]", "variant")).withColumn(
        ok, F.col(doc).isNotNull() & F.try_variant_get(F.col(arr), "$[1]", "variant").isNull()
        & F.col(f"{prefix}mem"))
    return staged.drop(arr, f"{prefix}mem")


def with_payload_check(df: DataFrame, value: str = "value", with_variant: bool = False) -> DataFrame:
    """Add ``value_class`` and ``json_type`` (and ``variant`` if asked) for a binary payload column.

    ``json_type`` is object, array, string, number or boolean for valid values
    and null otherwise. ``variant`` is the parsed value of valid payloads
    (non-finite numbers read as infinite, repeated names keep the last value) and
    ``json_text`` a standard JSON text of it.
    """
    text = F.col("_pc_text")
    staged = df.withColumn("_pc_text", F.col(value).cast("string"))
    staged = strict_parse(staged, text, "_pc_")
    staged = staged.withColumn("_pc_empty", is_empty_payload(F.col(value))).withColumn(
        "_pc_bad", ~F.is_valid_utf8(text)).withColumn("_pc_kind", _kind_from_first_char(text))
    undecided = ~F.col("_pc_empty") & ~F.col("_pc_bad") & ~F.col("_pc_ok")
    staged = staged.withColumn("_pc_fb", _python_json(F.when(undecided, text)))
    fb_kind = F.col("_pc_fb.kind")
    value_class = (F.when(F.col("_pc_empty"), F.lit(EMPTY)).when(F.col("_pc_bad"), F.lit(MALFORMED))
                   .when(F.col("_pc_ok"), F.lit(VALID))
                   .when(fb_kind == MALFORMED, F.lit(MALFORMED))
                   .when(fb_kind == "null", F.lit(EMPTY))
                   .otherwise(F.lit(VALID)))
    staged = staged.withColumn("value_class", value_class)
    valid = F.col("value_class") == VALID
    staged = staged.withColumn("json_type", F.when(valid, F.when(F.col("_pc_ok"), F.col("_pc_kind"))
                                                   .otherwise(fb_kind)))
    if with_variant:
        staged = staged.withColumn("variant", F.when(valid, F.when(F.col("_pc_ok"), F.col("_pc_doc")).otherwise(
            F.try_parse_json(F.col("_pc_fb.canonical"))))).withColumn(
            "json_text", F.when(valid, F.when(F.col("_pc_ok"), text).otherwise(F.col("_pc_fb.canonical"))))
    return staged.drop("_pc_text", "_pc_ok", "_pc_doc", "_pc_empty", "_pc_bad", "_pc_fb", "_pc_kind")


def malformed_reason(value: Column, value_class: Column) -> Column:
    """Why a malformed payload was rejected: invalid_utf8 or invalid_json."""
    return F.when(value_class == MALFORMED,
                  F.when(~F.is_valid_utf8(value.cast("string")), F.lit("invalid_utf8"))
                  .otherwise(F.lit("invalid_json")))
