"""Plain-Python versions of the payload and response rules, used as test oracles."""

import json

import pyarrow.parquet as pq

PATHS = [("city", ("location", "name"), "s"), ("region", ("location", "region"), "s"),
         ("country", ("location", "country"), "s"), ("temperature_c", ("current", "temp_c"), "n"),
         ("humidity", ("current", "humidity"), "n"), ("wind_kph", ("current", "wind_kph"), "n"),
         ("condition", ("current", "condition", "text"), "s")]


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def value_class(value):
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", None
    if obj is None:
        return "empty", None
    kind = ("boolean" if isinstance(obj, bool) else "number" if isinstance(obj, (int, float))
            else "string" if isinstance(obj, str) else "array" if isinstance(obj, list) else "object")
    return "valid", kind


def flatten(status, body):
    """(reason, fields) of one provider response."""
    if status is None:
        return "transport_error", None
    if status >= 400:
        return "http_error", None
    try:
        data = json.loads(body) if body is not None else None
    except ValueError:
        data = None
    if not isinstance(data, dict):
        return "not_json", None
    out = {}
    for name, path, kind in PATHS:
        node = data
        for step in path:
            if not isinstance(node, dict) or step not in node:
                return "missing_path", None
            node = node[step]
        if kind == "n":
            out[name] = float(node) if isinstance(node, (int, float)) and not isinstance(node, bool) else None
        else:
            out[name] = node if node is None or isinstance(node, str) else json.dumps(node, separators=(",", ":"))
    return None, out
